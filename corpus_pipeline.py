"""Transform raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input tables directory. Every stage
except the last preserves its input columns. All columns are nullable, null text is treated as empty, text is never
truncated, and empty input produces empty output. Run with ``spark-submit corpus_pipeline.py TABLES
OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from hostlake.llm.corpus import configure_for_text, read_corpus_table
from hostlake.llm.mixing import resample_documents
from hostlake.llm.near_duplicates import drop_near_duplicates
from hostlake.llm.packing import pack_chunks, assemble_sequences, tokenize_and_chunk
from hostlake.llm.queries import default_mix_config, get_surrogate_key, tokenizer_file
from hostlake.llm.surrogates import replace_personal_data
from hostlake.llm.toxicity import drop_toxic, fit_toxicity
from hostlake.session import ScratchSpace, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Rows are scored on text alone, so duplicates get the same result. If either label class is missing, keep all rows.
    """
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Exact duplicates are also removed."""
    configure_for_text(spark)
    return drop_near_duplicates(docs)


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values, consistently across duplicate rows.

    No rows are dropped, and ``n_chars`` is recomputed where it is non-null.
    """
    pseudonymized_df = replace_personal_data(
        docs, get_surrogate_key(configure_for_text(spark))
    )
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    updated_n_chars = when(
        col("n_chars").isNotNull(), coalesce(length("text"), "n_chars")
    )
    return pseudonymized_df.withColumn("n_chars", updated_n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times using the default mix config, dropping texts with no words.

    Null is its own source, and duplicate rows are separate documents. Hash ordering makes sampling deterministic.
    """
    configure_for_text(spark)
    return resample_documents(docs, default_mix_config(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids``, their checksum and its packed position.

    Duplicate rows are packed separately. Chunks of equal length are ordered deterministically by content.
    """
    configure_for_text(spark)
    return pack_chunks(tokenize_and_chunk(docs, tokenizer_file())).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", disguise_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with ScratchSpace() as scratch:
        docs = scratch.write(
            first_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            docs = scratch.write(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the stages and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    assemble_sequences(run(spark, options.tables)).write.parquet(
        options.output, compression="zstd"
    )


if __name__ == "__main__":
    main()
