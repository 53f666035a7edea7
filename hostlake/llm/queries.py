"""Preconfigured jobs that run each corpus operator on a directory of tables with the project's standard settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). The jobs return reports that are small enough to
compare between runs; call the operators directly to get the full texts, ids and archives.
"""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    sha2,
    size,
    substring_index,
    when,
)

from hostlake.llm.corpus import is_in_fold, read_corpus_table
from hostlake.llm.language import fit_languages, identify_languages
from hostlake.llm.mixing import MixConfig, plan_mix, list_sources
from hostlake.llm.near_duplicates import cluster_near_duplicates
from hostlake.llm.neighbours import build_index, nearest_neighbours
from hostlake.llm.packing import pack_chunks, tokenize_and_chunk
from hostlake.llm.repeats import remove_repeated_substrings
from hostlake.llm.surrogates import replace_personal_data
from hostlake.llm.token_alignment import Vocabularies
from hostlake.llm.token_links import build_link_index
from hostlake.llm.toxicity import score_toxicity
from hostlake.llm.url_rules import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules
from hostlake.llm.warc import (
    scan_archives,
    write_salvaged_records,
    resolve_revisits,
    write_archives,
)
from hostlake.llm.whitening import (
    fit_whitening,
    is_valid_vector,
    quantise,
    scaled_squared_distance,
    whitened,
)
from hostlake.session import ScratchSpace, create_work_dir

# Spark redacts the value of any config with "secret" in its name from logs.
SURROGATE_KEY_SETTING = "spark.hostlake.surrogates.secret"

# URL filtering rules, as (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def tokenizer_file(
    directory: str | None = None, name: str = "word_bpe_49k.json"
) -> str:
    """Return a vocabulary's path in ``directory`` or else ``$TOKENIZER_DIR``. Defaults to the one used for packing."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the secret key for PII surrogates from the session config, or None if it is unset or empty."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or None


def default_mix_config(docs: DataFrame) -> MixConfig:
    """Return the default mix: source weights cycling 5, 2, 1, a budget of 150% of the corpus, at most two epochs."""
    return MixConfig(
        dict(zip(list_sources(docs), cycle([5, 2, 1]))), budget=1.5, max_epochs=2
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents, and predict the language of every document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    is_held_out = is_in_fold(1, 3)
    predictions = identify_languages(docs, fit_languages(docs.where(~is_held_out)))
    report = predictions.select("doc_id", is_held_out, "nearest", "cosine", "rejected")
    return report.toDF("doc_id", "held_out", "lang_pred", "score", "rejected")


def packed_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and report the placement of each chunk."""
    chunks = tokenize_and_chunk(
        read_corpus_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index all embeddings, and find the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    neighbours = nearest_neighbours(
        build_index(embeddings), embeddings.where(col("vec_id") % 100 == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and report on each record."""
    work_dir = create_work_dir(spark, "archives")
    write_archives(read_corpus_table(spark, tables_dir, "pages"), f"{work_dir}/warc")
    quarantined_payload = when(col("damage").isNotNull(), col("payload"))
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload": quarantined_payload,
    }
    entries = (
        scan_archives(spark, f"{work_dir}/warc")
        .withColumns(payload_columns)
        .drop("url", "other_fields")
    )
    records, gaps = write_salvaged_records(entries, f"{work_dir}/entries")
    if not gaps.isEmpty():
        raise OSError(
            f"the archives that were just written to {work_dir}/warc are damaged"
        )
    return resolve_revisits(records, "page_id", "payload_bytes").select(
        "page_id",
        expr(
            "if(record_type = 'revisit', original.payload_bytes, payload_bytes)"
        ).alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every repeated substring of 400 bytes or more, and return the remaining text of each document.

    Words in repeated passages of over 50 words are also counted, even if the passage is too short to be removed.
    """
    return remove_repeated_substrings(
        read_corpus_table(spark, tables_dir, "documents"), report_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
        "spans",
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources using the default config, and count the words sampled from each document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return plan_mix(docs, default_mix_config(docs)).documents


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a toxicity classifier on four fifths of the labels, and score every document."""
    docs, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    is_held_out = is_in_fold(0, 5)
    predicted = (col("score") >= 0.5).cast("int")
    scores = score_toxicity(docs, labels.where(~is_held_out))
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogates, and report their spans."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    replaced = replace_personal_data(
        docs, get_surrogate_key(spark), spans_column="surrogates"
    )
    return replaced.select(
        "doc_id",
        "text",
        size("surrogates").cast("long").alias("n_replaced"),
        "surrogates",
    )


def tokenizer_alignment(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on all documents, and score each document by the corpus frequency of its token links."""
    paths = (
        tokenizer_file(tokenizer_dir, name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    index = build_link_index(
        read_corpus_table(spark, tables_dir, "documents"),
        Vocabularies.from_files(*paths),
        store_groups=lambda groups: when(groups == "", groups).otherwise(
            sha2(groups, 256)
        ),
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return index.scored_documents().select(
        "doc_id", *count_columns, col("groups").alias("groups_sha256")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate every page's URL against ``URL_RULES``. URLs that match no rule are allowed."""
    pages = read_corpus_table(spark, tables_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(URL_RULES, RULES_SCHEMA)).drop(
        "url"
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor embeddings to multiples of 1/256, fit four components on the distinct vectors, and whiten every vector."""
    embedding = col("embedding")
    vector = col("vector")
    valid_embeddings = read_corpus_table(spark, tables_dir, "embeddings").where(
        is_valid_vector(embedding)
    )
    vectors = valid_embeddings.select(
        "vec_id", quantise(embedding, 256).alias("vector")
    )
    with ScratchSpace() as scratch:
        model = fit_whitening(
            scratch.write(vectors.select(vector).distinct()), components=4
        )
    transformed = vectors.select(
        "vec_id", scaled_squared_distance(vector, model), whitened(vector, model)
    )
    by_component = transformed.toDF("vec_id", "deviation", "coordinates").select(
        "*", posexplode("coordinates")
    )
    return by_component.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )
