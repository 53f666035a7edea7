"""Helpers for building small test corpora. All text is synthetic."""

import os
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "digest",
        "row",
        "rank",
        "draw",
        "size",
        "score",
        "count",
        "bucket",
        "group",
        "node",
        "found",
        "data",
        "spans",
    ),
    *(
        "toxic",
        "new",
        "length",
        "ids",
        "vector",
        "payload",
        "fingerprint",
        "taken",
        "_block",
        "odd.name",
    ),
]


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def words(
    random: Random, count: int, syllables: str = "ka lo mi tu ren sa vo ni pe da gur li"
) -> list[str]:
    choices = syllables.split()
    return [
        "".join(random.choices(choices, k=random.randint(1, 4))) for _ in range(count)
    ]


def prose(random: Random, count: int, **options: str) -> str:
    return " ".join(words(random, count, **options))


def apply_random_edits(random: Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions to the text."""
    tokens = text.split()
    for _ in range(num_edits):
        position = random.randrange(len(tokens))
        tokens[position : position + random.randint(0, 1)] = words(
            random, random.randint(0, 1)
        )
    return " ".join(tokens)


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
