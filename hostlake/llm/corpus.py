"""Shared utilities for corpus operators: table readers, content hashing and text UDFs."""

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hostlake.session import configure_session, apply_default_settings

# A single row can hold an entire book, so keep batches small. Text shuffles are as large as the corpus, so clean up
# shuffle files as soon as the step that uses them has written its output.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings, using ``TEXT_SETTINGS`` as defaults for keys not already set."""
    return apply_default_settings(configure_session(spark), TEXT_SETTINGS)


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``tables_dir``."""
    return configure_for_text(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def digest(content: Column) -> Column:
    """Hash text into a join key using the first 128 bits of SHA-256; 64 bits would collide in a large corpus."""
    return unhex(substring(sha2(content, 256), 1, 32))


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a signed 64-bit hash to the interval [0, 1]."""
    return hash_value / 2.0**64 + 0.5


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode Arrow text to strings, treating null as empty and invalid UTF-8 as U+FFFD. Runs on executors."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_uint64_arrays(hash_lists: pa.Array) -> list[np.ndarray]:
    """Return zero-copy NumPy views of non-null arrays of 64-bit hashes. Runs on executors."""
    values = hash_lists.values.to_numpy().view(np.uint64)
    offsets = hash_lists.offsets.to_numpy()
    return [
        values[start:end] for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]


def apply_text_udf(func: Callable[[str], Any], result_type: str) -> Column:
    """Apply ``func`` to each row's ``text`` in an Arrow UDF, after decoding it with ``decode_texts``."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in decode_texts(texts)], arrow_type)

    return arrow_udf(process_batch, result_type)("text")
