"""Remove the duplicates that at-least-once delivery leaves in stored history.

Duplicates are identical in every column, so comparing the key and the columns a job needs is sufficient. Spark
deduplicates map-side before the shuffle, so even heavily duplicated rows do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, shiftright, when

from hostlake.schemas import CPU_COUNTER_COLUMNS, RECORD_KEY, SAMPLE_KEY


def deduplicate_records(journal: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each distinct journal record's key and ``columns``. Derive narrow columns here to avoid shuffling text."""
    return journal.select(*RECORD_KEY, *columns).distinct()


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Return one row per CPU and snapshot, with its key and counters."""
    return samples.select(*SAMPLE_KEY, *CPU_COUNTER_COLUMNS).distinct()


def count_distinct_cpus(samples: DataFrame, *keys: str) -> DataFrame:
    """Count distinct CPUs grouped by ``keys``, as a ``cpus`` column.

    Cores are aggregated into 64-bit bitmaps, so each snapshot shuffles one or two rows instead of one per
    core. Each label that is not a plain number gets its own bitmap.
    """
    core_id = when(
        col("cpu").rlike(r"\A(?:0|[1-9][0-9]{0,8})\z"), col("cpu").try_cast("int")
    )
    bucket_keys = [shiftright("number", 6), when(col("number").isNull(), col("cpu"))]
    bitmap = bit_or(expr("shiftleft(1L, coalesce(number, 0) % 64)")).alias("ticks")
    bitmaps = (
        samples.withColumn("number", core_id).groupBy(*keys, *bucket_keys).agg(bitmap)
    )
    return bitmaps.groupBy(*keys).agg(F.sum(bit_count("ticks")).alias("cpus"))
