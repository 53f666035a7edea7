"""Compact journal summaries: mergeable sketches, heavy hitters and a weighted sample."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
)

from hostlake.functions.telemetry import WARNING_PRIORITY
from hostlake.schemas import RECORD_KEY
from hostlake.session import materialize_with_metric, create_work_dir
from hostlake.sources.tables import read_table, write_table

# 2^14 registers take at most 8 KB per sketch and have a standard error of 0.8%.
SKETCH_PRECISION = 14


def build_daily_sketches(journal: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of messages and processes for each unit and day."""

    def build_sketch(*columns: str) -> Column:
        # Hash first because the sketch accepts a single column and would ignore an empty message.
        has_null = array_contains(array(*map(isnull, columns)), True)
        return hll_sketch_agg(when(~has_null, xxhash64(*columns)), SKETCH_PRECISION)

    return journal.groupBy("systemd_unit", to_date("ts").alias("day")).agg(
        count("*").alias("row_count"),
        build_sketch("message").alias("messages"),
        build_sketch("host", "boot_id", "pid").alias("processes"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from ``build_daily_sketches`` per unit and day, plus unit totals with a null day."""
    sketch_columns = ("messages", "processes")
    unit_totals = sketches.groupBy("systemd_unit").agg(
        F.sum("row_count").alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    all_sketches = sketches.unionByName(unit_totals, allowMissingColumns=True)
    return all_sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_columns}
    )


def find_heavy_hitters(journal: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return messages with a relative frequency of at least ``1 / inverse_support``.

    The first pass (Misra-Gries) uses ``2 * inverse_support`` counters, which guarantees no false negatives. The
    second counts only those candidates, so the long tail of rare messages is never shuffled.
    """
    messages = (
        journal.select("message").dropna().withColumn("digest", xxhash64("message"))
    )
    candidates = messages.freqItems(["digest"], 1 / (2 * inverse_support)).first()[0]
    is_candidate = expr(
        f"digest IN ({', '.join(f'{digest}L' for digest in candidates) or 'NULL'})"
    )
    candidate_counts = messages.groupBy(
        when(is_candidate, col("message")).alias("message")
    ).count()
    counts, total_rows = materialize_with_metric(
        candidate_counts, coalesce(F.sum("count"), lit(0))
    )
    return counts.where(
        col("message").isNotNull() & (col("count") * inverse_support >= total_rows)
    ).select(
        "message",
        col("count").alias("estimate"),
        lit(total_rows).cast("bigint").alias("total_rows"),
    )


def downsample_journal(journal: DataFrame, factor: int = 10) -> DataFrame:
    """Keep all warnings and errors with weight 1, and sample one in ``factor`` other records with weight ``factor``.

    Sampling uses a hash of the record key, so it is deterministic across runs.
    """
    weight = (
        when(col("priority") <= WARNING_PRIORITY, 1).otherwise(factor).cast("bigint")
    )
    sampled = journal.where(pmod(xxhash64(*RECORD_KEY), weight) == 0)
    return sampled.distinct().withColumn("weight", weight)


def approx_distinct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a sketch per unit and day, and estimate distinct messages and processes from the stored sketches."""
    sketches = build_daily_sketches(read_table(spark, tables_dir, "journal_lake"))
    return estimate_distinct_counts(
        write_table(sketches, f"{create_work_dir(spark, 'data')}/unit_sketches")
    )


def approx_frequent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the most frequent messages in the fleet's journals."""
    return find_heavy_hitters(read_table(spark, tables_dir, "journal_lake"))


def journal_thinning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a weighted sample of the journal for long-term retention."""
    sampled = downsample_journal(read_table(spark, tables_dir, "journal_lake"))
    stored = write_table(sampled, f"{create_work_dir(spark, 'data')}/thinned_journal")
    return stored.select(
        *RECORD_KEY, "ts", "priority", "systemd_unit", "message", "weight"
    )
