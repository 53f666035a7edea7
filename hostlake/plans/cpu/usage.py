"""CPU utilisation over time: per-sample and per-minute load, moving averages, saturation and change points."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    try_sum,
    unix_micros,
)

from hostlake.functions.clock import (
    FIVE_MINUTES,
    MINUTE,
    to_micros,
    micros_between,
    shift_timestamp,
    window_start,
    window_starts,
)
from hostlake.functions.telemetry import SATURATED_PERCENT, is_saturated
from hostlake.operators.intervals import (
    get_core_intervals,
    cpu_intervals,
    host_intervals,
    get_observed_intervals,
)
from hostlake.operators.ordering import ordering_by_time, merge_runs, with_trailing_sums
from hostlake.operators.segmentation import SplitCriteria, detect_change_points
from hostlake.schemas import CPU_FEED_KEY, SNAPSHOT_KEY
from hostlake.sources.tables import read_table


def compute_interval_shares(cpu_df: DataFrame) -> DataFrame:
    """Compute the share of time spent busy and in each main state, per CPU and sample interval."""
    states = ("busy", "user", "system", "iowait", "steal")
    share_cols = [
        (col(state) / col("total")).alias(f"{state}_share") for state in states
    ]
    return cpu_intervals(cpu_df).select(
        *CPU_FEED_KEY, "cpu", "ts", "elapsed_us", "total", "busy", *share_cols
    )


def resample_load_by_minute(cpu_df: DataFrame) -> DataFrame:
    """Resample each host's load to one-minute windows, weighting intervals by their overlap with the window."""
    minute_start = col("minute_start")
    covered_us = col("covered_us")
    minute_starts = explode(window_starts("previous_ts", "ts", MINUTE))
    overlap_us = micros_between(
        greatest("previous_ts", minute_start),
        least("ts", shift_timestamp(minute_start, MINUTE)),
    )
    overlaps_df = (
        get_observed_intervals(cpu_df)
        .withColumn("minute_start", minute_starts)
        .withColumn("covered_us", overlap_us)
    )
    by_host_minute = overlaps_df.where(covered_us > 0).groupBy("host", "minute_start")
    busy_us = F.sum(covered_us * (col("busy") / col("total")))
    return by_host_minute.agg(
        F.sum(covered_us).alias("covered_us"),
        (busy_us / F.sum(covered_us)).alias("busy_share"),
    )


def compute_rolling_load(
    cpu_df: DataFrame, window_minutes: tuple[int, ...] = (1, 5, 15)
) -> DataFrame:
    """Compute host load at each sample over each trailing window in ``window_minutes``, within the same boot."""
    sum_specs = {
        f"{name}_{span}": (name, span * to_micros(MINUTE))
        for span in window_minutes
        for name in ("busy", "total")
    }
    rolling_df = with_trailing_sums(
        host_intervals(cpu_df), CPU_FEED_KEY, unix_micros("ts"), sum_specs
    )
    load_cols = [
        (col(f"busy_{span}") / col(f"total_{span}")).alias(f"busy_{span}m")
        for span in window_minutes
    ]
    return rolling_df.select(*SNAPSHOT_KEY, *load_cols)


def find_saturation_episodes(
    cpu_df: DataFrame, min_duration: timedelta = MINUTE
) -> DataFrame:
    """Find runs of contiguous saturated intervals lasting at least ``min_duration``."""
    saturated_df = get_observed_intervals(cpu_df).where(is_saturated())
    intervals_df = saturated_df.withColumnsRenamed(
        {"previous_ts": "start_ts", "ts": "end_ts"}
    )
    episodes_df = merge_runs(
        intervals_df.withColumn("intervals", lit(1)),
        ordering_by_time(*CPU_FEED_KEY, position="start_ts"),
        continues=lambda previous: previous("end_ts") == col("start_ts"),
        merged={"end_ts": F.max("end_ts")}
        | {name: try_sum(name) for name in ("intervals", "busy", "total")},
        keep=micros_between("start_ts", "end_ts") >= to_micros(min_duration),
    )
    return episodes_df.select(
        *CPU_FEED_KEY,
        "start_ts",
        "end_ts",
        "intervals",
        (col("busy") / col("total")).alias("busy_share"),
    )


def compute_core_imbalance(
    cpu_df: DataFrame,
    window_size: timedelta = FIVE_MINUTES,
    low_load_threshold: float = 0.5,
) -> DataFrame:
    """Compare each host's busiest core with its other cores in each window.

    ``pinned`` is true if that core is saturated while the others' combined load is below ``low_load_threshold``.
    """
    busy, total = col("busy"), col("total")
    sum_exprs = [try_sum(busy).alias("busy"), try_sum(total).alias("total")]
    window_col = window_start("ts", window_size).alias("window_start")
    cores_df = (
        get_core_intervals(cpu_df)
        .groupBy(*CPU_FEED_KEY, window_col, "cpu")
        .agg(*sum_exprs)
    )
    windows_df = cores_df.groupBy(*CPU_FEED_KEY, "window_start").agg(
        count("*").alias("cores"),
        F.min(struct(-busy / total, "cpu", busy, total)).alias("hottest"),
        F.min(busy / total).alias("coolest_share"),
        *sum_exprs,
    )
    hottest_share = col("hottest.busy") / col("hottest.total")
    others_share = try_divide(busy - col("hottest.busy"), total - col("hottest.total"))
    return windows_df.where(col("cores") > 1).select(
        *CPU_FEED_KEY,
        "window_start",
        "cores",
        col("hottest.cpu").alias("hottest_cpu"),
        hottest_share.alias("hottest_share"),
        "coolest_share",
        others_share.alias("others_share"),
        (
            (hottest_share >= SATURATED_PERCENT / 100)
            & (others_share < low_load_threshold)
        ).alias("pinned"),
    )


def detect_load_shifts(
    cpu_df: DataFrame, criteria: SplitCriteria = SplitCriteria()
) -> DataFrame:
    """Detect change points in each boot's load, measured as an integer percentage."""
    levels_df = host_intervals(cpu_df).withColumn(
        "level", expr("100 * cast(busy AS decimal(19)) div total")
    )
    return detect_change_points(levels_df, CPU_FEED_KEY, criteria)


def cpu_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert cumulative counters to utilisation for every core and host."""
    return compute_interval_shares(read_table(spark, tables_dir, "cpu_lake"))


def cpu_minute_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample hosts with different sampling rates to a common one-minute grid."""
    return resample_load_by_minute(read_table(spark, tables_dir, "cpu_lake"))


def cpu_moving_busy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute 1-, 5- and 15-minute moving averages of each host's load."""
    return compute_rolling_load(read_table(spark, tables_dir, "cpu_lake"))


def cpu_saturation_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods when a host stayed at least 90% busy for a minute or more."""
    return find_saturation_episodes(read_table(spark, tables_dir, "cpu_lake"))


def cpu_core_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report load imbalance across cores and flag single-core bottlenecks."""
    return compute_core_imbalance(read_table(spark, tables_dir, "cpu_lake"))


def cpu_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect sustained shifts in each host's load."""
    return detect_load_shifts(read_table(spark, tables_dir, "cpu_lake"))
