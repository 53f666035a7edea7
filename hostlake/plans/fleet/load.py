"""Reports that correlate log activity with CPU load."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from hostlake.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    partition_columns,
    window_start,
)
from hostlake.functions.telemetry import (
    normalize_boot_id,
    is_error,
    is_saturated,
    cpu_time_fraction,
)
from hostlake.operators.copies import deduplicate_records
from hostlake.operators.intervals import host_intervals, get_observed_intervals
from hostlake.operators.joins import CELL_COL, join_as_of, join_range
from hostlake.schemas import RECORD_KEY
from hostlake.session import materialize_with_metric, create_work_dir
from hostlake.sources.tables import read_tables, write_table


def join_errors_with_load(
    journal_df: DataFrame, cpu_df: DataFrame, tolerance: timedelta = FIVE_MINUTES
) -> DataFrame:
    """As-of join each error to its boot's latest CPU interval ending at most ``tolerance`` earlier, if any."""
    boot_key = normalize_boot_id().alias("boot")
    errors_df = deduplicate_records(journal_df.where(is_error()), boot_key, "ts")
    share_cols = [
        (col(state) / col("total")).alias(f"{state}_share")
        for state in ("busy", "iowait")
    ]
    samples_df = host_intervals(cpu_df).select(
        "host", boot_key, "boot_id", col("ts").alias("sample_ts"), *share_cols
    )
    joined_df = join_as_of(
        errors_df, samples_df, ["host", "boot"], tolerance, tie_break=["boot_id"]
    )
    return joined_df.select(
        *RECORD_KEY, "ts", "sample_ts", "busy_share", "iowait_share"
    )


def compute_saturation_lift(journal_df: DataFrame, cpu_df: DataFrame) -> DataFrame:
    """Compute the share of each unit's records logged during saturation, and its ``lift`` over the overall share.

    Only records that fall within a CPU interval are counted.
    """
    boot_key = normalize_boot_id().alias("boot")
    intervals_df = get_observed_intervals(cpu_df).select(
        "host",
        boot_key,
        col("previous_ts").alias("span_start"),
        col("ts").alias("span_end"),
        is_saturated().alias("high"),
    )
    matched_df = join_range(
        deduplicate_records(journal_df, boot_key, "ts", "systemd_unit"),
        intervals_df,
        ["host", "boot"],
        MINUTE,
    )
    records_df = matched_df.groupBy(*RECORD_KEY, "boot", CELL_COL, "systemd_unit").agg(
        bool_or("high").alias("high")
    )
    counts_df = records_df.groupBy("systemd_unit").agg(
        count("*").alias("covered"), count_if("high").alias("high")
    )
    units_df, overall_share = materialize_with_metric(
        counts_df, try_divide(F.sum("high"), F.sum("covered"))
    )
    share = col("high") / col("covered")
    return units_df.withColumns(
        {
            "high_share": share,
            "lift": try_divide(share, lit(overall_share).cast("double")),
        }
    )


def aggregate_host_activity(
    journal_df: DataFrame, cpu_df: DataFrame, window_size: timedelta
) -> DataFrame:
    """Return one row per host and window with logs or CPU samples. ``busy_share`` is null without samples."""
    window_col = window_start("ts", window_size).alias("window_start")
    failing_unit = when(is_error(), col("systemd_unit")).alias("failing_unit")
    records_df = deduplicate_records(journal_df, window_col, "priority", failing_unit)
    log_counts_df = records_df.groupBy("host", "window_start").agg(
        count("*").alias("records"),
        count_if(is_error()).alias("errors"),
        count_distinct("failing_unit").alias("failing_units"),
    )
    by_host_window = host_intervals(cpu_df).groupBy("host", window_col)
    load_df = by_host_window.agg(
        count("*").alias("intervals"), cpu_time_fraction("busy").alias("busy_share")
    )
    count_cols = ["records", "errors", "failing_units", "intervals"]
    return log_counts_df.join(load_df, ["host", "window_start"], "full").fillna(
        0, count_cols
    )


def compute_hourly_health(
    journal_df: DataFrame, cpu_df: DataFrame, hosts_df: DataFrame
) -> DataFrame:
    """Aggregate each host's activity per hour and enrich it with the host's role and site."""
    enriched_df = aggregate_host_activity(journal_df, cpu_df, HOUR).join(
        hosts_df, "host", "left"
    )
    metric_cols = ["records", "errors", "failing_units", "intervals", "busy_share"]
    return enriched_df.select(
        "host",
        col("window_start").alias("hour_start"),
        "host_role",
        "site",
        *metric_cols,
    )


def compute_load_correlation(
    journal_df: DataFrame,
    cpu_df: DataFrame,
    window_size: timedelta = FIVE_MINUTES,
    min_windows: int = 3,
) -> DataFrame:
    """Compute each host's Pearson correlation of load with record count and with error count.

    A correlation is null if either series is constant.
    """

    def correlate_with_load(count_col: str) -> Column:
        both_vary = (F.min(count_col) < F.max(count_col)) & (
            F.min("busy_share") < F.max("busy_share")
        )
        stddev_product = stddev_pop(count_col) * stddev_pop("busy_share")
        return when(
            both_vary, try_divide(covar_pop(count_col, "busy_share"), stddev_product)
        ).alias(f"{count_col}_corr")

    activity_df = aggregate_host_activity(journal_df, cpu_df, window_size).where(
        col("busy_share").isNotNull()
    )
    correlations_df = activity_df.groupBy("host").agg(
        count("*").alias("windows"),
        correlate_with_load("records"),
        correlate_with_load("errors"),
    )
    return correlations_df.where(col("windows") >= min_windows)


def errors_with_cpu_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each error with its host's CPU load as of the error time."""
    return join_errors_with_load(
        *read_tables(spark, tables_dir, "journal_lake", "cpu_lake")
    )


def units_during_high_cpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify units that log disproportionately while the CPU is saturated."""
    return compute_saturation_lift(
        *read_tables(spark, tables_dir, "journal_lake", "cpu_lake")
    )


def host_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hourly host health table for a fleet dashboard, partitioned by date."""
    health_df = compute_hourly_health(
        *read_tables(spark, tables_dir, "journal_lake", "cpu_lake", "fleet_hosts")
    )
    output_df = health_df.withColumn("date", partition_columns("hour_start")["date"])
    return write_table(
        output_df, f"{create_work_dir(spark, 'data')}/host_health", partition_by="date"
    ).drop("date")


def log_cpu_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the correlation between each host's log volume and CPU load."""
    return compute_load_correlation(
        *read_tables(spark, tables_dir, "journal_lake", "cpu_lake")
    )
