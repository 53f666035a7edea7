"""Data quality checks for CPU samples: failures, sampling gaps, incomplete snapshots and counter regressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    get,
    inline,
    lit,
    sort_array,
    struct,
    try_subtract,
    try_sum,
    when,
)

from hostlake.functions.clock import micros_between
from hostlake.functions.telemetry import is_host_total
from hostlake.operators.copies import deduplicate_samples
from hostlake.operators.cpu import MAX_CONSECUTIVE_FAILURES, get_sample_outcomes
from hostlake.operators.intervals import pair_consecutive_samples
from hostlake.operators.ordering import (
    ordering_by_time,
    merge_runs,
    with_previous,
    with_row_number,
)
from hostlake.schemas import CPU_COUNTER_COLUMNS, CPU_FEED_KEY, SNAPSHOT_KEY
from hostlake.session import materialize
from hostlake.sources.tables import read_table, read_tables

DEFAULT_INTERVAL_MS = 10_000


def reconcile_core_totals(cpu_df: DataFrame) -> DataFrame:
    """Compare each snapshot's host total with the sum over its cores, for each counter.

    The kernel truncates each line independently, so the total may exceed the sum by up to one per core. A sum
    or gap that overflows 64 bits is null and is reported as unbalanced.
    """
    by_snapshot = deduplicate_samples(cpu_df).groupBy(*SNAPSHOT_KEY)
    totals_df = by_snapshot.agg(
        count_if(~is_host_total()).alias("cores"),
        *(
            F.max(when(is_host_total(), col(name))).alias(f"all_{name}")
            for name in CPU_COUNTER_COLUMNS
        ),
        *(
            try_sum(when(is_host_total(), 0).otherwise(col(name))).alias(f"sum_{name}")
            for name in CPU_COUNTER_COLUMNS
        ),
    )
    counter_structs = [
        struct(
            lit(name).alias("counter"),
            col(f"all_{name}").alias("all_value"),
            col(f"sum_{name}").alias("core_sum"),
        )
        for name in CPU_COUNTER_COLUMNS
    ]
    gap = try_subtract("all_value", "core_sum")
    return totals_df.select(
        *SNAPSHOT_KEY, inline(array(*counter_structs)), "cores"
    ).withColumns(
        {"gap": gap, "balanced": coalesce(gap.between(0, col("cores")), lit(False))}
    )


def find_failure_streaks(
    snapshots_df: DataFrame, max_failures: int = MAX_CONSECUTIVE_FAILURES
) -> DataFrame:
    """Find each feed's streaks of failed samples, including when they exceeded ``max_failures`` and recovered."""
    ts, is_failure = col("ts"), col("failed")
    by_snapshot = get_sample_outcomes(snapshots_df).groupBy(*SNAPSHOT_KEY)
    outcomes_df = by_snapshot.agg(
        F.max(when(is_failure, ts)).alias("last_ts"),
        count_if(is_failure).alias("failures"),
        F.max(when(~is_failure, ts)).alias("recovered_at"),
    )
    failure_times = sort_array(flatten(collect_list("first_failures")))
    streaks_df = merge_runs(
        outcomes_df.withColumn(
            "first_failures", array_repeat(ts, col("failures").cast("int"))
        ),
        ordering_by_time(*CPU_FEED_KEY),
        continues=lambda previous: previous("recovered_at").isNull(),
        merged={
            "last_ts": F.max("last_ts"),
            "failures": F.sum("failures"),
            "first_failures": F.slice(failure_times, 1, max_failures + 1),
            "recovered_at": F.max("recovered_at"),
        },
        keep=col("failures") > 0,
    )
    return with_row_number(
        materialize(streaks_df), ordering_by_time(*CPU_FEED_KEY), "streak_no"
    ).select(
        *CPU_FEED_KEY,
        "streak_no",
        ts.alias("first_ts"),
        "last_ts",
        "failures",
        get("first_failures", max_failures).alias("tripped_at"),
        "recovered_at",
    )


def find_sampling_gaps(
    cpu_df: DataFrame,
    hosts_df: DataFrame,
    default_interval_ms: int = DEFAULT_INTERVAL_MS,
) -> DataFrame:
    """Find gaps longer than 1.5 sampling intervals within a boot, and count the samples missed in each."""
    intervals_df = hosts_df.where(col("cpu_interval_ms") > 0).select(
        "host", "cpu_interval_ms"
    )
    pairs_df = with_previous(
        cpu_df.select(*SNAPSHOT_KEY).distinct(), ordering_by_time(*CPU_FEED_KEY), "ts"
    )
    gaps_df = pairs_df.join(intervals_df, "host", "left").select(
        *CPU_FEED_KEY,
        col("previous_ts").alias("gap_start"),
        col("ts").alias("gap_end"),
        micros_between("previous_ts", "ts").alias("gap_us"),
        coalesce("cpu_interval_ms", lit(default_interval_ms)).alias("interval_ms"),
    )
    missed_count = expr(
        "try_add(gap_us, 500 * interval_ms) div (1000 * interval_ms) - 1"
    )
    return gaps_df.where(col("gap_us") > 1500 * col("interval_ms")).withColumn(
        "missed", missed_count
    )


def find_counter_regressions(cpu_df: DataFrame) -> DataFrame:
    """Return one row for each counter that decreased since the previous sample of the same boot."""

    def build_change_struct(name: str) -> Column:
        return struct(
            lit(name).alias("counter"),
            col("previous_ts"),
            col(f"previous_{name}").alias("previous_value"),
            col(name).alias("new_value"),
        )

    regression_count = sum(
        (col(name) < col(f"previous_{name}")).cast("bigint")
        for name in CPU_COUNTER_COLUMNS
    )
    regressed_df = (
        pair_consecutive_samples(cpu_df)
        .withColumn("fallen_counters", regression_count)
        .where(col("fallen_counters") > 0)
    )
    changes_df = regressed_df.select(
        *CPU_FEED_KEY,
        "cpu",
        "ts",
        inline(array(*map(build_change_struct, CPU_COUNTER_COLUMNS))),
        "fallen_counters",
    )
    return changes_df.where(col("new_value") < col("previous_value"))


def cpu_core_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile host totals with per-core counters to detect partially stored snapshots."""
    return reconcile_core_totals(read_table(spark, tables_dir, "cpu_lake"))


def cpu_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report streaks of failed samples, and which of them would have stopped a collector."""
    return find_failure_streaks(read_table(spark, tables_dir, "cpu_raw"))


def cpu_sampling_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find missed samples based on each host's configured sampling interval."""
    return find_sampling_gaps(
        *read_tables(spark, tables_dir, "cpu_lake", "fleet_hosts")
    )


def cpu_counter_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find counters that decreased, which would corrupt rate calculations."""
    return find_counter_regressions(read_table(spark, tables_dir, "cpu_lake"))
