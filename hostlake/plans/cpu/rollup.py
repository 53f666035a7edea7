"""Hourly rollup of CPU time by state, small enough to retain after the raw samples expire."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, to_date, try_sum, when, year
from pyspark.sql.types import DoubleType, StructType

from hostlake.functions.clock import HOUR, utc_midnight, window_start
from hostlake.functions.telemetry import cpu_time_fraction
from hostlake.operators.intervals import cpu_intervals
from hostlake.schemas import (
    CPU_COUNTER_COLUMNS,
    CPU,
    CPU_FEED_KEY,
    INTEGER,
    TEXT,
    TIME,
    optional_field,
    required,
)
from hostlake.session import create_work_dir
from hostlake.sources.lake import LakeTable
from hostlake.sources.tables import read_table

HOURLY_CPU_SCHEMA = StructType(
    [
        required("host", TEXT),
        required("cpu", TEXT),
        optional_field("hour_start", TIME),
        required("intervals", INTEGER),
        *(optional_field(counter, INTEGER) for counter in CPU_COUNTER_COLUMNS),
        optional_field("busy_share", DoubleType()),
        required("peak_share", DoubleType()),
    ]
)


def get_rollup_table(spark: SparkSession, data_dir: str) -> LakeTable:
    """Return the hourly rollup table, partitioned by date so each day can be overwritten independently."""
    layout = {"levels": ["date"], "time": "hour_start", "sort_by": ["host", "cpu"]}
    return LakeTable(spark, data_dir, "cpu_hourly", HOURLY_CPU_SCHEMA, **layout)


def compute_hourly_totals(cpu_df: DataFrame) -> DataFrame:
    """Aggregate time by state per CPU and hour. Each interval is assigned to the hour in which it ends."""
    by_cpu_hour = cpu_intervals(cpu_df).groupBy(
        "host", "cpu", window_start("ts", HOUR).alias("hour_start")
    )
    return by_cpu_hour.agg(
        count("*").alias("intervals"),
        *(try_sum(counter).alias(counter) for counter in CPU_COUNTER_COLUMNS),
        cpu_time_fraction("busy").alias("busy_share"),
        F.max(col("busy") / col("total")).alias("peak_share"),
    )


def backfill(table: LakeTable, cpu_df: DataFrame, before: date) -> None:
    """Backfill all dates earlier than ``before`` in a single pass."""
    table.replace(compute_hourly_totals(cpu_df.where(col("ts") < utc_midnight(before))))


def refresh_day(table: LakeTable, cpu_df: DataFrame, day: date) -> None:
    """Recompute and overwrite only the partition for ``day``.

    The day's first intervals start at each CPU's latest prior sample, regardless of its age. Prior samples are
    reduced to that one by map-side aggregation, so only the day's own samples are shuffled in full.
    """
    ts = col("ts")
    start = utc_midnight(day)
    end = utc_midnight(day + timedelta(days=1))
    latest_exprs = [
        max_by(name, ts).alias(name) for name in ("ts", *CPU_COUNTER_COLUMNS)
    ]
    baseline_df = (
        cpu_df.where(ts < start).groupBy(*CPU_FEED_KEY, "cpu").agg(*latest_exprs)
    )
    samples_df = (
        cpu_df.where((ts >= start) & (ts < end))
        .select(*CPU.names)
        .unionByName(baseline_df)
    )
    table.replace(
        compute_hourly_totals(samples_df), folders=[f"date={day.isoformat()}"]
    )


def cpu_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the hourly table, refresh its latest day as a daily job would, and return the table."""
    cpu_df = read_table(spark, tables_dir, "cpu_lake")
    table = get_rollup_table(spark, create_work_dir(spark, "rollup"))
    max_date_expr = to_date(F.max("ts"))
    if latest_date := cpu_df.agg(
        when(year(max_date_expr).between(1970, 9998), max_date_expr)
    ).first()[0]:
        backfill(table, cpu_df, before=latest_date)
        refresh_day(table, cpu_df, latest_date)
    else:
        # A faulty clock put the latest samples outside the supported date range, so there is no day to refresh.
        table.replace(compute_hourly_totals(cpu_df))
    return table.read().drop("date")
