"""Streaming aggregations. Each uses map-side partial aggregation, so a hot key costs only one state row.

No watermarks are set, so windows stay open for arbitrarily late rows. State therefore grows over time, by one
small row per key and window. On a cluster it is kept in RocksDB.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    struct,
    try_divide,
    try_subtract,
    when,
)

from hostlake.functions.clock import FIVE_MINUTES, window_start
from hostlake.functions.telemetry import is_error, is_host_total, try_sum_columns
from hostlake.functions.text import message_pattern
from hostlake.operators.joins import CELL_COL
from hostlake.operators.sessions import sessionise_cells, aggregate_session_cells
from hostlake.schemas import CPU_COUNTER_COLUMNS, CPU_FEED_KEY, RECORD_KEY
from hostlake.sources.tables import read_table
from hostlake.streaming.queries import Monitor, start_upsert_monitor
from hostlake.streaming.replay import replay


def watch_error_rates(
    journal: DataFrame,
    folder: str,
    every: timedelta | None = None,
    min_errors: int = 5,
    min_percent: int = 20,
) -> Monitor:
    """Count records and errors per unit in ten-minute windows sliding every five minutes, with an ``alert`` flag."""
    latest_start = window_start("ts", FIVE_MINUTES)
    windowed = journal.withColumn(
        "window_start", explode(array(latest_start, latest_start - lit(FIVE_MINUTES)))
    )
    counts = windowed.groupBy("window_start", "systemd_unit").agg(
        count("*").alias("records"), count_if(is_error()).alias("errors")
    )
    should_alert = (col("errors") >= min_errors) & (
        100 * col("errors") >= min_percent * col("records")
    )
    return start_upsert_monitor(
        counts.withColumn("alert", should_alert),
        ["window_start", "systemd_unit"],
        folder,
        every,
    )


def watch_load(cpu: DataFrame, folder: str, every: timedelta | None = None) -> Monitor:
    """Compute CPU utilisation per boot and five-minute window from the window's first and last samples."""
    sample = struct("ts", *CPU_COUNTER_COLUMNS)
    windows = cpu.where(is_host_total()).groupBy(
        *CPU_FEED_KEY, window_start("ts", FIVE_MINUTES).alias("window_start")
    )
    boundary_samples = windows.agg(
        F.min(sample).alias("first"), F.max(sample).alias("last")
    )
    deltas = boundary_samples.withColumns(
        {
            name: try_subtract(f"last.{name}", f"first.{name}")
            for name in CPU_COUNTER_COLUMNS
        }
    )
    total = try_sum_columns(CPU_COUNTER_COLUMNS)
    busy = try_subtract(total, try_sum_columns(["idle", "iowait"]))
    key_cols = [*CPU_FEED_KEY, "window_start"]
    utilisation = deltas.select(
        *key_cols,
        col("first.ts").alias("first_ts"),
        col("last.ts").alias("last_ts"),
        total.alias("total"),
        busy.alias("busy"),
        when(least(*CPU_COUNTER_COLUMNS) >= 0, try_divide(busy, total)).alias(
            "busy_share"
        ),
    )
    return start_upsert_monitor(utilisation, key_cols, folder, every)


def watch_sessions(
    journal: DataFrame,
    folder: str,
    every: timedelta | None = None,
    gap: timedelta = FIVE_MINUTES,
) -> Monitor:
    """Sessionise each host's log records, starting a new session after inactivity longer than ``gap``.

    The table stores time buckets that are merged into sessions on read, so a late row can still merge two sessions.
    """
    aggregates = (count("*").alias("records"), count_if(is_error()).alias("errors"))
    bucket_monitor = start_upsert_monitor(
        aggregate_session_cells(journal, ["host"], gap, *aggregates),
        ["host", CELL_COL],
        folder,
        every,
    )

    def read_sessions() -> DataFrame:
        sessions = sessionise_cells(bucket_monitor.read(), ["host"], gap).groupBy(
            "host", "start_ts"
        )
        return sessions.agg(
            F.max("last_ts").alias("end_ts"),
            F.sum("records").alias("records"),
            F.sum("errors").alias("errors"),
        )

    return Monitor(bucket_monitor.query, read_sessions)


def watch_last_seen(
    events: DataFrame, folder: str, every: timedelta | None = None
) -> Monitor:
    """Track the event count and the latest event for each host and source."""
    status = events.groupBy("host", "source").agg(
        count("*").alias("events"),
        F.max(struct("ts", "event_no", "payload")).alias("last"),
    )
    last_event_cols = {
        f"last_{name}": col("last")[name] for name in ("ts", "event_no", "payload")
    }
    return start_upsert_monitor(
        status.withColumns(last_event_cols).drop("last"),
        ["host", "source"],
        folder,
        every,
    )


def aggregate_error_patterns(journal: DataFrame) -> DataFrame:
    """Return the earliest record and latest timestamp of each error message pattern, for batch or streaming input."""
    errors = journal.where(is_error() & col("message").isNotNull())
    patterns = errors.groupBy(message_pattern("message").alias("pattern")).agg(
        F.min(
            struct("ts", *RECORD_KEY, col("systemd_unit").alias("unit"), "message")
        ).alias("first"),
        F.max("ts").alias("last_ts"),
    )
    first_record_cols = [
        col("first")[name].alias(f"first_{name}")
        for name in ("ts", "host", "unit", "message")
    ]
    return patterns.select("pattern", *first_record_cols, "last_ts")


def watch_new_errors(
    journal: DataFrame, folder: str, every: timedelta | None = None
) -> Monitor:
    """Maintain a table of ``aggregate_error_patterns`` results, adding to the monitor's ``notices`` for each new pattern."""
    return start_upsert_monitor(
        aggregate_error_patterns(journal), ["pattern"], folder, every, announce=True
    )


def stream_unit_error_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the stored journal into the error rate monitor."""
    journal = read_table(spark, tables_dir, "journal_lake")
    return replay(watch_error_rates, journal.select("ts", "systemd_unit", "priority"))


def stream_cpu_busy_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the stored CPU totals into the load monitor."""
    return replay(
        watch_load, read_table(spark, tables_dir, "cpu_lake").where(is_host_total())
    )


def stream_log_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the stored journal into the session monitor."""
    return replay(
        watch_sessions,
        read_table(spark, tables_dir, "journal_lake").select("host", "ts", "priority"),
    )


def stream_host_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the source events into the last-seen status table."""
    return replay(watch_last_seen, read_table(spark, tables_dir, "source_events"))


def stream_new_error_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the stored errors into the error pattern monitor."""
    errors = read_table(spark, tables_dir, "journal_lake").where(is_error())
    return replay(
        watch_new_errors,
        errors.select(*RECORD_KEY, "ts", "priority", "systemd_unit", "message"),
    )
