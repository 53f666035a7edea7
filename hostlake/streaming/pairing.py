"""Stream-stream join of journal errors with the CPU samples taken around the same time.

Either side can arrive arbitrarily late, so Spark's built-in stream-stream join would need unbounded executor state.
Previously seen rows are stored in a lake table instead, and each micro-batch is joined only against the hourly
partitions it overlaps.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from hostlake.functions.clock import HOUR, shift_timestamp, window_start, window_starts
from hostlake.functions.telemetry import normalize_boot_id, is_error, is_host_total
from hostlake.operators.events import merge_sources
from hostlake.operators.joins import join_null_safe
from hostlake.schemas import RECORD_KEY, SNAPSHOT_KEY
from hostlake.session import cached
from hostlake.sources.lake import LakeTable
from hostlake.sources.layout import get_target_partitions
from hostlake.sources.tables import read_tables
from hostlake.streaming.appends import BatchAppender
from hostlake.streaming.queries import Monitor, start
from hostlake.streaming.replay import replay

JOIN_TOLERANCE = timedelta(seconds=30)

_SAMPLE_COLUMNS = ("user", "system", "idle", "iowait")


def join_errors_with_samples(
    errors: DataFrame, samples: DataFrame, reach: timedelta = JOIN_TOLERANCE
) -> DataFrame:
    """Range-join journal ``errors`` to the CPU ``samples`` from the same host and boot that are within ``reach``.

    The join key includes a time bucket, which spreads skewed hosts across tasks and limits the candidates per error.
    """
    boot = normalize_boot_id().alias("boot")
    width = 2 * reach
    bucketed = errors.select(
        *RECORD_KEY,
        boot,
        col("ts").alias("error_ts"),
        window_start("ts", width).alias("cell"),
    )
    earliest = shift_timestamp("ts", -reach)
    latest = shift_timestamp("ts", reach)
    buckets = explode(window_starts(earliest, latest, width)).alias("cell")
    pairs = bucketed.join(
        samples.select(*SNAPSHOT_KEY, boot, buckets, *_SAMPLE_COLUMNS),
        ["host", "boot", "cell"],
    )
    return pairs.where(col("error_ts").between(earliest, latest)).select(
        *RECORD_KEY,
        "error_ts",
        "boot_id",
        col("ts").alias("sample_ts"),
        *_SAMPLE_COLUMNS,
    )


def watch_errors_with_samples(
    journal: DataFrame,
    cpu: DataFrame,
    folder: str,
    every: timedelta | None = None,
    reach: timedelta = JOIN_TOLERANCE,
) -> Monitor:
    """Append each distinct error-sample pair to a table under ``folder`` as soon as both rows have arrived."""
    errors = journal.where(is_error()).select(*RECORD_KEY, "boot_id", "ts")
    samples = cpu.where(is_host_total()).select(*SNAPSHOT_KEY, *_SAMPLE_COLUMNS)
    merged = merge_sources({"journal": errors, "cpu": samples}).withColumnRenamed(
        "source", "side"
    )
    state = LakeTable(journal.sparkSession, folder, "seen", merged.schema)
    schema = join_errors_with_samples(errors, samples).schema
    appender = BatchAppender(
        journal.sparkSession, folder, "pairs", schema, time="error_ts"
    )

    def join_sides(error_rows: DataFrame, sample_rows: DataFrame) -> DataFrame:
        return join_errors_with_samples(
            error_rows.where("side = 'journal'"),
            sample_rows.where("side = 'cpu'"),
            reach,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        hours = window_starts(
            shift_timestamp("ts", -reach), shift_timestamp("ts", reach), HOUR
        )
        seen_df = state.read(
            get_target_partitions(batch.select(explode(hours).alias("ts")))
        ).select(*merged.columns)
        with cached(
            join_null_safe(batch.distinct(), seen_df, merged.columns, "anti")
        ) as new_df:
            # Write the pairs before updating the state, so a retry loses nothing if it finds rows already marked seen.
            appender.append(
                join_sides(new_df, seen_df.union(new_df)).union(
                    join_sides(seen_df, new_df)
                ),
                batch_id,
            )
            state.append(new_df)

    return Monitor(
        start(
            merged.writeStream.foreachBatch(process_batch),
            f"{folder}/checkpoint",
            every,
        ),
        appender.read,
    )


def stream_error_cpu_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the stored errors and CPU totals as two streams and return the joined result."""
    journal, cpu = read_tables(spark, tables_dir, "journal_lake", "cpu_lake")
    errors = journal.where(is_error()).select(*RECORD_KEY, "boot_id", "ts", "priority")
    return replay(watch_errors_with_samples, errors, cpu.where(is_host_total()))
