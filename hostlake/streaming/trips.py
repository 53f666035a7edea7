"""Streaming collector circuit breaker: a CPU feed trips permanently on its sixth consecutive failed sample.

Batches must arrive in event-time order. Each feed's state holds its counts and its latest few samples. These
samples are prepended to the next batch, which is then scanned in blocks so a hot feed's backlog does not cause skew.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from hostlake.functions.procstat import strip_boot_id_newline
from hostlake.operators.cpu import MAX_CONSECUTIVE_FAILURES, get_sample_outcomes
from hostlake.operators.joins import anti_join_history
from hostlake.operators.ordering import ordering_by_time, filter_near_matches
from hostlake.operators.ranking import top_n_per_key
from hostlake.schemas import (
    CPU_FEED_KEY,
    FLAG,
    INTEGER,
    TEXT,
    TIME,
    extend_schema,
    optional_field,
    required,
)
from hostlake.session import cached
from hostlake.sources.tables import read_table
from hostlake.sources.versioned import VersionedTable
from hostlake.streaming.appends import BatchAppender
from hostlake.streaming.queries import Monitor, start
from hostlake.streaming.replay import replay

# Field order matters: sample structs sort by timestamp, with failures first on a tie.
_SAMPLE_SCHEMA = StructType(
    [required("ts", TIME), required("good", FLAG), required("sent_boot_id", TEXT)]
)
_COUNT_COLUMNS = ("accepted", "held_back", "failures")

TRIPS = StructType(
    [
        required("host", TEXT),
        required("boot_id", TEXT),
        optional_field("tripped_at", TIME),
    ]
)
FEED_STATUS = extend_schema(
    TRIPS,
    *(required(name, INTEGER) for name in _COUNT_COLUMNS),
    required("tail", ArrayType(_SAMPLE_SCHEMA)),
)


def watch_trips(
    snapshots: DataFrame,
    folder: str,
    every: timedelta | None = None,
    tolerated: int = MAX_CONSECUTIVE_FAILURES,
) -> Monitor:
    """Start a query tracking each feed's ``tripped_at``, ``failures`` and good sample counts before and after the trip.

    Each tripped feed adds one row to the monitor's ``notices``; other feeds are unaffected.
    """
    status_table = VersionedTable(
        snapshots.sparkSession, f"{folder}/feeds", FEED_STATUS, key=CPU_FEED_KEY
    )
    trip_appender = BatchAppender(
        snapshots.sparkSession, folder, "trips", TRIPS, time="tripped_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feeds_df = batch_df.withColumn("boot_id", strip_boot_id_newline("boot_id"))
        with cached(
            status_table.read(batch_id, keys_of=feeds_df)
        ) as prev_status_df, cached(
            _union_tail_samples(batch_df, prev_status_df)
        ) as samples_df:
            status_table.upsert(
                _update_feed_status(prev_status_df, samples_df, tolerated), batch_id
            )
        tripped_df = status_table.changes(batch_id).dropna(subset="tripped_at")
        prev_tripped_df = status_table.read(batch_id, keys_of=tripped_df).dropna(
            subset="tripped_at"
        )
        trip_appender.append(
            anti_join_history(tripped_df, prev_tripped_df, CPU_FEED_KEY), batch_id
        )

    query = start(
        snapshots.writeStream.foreachBatch(process_batch), f"{folder}/checkpoint", every
    )
    return Monitor(query, lambda: status_table.read().drop("tail"), trip_appender.read)


def _union_tail_samples(batch_df: DataFrame, prev_status_df: DataFrame) -> DataFrame:
    """Union the batch with each feed's stored tail and deduplicate, flagging tail samples as already ``counted``."""
    sample = struct("ts", (~col("failed")).alias("good"), "sent_boot_id")
    incoming_df = get_sample_outcomes(batch_df).select(
        *CPU_FEED_KEY, sample.alias("sample"), lit(False).alias("counted")
    )
    tails_df = prev_status_df.select(*CPU_FEED_KEY, explode("tail"), lit(True))
    return (
        incoming_df.union(tails_df)
        .groupBy(*CPU_FEED_KEY, "sample")
        .agg(bool_or("counted").alias("counted"))
    )


def _update_feed_status(
    prev_status_df: DataFrame, samples_df: DataFrame, tolerated: int
) -> DataFrame:
    """Return the updated status of each feed that has new samples."""
    feed_key = list(CPU_FEED_KEY)
    ts = col("sample.ts")
    is_good = col("sample.good")
    is_counted = col("counted")
    ordering = ordering_by_time(*feed_key, position="sample", time="sample.ts")
    breaches_df = filter_near_matches(
        samples_df,
        ordering,
        ~is_good,
        before=tolerated,
        after=0,
        at_least=tolerated + 1,
    )
    candidates_df = breaches_df.select(*feed_key, ts).union(
        prev_status_df.select(*TRIPS.names)
    )
    trips_df = candidates_df.groupBy(*feed_key).agg(F.min("ts").alias("tripped_at"))

    # An accepted sample is reclassified as held back if the next batch trips its feed at the same timestamp.
    is_held_back = is_good & (ts >= col("tripped_at"))
    samples_with_trip_df = samples_df.join(trips_df, feed_key, "left")
    changes_df = samples_with_trip_df.groupBy(*feed_key).agg(
        F.min("tripped_at").alias("trip"),
        count_if(~is_counted & is_good).alias("new_good"),
        count_if(~is_counted & ~is_good).alias("new_failures"),
        count_if(is_held_back).alias("after_trip"),
    )
    # Retain the longest tolerated failure streak plus up to two samples at the latest timestamp, one per boot ID format.
    latest_df = top_n_per_key(samples_df, feed_key, [desc("sample")], tolerated + 2)
    tails_df = latest_df.groupBy(*feed_key).agg(collect_list("sample").alias("tail"))

    held_back_delta = when(col("tripped_at").isNull(), col("after_trip")).otherwise(
        col("new_good")
    )
    merged_df = (
        changes_df.join(tails_df, feed_key)
        .join(prev_status_df.drop("tail"), feed_key, "left")
        .fillna(0, list(_COUNT_COLUMNS))
    )
    return merged_df.where(col("new_good") + col("new_failures") > 0).select(
        *feed_key,
        col("trip").alias("tripped_at"),
        (col("accepted") + col("new_good") - held_back_delta).alias("accepted"),
        (col("held_back") + held_back_delta).alias("held_back"),
        (col("failures") + col("new_failures")).alias("failures"),
        "tail",
    )


def stream_collector_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the raw CPU snapshots in event-time order and report which feeds would have tripped."""
    return replay(
        watch_trips, read_table(spark, tables_dir, "cpu_raw"), order=unix_micros("ts")
    )
