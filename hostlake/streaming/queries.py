"""Helpers for starting streaming queries that write to a custom sink or upsert into a table."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import timedelta
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from hostlake.operators.joins import join_null_safe
from hostlake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Called with a micro-batch and its id. A failed batch is retried with the same id and the same rows.
BatchSink = Callable[[DataFrame, int], None]

# A stream, or a function that takes a query's checkpoint path and opens the stream as a context manager. If the
# context exits without an error, the query has caught up.
Input = DataFrame | Callable[[str], AbstractContextManager[DataFrame]]

_OBSERVATION_NAME = "tally"


class Monitor(NamedTuple):
    """A running query, with readers for its current result and, optionally, its notifications."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    notices: Callable[[], DataFrame] | None = None


class CommitTracker:
    """Accumulates a query's ``observe_counts`` metrics into ``totals`` for each committed batch."""

    def __init__(self, query: StreamingQuery, totals: Counter[str]) -> None:
        self.query = query
        self._totals = totals
        self._committed = -1

    def has_news(self) -> bool:
        """Return whether a batch has been committed since the last ``update``."""
        return _committed_batch_position(self.query.lastProgress) > self._committed

    def update(self) -> int:
        """Update the totals and return the last committed batch id, or -1 if there is none."""
        last_progress = self.query.lastProgress
        if (
            latest_batch_id := _committed_batch_position(last_progress)
        ) > self._committed:
            for progress in (
                [last_progress]
                if last_progress.batchId == self._committed + 1
                else self.query.recentProgress
            ):
                is_new = (
                    self._committed
                    < progress.batchId
                    == _committed_batch_position(progress)
                    <= latest_batch_id
                )
                if is_new and _OBSERVATION_NAME in progress.observedMetrics:
                    self._totals.update(
                        progress.observedMetrics[_OBSERVATION_NAME].asDict()
                    )
            self._committed = latest_batch_id
        return self._committed


def _committed_batch_position(progress: StreamingQueryProgress | None) -> int:
    """Return the last committed batch id, or -1. An idle query reports the next batch's id, so subtract one."""
    return (
        progress.batchId - ("addBatch" not in progress.durationMs) if progress else -1
    )


def observe_counts(stream: DataFrame, **counts: Column) -> DataFrame:
    """Attach ``counts`` to ``stream`` as observed metrics, computed for each micro-batch."""
    return stream.observe(
        _OBSERVATION_NAME, *(count.alias(name) for name, count in counts.items())
    )


def opened(stream: Input, checkpoint: str) -> AbstractContextManager[DataFrame]:
    """Open an ``Input`` as a context manager that yields its stream. Exit it once the query has caught up."""
    return stream(checkpoint) if callable(stream) else nullcontext(stream)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a query with the given trigger ``interval`` or, by default, an ``availableNow`` trigger."""
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.option("checkpointLocation", checkpoint).start()


def batch_writer(stream: DataFrame, sink: BatchSink) -> DataStreamWriter:
    """Return a writer that passes non-empty batches to ``sink``. Each action reads only the columns it needs."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            sink(batch, batch_id)

    return stream.writeStream.foreachBatch(write_batch)


def start_upsert_monitor(
    aggregated: DataFrame,
    key: Sequence[str],
    folder: str,
    interval: timedelta | None = None,
    announce: bool = False,
    after_change: Callable[[DataFrame], None] | None = None,
) -> Monitor:
    """Upsert the changed groups of a streaming aggregation into a table under ``folder`` after each batch.

    With ``announce``, the first occurrence of each key is also appended to the monitor's ``notices``.
    ``after_change`` is called with each batch's changed groups after they are written.
    """
    table = VersionedTable(
        aggregated.sparkSession, f"{folder}/table", aggregated.schema, key
    )
    notices = VersionedTable(
        aggregated.sparkSession, f"{folder}/notices", aggregated.schema
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if batch_id > table.latest_version():
            table.upsert(updates, batch_id)
        else:
            # Spark updates the state store while evaluating a batch, so a retried batch must still be evaluated.
            updates.write.format("noop").mode("append").save()
        if after_change:
            after_change(table.changes(batch_id))
        if announce:
            changes = table.changes(batch_id)
            notices.append(
                join_null_safe(
                    changes, table.read(batch_id, keys_of=changes), key, "anti"
                ),
                batch_id,
            )

    query = start(
        aggregated.writeStream.outputMode("update").foreachBatch(upsert_batch),
        f"{folder}/checkpoint",
        interval,
    )
    return Monitor(query, table.read, notices.read if announce else None)


def run_until_caught_up(
    start_monitor: Callable[[], Monitor], attempts: int = 3
) -> Monitor:
    """Run a monitor until it has caught up, restarting it from its checkpoint if a batch fails."""
    monitor = start_monitor()
    try:
        monitor.query.awaitTermination()
    except StreamingQueryException as error:
        if attempts <= 1:
            raise
        log.warning("restarting after a failed batch: %s", error.getCondition())
        return run_until_caught_up(start_monitor, attempts - 1)
    return monitor
