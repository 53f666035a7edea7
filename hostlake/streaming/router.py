"""Partitions the multiplexed channel by source in a single pass, without shuffling or parsing payloads.

Events are written to ``channel/route=NAME`` in the data directory. Each source then streams its own partition
independently, so a failed or disabled source loses no data and does not block the others.
"""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from hostlake.catalog import Source
from hostlake.functions.clock import MINUTE
from hostlake.operators.events import UNREGISTERED
from hostlake.schemas import SOURCE_EVENTS, TEXT, extend_schema, required
from hostlake.sources import files
from hostlake.sources.tables import stream_parquet
from hostlake.streaming.queries import observe_counts
from hostlake.streaming.runner import QueryRunner
from hostlake.streaming.settings import Settings, SettingsError

log = logging.getLogger(__name__)

CHANNEL = "channel"

# Maximum latency added by routing, as a fraction of the smallest ``max_age`` among the sources.
_MAX_AGE_FRACTION = 0.1

# Not a valid source name, so it cannot collide with a real route.
_NO_ROUTE = f"_{UNREGISTERED}"
_ROUTE_FIELD = required("route", TEXT)


class Router(QueryRunner):
    """Runs the routing query. Events from registered sources count as ``rows``, and all others as ``rejects``."""

    def __init__(
        self, events: DataFrame, sources: Sequence[Source], settings: Settings
    ) -> None:
        shortest_max_age = min(
            (source.limits.max_age for source in sources), default=MINUTE
        )
        interval = max(shortest_max_age * _MAX_AGE_FRACTION, timedelta(milliseconds=1))
        super().__init__(
            CHANNEL,
            events,
            f"{settings.state_dir}/streams/{CHANNEL}",
            interval,
            settings,
        )
        self.totals.update(rows=0, rejects=0)
        self._spark = events.sparkSession
        self._path = f"{settings.data_dir}/{CHANNEL}"
        self._names = [source.name for source in sources]
        self._schema = extend_schema(events.schema, _ROUTE_FIELD)
        self._reported = 0

    def route(self, name: str) -> DataFrame:
        """Return a stream of the events routed to the named source."""
        files.make_dirs(self._spark, self._path)
        return (
            stream_parquet(self._spark, self._path, self._schema)
            .where(col("route") == name)
            .drop("route")
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        source = col("source")
        is_unregistered = col("route") == _NO_ROUTE
        routed = stream.withColumn(
            "route", when(source.isin(self._names), source).otherwise(_NO_ROUTE)
        )
        observed = observe_counts(
            routed, rows=count_if(~is_unregistered), rejects=count_if(is_unregistered)
        )
        return (
            observed.writeStream.format("parquet")
            .partitionBy("route")
            .options(path=self._path, compression="zstd")
        )

    def check(self) -> None:
        if files.list_names(self._spark, self._path) and not files.exists(
            self._spark, self._checkpoint
        ):
            raise SettingsError(
                f"{self._path} was written with another state_dir than {self.settings.state_dir}"
            )

    def tend(self, committed: int, is_final: bool) -> None:
        if new_rejects := self.totals["rejects"] - self._reported:
            log.warning(
                "dropped %d events of unregistered sources; see %s/route=%s",
                new_rejects,
                self._path,
                _NO_ROUTE,
            )
            self._reported += new_rejects


def read_unregistered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that matched no registered source, tagged with a reject reason."""
    routed = spark.read.schema(extend_schema(SOURCE_EVENTS, _ROUTE_FIELD)).parquet(
        f"{data_dir}/{CHANNEL}"
    )
    return (
        routed.where(col("route") == _NO_ROUTE)
        .drop("route")
        .withColumn("reject_reason", lit(UNREGISTERED))
    )
