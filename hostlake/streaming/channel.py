"""Ingest built-in and user-defined sources from a multiplexed event stream."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from hostlake.catalog import CPU_SOURCE, JOURNAL_SOURCE, Source, build_rejects_schema
from hostlake.functions.json_values import quoted_integer_of
from hostlake.operators.batching import BatchLimits
from hostlake.operators.events import merge_sources, route, build_routed_schema
from hostlake.operators.ordering import ordering_by_range, with_row_number
from hostlake.operators.parsing import (
    ParseResult,
    member,
    reject_struct,
    with_columns_evaluated_once,
    with_members,
)
from hostlake.schemas import (
    CPU,
    INTEGER,
    JOURNAL,
    SOURCE_EVENTS,
    optional_field,
    required,
)
from hostlake.sources.tables import stream_table
from hostlake.streaming.ingest import create_temp_settings
from hostlake.streaming.pipeline import Pipeline
from hostlake.streaming.router import read_unregistered_events
from hostlake.streaming.settings import Settings

REJECTED_EVENTS = build_rejects_schema(SOURCE_EVENTS)


def routed_source(name: str, schema: StructType, limits: BatchLimits) -> Source:
    """Create a source whose event payloads are JSON rows matching ``schema``."""
    parse = partial(route, source=name, schema=schema)
    return Source(
        name,
        build_routed_schema(schema),
        REJECTED_EVENTS,
        parse,
        limits,
        arrival="event_no",
    )


def gauge_source(
    name: str,
    required_metrics: Sequence[str],
    optional_metrics: Sequence[str] = (),
    limits: BatchLimits = BatchLimits(),
) -> Source:
    """Create a source of integer metrics encoded as decimal strings.

    An event is rejected as ``bad_<metric>`` for the first of ``required_metrics`` that is missing or invalid.
    Missing or invalid ``optional_metrics`` are set to null.
    """
    envelope_fields = [SOURCE_EVENTS[column] for column in ("event_no", "host", "ts")]
    metric_fields = [
        *(required(key, INTEGER) for key in required_metrics),
        *(optional_field(key, INTEGER) for key in optional_metrics),
    ]
    schema = StructType(envelope_fields + metric_fields)

    def parse(events: DataFrame) -> ParseResult:
        decoded = with_members(events.where(col("source") == name), "payload")
        typed = with_columns_evaluated_once(
            decoded,
            **{
                field.name: quoted_integer_of(member(field.name))
                for field in metric_fields
            },
        )
        reject_reason = coalesce(
            *(when(col(key).isNull(), f"bad_{key}") for key in required_metrics)
        )
        validated = typed.withColumn("reject_reason", reject_reason)
        return ParseResult.of(
            validated.select(
                *schema.names, reject_struct(*events.columns, "reject_reason")
            )
        )

    return Source(name, schema, REJECTED_EVENTS, parse, limits, arrival="event_no")


BUILT_IN_ROUTES = (
    routed_source("journal", JOURNAL, JOURNAL_SOURCE.limits),
    routed_source("cpu", CPU, CPU_SOURCE.limits),
)
MEMORY_SOURCE = gauge_source(
    "memory",
    ["total_kb", "free_kb"],
    ["swap_kb"],
    BatchLimits(50_000, timedelta(minutes=2)),
)


def drain_channel(
    events: DataFrame, sources: Sequence[Source], settings: Settings
) -> None:
    """Write each streamed event to its source's table, and report events from unregistered sources."""
    Pipeline(events.sparkSession, settings).register_channel(events, sources).drain()


def get_event_outcomes(
    spark: SparkSession, sources: Sequence[Source], data_dir: str
) -> DataFrame:
    """Return the outcome of each event. ``place`` is a stored event's row number within its host and source."""
    envelope_cols = ["event_no", "host", "source", "ts"]
    merged = merge_sources(
        {source.name: source.table(spark, data_dir).read() for source in sources}
    )
    stored = merged.withColumn("ts", col("event_ts")).select(*envelope_cols)
    numbered = with_row_number(
        *ordering_by_range(stored, ["host", "source"], "event_no"), "place"
    )

    quarantined = (source.quarantine(spark, data_dir).read() for source in sources)
    rejected = reduce(
        DataFrame.union, quarantined, read_unregistered_events(spark, data_dir)
    )
    return numbered.select(
        *envelope_cols, lit("stored").alias("outcome"), "place"
    ).unionByName(
        rejected.select(*envelope_cols, col("reject_reason").alias("outcome")),
        allowMissingColumns=True,
    )


def route_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the event stream into typed journal and CPU tables, and return the outcome of each event."""
    settings = create_temp_settings(spark)
    drain_channel(
        stream_table(spark, tables_dir, "source_events"), BUILT_IN_ROUTES, settings
    )
    return get_event_outcomes(spark, BUILT_IN_ROUTES, settings.data_dir)


def custom_source_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest memory metrics from the event stream through a user-defined source, and return its table."""
    settings = create_temp_settings(spark)
    Pipeline(spark, settings).register(
        MEMORY_SOURCE, stream_table(spark, tables_dir, "source_events")
    ).drain()
    return MEMORY_SOURCE.table(spark, settings.data_dir).read()


def multi_source_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run built-in and user-defined sources in one pipeline, and count stored rows per source and host."""
    settings = create_temp_settings(spark)
    sources = (*BUILT_IN_ROUTES, MEMORY_SOURCE)
    drain_channel(stream_table(spark, tables_dir, "source_events"), sources, settings)
    merged = merge_sources(
        {
            source.name: source.table(spark, settings.data_dir).read()
            for source in sources
        }
    )
    return merged.groupBy("source", "host").agg(
        count("*").alias("stored"), F.max("event_no").alias("last_event_no")
    )
