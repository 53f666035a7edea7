"""Merge all sources into a single event channel, and route its events by source."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructField, StructType

from hostlake.functions.json_values import integer_of, string_of
from hostlake.operators.parsing import (
    ParseResult,
    member,
    with_columns_evaluated_once,
    with_members,
)
from hostlake.schemas import FLAG, INTEGER, REJECT, TIME, extend_schema, required

WRONG_TYPE = "wrong_type"
UNREGISTERED = "unregistered"


def merge_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources by column name, tagging each row with ``source``. Missing columns are filled with null."""
    tagged_dfs = [
        df.select(lit(name).alias("source"), "*") for name, df in sources.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def build_routed_schema(schema: StructType) -> StructType:
    """Extend a source schema with the event number, which records arrival order, and the event timestamp.

    ``ts_unreadable`` flags rows where the event timestamp replaces an unparseable payload timestamp.
    """
    return extend_schema(
        schema,
        required("event_no", INTEGER),
        required("event_ts", TIME),
        required("ts_unreadable", FLAG),
    )


def route(events: DataFrame, source: str, schema: StructType) -> ParseResult:
    """Select events that match ``source`` exactly and parse their JSON payloads as ``build_routed_schema(schema)``.

    A payload is rejected if a required field is missing or has the wrong JSON type.
    """
    fields = [field for field in schema if field.name != "host"]
    decoded = with_members(events.where(col("source") == source), "payload")
    matches_schema = reduce(
        Column.__and__,
        [
            _extract_raw_field(field).isNotNull()
            for field in fields
            if not field.nullable
        ],
    )
    invalid_ts_flags = [
        _extract_raw_field(field).try_cast("timestamp").isNull()
        for field in fields
        if field.dataType == TIME
    ]
    output_cols = (
        "host",
        *(_parse_field(field).alias(field.name) for field in fields),
        "event_no",
        col("ts").alias("event_ts"),
        reduce(Column.__or__, invalid_ts_flags, lit(False)).alias("ts_unreadable"),
    )
    reject = struct(*events.columns, lit(WRONG_TYPE).alias("reject_reason"))
    validated = with_columns_evaluated_once(decoded, fits=matches_schema)
    return ParseResult.of(
        validated.select(*output_cols, when(~col("fits"), reject).alias(REJECT))
    )


def _extract_raw_field(field: StructField) -> Column:
    return (integer_of if field.dataType == INTEGER else string_of)(member(field.name))


def _parse_field(field: StructField) -> Column:
    """Parse a payload field. Timestamps are RFC 3339 strings and fall back to the event timestamp if unparseable."""
    if field.dataType == TIME:
        return coalesce(_extract_raw_field(field).try_cast("timestamp"), col("ts"))
    return _extract_raw_field(field)
