"""Catalog of supported telemetry sources. Define a new ``Source`` to add one."""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from hostlake import schemas
from hostlake.functions.clock import FIVE_MINUTES
from hostlake.operators.batching import BatchLimits
from hostlake.operators.cpu import parse_snapshots
from hostlake.operators.journal import is_parse_failure, parse_lines
from hostlake.operators.parsing import ParseResult
from hostlake.schemas import INTEGER, TEXT, extend_schema, optional_field, required
from hostlake.sources.lake import RESERVED_COLUMNS, LakeTable, Quarantine


@dataclass(frozen=True)
class Source:
    """A telemetry source definition: name, table and reject schemas, parser and batch limits.

    ``parse`` receives a batch or streaming DataFrame, so it must work row by row. The ``arrival`` column orders rows
    within a host, and ``arrived_at`` determines their age. Streams count the rejects that match ``is_failure``.
    """

    name: str
    schema: StructType
    reject_schema: StructType
    parse: Callable[[DataFrame], ParseResult]
    limits: BatchLimits = BatchLimits()
    arrival: str = "ts"
    arrived_at: str = "ts"
    is_failure: Callable[[], Column] | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.name, re.ASCII):
            raise ValueError(f"{self.name!r} cannot name a source's folder")
        if conflicting_columns := RESERVED_COLUMNS.intersection(self.schema.names):
            raise ValueError(
                f"the lake needs the column names {sorted(conflicting_columns)} for itself"
            )

    def table(self, spark: SparkSession, data_dir: str) -> LakeTable:
        """Return the source's table under ``data_dir``."""
        return LakeTable(spark, data_dir, self.name, self.schema, self.limits.max_rows)

    def batched_table(self, spark: SparkSession, data_dir: str) -> LakeTable:
        """Return the table with a ``batch_no`` column, set for rows partitioned by their batch's first row."""
        return replace(
            self.table(spark, data_dir),
            schema=extend_schema(self.schema, optional_field("batch_no", INTEGER)),
        )

    def quarantine(self, spark: SparkSession, data_dir: str) -> Quarantine:
        """Return the quarantine for the source's rejected records under ``data_dir``."""
        return Quarantine(spark, data_dir, self.name, self.reject_schema)


def build_rejects_schema(
    raw_schema: StructType, *extra_fields: StructField
) -> StructType:
    """Build the schema for rejected records: the raw columns, ``reject_reason`` and any ``extra_fields``."""
    return extend_schema(raw_schema, required("reject_reason", TEXT), *extra_fields)


JOURNAL_SOURCE = Source(
    "journal",
    schemas.INGESTED_JOURNAL,
    build_rejects_schema(schemas.JOURNAL_RAW),
    parse_lines,
    arrival="line_id",
    arrived_at="landed_at",
    is_failure=is_parse_failure,
)

CPU_SOURCE = Source(
    "cpu",
    schemas.CPU,
    build_rejects_schema(
        schemas.CPU_RAW,
        optional_field("line_no", INTEGER),
        optional_field("counter_no", INTEGER),
    ),
    parse_snapshots,
    BatchLimits(max_age=FIVE_MINUTES),
)
