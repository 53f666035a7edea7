"""Schemas and keys for raw input, stored tables and fleet metadata."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
TIME = TimestampType()
FLAG = BooleanType()

# In DataFrames that mix valid and rejected rows, this column holds the rejected input and is null for valid rows.
REJECT = "reject"


def required(name: str, data_type: DataType) -> StructField:
    """Create a non-nullable field. Tables enforce the constraint on write."""
    return StructField(name, data_type, nullable=False)


def optional_field(name: str, data_type: DataType) -> StructField:
    """Create a nullable field."""
    return StructField(name, data_type, nullable=True)


def extend_schema(schema: StructType, *fields: StructField) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema.fields, *fields])


# The CPU states of /proc/stat, in the kernel's order. Each counts hundredths of a second since boot.
CPU_COUNTER_COLUMNS = (
    "user",
    "nice",
    "system",
    "idle",
    "iowait",
    "irq",
    "soft_irq",
    "steal",
)

# A feed is one host's stream from one source. Stored rows with the same row key are duplicates.
JOURNAL_FEED_KEY = ("host", "seqnum_id")
RECORD_KEY = (*JOURNAL_FEED_KEY, "seqnum")
# A landed line is a duplicate of a record only if its timestamp also matches.
LANDED_RECORD_KEY = (*RECORD_KEY, "ts")
CPU_FEED_KEY = ("host", "boot_id")
SNAPSHOT_KEY = (*CPU_FEED_KEY, "ts")
SAMPLE_KEY = (*SNAPSHOT_KEY, "cpu")

JOURNAL_RAW = StructType(
    [
        required("line_id", INTEGER),
        required("host", TEXT),
        required("landed_at", TIME),
        required("line", TEXT),
    ]
)

CPU_RAW = StructType(
    [
        required("host", TEXT),
        required("boot_id", TEXT),
        required("ts", TIME),
        optional_field("stat", TEXT),
    ]
)

SOURCE_EVENTS = StructType(
    [
        required("event_no", INTEGER),
        required("host", TEXT),
        optional_field("source", TEXT),
        required("ts", TIME),
        optional_field("payload", TEXT),
    ]
)

JOURNAL = StructType(
    [
        required("host", TEXT),
        required("cursor", TEXT),
        required("monotonic_ts", INTEGER),
        required("ts", TIME),
        required("seqnum", INTEGER),
        required("seqnum_id", TEXT),
        optional_field("message", TEXT),
        optional_field("priority", INTEGER),
        optional_field("syslog_facility", INTEGER),
        optional_field("syslog_identifier", TEXT),
        optional_field("systemd_unit", TEXT),
        optional_field("pid", INTEGER),
        optional_field("uid", INTEGER),
        optional_field("comm", TEXT),
        optional_field("boot_id", TEXT),
        optional_field("transport", TEXT),
        required("fields", TEXT),
    ]
)

# line_id traces an ingested record to its source line and orders its duplicates.
# It is null for imported history, which has no source line.
INGESTED_JOURNAL = extend_schema(JOURNAL, optional_field("line_id", INTEGER))

CPU = StructType(
    [
        required("host", TEXT),
        required("boot_id", TEXT),
        required("ts", TIME),
        required("cpu", TEXT),
        *(required(counter, INTEGER) for counter in CPU_COUNTER_COLUMNS),
    ]
)

CPU_LAKE = extend_schema(CPU, required("file_id", INTEGER))

LAKE_FILES = StructType(
    [
        required("file_id", INTEGER),
        required("host", TEXT),
        required("path", TEXT),
        required("size_bytes", INTEGER),
        required("modified_at", TIME),
    ]
)

JOURNAL_CURSORS = StructType(
    [
        required("seqnum_id", TEXT),
        optional_field("seqnum", INTEGER),
        optional_field("cursor", TEXT),
    ]
)

FLEET_HOSTS = StructType(
    [
        required("host", TEXT),
        optional_field("host_role", TEXT),
        optional_field("site", TEXT),
        optional_field("journal_enabled", FLAG),
        optional_field("cpu_enabled", FLAG),
        optional_field("cpu_interval_ms", INTEGER),
    ]
)
