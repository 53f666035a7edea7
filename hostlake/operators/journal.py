"""Parse journal export lines into typed records, and assign a reject reason to invalid lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, map_filter, to_json, when

from hostlake.functions.json_values import canonical_json
from hostlake.operators.parsing import (
    MEMBERS_COL,
    ParseResult,
    PromotedField,
    promoted_columns,
    reject_struct,
    with_columns_evaluated_once,
    with_members,
)
from hostlake.schemas import JOURNAL

MALFORMED = "malformed_json"
NO_HOST = "no_host"
FRAMING_FAULT = "framing_fault"

# Required systemd journal fields, in validation order.
REQUIRED_FIELDS = {
    "ts": PromotedField("__REALTIME_TIMESTAMP", "time"),
    "monotonic_ts": PromotedField("__MONOTONIC_TIMESTAMP", "integer"),
    "seqnum": PromotedField("__SEQNUM", "integer"),
    "seqnum_id": PromotedField("__SEQNUM_ID", "text"),
    "cursor": PromotedField("__CURSOR", "text"),
}

# Optional systemd journal fields that are common enough to be promoted to columns.
OPTIONAL_FIELDS = {
    "message": PromotedField("MESSAGE", "message"),
    "priority": PromotedField("PRIORITY", "integer"),
    "syslog_facility": PromotedField("SYSLOG_FACILITY", "integer"),
    "syslog_identifier": PromotedField("SYSLOG_IDENTIFIER", "text"),
    "systemd_unit": PromotedField("_SYSTEMD_UNIT", "text"),
    "pid": PromotedField("_PID", "integer"),
    "uid": PromotedField("_UID", "integer"),
    "comm": PromotedField("_COMM", "text"),
    "boot_id": PromotedField("_BOOT_ID", "text"),
    "transport": PromotedField("_TRANSPORT", "text"),
}


def is_blank_line() -> Column:
    """Check whether ``line`` contains only JSON whitespace. Blank lines are skipped, not rejected."""
    return col("line").rlike(r"\A[ \t\r\n]*+\z")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``members``, the required fields and ``reject_reason``, which is null for valid lines.

    The reason is ``malformed_json`` if the line is not a single JSON object, or ``bad_<field>`` for the first required
    field that is missing or mistyped. A JSON ``null`` is treated as a record with no fields. Blank lines are kept
    and marked malformed here; ``parse_lines`` and ``get_valid_lines`` skip them. A null ``host`` gives ``no_host``.
    If ``lines`` has a ``framing_fault`` column, a line with a fault is rejected for it, regardless of content.
    """
    parsed = with_columns_evaluated_once(
        with_members(lines, "line"), **promoted_columns(REQUIRED_FIELDS)
    )
    is_malformed = col(MEMBERS_COL).isNull() & ~col("line").rlike(
        r"\A[ \t\r\n]*+null[ \t\r\n]*+\z"
    )
    field_reasons = [
        when(col(name).isNull(), f"bad_{name}") for name in REQUIRED_FIELDS
    ]
    no_host_reason = when(col("host").isNull(), NO_HOST)
    malformed_reason = when(is_malformed, MALFORMED)
    framing_reasons = [FRAMING_FAULT] if FRAMING_FAULT in lines.columns else []
    return parsed.withColumn(
        "reject_reason",
        coalesce(no_host_reason, *framing_reasons, malformed_reason, *field_reasons),
    )


def is_parse_failure() -> Column:
    """Check whether a line was rejected for a missing or invalid required field, as opposed to not being a record."""
    return col("reject_reason").isin([f"bad_{name}" for name in REQUIRED_FIELDS])


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that pass validation, with their ``members`` and required fields."""
    return (
        validate_lines(lines).where(col("reject_reason").isNull()).drop("reject_reason")
    )


def residual_members() -> Column:
    """Return the ``members`` not promoted to columns. Promoted keys are removed even if their values are invalid."""
    promoted_keys = [
        field.key for field in (REQUIRED_FIELDS | OPTIONAL_FIELDS).values()
    ]
    return map_filter(MEMBERS_COL, lambda key, _: ~key.isin(promoted_keys))


def with_record_columns(validated_lines: DataFrame) -> DataFrame:
    """Add the optional columns and ``fields`` to validated lines."""
    records = validated_lines.withColumns(
        promoted_columns(OPTIONAL_FIELDS) | {"fields": to_json(residual_members())}
    )
    return records.withColumn("fields", canonical_json(col("fields")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return records and rejects in one DataFrame that callers can cache. Only rejects retain their ``line``.

    ``lines`` must have ``host`` and ``line``. Other columns, such as ``line_id``, are appended to the record columns.
    """
    passthrough_cols = [name for name in lines.columns if name not in ("host", "line")]
    rejected_line = when(col("reject_reason").isNotNull(), col("line")).alias("line")
    records = with_record_columns(validate_lines(lines.where(~is_blank_line())))
    return records.select(
        *JOURNAL.names, *passthrough_cols, rejected_line, "reject_reason"
    )


def parse_lines(lines: DataFrame) -> ParseResult:
    """Split raw lines into journal records and rejects, without a shuffle."""
    classified = classify_lines(lines)
    is_valid = col("reject_reason").isNull()
    return ParseResult(
        rows=classified.where(is_valid).drop("line", "reject_reason"),
        rejects=classified.where(~is_valid).select(*lines.columns, "reject_reason"),
        classified=classified.select(
            "*", reject_struct(*lines.columns, "reject_reason")
        ).drop("line", "reject_reason"),
    )
