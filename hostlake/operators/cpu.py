"""Parse ``/proc/stat`` snapshots into one row per CPU, accepting or rejecting each snapshot as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, posexplode, split, when

from hostlake.functions import procstat
from hostlake.operators.parsing import (
    ParseResult,
    reject_struct,
    with_columns_evaluated_once,
)
from hostlake.schemas import REJECT, SNAPSHOT_KEY

# A collector tolerates this many consecutive failed samples and aborts on the next failure.
MAX_CONSECUTIVE_FAILURES = 5


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (null for valid snapshots) and the ``line_no`` and ``counter_no`` of the error."""
    has_null_key = col("host").isNull() | col("boot_id").isNull() | col("ts").isNull()
    validated = with_columns_evaluated_once(
        snapshots, fault=procstat.find_snapshot_error(col("stat"))
    )
    return validated.select(
        *snapshots.columns,
        when(has_null_key, "bad_envelope")
        .otherwise(col("fault.reject_reason"))
        .alias("reject_reason"),
        "fault.line_no",
        "fault.counter_no",
    )


def explode_cpu_lines(snapshots: DataFrame) -> DataFrame:
    """Return one row per CPU line, with its one-based ``line_no`` in the full snapshot."""
    lines = snapshots.select(
        *SNAPSHOT_KEY, posexplode(split("stat", "\n")).alias("index", "line")
    )
    return lines.where(procstat.is_cpu_line(col("line"))).select(
        *SNAPSHOT_KEY, (col("index") + 1).cast("bigint").alias("line_no"), "line"
    )


def parse_snapshots(snapshots: DataFrame) -> ParseResult:
    """Split raw snapshots into CPU rows and rejects, without a shuffle."""
    validated = validate_snapshots(snapshots)
    is_valid = col("reject_reason").isNull()
    line = col("line")
    tokens = col("tokens")
    boot_id = procstat.strip_boot_id_newline("boot_id").alias("boot_id")
    flagged = validated.select(
        "host",
        boot_id,
        "ts",
        reject_struct(*validated.columns),
        "stat",
        "reject_reason",
    )
    # A rejected snapshot is preserved as a single row with a null line.
    lines = flagged.withColumn(
        "line", explode_outer(when(is_valid, split("stat", "\n")))
    )
    tokenized = lines.where(line.isNull() | procstat.is_cpu_line(line)).withColumn(
        "tokens", procstat.line_tokens(line)
    )
    counters = [
        token.cast("bigint").alias(name)
        for name, token in procstat.counter_tokens(tokens).items()
    ]
    classified = tokenized.select(
        *SNAPSHOT_KEY, procstat.cpu_label(tokens).alias("cpu"), *counters, REJECT
    )
    return ParseResult(
        ParseResult.of(classified).rows, validated.where(~is_valid), classified
    )


def get_sample_outcomes(snapshots: DataFrame) -> DataFrame:
    """Return ``host, boot_id, ts, failed`` for each distinct snapshot, with the raw boot ID in ``sent_boot_id``."""
    failed = col("reject_reason").isNotNull()
    outcomes = (
        validate_snapshots(snapshots)
        .select(*SNAPSHOT_KEY, failed.alias("failed"))
        .distinct()
    )
    return outcomes.withColumns(
        {
            "sent_boot_id": col("boot_id"),
            "boot_id": procstat.strip_boot_id_newline("boot_id"),
        }
    )
