"""Feed quality checks that use sequence numbers and clocks to detect gaps, duplicates and timestamp errors."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_add,
    try_subtract,
    unix_micros,
    when,
)

from hostlake.functions.clock import to_micros
from hostlake.operators.copies import deduplicate_records
from hostlake.operators.cursors import is_valid_cursor
from hostlake.operators.journal import get_valid_lines
from hostlake.operators.ordering import ordering_by_seqnum, merge_runs, with_previous
from hostlake.schemas import JOURNAL_FEED_KEY, RECORD_KEY
from hostlake.sources.tables import read_table, read_tables


def find_sequence_gaps(journal: DataFrame) -> DataFrame:
    """Return one row per sequence number gap between consecutive stored records of a feed."""
    records = deduplicate_records(journal, "ts", "boot_id")
    pairs = with_previous(
        records, ordering_by_seqnum(*JOURNAL_FEED_KEY), "seqnum", "ts", "boot_id"
    )
    first_missing = col("previous_seqnum") + 1
    return pairs.where(first_missing < col("seqnum")).select(
        *JOURNAL_FEED_KEY,
        first_missing.alias("first_missing"),
        (col("seqnum") - 1).alias("last_missing"),
        try_subtract("seqnum", first_missing).alias("missing"),
        col("previous_ts").alias("before_ts"),
        col("ts").alias("after_ts"),
        coalesce(col("previous_boot_id") != col("boot_id"), lit(False)).alias(
            "across_boots"
        ),
    )


def compute_feed_completeness(journal: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Return each feed's completeness and its counts of records in ``journal``, ``raw_lines``, both or neither."""
    stored, landed = col("stored"), col("landed")
    all_keys = journal.select(*RECORD_KEY, lit(True).alias("stored")).union(
        get_valid_lines(raw_lines).select(*RECORD_KEY, lit(False))
    )
    records = all_keys.groupBy(*RECORD_KEY).agg(
        bool_or(stored).alias("stored"), bool_or(~stored).alias("landed")
    )
    expected_count = try_add(try_subtract(F.max("seqnum"), F.min("seqnum")), lit(1))
    return records.groupBy(*JOURNAL_FEED_KEY).agg(
        F.min("seqnum").alias("first_seqnum"),
        F.max("seqnum").alias("last_seqnum"),
        count_if(~landed).alias("only_stored"),
        count_if(~stored).alias("only_landed"),
        count_if(stored & landed).alias("in_both"),
        (expected_count - count("*")).alias("missing"),
        (count("*") / expected_count).alias("completeness"),
    )


def find_replay_runs(journal: DataFrame) -> DataFrame:
    """Return one row per contiguous range of duplicated records in a feed."""
    copy_count = col("count")
    duplicates = journal.groupBy(*RECORD_KEY, "ts").count().where(copy_count > 1)
    segments = duplicates.select(
        *JOURNAL_FEED_KEY,
        col("seqnum").alias("first_seqnum"),
        col("seqnum").alias("last_seqnum"),
        lit(1).alias("records"),
        (copy_count - 1).alias("extra_rows"),
        copy_count.alias("max_copies"),
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
    )
    return merge_runs(
        segments,
        ordering_by_seqnum(*JOURNAL_FEED_KEY, position="first_seqnum"),
        continues=lambda previous: previous("last_seqnum") + 1 == col("first_seqnum"),
        merged={
            "last_seqnum": F.max("last_seqnum"),
            "records": F.sum("records"),
            "extra_rows": F.sum("extra_rows"),
            "max_copies": F.max("max_copies"),
            "first_ts": F.min("first_ts"),
            "last_ts": F.max("last_ts"),
        },
        keep=lit(True),
    )


def detect_clock_steps(
    journal: DataFrame, tolerance: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Return records whose wall-to-monotonic clock offset differs from the previous record's by over ``tolerance``.

    A step that overflows 64 bits is reported with its direction and a null ``step_us``.
    """
    records = deduplicate_records(
        journal.where(col("boot_id").isNotNull()), "boot_id", "ts", "monotonic_ts"
    )
    pairs = with_previous(
        records, ordering_by_seqnum(*JOURNAL_FEED_KEY, "boot_id"), "ts", "monotonic_ts"
    )
    wide_type = "decimal(19)"
    offset, previous_offset = (
        unix_micros(f"{prefix}ts").cast(wide_type)
        - col(f"{prefix}monotonic_ts").cast(wide_type)
        for prefix in ("", "previous_")
    )
    step = offset - previous_offset
    return pairs.where(F.abs(step) > to_micros(tolerance)).select(
        *RECORD_KEY,
        "boot_id",
        "previous_ts",
        "ts",
        step.try_cast("bigint").alias("step_us"),
        when(step > 0, "forward").otherwise("backward").alias("direction"),
    )


def audit_cursors(journal: DataFrame, cursors: DataFrame) -> DataFrame:
    """Compare each sequence's saved cursor with its stored records.

    A restart replays records if the cursor is ``behind`` and skips records if it is ``ahead``.
    """
    saved_seqnum = col("saved_seqnum")
    stored_seqnum = col("stored_seqnum")
    positions = cursors.select(
        "seqnum_id",
        when(is_valid_cursor(), col("seqnum")).alias("saved_seqnum"),
        lit(True).alias("reported"),
    )
    seqnum_after_cursor = when(col("seqnum") > saved_seqnum, col("seqnum"))
    sequences = journal.join(positions, "seqnum_id", "left").groupBy("seqnum_id")
    sequence_stats = sequences.agg(
        F.max("seqnum").alias("stored_seqnum"),
        count_distinct("host", seqnum_after_cursor).alias("beyond"),
    )
    status = (
        when(col("reported").isNull(), "missing")
        .when(saved_seqnum.isNull(), "unusable")
        .when(stored_seqnum.isNull(), "orphan")
        .when(saved_seqnum < stored_seqnum, "behind")
        .when(saved_seqnum > stored_seqnum, "ahead")
        .otherwise("in_step")
    )
    replay_count = when(saved_seqnum.isNotNull(), coalesce("beyond", lit(0)))
    return positions.join(sequence_stats, "seqnum_id", "full").select(
        "seqnum_id",
        saved_seqnum,
        stored_seqnum,
        status.alias("status"),
        replay_count.alias("would_replay"),
    )


def journal_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ranges of records missing from the stored journal."""
    return find_sequence_gaps(read_table(spark, tables_dir, "journal_lake"))


def journal_feed_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each feed's completeness across the stored journal and the raw landing table."""
    return compute_feed_completeness(
        *read_tables(spark, tables_dir, "journal_lake", "journal_raw")
    )


def journal_replay_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ranges of records that were re-ingested because a cursor was not saved."""
    return find_replay_runs(read_table(spark, tables_dir, "journal_lake"))


def journal_clock_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find clock corrections and system suspends."""
    return detect_clock_steps(read_table(spark, tables_dir, "journal_lake"))


def journal_cursor_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show which sequences would replay or lose records on a restart."""
    return audit_cursors(
        *read_tables(spark, tables_dir, "journal_lake", "journal_cursors")
    )
