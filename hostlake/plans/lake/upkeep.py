"""Compaction and retention. Both atomically overwrite whole partitions of a lake table."""

from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    isnull,
    lit,
    struct,
    to_date,
)

from hostlake.functions.clock import partition_columns
from hostlake.functions.telemetry import is_error
from hostlake.functions.text import utf8_byte_length
from hostlake.operators.joins import anti_join_history
from hostlake.schemas import JOURNAL, RECORD_KEY
from hostlake.session import materialize_with_metric, create_work_dir
from hostlake.sources.lake import LakeTable
from hostlake.sources.layout import (
    PARTITION_COLUMNS,
    get_stored_partitions,
    get_target_partitions,
    is_in_partitions,
)
from hostlake.sources.tables import read_table

DEFAULT_CUTOFF = datetime(2025, 3, 10, 12, tzinfo=UTC)


class DataLossError(RuntimeError):
    """Raised when the output of a rewrite is missing input records."""


def get_journal_archive(spark: SparkSession, data_dir: str) -> LakeTable:
    """Return the journal archive table. Rewritten files are sorted by record key to improve compression."""
    return LakeTable(spark, data_dir, "journal", JOURNAL, sort_by=RECORD_KEY)


def compact(journal: DataFrame, archive: LakeTable) -> DataFrame:
    """Rewrite and deduplicate the archive partitions to which ``journal`` adds records.

    Existing records in those partitions are preserved. The new files are committed only if no record is missing. That
    check reads only the keys, and also computes the return value: ``rows_before`` for each rewritten partition.
    """
    rows, partitions, results = journal.select(*JOURNAL.names), (), []
    if not archive.read().isEmpty():
        partitions = get_target_partitions(
            anti_join_history(
                rows, archive.read(get_target_partitions(rows)), RECORD_KEY
            )
        )
        incoming = rows.withColumns(partition_columns("ts")).where(
            is_in_partitions(partitions)
        )
        rows = incoming.unionByName(archive.read(partitions)).select(*JOURNAL.names)

    def verify_no_data_loss(rewritten: DataFrame) -> None:
        expected = (
            rows.withColumns(partition_columns("ts"))
            .groupBy(*PARTITION_COLUMNS, *RECORD_KEY)
            .count()
        )
        actual = rewritten.select(
            *PARTITION_COLUMNS, *RECORD_KEY, lit(True).alias("present")
        ).hint("merge")
        by_partition = expected.join(
            actual, [*PARTITION_COLUMNS, *RECORD_KEY], "left"
        ).groupBy(*PARTITION_COLUMNS)
        counts = by_partition.agg(
            F.sum("count").alias("rows_before"),
            count_if(isnull("present")).alias("lost"),
        )
        counts, missing_count = materialize_with_metric(counts, F.sum("lost"))
        if missing_count:
            raise DataLossError(
                f"compaction would lose {missing_count} records; {archive.path} is unchanged"
            )
        results.append(counts.drop("lost"))

    archive.replace(rows.distinct(), partitions, verify=verify_no_data_loss)
    return results.pop()


def compact_table(
    table: LakeTable, key: Sequence[str] = (), among: Collection[str] | None = None
) -> set[str]:
    """Compact the partitions of a live table that received files since their last rewrite, and return their names.

    If ``key`` is given, each partition is deduplicated on it, keeping the lowest ``line_id`` if that column exists.
    Partitions with a single file and no duplicates are skipped, as are those not in ``among`` when it is given.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        row = struct(*sorted(df.columns, key=lambda name: name != "line_id"))
        return (
            df.groupBy(*PARTITION_COLUMNS, *key)
            .agg(F.min(row).alias("row"))
            .select("row.*")
            if key
            else df
        )

    changed = table.changed_folders(among)
    partitions = {
        partition for partition, file_count in changed.items() if file_count > 1
    }
    if key and changed.keys() - partitions:
        key_counts = (
            table.read(changed.keys() - partitions)
            .groupBy(*PARTITION_COLUMNS, *key)
            .count()
        )
        partitions |= get_stored_partitions(key_counts.where(col("count") > 1))
    table.rewrite(partitions, deduplicate)
    return partitions


def describe_compaction(stats_before: DataFrame, archive: LakeTable) -> DataFrame:
    """Return the input row count and current archive statistics for each partition that ``compact`` rewrote."""
    by_file = (
        archive.read()
        .withColumn("file", input_file_name())
        .groupBy(*PARTITION_COLUMNS, "host", "file")
    )
    file_stats = by_file.agg(
        count("*").alias("rows"), F.sum(utf8_byte_length("message")).alias("bytes")
    )
    stats_after = file_stats.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rows").alias("rows_after"),
        count_distinct("host").alias("hosts"),
        F.sum("bytes").alias("message_bytes"),
        count_distinct("file").alias("files"),
    )
    return stats_before.join(stats_after, list(PARTITION_COLUMNS))


def is_expired(cutoff: datetime) -> Column:
    """Return whether a record is older than ``cutoff`` and not an error. Errors are retained indefinitely."""
    return (col("ts") < cutoff) & ~is_error()


def delete_expired_records(table: LakeTable, cutoff: datetime) -> DataFrame:
    """Delete expired records from a journal table and return them. Only affected partitions are rewritten."""
    partitions = get_stored_partitions(table.read().where(is_expired(cutoff)))
    return table.rewrite(partitions, lambda df: df.where(~is_expired(cutoff))).where(
        is_expired(cutoff)
    )


def describe_retention(retained: DataFrame, deleted: DataFrame) -> DataFrame:
    """Count retained rows, deleted rows and deleted text bytes per host and day."""
    host_day = ["host", to_date("ts").alias("day")]
    freed_bytes = (utf8_byte_length("message") + utf8_byte_length("fields")).alias(
        "freed"
    )
    combined = deleted.select(*host_day, freed_bytes).unionByName(
        retained.select(*host_day), allowMissingColumns=True
    )
    return combined.groupBy("host", "day").agg(
        count_if(col("freed").isNull()).alias("kept"),
        count("freed").alias("deleted"),
        coalesce(F.sum("freed"), lit(0)).alias("deleted_bytes"),
    )


def journal_lake_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact and deduplicate the stored journal, and report statistics for each partition."""
    archive = get_journal_archive(spark, create_work_dir(spark, "archive"))
    return describe_compaction(
        compact(read_table(spark, tables_dir, "journal_lake"), archive), archive
    )


def journal_retention(
    spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Archive the stored journal, delete non-error records older than ``cutoff``, and report retention statistics."""
    archive = get_journal_archive(spark, create_work_dir(spark, "archive"))
    archive.replace(read_table(spark, tables_dir, "journal_lake"))
    deleted = delete_expired_records(archive, cutoff)
    return describe_retention(archive.read(), deleted)
