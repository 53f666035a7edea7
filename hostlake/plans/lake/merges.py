"""Merges raw input into stored history without creating duplicates.

Merges are insert-only and therefore idempotent: existing rows take precedence and are never rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from hostlake.catalog import CPU_SOURCE, JOURNAL_SOURCE
from hostlake.operators.copies import deduplicate_samples
from hostlake.operators.joins import anti_join_history
from hostlake.operators.ranking import top_n_per_key
from hostlake.schemas import (
    CPU_COUNTER_COLUMNS,
    CPU,
    JOURNAL,
    RECORD_KEY,
    SAMPLE_KEY,
    TEXT,
    extend_schema,
    required,
)
from hostlake.session import materialize, run_writes_concurrently, create_work_dir
from hostlake.sources.lake import LakeTable
from hostlake.sources.layout import get_target_partitions
from hostlake.sources.tables import read_table

STORED = "stored"
INSERTED = "inserted"
MATCHED = "matched"
CONFLICT = "conflict"


class JournalHistory:
    """A deduplicated journal table. ``origin`` distinguishes records stored by hosts from those a merge inserted."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.table = LakeTable(
            spark, data_dir, "journal", extend_schema(JOURNAL, required("origin", TEXT))
        )
        self.quarantine = JOURNAL_SOURCE.quarantine(spark, data_dir)

    def adopt(self, journal: DataFrame) -> None:
        """Bootstrap the empty table with the deduplicated records stored by the hosts."""
        self.table.append(journal.distinct().withColumn("origin", lit(STORED)))

    def merge(self, lines: DataFrame) -> None:
        """Insert new records from ``lines``, keeping the earliest line for each key.

        A resent record may have a different timestamp, so all partitions are scanned, but only for the key columns.
        """
        records, rejects = JOURNAL_SOURCE.parse(lines)
        inserts = anti_join_history(
            top_n_per_key(records, RECORD_KEY, ["line_id"], 1),
            self.table.read(),
            RECORD_KEY,
        )
        run_writes_concurrently(
            lines.sparkSession,
            lambda: self.table.append(inserts.withColumn("origin", lit(INSERTED))),
            lambda: self.quarantine.append_absent(rejects),
        )


class CpuHistory:
    """A deduplicated CPU table. Incoming rows whose key already exists are recorded in ``overlaps``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.table = LakeTable(
            spark, data_dir, "cpu", extend_schema(CPU, required("origin", TEXT))
        )
        self.overlaps = LakeTable(
            spark,
            data_dir,
            "cpu_overlaps",
            extend_schema(CPU, required("outcome", TEXT)),
        )
        self.quarantine = CPU_SOURCE.quarantine(spark, data_dir)

    def adopt(self, cpu: DataFrame) -> None:
        """Bootstrap the empty table with the deduplicated samples stored by the hosts."""
        self.table.append(deduplicate_samples(cpu).withColumn("origin", lit(STORED)))

    def merge(self, snapshots: DataFrame) -> None:
        """Insert new samples from ``snapshots``, reading only the affected hourly partitions."""
        samples, rejects = CPU_SOURCE.parse(snapshots)
        partitions = get_target_partitions(snapshots)
        counters = struct(*CPU_COUNTER_COLUMNS)
        incoming = samples.groupBy(*SAMPLE_KEY).agg(F.min(counters).alias("landed"))
        existing = (
            self.table.read(partitions)
            .select(*SAMPLE_KEY, counters.alias("stored"), "origin")
            .hint("merge")
        )
        # The outcome is null for a sample that an earlier merge inserted and that is redelivered unchanged.
        outcome = (
            when(col("stored").isNull(), INSERTED)
            .when(col("stored") != col("landed"), CONFLICT)
            .when(col("origin") == STORED, MATCHED)
        )
        diff = materialize(
            incoming.join(existing, list(SAMPLE_KEY), "left").select(
                *SAMPLE_KEY, "landed.*", outcome.alias("outcome")
            )
        )
        inserts = diff.where(col("outcome") == INSERTED).withColumnRenamed(
            "outcome", "origin"
        )
        overlaps = anti_join_history(
            diff.where(col("outcome") != INSERTED),
            self.overlaps.read(partitions),
            CPU.names,
        )
        run_writes_concurrently(
            snapshots.sparkSession,
            lambda: self.table.append(inserts),
            lambda: self.overlaps.append(overlaps),
            lambda: self.quarantine.append_absent(rejects),
        )

    def outcomes(self) -> DataFrame:
        """Return every sample with its merge outcome: stored only, inserted, matched, or conflicting counters."""
        has_conflict = bool_or(col("outcome") == CONFLICT)
        overlaps = self.overlaps.read().groupBy(*SAMPLE_KEY)
        overlap_outcomes = overlaps.agg(
            when(has_conflict, CONFLICT).otherwise(MATCHED).alias("outcome")
        )
        joined = self.table.read().join(overlap_outcomes, list(SAMPLE_KEY), "left")
        return joined.select(*CPU.names, coalesce("outcome", "origin").alias("outcome"))


def journal_lake_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the raw journal lines into stored history and report each record's origin."""
    history = JournalHistory(spark, create_work_dir(spark, "data"))
    history.adopt(read_table(spark, tables_dir, "journal_lake"))
    history.merge(read_table(spark, tables_dir, "journal_raw"))
    merged = history.table.read()
    return merged.select(
        *RECORD_KEY, "cursor", "ts", "priority", "systemd_unit", "message", "origin"
    )


def cpu_lake_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the raw CPU snapshots into stored history and flag conflicting samples."""
    history = CpuHistory(spark, create_work_dir(spark, "data"))
    history.adopt(read_table(spark, tables_dir, "cpu_lake"))
    history.merge(read_table(spark, tables_dir, "cpu_raw"))
    return history.outcomes()
