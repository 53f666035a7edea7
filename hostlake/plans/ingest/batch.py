"""Batch ingestion of landed data, for backfills and for fleets that upload on a schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if

from hostlake.catalog import CPU_SOURCE, JOURNAL_SOURCE, Source
from hostlake.functions.clock import HOUR, window_start
from hostlake.functions.telemetry import is_error
from hostlake.session import create_work_dir
from hostlake.sources.lake import LakeTable
from hostlake.sources.tables import read_table


def ingest(source: Source, raw_df: DataFrame, data_dir: str) -> LakeTable:
    """Append valid rows of ``raw_df`` to the source's table and rejected rows to its quarantine, in one pass."""
    table = source.table(raw_df.sparkSession, data_dir)
    table.append(source.parse(raw_df).together())
    return table


def quarantine_rejects(source: Source, raw_df: DataFrame, data_dir: str) -> DataFrame:
    """Append only the rejected rows of ``raw_df`` to the quarantine table and return its contents."""
    quarantine = source.quarantine(raw_df.sparkSession, data_dir)
    quarantine.append(source.parse(raw_df).rejects)
    return quarantine.read()


def count_errors_by_unit_and_hour(journal_df: DataFrame) -> DataFrame:
    """Count records, errors and distinct hosts per unit and hour."""
    return journal_df.groupBy(
        window_start("ts", HOUR).alias("hour_start"), "systemd_unit"
    ).agg(
        count("*").alias("records"),
        count_if(is_error()).alias("errors"),
        count_distinct("host").alias("hosts"),
    )


def journal_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed journal lines and return the stored table."""
    raw_df = read_table(spark, tables_dir, "journal_raw")
    return (
        ingest(JOURNAL_SOURCE, raw_df, create_work_dir(spark, "data"))
        .read()
        .drop("line_id")
    )


def cpu_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed CPU snapshots and return the stored table."""
    return ingest(
        CPU_SOURCE,
        read_table(spark, tables_dir, "cpu_raw"),
        create_work_dir(spark, "data"),
    ).read()


def unit_hourly_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed journal lines, then count each unit's records and errors per hour."""
    return count_errors_by_unit_and_hour(journal_ingest(spark, tables_dir))


def journal_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid journal lines, each with its first rejection reason."""
    raw_df = read_table(spark, tables_dir, "journal_raw")
    return quarantine_rejects(
        JOURNAL_SOURCE, raw_df, create_work_dir(spark, "data")
    ).drop("landed_at")


def cpu_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid CPU snapshots and report where each failed validation."""
    raw_df = read_table(spark, tables_dir, "cpu_raw")
    return quarantine_rejects(CPU_SOURCE, raw_df, create_work_dir(spark, "data")).drop(
        "stat"
    )
