"""Imports rows stored by hosts into the lake, where they are partitioned by event time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, equal_null, lit, when

from hostlake.functions.telemetry import is_host_total
from hostlake.operators.copies import count_distinct_cpus
from hostlake.plans.lake.listings import with_path_parts
from hostlake.plans.lake.upkeep import DataLossError
from hostlake.schemas import CPU, CPU_LAKE, JOURNAL, SNAPSHOT_KEY
from hostlake.session import create_work_dir
from hostlake.sources.lake import LakeTable
from hostlake.sources.tables import read_table

DEFAULT_START = datetime(2025, 3, 10, 6, tzinfo=UTC)
DEFAULT_END = datetime(2025, 3, 11, 6, tzinfo=UTC)


def import_journal(journal: DataFrame, data_dir: str) -> LakeTable:
    """Append stored journal rows to the lake unchanged."""
    table = LakeTable(journal.sparkSession, data_dir, "journal", JOURNAL)
    table.append(journal)
    return table


def import_nanosecond_cpu(
    spark: SparkSession, host_data_dir: str, data_dir: str
) -> LakeTable:
    """Import CPU files that have a ``host`` column and nanosecond timestamps into the lake."""
    table = LakeTable(spark, data_dir, "cpu", CPU)
    table.append(LakeTable(spark, host_data_dir, "cpu", CPU).read_nanoseconds())
    return table


def import_host_folder(
    spark: SparkSession, host: str, host_data_dir: str, data_dir: str
) -> None:
    """Import journal and CPU rows from a single host's data directory, adding the ``host`` column its files lack."""
    journal = LakeTable(spark, host_data_dir, "journal", JOURNAL).read()
    cpu = LakeTable(spark, host_data_dir, "cpu", CPU).read_nanoseconds()
    import_journal(journal.withColumn("host", lit(host)), data_dir)
    LakeTable(spark, data_dir, "cpu", CPU).append(cpu.withColumn("host", lit(host)))


def describe_snapshots(cpu: DataFrame) -> DataFrame:
    """Return each snapshot's row count, core count, and host-level user and idle totals, for validating an import."""
    return cpu.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("row_count"),
        count_distinct(when(~is_host_total(), col("cpu"))).alias("cores"),
        F.max(when(is_host_total(), col("user"))).alias("all_user"),
        F.max(when(is_host_total(), col("idle"))).alias("all_idle"),
    )


def repartition_cpu_by_hour(cpu: DataFrame, data_dir: str) -> LakeTable:
    """Write distinct CPU rows to a new data directory, partitioned by event hour, and verify the row count."""
    table = LakeTable(cpu.sparkSession, data_dir, "cpu", CPU_LAKE)
    table.append(cpu.distinct())
    expected = (
        count_distinct_cpus(cpu, *SNAPSHOT_KEY).agg(F.sum("cpus")).first()[0] or 0
    )
    if (actual := table.read().count()) != expected:
        raise DataLossError(f"{table.path} holds {actual} rows instead of {expected}")
    return table


def describe_partition_moves(repartitioned: DataFrame, files: DataFrame) -> DataFrame:
    """Count rows and files for each pair of old and new partitions; the old partition is null if unknown."""
    cpu_files = with_path_parts(files).where((col("source") == "cpu") & col("finished"))
    old_partitions = cpu_files.select(
        "file_id", col("date").alias("old_date"), col("hour").alias("old_hour")
    )
    row_counts = (
        repartitioned.groupBy("file_id", "date", "hour")
        .count()
        .join(old_partitions, "file_id", "left")
    )
    moves = row_counts.groupBy("old_date", "old_hour", "date", "hour").agg(
        F.sum("count").alias("row_count"), count("*").alias("files")
    )
    is_same_partition = equal_null("old_date", "date") & equal_null("old_hour", "hour")
    return moves.withColumn("moved", ~is_same_partition)


def cpu_lake_repartition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repartition stored CPU rows by event hour and report the moves between partitions."""
    table = repartition_cpu_by_hour(
        read_table(spark, tables_dir, "cpu_lake"), create_work_dir(spark, "data")
    )
    return describe_partition_moves(
        table.read(), read_table(spark, tables_dir, "lake_files")
    )


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the stored journal into a lake table and read it back."""
    return import_journal(
        read_table(spark, tables_dir, "journal_lake"), create_work_dir(spark, "data")
    ).read()


def lake_scan(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Import the stored journal into a lake table and read a time range using partition pruning."""
    table = import_journal(
        read_table(spark, tables_dir, "journal_lake"), create_work_dir(spark, "data")
    )
    return table.read_range(start, end, exact_folders=True)
