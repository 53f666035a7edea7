"""Reports on the files in the hosts' data directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
    when,
)

from hostlake.functions.clock import HOUR, micros_between, window_start
from hostlake.operators.copies import count_distinct_cpus
from hostlake.schemas import SNAPSHOT_KEY
from hostlake.session import create_work_dir
from hostlake.sources.tables import read_table, read_tables, write_table

SMALL_FILE_BYTES = 8192

_DATA_PATH_PATTERN = r"\Asource=([^/]+)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=([0-9]{2})/[^/]+\.parquet(\.tmp)?\z"


def with_path_parts(files: DataFrame) -> DataFrame:
    """Add ``source``, ``date``, ``hour`` and ``finished``; all are null if the path does not match the lake layout."""
    source, date, hour, suffix = (
        regexp_extract("path", _DATA_PATH_PATTERN, group) for group in range(1, 5)
    )
    parts = {"source": source, "date": date, "hour": hour, "finished": suffix == ""}
    return files.withColumns(
        {name: when(source != "", part) for name, part in parts.items()}
    )


def build_file_inventory(
    files: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Count finished, small and unfinished files per partition across hosts; unrecognised paths group under null."""
    is_finished = col("finished")
    size = col("size_bytes")
    by_partition = with_path_parts(files).groupBy("source", "date", "hour")
    return by_partition.agg(
        count("*").alias("files"),
        count_distinct("host").alias("hosts"),
        count_if(is_finished).alias("finished_files"),
        F.sum(when(is_finished, size).otherwise(0)).alias("finished_bytes"),
        count_if(is_finished & (size < small_file_bytes)).alias("small_files"),
        count_if(~is_finished).alias("unfinished_files"),
        F.sum(when(~is_finished, size).otherwise(0)).alias("unfinished_bytes"),
    )


def unfinished_files(files: DataFrame) -> DataFrame:
    """List unfinished files and flag those that are ``abandoned`` rather than still being written.

    A host writes one file per source at a time, so an unfinished file older than a finished one is abandoned.
    """
    parsed_files = with_path_parts(files)
    writer_key = ["host", "source"]
    progress = (
        parsed_files.where("finished")
        .groupBy(*writer_key)
        .agg(F.max("modified_at").alias("last_finished_at"))
    )
    abandoned = coalesce(col("modified_at") < col("last_finished_at"), lit(False))
    unfinished = parsed_files.where(~col("finished")).join(progress, writer_key, "left")
    return unfinished.select(
        "file_id",
        *writer_key,
        "path",
        "size_bytes",
        "modified_at",
        "last_finished_at",
        abandoned.alias("abandoned"),
    )


def compute_file_time_ranges(cpu: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each CPU file's event-time range and the flush delay since its earliest sample."""
    snapshots = count_distinct_cpus(cpu, "file_id", *SNAPSHOT_KEY)
    ranges = snapshots.groupBy("file_id").agg(
        F.sum("cpus").alias("row_count"),
        count("*").alias("snapshots"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        count_distinct(window_start("ts", HOUR)).alias("hours"),
    )
    flush_delay = micros_between("min_ts", "modified_at").alias("flush_delay_us")
    return ranges.join(files, "file_id", "left").select(
        "file_id",
        "path",
        "row_count",
        "snapshots",
        "min_ts",
        "max_ts",
        "hours",
        flush_delay,
    )


def lake_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count small, unfinished and unrecognised files per partition, to plan compaction."""
    return build_file_inventory(read_table(spark, tables_dir, "lake_files"))


def lake_leftover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List temporary files and flag those left by unclean shutdowns, which hosts can safely delete."""
    return unfinished_files(read_table(spark, tables_dir, "lake_files"))


def cpu_file_time_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a data-skipping index of each CPU file's event-time range."""
    index = compute_file_time_ranges(
        *read_tables(spark, tables_dir, "cpu_lake", "lake_files")
    )
    return write_table(index, f"{create_work_dir(spark, 'data')}/cpu_file_index")
