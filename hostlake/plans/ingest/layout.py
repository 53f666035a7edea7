"""Batch and partition assignment for ingested rows.

The lake partitions each row by its event hour. Hosts instead write a whole batch to the partition of its first row;
``store_in_host_layout`` reproduces that layout for tools that expect it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first

from hostlake.functions.clock import HOUR, partition_columns, window_start
from hostlake.operators.batching import (
    BatchLimits,
    assign_batches_by_count,
    assign_batches_by_count_and_age,
)
from hostlake.operators.events import merge_sources
from hostlake.operators.journal import parse_lines, get_valid_lines
from hostlake.schemas import CPU, INGESTED_JOURNAL, INTEGER, extend_schema, required
from hostlake.session import materialize, create_work_dir
from hostlake.sources.lake import LakeTable
from hostlake.sources.tables import read_table

BATCHED_JOURNAL_SCHEMA = extend_schema(INGESTED_JOURNAL, required("batch_no", INTEGER))


def with_batch_time(batched: DataFrame) -> DataFrame:
    """Add ``batch_ts``, the timestamp of the batch's first line, which is not necessarily its minimum timestamp."""
    batch_window = Window.partitionBy("host", "batch_no").orderBy("line_id")
    return batched.withColumn("batch_ts", first("ts").over(batch_window))


def store_in_host_layout(
    records: DataFrame, data_dir: str, limits: BatchLimits = BatchLimits()
) -> LakeTable:
    """Split parsed records into batches by ``limits`` and write each batch to the hourly partition of its first row.

    Within a host, ``line_id`` must be unique and follow arrival order.
    """
    records = materialize(records)
    batched = assign_batches_by_count_and_age(
        records.select("host", "line_id", "landed_at", "ts"), limits
    )
    assignments = with_batch_time(batched).select(
        "host", "line_id", "batch_no", "batch_ts"
    )
    table = LakeTable(
        records.sparkSession,
        data_dir,
        "journal",
        BATCHED_JOURNAL_SCHEMA,
        limits.max_rows,
    )
    table.append(records.join(assignments, ["host", "line_id"]), folder_time="batch_ts")
    return table


def is_outside_partition_hour() -> Column:
    """Return whether a stored row's timestamp falls outside the hour of its partition."""
    expected = partition_columns("ts")
    return (expected["date"] != col("date")) | (expected["hour"] != col("hour"))


def describe_batches(stored: DataFrame) -> DataFrame:
    """Return one summary row per batch; ``spilled`` counts the rows that fall outside their partition's hour."""
    batches = stored.groupBy("host", "batch_no", "date", "hour").agg(
        F.min("line_id").alias("first_line_id"),
        count("*").alias("row_count"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        count_if(is_outside_partition_hour()).alias("spilled"),
    )
    return batches.select(
        "host",
        "batch_no",
        "first_line_id",
        "row_count",
        "date",
        "hour",
        "min_ts",
        "max_ts",
        "spilled",
    )


def journal_batch_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw journal lines in the host layout and summarise each batch."""
    records = parse_lines(read_table(spark, tables_dir, "journal_raw")).rows
    return describe_batches(
        store_in_host_layout(records, create_work_dir(spark, "data")).read()
    )


def batch_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each valid journal line to a batch using only the row limit."""
    lines = get_valid_lines(read_table(spark, tables_dir, "journal_raw")).select(
        "host", "line_id", "ts"
    )
    return assign_batches_by_count(materialize(lines))


def first_row_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each valid journal line to the partition of the first row in its batch."""
    lines = with_batch_time(batch_by_count(spark, tables_dir))
    is_outside_hour = window_start("ts", HOUR) != window_start("batch_ts", HOUR)
    return lines.withColumns(
        partition_columns("batch_ts") | {"spilled": is_outside_hour}
    ).drop("batch_ts")


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union stored journal and CPU rows into one event table with source and partition columns."""
    events = merge_sources(
        {
            "journal": read_table(spark, tables_dir, "journal_lake"),
            "cpu": read_table(spark, tables_dir, "cpu_lake").select(*CPU.names),
        }
    )
    return events.withColumns(partition_columns("ts"))


def time_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the row count and time range of each partition if stored history were partitioned by event time."""
    by_partition = union_sources(spark, tables_dir).groupBy("source", "date", "hour")
    return by_partition.agg(
        count("*").alias("row_count"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
