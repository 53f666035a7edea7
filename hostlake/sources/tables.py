"""Readers for the fleet's input tables, using their declared schemas.

A *tables directory* holds one ``NAME.parquet`` per table, either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hostlake import schemas
from hostlake.session import configure_session

TABLE_SCHEMAS = {
    "journal_raw": schemas.JOURNAL_RAW,
    "cpu_raw": schemas.CPU_RAW,
    "source_events": schemas.SOURCE_EVENTS,
    "journal_lake": schemas.JOURNAL,
    "cpu_lake": schemas.CPU_LAKE,
    "lake_files": schemas.LAKE_FILES,
    "journal_cursors": schemas.JOURNAL_CURSORS,
    "fleet_hosts": schemas.FLEET_HOSTS,
}

# Process a backlog in micro-batches of bounded size, and never skip a file because of its age.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 2**30, "maxFileAge": "36500d"}


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(TABLE_SCHEMAS[table_name])
        .parquet(f"{tables_dir}/{table_name}.parquet")
    )


def read_tables(
    spark: SparkSession, tables_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, tables_dir, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read an input table in place as a stream."""
    # Spark cannot stream from a single-file path, but accepts a glob that matches one file.
    return stream_parquet(
        spark, f"{tables_dir}/{{{table_name}.parquet}}", TABLE_SCHEMAS[table_name]
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str | int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    return (
        configure_session(spark)
        .readStream.schema(schema)
        .options(**FILE_STREAM_OPTIONS | options)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new zstd Parquet table and return a DataFrame that reads it back."""
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = df.write
    writer.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).where(lit(False))
