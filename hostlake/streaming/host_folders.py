"""Incrementally import the data directories written by individual hosts into the fleet-wide tables.

The directories are copied unchanged to ``host=NAME/source=S/date=/hour=``. Their files have no ``host`` column and are
partitioned by the hour of their first row. A stream reads each completed file exactly once, regardless of the age of
the file or its directory, and writes each row to the hourly partition for its own timestamp.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hostlake.catalog import Source, build_rejects_schema
from hostlake.functions.text import utf8_byte_length
from hostlake.operators.batching import BatchLimits
from hostlake.operators.events import merge_sources
from hostlake.operators.parsing import ParseResult, reject_struct
from hostlake.schemas import CPU, JOURNAL
from hostlake.session import configure_session
from hostlake.sources import files
from hostlake.sources.lake import (
    BULK_ROWS_PER_FILE,
    nanos_to_timestamp,
    with_nanosecond_ts,
)
from hostlake.sources.landing import host_from_file_path
from hostlake.sources.manifests import Manifests
from hostlake.sources.tables import FILE_STREAM_OPTIONS
from hostlake.streaming.pipeline import Pipeline
from hostlake.streaming.settings import Settings


def typed_source(name: str, schema: StructType) -> Source:
    """Create a source for already typed rows. A row with a null required column is rejected as ``missing_<column>``."""
    parse = partial(_validate_required_columns, schema=schema)
    return Source(
        name,
        schema,
        build_rejects_schema(schema.toNullable()),
        parse,
        BatchLimits(max_rows=BULK_ROWS_PER_FILE),
    )


def _validate_required_columns(rows: DataFrame, schema: StructType) -> ParseResult:
    null_checks = [
        when(col(field.name).isNull(), f"missing_{field.name}")
        for field in schema
        if not field.nullable
    ]
    validated = rows.withColumn("reject_reason", coalesce(*null_checks))
    return ParseResult.of(
        validated.select(*schema.names, reject_struct(*schema.names, "reject_reason"))
    )


HOST_SOURCES = (typed_source("journal", JOURNAL), typed_source("cpu", CPU))


def host_folder_pipeline(
    spark: SparkSession,
    hosts_dir: str,
    settings: Settings,
    nanosecond_sources: Collection[str] = (),
) -> Pipeline:
    """Build a pipeline that imports journal and CPU data. Files of ``nanosecond_sources`` have nanosecond timestamps.

    A source with a ``manifest_dir`` reads the files listed in its manifests instead of scanning all directories on
    every run. The pipeline must be the only stream writing to its tables, so give it its own data and state directories.
    """
    pipeline = Pipeline(configure_session(spark), settings)
    for source in HOST_SOURCES:
        read_rows = partial(
            _read_host_rows,
            schema=source.schema,
            nanoseconds=source.name in nanosecond_sources,
        )
        if manifest_dir := settings.of(source.name).manifest_dir:
            manifests = Manifests(spark, hosts_dir, manifest_dir)
            pipeline.register(
                source,
                manifests.follow,
                prepare=partial(_read_manifest_rows, manifests, read_rows),
            )
        else:
            source_glob = f"{files.escape_glob(hosts_dir)}/host=*/source={source.name}"
            pipeline.register(
                source,
                read_rows(spark.readStream.options(**FILE_STREAM_OPTIONS), source_glob),
            )
    return pipeline


def _read_host_rows(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    schema: StructType,
    nanoseconds: bool,
) -> DataFrame:
    file_schema = StructType([field for field in schema if field.name != "host"])
    reader = reader.schema(
        with_nanosecond_ts(file_schema) if nanoseconds else file_schema
    ).format("parquet")
    rows = reader.load(
        paths, pathGlobFilter="*.parquet", recursiveFileLookup=True
    ).select(host_from_file_path(), "*")
    return rows.withColumn("ts", nanos_to_timestamp()) if nanoseconds else rows


def _read_manifest_rows(
    manifests: Manifests, read: Callable[..., DataFrame], names: DataFrame, *_: object
) -> DataFrame:
    return read(names.sparkSession.read, manifests.paths(names))


def describe_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fleet-wide tables by source, host and partition, for validating an import."""
    merged = merge_sources(
        {source.name: source.table(spark, data_dir).read() for source in HOST_SOURCES}
    )
    return merged.groupBy("source", "host", "date", "hour").agg(
        count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(when(col("source") == "journal", utf8_byte_length("message"))).alias(
            "message_bytes"
        ),
        F.max("idle").alias("max_idle"),
    )
