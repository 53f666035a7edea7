"""Readers for the landing directories where hosts upload their raw files, under ``host=NAME/...``.

A file must be complete when it appears, because a stream reads it only once. Senders upload to a hidden or
``.tmp`` file and then rename it. All other files are read, including compressed ones. Only line feeds terminate
lines. Lines from a file outside any host directory have no host and are therefore quarantined.
Directory names may be percent-encoded (``%XX``), as in the partition paths that Spark writes.
"""

from contextlib import suppress
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    from_json,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from hostlake.operators.framing import frame_records
from hostlake.operators.numbering import SPLIT, Pin, number_lines, pin_places
from hostlake.schemas import CPU_RAW, JOURNAL_RAW
from hostlake.session import configure_session, materialize
from hostlake.sources import files
from hostlake.sources.tables import FILE_STREAM_OPTIONS

# Whether a file has one record per line or is an arbitrary sequence of JSON values.
Framing = Literal["lines", "sequence"]

# Matches names that do not end in .tmp; glob syntax cannot negate a suffix directly.
_COMPLETED_FILES_GLOB = "{*[!p],*[!m]p,*[!t]mp,*[!.]tmp,p,mp,tmp}"

# File extensions that Spark recognizes as compressed.
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

# Spark's placeholder for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_journal_exports(
    spark: SparkSession, landing_dir: str, data_dir: str, framing: Framing = "lines"
) -> DataFrame:
    """Read ``journalctl -o json`` output as raw journal lines, with IDs unique across all loads into ``data_dir``."""
    return to_raw_journal_lines(
        read_landed_text(spark, landing_dir, framing),
        allocate_load_id(spark, data_dir),
        framing,
    )


def scan_journal_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each ``host`` and ``line`` without numbering the lines, which avoids materializing them."""
    return _extract_lines(read_landed_text(spark, landing_dir))


def read_cpu_snapshots(
    spark: SparkSession, landing_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the files in a landing directory as raw CPU snapshots."""
    return to_raw_cpu_snapshots(
        read_landed_text(spark, landing_dir, streaming=streaming)
    )


def allocate_load_id(
    spark: SparkSession, data_dir: str, idempotency_key: str | None = None
) -> int:
    """Allocate the next load ID for ``data_dir``. A retry with the latest load's ``idempotency_key`` reuses its ID."""
    idempotency_key = idempotency_key or uuid4().hex
    while True:
        load_id, latest_key = files.read_latest_log_entry(spark, f"{data_dir}/loads")
        if latest_key == idempotency_key:
            return load_id
        with suppress(FileExistsError):
            files.write_text(spark, f"{data_dir}/loads/{load_id + 1}", idempotency_key)


def read_landed_text(
    spark: SparkSession,
    paths: str | list[str],
    framing: Framing = "lines",
    streaming: bool = False,
) -> DataFrame:
    """Read text into ``value``, split on line feeds or, for ``sequence`` framing, on opening braces.

    Each row also has source metadata: ``host``, the ``SPLIT`` columns and, for uncompressed files, ``plain_size``.
    """
    configure_session(spark)
    reader = (
        spark.readStream.options(**FILE_STREAM_OPTIONS) if streaming else spark.read
    )
    separator = "\n" if framing == "lines" else "{"
    text_df = reader.text(
        paths,
        lineSep=separator,
        pathGlobFilter=_COMPLETED_FILES_GLOB,
        recursiveFileLookup=True,
    )
    metadata = col("_metadata")
    return text_df.select(
        host_from_file_path(),
        metadata["file_modification_time"].alias("landed_at"),
        metadata["file_path"].alias("path"),
        metadata["file_block_start"].alias("split_start"),
        when(
            ~metadata["file_name"].rlike(_COMPRESSED_SUFFIX_PATTERN),
            metadata["file_size"],
        ).alias("plain_size"),
        "value",
    )


def list_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the relative path (``name``) and ``landed_at`` of each complete, non-empty file without opening it."""
    options = {"pathGlobFilter": _COMPLETED_FILES_GLOB, "recursiveFileLookup": True}
    files_df = configure_session(spark).read.load(
        files.escape_glob(landing_dir), "binaryFile", **options
    )
    relative_path = substr("path", lit(len(files.qualify_path(spark, landing_dir)) + 2))
    return files_df.select(
        relative_path.alias("name"), col("modificationTime").alias("landed_at")
    )


def to_raw_journal_lines(
    text_df: DataFrame,
    load: int,
    framing: Framing = "lines",
    materialize_fn: Pin = materialize,
) -> DataFrame:
    """Convert one load of ``read_landed_text`` output to raw journal lines, numbered in arrival order."""
    if framing == "sequence":
        return frame_records(text_df, load, materialize_fn)
    return number_lines(
        pin_places(_extract_lines(text_df), materialize_fn), load, materialize_fn
    ).select(*JOURNAL_RAW.names)


def to_raw_cpu_snapshots(text_df: DataFrame) -> DataFrame:
    """Parse JSON lines from ``read_landed_text`` into raw CPU snapshots.

    Each line holds ``boot_id``, ``ts`` (RFC 3339) and ``stat``. A malformed line keeps its raw text in ``stat`` and
    lacks a boot ID or timestamp, so it is quarantined.
    """
    envelope_schema = StructType([field for field in CPU_RAW if field.name != "host"])
    lines_df = text_df.where(btrim("value", lit(" \r")) != "")
    parsed_df = lines_df.select(
        "host", "value", inline(array(from_json("value", envelope_schema)))
    )
    has_required_fields = col("boot_id").isNotNull() & col("ts").isNotNull()
    stat = when(has_required_fields, col("stat")).otherwise(col("value"))
    return parsed_df.select("host", "boot_id", "ts", stat.alias("stat"))


def host_from_file_path() -> Column:
    """Extract the host from the path, since a stream started on an empty directory discovers no partition columns."""
    encoded_host = regexp_extract("_metadata.file_path", r".*/host=([^/]+)/", 1)
    # The path is a URI, so the already escaped directory name is double-encoded.
    host = _percent_decode(_percent_decode(encoded_host))
    return (
        when(encoded_host == _HIVE_DEFAULT_PARTITION, "")
        .when(encoded_host != "", host)
        .alias("host")
    )


def _extract_lines(text_df: DataFrame) -> DataFrame:
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return text_df.select("host", *SPLIT, line.alias("line"))


def _percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs and any percent sign that does not start an escape."""
    escaped_text = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return url_decode(replace(escaped_text, lit("+"), lit("%2B")))
