"""Write pages to WARC archives and read them back, recovering intact records from corrupt files.

I/O goes through Spark's own writer and reader, so any filesystem Spark supports works and task retries leave no
partial files. Spark can only load a binary file in full, however, so large archives are opened directly by the
task and streamed through PyArrow.
"""

import logging
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, length, struct
from pyspark.sql.pandas.types import from_arrow_schema

from hostlake.llm.corpus import configure_for_text, digest, null_to_empty
from hostlake.llm.warc_format import (
    Gap,
    Record,
    compute_warc_digest,
    serialize_record,
    parse_archive,
)
from hostlake.operators.joins import join_aggregate
from hostlake.sources import files
from hostlake.sources.tables import write_table

log = logging.getLogger(__name__)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 2**23
_READ_BYTES = 2**20

# Maps each output column to its WARC header field.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "captured_at": "warc-date",
    "url": "warc-target-uri",
    "page_id": "page-id",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "payload": pa.binary(),
    }
    | dict.fromkeys(_FIELD_COLUMNS, pa.string())
    | {"other_fields": pa.map_(pa.string(), pa.string())}
)

# Bypass Hadoop's local checksum files: a mismatch would fail the read of the entire corrupt archive.
_NO_LOCAL_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class SalvageResult(NamedTuple):
    """Recovered records, plus the corrupt byte ranges (gaps) as ``archive, start, end, damage, payload``."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_file: int = 10_000,
    level: int = 1,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``.warc.gz`` files in a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the greatest ``(page_id, url)`` is
    written as a response and the rest as revisit records. Nulls sort lowest and are omitted from the header. Null
    html becomes an empty payload. Duplicate rows produce duplicate records, extra columns are ignored, and empty
    input produces no records. Each record is a separate gzip member, compressed at ``level``.
    """
    payload = null_to_empty("html").cast("binary")
    page = struct("page_id", "url").cast("struct<page_id: long, url: string>")
    rows = pages.select(
        page.alias("page"), payload.alias("payload"), digest(payload).alias("digest")
    )
    by_digest = rows.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    joined = join_aggregate(rows, originals, ["digest"], "left").select(
        "page", "original", "payload"
    )
    members = joined.mapInArrow(
        partial(_encode_gzip_members, date=date, level=level), "member binary"
    )
    writer = members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    for name in files.list_names(pages.sparkSession, output_dir):
        files.publish(
            pages.sparkSession,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )


def scan_archives(
    spark: SparkSession, path: str, stream_threshold_bytes: int = 2**27
) -> DataFrame:
    """Return one row per intact record and per gap (corrupt byte range) in the archives under ``path``.

    Every row has its ``archive`` and its ``start`` and ``end`` byte offsets. Records carry their header fields and
    ``payload``, without HTTP headers. Gaps carry the failure reason in ``damage`` and the quarantined bytes in
    ``payload``. Archives may be uncompressed or gzipped per record or per file, with no size limit on archives,
    members or headers. A non-WARC file produces only gaps, and an empty file produces no rows.

    ``stream_threshold_bytes`` caps the size of an archive that a task loads in full and does not affect the output.
    Larger files must be on a filesystem that PyArrow can open from the executors, or the read fails.
    """
    reader = (
        configure_for_text(spark)
        .read.format("binaryFile")
        .options(**_NO_LOCAL_CHECKSUM_OPTIONS)
    )
    input_files = reader.load(path, recursiveFileLookup=True)
    is_large = col("length") > stream_threshold_bytes
    large_files = input_files.where(is_large).select(
        "path", col("_metadata.file_path").alias("uri")
    )
    archives = (
        input_files.where(~is_large)
        .select("path", "content")
        .unionByName(large_files, allowMissingColumns=True)
    )
    entries = archives.mapInArrow(_entries, from_arrow_schema(_ENTRY_SCHEMA))
    return entries.withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "captured_at": col("captured_at").try_cast("timestamp"),
        }
    )


def write_salvaged_records(entries: DataFrame, table: str) -> SalvageResult:
    """Write the output of ``scan_archives`` to a new Parquet ``table`` in one pass, and log warnings for any gaps."""
    stored = write_table(entries, table)
    gaps = stored.where(col("damage").isNotNull()).select(
        "archive", "start", "end", "damage", "payload"
    )
    for reason, count, size in (
        gaps.groupBy("damage").agg(F.count("*"), F.sum(length("payload"))).collect()
    ):
        log.warning(
            "quarantined %s bytes in %s gaps as %s; see %s", size, count, reason, table
        )
    return SalvageResult(stored.where(col("damage").isNull()).drop("damage"), gaps)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to, or null if missing."""
    responses = records.where(col("record_type") == "response").groupBy(
        col("record_id").alias("refers_to")
    )
    originals = responses.agg(first(struct(*columns)).alias("original"))
    is_revisit = col("record_type") == "revisit"
    revisits = join_aggregate(
        records.where(is_revisit), originals, ["refers_to"], "left"
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _encode_gzip_members(
    batches: Iterable[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Encode rows as gzip members without the trailing zero byte, which the text writer restores as ``lineSep``."""
    for batch in batches:
        rows = zip(*batch.to_pydict().values(), strict=True)
        members = (
            zlib.compress(_build_page_record(*row, date), level, wbits=31)
            for row in rows
        )
        # The last byte is the high byte of the record size. At 16 MiB or more, append an empty member to end in zero.
        padded = (
            member + zlib.compress(b"", wbits=31) if member[-1] else member
            for member in members
        )
        yield pa.record_batch(
            {"member": pa.array([member[:-1] for member in padded], pa.binary())}
        )


def _build_page_record(
    page: dict, original: dict | None, payload: bytes, date: str
) -> bytes:
    payload_digest = compute_warc_digest(payload)

    def build_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((row['page_id'], row['url'], date, payload_digest))).urn}>"

    def encode_uri(row: dict) -> str | None:
        return row["url"] and _UNSAFE_IN_URI.sub(
            lambda match: f"%{ord(match[0]):02X}", row["url"]
        )

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, page):
        return serialize_record(fields, _HTTP_HEADER % len(payload) + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": encode_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(fields, _HTTP_HEADER % len(payload))


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for archive, content, uri in zip(*batch.columns, strict=True):
            for entry in parse_archive(_chunks(content, uri.as_py())):
                rows.append(_entry_to_row(archive.as_py(), entry))
                buffered_bytes += len(rows[-1]["payload"]) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _chunks(content: pa.BinaryScalar, uri: str | None) -> Iterator[bytes]:
    if uri:
        fs, path = FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@")
        )
    with (
        fs.open_input_stream(path, compression=None)
        if uri
        else pa.BufferReader(content.as_buffer())
    ) as stream:
        yield from iter(partial(stream.read, _READ_BYTES), b"")


def _entry_to_row(archive: str, entry: Record | Gap) -> dict:
    location = {"archive": archive, "start": entry.start, "end": entry.end}
    if isinstance(entry, Gap):
        return location | {"damage": entry.reason, "payload": entry.content}
    header_columns = {
        column: entry.fields.pop(field, None)
        for column, field in _FIELD_COLUMNS.items()
    }
    return (
        location
        | header_columns
        | {"payload": entry.payload, "other_fields": entry.fields}
    )
