"""Tests for WARC reading, writing and recovery, using synthetic pages and deliberately corrupted archives."""

import gzip
import http.client
import io
import time
import tracemalloc
import zlib
from itertools import repeat
from random import Random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostlake.llm.queries import archived_pages
from hostlake.llm.warc import (
    scan_archives,
    write_salvaged_records,
    resolve_revisits,
    write_archives,
)
from hostlake.llm.warc_format import Gap, Record, serialize_record, parse_archive
from hostlake.sql_specs import load_sql_spec
from tests.comparing import assert_same_rows, assert_same_table, to_tuples
from tests.llm.corpora import prose, table, with_conflicting_columns

PAYLOADS = [prose(Random(seed), 40).encode() for seed in range(5)]


def record(payload):
    return serialize_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": "<urn:x>",
            "WARC-Date": "2025-01-01",
        },
        payload,
    )


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def iter_chunks(data, size):
    return (data[start : start + size] for start in range(0, len(data), size))


def outcome(data):
    return [
        entry.reason if isinstance(entry, Gap) else entry.payload
        for entry in parse_archive(iter_chunks(data, 2**16))
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0, 1),
    st.integers(0, 300),
    st.binary(max_size=20),
)
def test_corrupt_record_does_not_affect_other_records(
    is_gzipped, corrupt_index, relative_offset, n_deleted, inserted
):
    records = [
        gzip.compress(record(payload), mtime=0) if is_gzipped else record(payload)
        for payload in PAYLOADS
    ]
    offset = int(relative_offset * len(records[corrupt_index]))
    records[corrupt_index] = (
        records[corrupt_index][:offset]
        + inserted
        + records[corrupt_index][offset + n_deleted :]
    )
    data = b"".join(records)

    entries = list(parse_archive([data]))
    assert list(parse_archive(iter_chunks(data, n_deleted + 1))) == entries
    recovered = [entry.payload for entry in entries if isinstance(entry, Record)]
    assert recovered in (
        PAYLOADS,
        PAYLOADS[:corrupt_index] + PAYLOADS[corrupt_index + 1 :],
    )
    assert [entry.start for entry in entries] + [len(data)] == [0] + [
        entry.end for entry in entries
    ]
    assert all(
        entry.content == data[entry.start : entry.end]
        for entry in entries
        if isinstance(entry, Gap)
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"noise", "no_version_line"),
        (record(b"hello").replace(b"hello", b"jello"), "bad_digest"),
        (record(b"hello").replace(b"Length: 5", b"Length: 9"), "bad_length"),
        (record(b"hello").replace(b"Length: 5", b"Length: 9999"), "truncated"),
        (record(b"hello")[:40], "bad_header"),
        (gzip.compress(record(b"hello " * 50))[:-8] + bytes(8), "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failure_reason(damaged, reason):
    assert outcome(record(b"a") + damaged + record(b"b")) == [b"a", reason, b"b"]


def test_parses_whole_file_gzip_with_nested_archive_payload():
    inner = record(b"inner") + gzip.compress(record(b"deeper"))
    assert outcome(gzip.compress(record(inner) + b"?" + record(b"b"))) == [
        inner,
        "no_version_line",
        b"b",
    ]


@pytest.mark.parametrize("missing", [4, 9, 20_000])
def test_recovers_complete_records_from_truncated_whole_file_gzip(missing):
    payloads = [prose(Random(seed), 40).encode() for seed in range(1000)]
    data = gzip.compress(b"".join(map(record, payloads)))[:-missing]
    decompressed = zlib.decompressobj(wbits=31).decompress(data)
    complete_payloads = [
        payload for payload in payloads if record(payload) in decompressed
    ]
    assert len(complete_payloads) > 500 and outcome(data) == [
        *complete_payloads,
        "truncated",
    ]


@pytest.mark.parametrize("kind", ["plain", "by record", "whole", "no archive"])
def test_parser_memory_usage_is_bounded(kind):
    record_bytes = record(Random(1).randbytes(2**10) * 2**10)
    compressor = zlib.compressobj(1, wbits=31)
    chunks = repeat(
        {"by record": gzip.compress(record_bytes), "no archive": bytes(2**20)}.get(
            kind, record_bytes
        ),
        100,
    )
    if kind == "whole":
        chunks = (
            compressor.compress(chunk) + compressor.flush(zlib.Z_SYNC_FLUSH)
            for chunk in chunks
        )
    tracemalloc.start()
    size = sum(
        len(entry[-1])
        for entry in parse_archive(chunks)
        if kind == "no archive" or isinstance(entry, Record)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 100 * 2**20 and peak < 0.4 * size


@pytest.mark.parametrize("line", [b"WARC/1.1\r\n", b"a: WARC/1.1\r\n"])
@pytest.mark.parametrize("ending", [b"?\r\n", b"\r\n"])
def test_parses_many_spurious_version_lines_in_linear_time(line, ending):
    start_time = time.process_time()
    assert outcome(b"WARC/1.0\r\n" + line * 50_000 + ending + record(b"a")) == [
        "bad_header",
        b"a",
    ]
    assert time.process_time() - start_time < 10


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "0123456789abcdef" * (2**20 + 1)
    adversarial_html = "é\0\r\n\r\nWARC/1.1\r\n"
    rows = [
        (1, "u", "same page"),
        (9, "v", "same page"),
        (None, "w", "same page"),
        (2, None, None),
        (3, "", ""),
    ]
    rows += [
        (4, "a b\r\nPage-ID: 7", adversarial_html),
        (5, "x", large_html),
        (6, "y", "twice over"),
        (6, "y", "twice over"),
    ]
    rows += [(7, "z" * 3 * 2**20, "behind a long URL")]
    write_archives(
        pages(spark, rows),
        str(tmp_path / "warc"),
        min_revisit_bytes=1,
        records_per_file=2,
    )
    archives = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "warc").glob("*.warc.gz")
    ]
    assert len(archives) >= 5 and sum(
        archive.count(b"WARC-Record-ID") for archive in archives
    ) == len(rows)

    records_df, gaps_df = write_salvaged_records(
        scan_archives(spark, str(tmp_path / "warc")), str(tmp_path / "table")
    )
    resolved_df = resolve_revisits(records_df, "page_id", "payload").selectExpr(
        "page_id",
        "url",
        "cast(coalesce(original.payload, payload) as string)",
        "original.page_id as response",
    )
    expected = [
        (page_id, url, html or "", 9 if url in ("u", "w") else None)
        for page_id, url, html in rows
    ]
    expected[5] = (4, "a%20b%0D%0APage-ID:%207", adversarial_html, None)
    assert_same_rows(to_tuples(resolved_df), expected)
    assert gaps_df.count() == 0


def reference_read_warc(data):
    """Yield (type, target URI, payload) for each record of a valid archive, using the stdlib header parser."""
    stream = io.BytesIO(gzip.decompress(data))
    while stream.readline():
        headers = http.client.parse_headers(stream)
        block = stream.read(int(headers["Content-Length"]) + 4)[:-4]
        yield headers["WARC-Type"], headers["WARC-Target-URI"], block.split(
            b"\r\n\r\n", 1
        )[1]


def test_scan_archives_matches_reference_reader(spark, tmp_path):
    rows = [
        (page_id, f"https://example.org/{page_id}", payload.decode())
        for page_id, payload in enumerate(PAYLOADS * 2)
    ]
    write_archives(pages(spark, rows), str(tmp_path / "warc"))
    expected = [
        entry
        for path in tmp_path.glob("warc/*.warc.gz")
        for entry in reference_read_warc(path.read_bytes())
    ]
    result_df = scan_archives(spark, str(tmp_path / "warc")).select(
        "record_type", "url", "payload"
    )
    assert len(expected) == 10 and sorted(to_tuples(result_df)) == sorted(expected)


def test_salvages_file_corrupted_in_place_and_logs_gap(spark, tmp_path, caplog):
    rows = [
        (page_id, "u", payload.decode()) for page_id, payload in enumerate(PAYLOADS * 4)
    ]
    write_archives(pages(spark, rows), str(tmp_path / "warc"))
    path = max(
        (tmp_path / "warc").glob("*.warc.gz"), key=lambda path: path.stat().st_size
    )
    data = path.read_bytes()
    path.write_bytes(data := data[:100] + bytes(9) + data[109:])

    records_df, gaps_df = write_salvaged_records(
        scan_archives(spark, str(tmp_path / "warc")), str(tmp_path / "table")
    )
    [(archive, start, end, reason, content)] = to_tuples(gaps_df)
    assert (
        records_df.count() == 19
        and archive.endswith(path.name)
        and "bad_gzip" in caplog.text
    )
    assert (start, reason, content) == (0, "bad_gzip", data[:end])

    path.rename(path.with_name("50% of é.warc.gz"))
    whole_file_df, streamed_df = (
        scan_archives(spark, str(tmp_path / "warc"), size) for size in (2**27, 0)
    )
    assert_same_rows(to_tuples(streamed_df), to_tuples(whole_file_df))


def test_empty_table(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "warc"))
    assert scan_archives(spark, str(tmp_path / "warc")).count() == 0


def test_sample_pages_match_sql_spec(spark, small_fleet):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_fleet}/pages.parquet").create_view("pages")
        expected = connection.sql(load_sql_spec("archived_pages")).to_arrow_table()
    assert_same_table(archived_pages(spark, small_fleet), expected)
