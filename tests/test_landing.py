"""Tests for line ID assignment, manifest-based file discovery and multiline records. Corrupt inputs are synthetic."""

import gzip
import json
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from hostlake.catalog import JOURNAL_SOURCE
from hostlake.operators.journal import parse_lines
from hostlake.plans.ingest.batch import ingest
from hostlake.plans.ingest.repair import JournalRepairs
from hostlake.sources.landing import (
    allocate_load_id,
    to_raw_journal_lines,
    read_landed_text,
    read_journal_exports,
)
from hostlake.streaming.ingest import landing_pipeline, trace_lines
from hostlake.streaming.settings import SourceSettings
from tests.comparing import to_tuples
from tests.rows import ABSENT, VALID_STAT, export_line
from tests.streams import with_read_counter, make_settings

SNAPSHOT = json.dumps(
    {"boot_id": "b", "ts": "2025-03-10T12:00:00Z", "stat": VALID_STAT}
)


def land(tmp_path, relative_path, text):
    path = tmp_path / "landing" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if relative_path.endswith(".gz") else text.encode()
    )
    return path


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def session_without_broadcasts(spark):
    """Create a session that simulates large inputs: small splits, no auto-broadcast and no partition coalescing."""
    session = session_with_split_size(spark, 30_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def max_rows_per_partition(df):
    return (
        df.groupBy(spark_partition_id())
        .agg(count("line_id").alias("ids"))
        .agg(F.max("ids"))
        .first()[0]
    )


def test_compressed_file_lines_are_distributed_across_partitions(spark, tmp_path):
    land(tmp_path, "host=a/1.log.gz", "\n".join(map(str, range(20_000))))
    lines_df = to_raw_journal_lines(
        read_landed_text(session_without_broadcasts(spark), str(tmp_path / "landing")),
        load=0,
    )
    assert max_rows_per_partition(lines_df) < 10_000
    assert sorted(to_tuples(lines_df.select("line_id", "line"))) == [
        (number + 1, str(number)) for number in range(20_000)
    ]


def test_files_are_read_once_and_line_ids_are_stable_after_split_size_change(
    spark, tmp_path, monkeypatch
):
    land(tmp_path, "host=a/1.log", "\n".join(map(str, range(4000))))
    session = session_with_split_size(spark, 1500)
    text_df, read_counter = with_read_counter(
        read_landed_text(session, str(tmp_path / "landing"))
    )
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.delattr(type(text_df), action)
        lines_df = to_raw_journal_lines(text_df, load=0)
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    assert sorted(to_tuples(lines_df.select("line_id", "line"))) == [
        (number + 1, str(number)) for number in range(4000)
    ]
    assert read_counter.value == 4000


def test_line_ids_are_unique_across_batch_and_streaming_loads(spark, tmp_path):
    land(
        tmp_path,
        "host=a/1.log",
        export_line(__CURSOR="s=0a;i=1f;b=b;m=2;t=0;x=4", __SEQNUM=ABSENT),
    )
    settings = make_settings(
        tmp_path, journal=SourceSettings(landing_dir=str(tmp_path / "landing"))
    )
    for _ in range(2):
        lines_df = read_journal_exports(
            spark, str(tmp_path / "landing"), settings.data_dir
        )
        table = ingest(JOURNAL_SOURCE, lines_df, settings.data_dir)
    landing_pipeline(spark, settings).drain()
    JournalRepairs(spark, settings.data_dir).run()
    assert sorted(to_tuples(table.read().select("line_id"))) == [
        (load_id * 2**36 + 1,) for load_id in (1, 2, 3)
    ]


def test_retry_reuses_load_id(spark, tmp_path):
    idempotency_keys = ["a", "a", None, None, *"bcdefg", "g"]
    assert [
        allocate_load_id(spark, str(tmp_path), key) for key in idempotency_keys
    ] == [1, 1, *range(2, 10), 9]


def reference_decode_sequence(text):
    """Decode the leading JSON objects and nulls in the text and return them with the unparsed remainder."""
    values, decoder = [], json.JSONDecoder()
    while text := text.lstrip(" \t\r\n"):
        try:
            value, end = decoder.raw_decode(text)
        except ValueError:
            break
        if not isinstance(value, dict | None):
            break
        values, text = [*values, value], text[end:]
    return values, text


def read_sequence_lines(session, tmp_path):
    return sorted(
        to_tuples(
            to_raw_journal_lines(
                read_landed_text(session, str(tmp_path / "landing"), "sequence"),
                0,
                "sequence",
            )
        )
    )


def generate_edge_case_sequence(rng, num_records):
    edge_case_strings = [
        "",
        "{",
        '}{"',
        '{"a',
        "\\",
        '\\"{"',
        ",",
        ":",
        "]",
        "}",
        " ",
        "é{\n",
        '":{"',
    ]

    def generate_value(depth):
        kind = rng.randrange(5) if depth < 3 else 0
        if kind == 4 or not depth:
            return {
                rng.choice([*edge_case_strings, *"abcdefgh"]): generate_value(depth + 1)
                for _ in range(rng.randrange(4))
            }
        return (
            [generate_value(depth + 1) for _ in range(3)]
            if kind == 3
            else rng.choice([*edge_case_strings, 1.5, None])
        )

    values = [
        generate_value(0) if rng.random() < 0.95 else None for _ in range(num_records)
    ]
    serialized = (
        json.dumps(item, indent=rng.choice([None, 0, 2]), ensure_ascii=False)
        for item in values
    )
    return "".join(
        rng.choice(["", "", " ", "\n", "\r\n\t"]) + text for text in serialized
    )


def test_record_can_span_splits_and_corrupt_file_does_not_affect_next_file(
    spark, tmp_path
):
    large_record = export_line(2, MESSAGE="{ }" * 20_000, NESTED=[{"a": "b"}] * 2000)
    land(
        tmp_path,
        "host=a/1",
        f"{export_line(1)}{{}}{large_record} junk {export_line(3)}",
    )
    land(tmp_path, "host=a/2", export_line(4).replace(",", ",\n"))
    lines_df = read_journal_exports(
        session_with_split_size(spark, 9000),
        str(tmp_path / "landing"),
        str(tmp_path / "data"),
        "sequence",
    )
    assert sorted(to_tuples(parse_lines(lines_df).rejects.select("line"))) == [
        (f"junk {export_line(3)}",),
        ("{}",),
    ]
    ingest(JOURNAL_SOURCE, lines_df, str(tmp_path / "data"))
    lineage_df = (
        trace_lines(spark, str(tmp_path / "data"))
        .sort("place")
        .select("reject_reason", "seqnum")
    )
    assert to_tuples(lineage_df) == [
        (None, 1),
        ("bad_ts", None),
        (None, 2),
        ("malformed_json", None),
        (None, 4),
    ]
