"""Tests for lake tables, versioned tables and the landing zone readers."""

import gzip
import json
import os
import shutil
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import StructType

from hostlake.operators.cpu import parse_snapshots
from hostlake.operators.journal import parse_lines
from hostlake.plans.ingest.layout import store_in_host_layout
from hostlake.plans.lake.imports import import_host_folder
from hostlake.plans.quality.lines import compute_landing_lag
from hostlake.schemas import CPU, JOURNAL
from hostlake.session import create_work_dir
from hostlake.sources import files
from hostlake.sources.lake import LakeTable, ConcurrentWriteError
from hostlake.sources.landing import read_cpu_snapshots, read_journal_exports
from hostlake.sources.layout import SchemaMismatchError
from hostlake.sources.versioned import VersionedTable
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import (
    EPOCH,
    VALID_STAT,
    make_arrow_table,
    at,
    export_line,
    make_df,
    journal,
    make_journal_record,
    sample,
)


@pytest.fixture
def table(spark, tmp_path):
    return LakeTable(spark, str(tmp_path), "journal", JOURNAL, max_rows_per_file=3)


def collect_seqnums(df):
    return sorted(seqnum for (seqnum,) in to_tuples(df.select("seqnum")))


def test_rows_round_trip_through_hourly_partitions(spark, table):
    df = journal(
        spark,
        [
            make_journal_record(
                1, -7 * 3600 + 0.000001, message="a\x00\ufffd", pid=2**40
            ),
            make_journal_record(2, 12 * 3600),
        ],
    )
    table.append(df)
    first, second = to_tuples(df)
    assert_same_rows(
        to_tuples(table.read()),
        [(*first, "2025-03-10", "05"), (*second, "2025-03-11", "00")],
    )


def test_files_use_zstd_and_microsecond_timestamps_and_respect_row_limit(
    spark, table, tmp_path
):
    table.append(journal(spark, [make_journal_record(seqnum) for seqnum in range(7)]))
    parquet_files = [
        pq.ParquetFile(path)
        for path in tmp_path.glob("source=journal/date=2025-03-10/hour=12/*.parquet")
    ]
    assert sorted(file.metadata.num_rows for file in parquet_files) == [1, 3, 3]
    assert {
        file.metadata.row_group(0).column(0).compression for file in parquet_files
    } == {"ZSTD"}
    assert parquet_files[0].schema_arrow.field("ts").type == pa.timestamp("us", "UTC")


def test_append_rejects_schema_mismatch(spark, table):
    df = journal(spark, [make_journal_record(1)])
    for mismatched_df in (
        df.drop("fields"),
        df.withColumn("seqnum", col("seqnum").cast("string")),
    ):
        with pytest.raises(SchemaMismatchError):
            table.append(mismatched_df)


def test_append_with_null_in_required_column_commits_nothing(spark, table):
    with pytest.raises(PySparkException, match="required column cursor"):
        table.append(
            journal(
                spark, [make_journal_record(1), make_journal_record(2, cursor=None)]
            )
        )
    assert table.read().isEmpty()


def test_temp_files_are_ignored_and_left_in_place(spark, table, tmp_path):
    table.append(journal(spark, [make_journal_record(1)]))
    committed_file = next(tmp_path.rglob("*.parquet"))
    committed_file.with_name("whole.parquet.tmp").write_bytes(
        committed_file.read_bytes()
    )
    committed_file.with_name("torn.parquet.tmp").write_bytes(
        committed_file.read_bytes()[:40]
    )
    assert collect_seqnums(table.read()) == [1]
    assert len(list(tmp_path.rglob("*.tmp"))) == 2


def test_append_does_not_commit_task_output_from_killed_write(spark, table, tmp_path):
    staging_dir = (
        tmp_path
        / "source=journal/_temporary/0/task_1_0001_m_000000/date=2025-03-10/hour=12"
    )
    staging_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(JOURNAL, [make_journal_record(1)]),
        staging_dir / "part-0.parquet",
    )
    table.append(journal(spark, [make_journal_record(1)]))
    assert collect_seqnums(table.read()) == [1]


def test_read_range_filters_by_event_time_unless_partitions_are_declared_exact(
    spark, table
):
    df = journal(
        spark,
        [make_journal_record(seconds, seconds) for seconds in (3599, 3600, 7199, 7200)],
    )
    table.append(df.withColumn("first_ts", lit(at(0))), folder_time="first_ts")
    assert collect_seqnums(table.read_range(at(3600), at(7200))) == [3600, 7199]
    assert (
        collect_seqnums(table.read_range(at(3600), at(7200), exact_folders=True)) == []
    )


@pytest.mark.parametrize("levels", ["date=1970-01-01/hour=00", ""])
def test_nanosecond_timestamps_are_floored_before_and_after_epoch(
    spark, tmp_path, levels
):
    samples = make_arrow_table(CPU, [sample(0)] * 4)
    timestamps_ns = pa.array([1999, 1000, -1, -1000], pa.timestamp("ns", "UTC"))
    partition_dir = tmp_path / "source=cpu" / levels
    partition_dir.mkdir(parents=True)
    pq.write_table(
        samples.set_column(2, "ts", timestamps_ns), partition_dir / "a.parquet"
    )
    result_df = (
        LakeTable(spark, str(tmp_path), "cpu", CPU).read_nanoseconds().select("ts")
    )
    assert to_tuples(result_df) == [
        (EPOCH + timedelta(microseconds=micros),) for micros in (1, 1, -1, -1)
    ]


def test_import_host_folder_tags_rows_with_host_name(spark, tmp_path):
    samples = make_arrow_table(CPU, [sample(3600)])
    host_tables = {
        "journal": make_arrow_table(JOURNAL, [make_journal_record(1, 3600)]),
        "cpu": samples.set_column(
            2, "ts", samples["ts"].cast(pa.timestamp("ns", "UTC"))
        ),
    }
    for source, arrow_table in host_tables.items():
        partition_dir = tmp_path / f"own/source={source}/date=2025-03-10/hour=12"
        partition_dir.mkdir(parents=True)
        pq.write_table(arrow_table.drop_columns("host"), partition_dir / "a.parquet")
    import_host_folder(spark, "web-1", str(tmp_path / "own"), str(tmp_path / "lake"))
    for source, schema in (("journal", JOURNAL), ("cpu", CPU)):
        imported_df = LakeTable(spark, str(tmp_path / "lake"), source, schema).read()
        assert to_tuples(imported_df.select("host", "ts", "hour")) == [
            ("web-1", at(3600), "13")
        ]


def test_append_to_streaming_file_sink_table_raises(spark, table, tmp_path):
    table.append(journal(spark, [make_journal_record(1)]))
    (tmp_path / "source=journal/_spark_metadata").mkdir()
    with pytest.raises(ConcurrentWriteError):
        table.append(journal(spark, [make_journal_record(2)]))


def test_replace_overwrites_only_given_partitions(spark, tmp_path):
    archive = LakeTable(spark, str(tmp_path), "journal", JOURNAL)
    archive.replace(
        journal(
            spark,
            [
                make_journal_record(1, 0),
                make_journal_record(2, 3600),
                make_journal_record(3, 7200),
            ],
        )
    )
    old_snapshot_df = archive.read()
    archive.replace(
        journal(spark, [make_journal_record(4, 1)]), folders=["date=2025-03-10/hour=13"]
    )
    assert collect_seqnums(archive.read()) == [3, 4]
    assert collect_seqnums(old_snapshot_df) == [1, 2, 3]
    assert sorted(path[-7:] for path in archive.superseded()) == ["hour=12", "hour=13"]


def test_replace_leaves_table_unchanged_if_verification_fails(spark, tmp_path):
    def fail_verification(rewritten_df):
        raise ValueError(f"unhappy with {collect_seqnums(rewritten_df)}")

    archive = LakeTable(spark, str(tmp_path), "journal", JOURNAL)
    archive.replace(journal(spark, [make_journal_record(1)]))
    with pytest.raises(ValueError, match=r"\[2\]"):
        archive.replace(
            journal(spark, [make_journal_record(2)]), verify=fail_verification
        )
    assert collect_seqnums(archive.read()) == [1]


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    schema = StructType.fromDDL("key string, value long")
    table = VersionedTable(spark, str(tmp_path), schema, key=["key"], fold_after=2)
    for version, key in enumerate(["a", None, "a", "b", None]):
        table.upsert(make_df(spark, schema, [(key, version)]), version)
        table.upsert(make_df(spark, schema, [("retry", -1)]), version)
    assert_same_rows(to_tuples(table.read()), [("a", 2), ("b", 3), (None, 4)])
    assert_same_rows(to_tuples(table.read(before=4)), [("a", 2), ("b", 3), (None, 1)])
    assert len(table.superseded()) == 2


def test_failed_write_keeps_previous_version_readable_and_can_be_retried(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), StructType.fromDDL("id long"))
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).where(assert_true(col("id") < 8).isNull()), version=1
        )
    assert to_tuples(table.read()) == [(0,)]
    table.replace(spark.range(5, 6), version=1)
    assert to_tuples(table.read()) == [(5,)]


def test_journal_exports_derive_host_from_path(spark, tmp_path):
    (tmp_path / "host=a/2025").mkdir(parents=True)
    (tmp_path / "host=büro+1 x").mkdir()
    (tmp_path / "host=a/2025/1.jsonl").write_text("one\r\ntwo")
    (tmp_path / "host=a/2.jsonl.tmp").write_text("still uploading")
    (tmp_path / "host=büro+1 x/1.json.gz").write_bytes(gzip.compress(b"three\n"))
    lines_df = read_journal_exports(
        spark, str(tmp_path), create_work_dir(spark, "data")
    ).select("host", "line")
    assert_same_rows(
        to_tuples(lines_df), [("a", "one"), ("a", "two"), ("büro+1 x", "three")]
    )


def test_malformed_snapshot_is_quarantined_with_raw_text(spark, tmp_path):
    valid_snapshot = json.dumps(
        {"boot_id": "b\n", "ts": "2025-03-10T12:00:00.000001Z", "stat": VALID_STAT}
    )
    (tmp_path / "host=a").mkdir()
    (tmp_path / "host=a/1.jsonl").write_text(
        f"{valid_snapshot}\n\n{valid_snapshot[:-20]}\n"
    )
    parsed_df, rejects_df = parse_snapshots(read_cpu_snapshots(spark, str(tmp_path)))
    assert to_tuples(parsed_df.select("host", "boot_id", "ts", "cpu")) == [
        ("a", "b", at(1e-6), cpu) for cpu in ("all", "0")
    ]
    assert to_tuples(rejects_df.select("stat", "reject_reason")) == [
        (valid_snapshot[:-20], "bad_envelope")
    ]


def test_every_completed_file_is_ingested_or_quarantined(spark, tmp_path):
    (tmp_path / "host=a").mkdir()
    completed_files = [
        "host=a/1.ndjson",
        "host=a/2.log",
        "host=a/tmp",
        "host=a/x.bmp",
        "host=a/3.tmp.txt",
    ]
    for seqnum, name in enumerate(
        [*completed_files, "stray.jsonl", "host=a/4.tmp", "host=a/.hidden"]
    ):
        (tmp_path / name).write_bytes(export_line(seqnum).replace(", ", ",\r").encode())
    parsed_df, rejects_df = parse_lines(
        read_journal_exports(spark, str(tmp_path), create_work_dir(spark, "data"))
    )
    assert collect_seqnums(parsed_df) == [0, 1, 2, 3, 4]
    assert to_tuples(rejects_df.select("host", "reject_reason")) == [(None, "no_host")]


def test_line_ids_follow_arrival_order_regardless_of_input_splits(spark, tmp_path):
    host_dir = tmp_path / "landing/host=a"
    host_dir.mkdir(parents=True)
    input_files = [
        ("z", 100, [0, 0, 0]),
        ("a", 200, range(1, 300)),
        ("b", 200, range(300, 310)),
    ]
    for name, mtime, seqnums in input_files:
        (host_dir / name).write_text("\n".join(map(export_line, seqnums)))
        os.utime(host_dir / name, (mtime, mtime))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    unsplit_df, split_df = (
        read_journal_exports(
            session, str(host_dir.parent), create_work_dir(spark, "data")
        )
        for session in (spark, small_split_session)
    )

    assert (
        sorted(to_tuples(split_df)) == sorted(to_tuples(unsplit_df))
        and split_df.rdd.getNumPartitions() > 5
    )
    assert [row[3] for row in sorted(to_tuples(split_df))] == [
        export_line(n) for *_, file_seqnums in input_files for n in file_seqnums
    ]
    assert to_tuples(compute_landing_lag(split_df).select("lines", "out_of_order")) == [
        (312, 0)
    ]
    assert (
        store_in_host_layout(parse_lines(unsplit_df).rows, str(tmp_path / "data"))
        .read()
        .count()
        == 312
    )


def test_latest_version_lookup_uses_constant_number_of_listings(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), StructType.fromDDL("id long"))
    calls = []
    list_names = files.list_names
    table.append(spark.range(1))
    first_version_dir = next(tmp_path.rglob("_SUCCESS")).parent
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: calls.append(names := list_names(*args)) or names,
    )

    table.append(spark.range(1), 1)
    baseline_call_count = len(calls)
    for version in range(2, 1050):
        shutil.copytree(
            first_version_dir,
            tmp_path
            / f"00/00/00/{version // 100:02d}/{version % 100:02d}-{version}-copy",
        )
    table.append(spark.range(1), 1050)
    assert (
        len(calls) == 2 * baseline_call_count
        and max(map(len, calls)) <= 100
        and table.latest_version() == 1050
    )


def test_compaction_does_not_rewrite_old_versions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), StructType.fromDDL("id long"), key=["id"], fold_after=3
    )
    table.replace(spark.range(1000), 100)
    for version in range(101, 108):
        table.upsert(spark.range(version * 10, version * 10 + 1), version)
    assert table.read().count() == 1007 and to_tuples(table.changes(107)) == [(1070,)]
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 1030
    )
