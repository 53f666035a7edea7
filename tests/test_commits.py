"""Tests that batch commits are atomic, exactly-once and timely, with driver overhead independent of file count."""

import threading
from dataclasses import replace

import pytest
from py4j.java_gateway import GatewayClient
from pyspark.sql.functions import lit, nullif

from hostlake.catalog import JOURNAL_SOURCE
from hostlake.operators.parsing import ParseResult
from hostlake.plans.ingest.batch import ingest
from hostlake.plans.lake.upkeep import compact_table
from hostlake.schemas import JOURNAL, JOURNAL_RAW
from hostlake.sources import files
from hostlake.sources.lake import LakeTable, ConcurrentWriteError
from hostlake.streaming.pipeline import Pipeline, PipelineFailedError
from hostlake.streaming.settings import SourceSettings
from tests.comparing import to_tuples
from tests.rows import (
    NOON,
    at,
    export_line,
    journal,
    make_raw_journal_df,
    make_journal_record,
)
from tests.streams import (
    FileStreamInput,
    eventually,
    files_listed,
    delete_last_commit,
    make_settings,
)

NOON_PARTITION = "date=2025-03-10/hour=12"
SOURCE_WITHOUT_FAILURE_COUNTS = replace(JOURNAL_SOURCE, is_failure=None)
WRITE_MODES = {"direct": SourceSettings(), "staged": SourceSettings(poll_seconds=60)}
PARAMETRIZE_WRITE_MODES = pytest.mark.parametrize(
    "own", WRITE_MODES.values(), ids=WRITE_MODES
)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamInput(spark, tmp_path / "lines", JOURNAL_RAW)


def lines(*seqnums):
    return [
        (seqnum, "h", NOON, export_line(seqnum) if seqnum else "{torn")
        for seqnum in seqnums
    ]


def collect_seqnums(df):
    return sorted(seqnum for (seqnum,) in to_tuples(df.select("seqnum")))


def stored(spark, settings):
    quarantine_df = JOURNAL_SOURCE.quarantine(spark, settings.data_dir).read()
    return (
        collect_seqnums(JOURNAL_SOURCE.table(spark, settings.data_dir).read()),
        quarantine_df.count(),
    )


def count_calls_during(monkeypatch, target, name, action, thread=None):
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        is_gc_command = str(args[1]).startswith("m\n")
        calls.append(not is_gc_command and thread in (None, threading.current_thread()))
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(target, name, spy)
        action()
    return sum(calls)


@PARAMETRIZE_WRITE_MODES
def test_filesystem_calls_do_not_grow_with_batch_file_count(
    spark, tmp_path, monkeypatch, inbox, own
):
    inbox.land(
        [(seqnum, "h", NOON, export_line(seqnum, 600 * seqnum)) for seqnum in range(60)]
    )
    call_counts = []
    for max_rows in (1000, 1):
        settings = make_settings(
            tmp_path / str(max_rows), journal=replace(own, max_rows=max_rows)
        )
        pipeline = Pipeline(spark, settings).register(
            SOURCE_WITHOUT_FAILURE_COUNTS, inbox.stream
        )
        call_counts.append(
            count_calls_during(monkeypatch, files, "_locate", pipeline.drain)
        )
    assert [
        len(list(tmp_path.glob(f"{max_rows}/data/**/*.parquet")))
        for max_rows in (1000, 1)
    ] == [10, 60]
    assert call_counts[0] == call_counts[1] < 20


def test_small_partition_is_coalesced_into_one_file(spark, tmp_path, inbox):
    for seqnum in range(1, 7):
        inbox.land(lines(seqnum))
    Pipeline(spark, make_settings(tmp_path)).register(
        SOURCE_WITHOUT_FAILURE_COUNTS, inbox.stream
    ).drain()
    assert len(list(tmp_path.glob("data/**/*.parquet"))) == 1


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    inbox = FileStreamInput(session, tmp_path / "lines", JOURNAL_RAW)
    for _ in range(6):
        inbox.land(lines(*range(1, 200)))
    Pipeline(session, make_settings(tmp_path)).register(
        SOURCE_WITHOUT_FAILURE_COUNTS, inbox.stream
    ).drain()
    assert (
        len({path.name.split("-")[1] for path in tmp_path.glob("data/**/*.parquet")})
        == 6
    )


def test_read_py4j_calls_do_not_grow_with_file_or_partition_count(
    spark, tmp_path, monkeypatch
):
    call_counts = []
    for num_rows in (4, 80):
        table = LakeTable(
            spark,
            str(tmp_path / str(num_rows)),
            "journal",
            JOURNAL,
            max_rows_per_file=1,
        )
        table.append(
            journal(
                spark,
                [
                    make_journal_record(seqnum, 1800 * seqnum)
                    for seqnum in range(num_rows)
                ],
            )
        )
        calls_before = count_calls_during(
            monkeypatch,
            GatewayClient,
            "send_command",
            table.read,
            threading.current_thread(),
        )
        table.rewrite([NOON_PARTITION], lambda df: df)
        calls_after = count_calls_during(
            monkeypatch,
            GatewayClient,
            "send_command",
            table.read,
            threading.current_thread(),
        )
        call_counts.append((calls_before, calls_after))
        assert table.read().count() == num_rows and 0 < calls_after < 1.2 * calls_before
    assert call_counts[0] == call_counts[1]


def test_partition_pruning_still_applies_after_rewrite(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path), "journal", JOURNAL, max_rows_per_file=1)
    table.append(
        journal(
            spark, [make_journal_record(seqnum, 900 * seqnum) for seqnum in range(60)]
        )
    )
    for expected_files in (4, 1):
        for read in (
            lambda: table.read_range(at(0), at(3599), True),
            lambda: table.read().where("hour = '12'"),
        ):
            with files_listed(spark) as listed:
                assert collect_seqnums(read()) == [0, 1, 2, 3]
            assert listed == [expected_files]
        table.rewrite([NOON_PARTITION, "date=2025-03-10/hour=14"], lambda df: df)


def test_reads_and_appends_use_relocated_partitions_after_catalog_reset(
    spark, tmp_path
):
    data_dir = str(tmp_path / "it's 100% odd")
    table = ingest(
        JOURNAL_SOURCE,
        make_raw_journal_df(spark, [export_line(1), export_line(2)]),
        data_dir,
    )
    table.rewrite([NOON_PARTITION], lambda df: df.where("seqnum = 2"))
    for entry in spark.sql("SHOW TABLES LIKE 'hostlake_*'").collect():
        spark.sql(f"DROP TABLE {entry.tableName}")
    ingest(
        JOURNAL_SOURCE,
        make_raw_journal_df(spark, [export_line(3), export_line(4, 3600), "{torn"]),
        data_dir,
    )
    assert collect_seqnums(table.read()) == [2, 3, 4]
    assert table.changed_folders() == {NOON_PARTITION: 2, "date=2025-03-10/hour=13": 1}
    assert to_tuples(
        JOURNAL_SOURCE.quarantine(spark, data_dir).read().select("line")
    ) == [("{torn",)]


@PARAMETRIZE_WRITE_MODES
def test_task_failure_commits_neither_rows_nor_rejects(spark, tmp_path, inbox, own):
    def parse_with_null_cursor(raw_df):
        parsed_df = JOURNAL_SOURCE.parse(raw_df).together()
        return ParseResult.of(
            parsed_df.withColumn("cursor", nullif("cursor", lit("c3")))
        )

    settings = replace(make_settings(tmp_path, journal=own), attempts=1)
    for seqnum in range(4):
        inbox.land(lines(seqnum))
    with pytest.raises(PipelineFailedError):
        Pipeline(spark, settings).register(
            replace(SOURCE_WITHOUT_FAILURE_COUNTS, parse=parse_with_null_cursor),
            inbox.stream,
        ).drain()
    assert stored(spark, settings) == ([], 0)
    Pipeline(spark, settings).register(
        SOURCE_WITHOUT_FAILURE_COUNTS, inbox.stream
    ).drain()
    assert stored(spark, settings) == ([1, 2, 3], 1)


def test_crash_before_checkpoint_commit_writes_no_duplicates_and_still_runs_callback(
    spark, tmp_path, inbox
):
    settings = make_settings(tmp_path)
    callback_seqnums = []
    inbox.land(lines(0, 1))
    Pipeline(spark, settings).register(
        SOURCE_WITHOUT_FAILURE_COUNTS, inbox.stream
    ).drain()
    delete_last_commit(tmp_path / "state/streams/journal/sink")
    Pipeline(spark, settings).register(
        SOURCE_WITHOUT_FAILURE_COUNTS,
        inbox.stream,
        lambda df, _: callback_seqnums.extend(collect_seqnums(df)),
    ).drain()
    assert stored(spark, settings) == ([1], 1) and callback_seqnums == [1]


@pytest.mark.parametrize("attempts", [1, 2], ids=["new run", "same run"])
def test_batch_replayed_after_staging_is_written_exactly_once(
    spark, tmp_path, monkeypatch, inbox, attempts
):
    settings = replace(
        make_settings(tmp_path, journal=SourceSettings(poll_seconds=60)),
        attempts=attempts,
    )
    pending_errors = [OSError("made-up fault")]
    inbox.land(lines(0, 1, 2))
    pipeline = Pipeline(spark, settings).register(
        SOURCE_WITHOUT_FAILURE_COUNTS, inbox.stream
    )
    original_stage = pipeline._runners["journal"]._stage

    def stage_and_fail(*args):
        original_stage(*args)
        if pending_errors:
            raise pending_errors.pop()

    monkeypatch.setattr(pipeline._runners["journal"], "_stage", stage_and_fail)
    pipeline.follow()
    eventually(lambda: pipeline.errors or pipeline.progress["journal"]["rows"])
    pipeline.stop()
    inbox.land(lines(3))
    Pipeline(spark, settings).register(
        SOURCE_WITHOUT_FAILURE_COUNTS, inbox.stream
    ).drain()
    assert not pending_errors and stored(spark, settings) == ([1, 2, 3], 1)
    assert len(list(tmp_path.glob("state/streams/journal/staged/*"))) == (attempts == 1)


def test_staged_rows_are_flushed_at_max_rows(spark, tmp_path, inbox):
    settings = make_settings(
        tmp_path,
        journal=SourceSettings(max_rows=3, max_age_seconds=10**6, poll_seconds=0.1),
    )
    pipeline = Pipeline(spark, settings).register(
        SOURCE_WITHOUT_FAILURE_COUNTS, inbox.stream
    )
    pipeline.follow()
    try:
        inbox.land(lines(0, 1, 2))
        eventually((tmp_path / "state/streams/journal/staging/commits/0").exists)
        assert stored(spark, settings) == ([], 0)
        inbox.land(lines(3))
        eventually(lambda: pipeline.progress["journal"] == {"rows": 3, "rejects": 1})
        inbox.land(lines(4))
    finally:
        pipeline.stop()
    assert stored(spark, settings) == ([1, 2, 3, 4], 1)
    assert len(list(tmp_path.glob("data/**/source=journal/**/*.parquet"))) == 2
    assert not list(tmp_path.glob("state/streams/journal/staged/*"))


def test_staged_rows_are_flushed_at_max_age(spark, tmp_path, inbox):
    settings = make_settings(
        tmp_path, journal=SourceSettings(max_age_seconds=1, poll_seconds=0.1)
    )
    pipeline = Pipeline(spark, settings).register(
        SOURCE_WITHOUT_FAILURE_COUNTS, inbox.stream
    )
    inbox.land(lines(1))
    pipeline.follow()
    try:
        pipeline.await_flush()
        assert stored(spark, settings) == ([1], 0)
    finally:
        pipeline.stop()


def test_enabling_staging_on_existing_checkpoint_fails(spark, tmp_path, inbox):
    Pipeline(spark, make_settings(tmp_path)).register(
        SOURCE_WITHOUT_FAILURE_COUNTS, inbox.stream
    ).drain()
    staged_pipeline = Pipeline(
        spark, make_settings(tmp_path, journal=SourceSettings(poll_seconds=1))
    )
    with pytest.raises(PipelineFailedError):
        staged_pipeline.register(SOURCE_WITHOUT_FAILURE_COUNTS, inbox.stream).drain()
    assert "without staging" in str(staged_pipeline.errors["journal"])


def test_batch_streamed_during_rewrite_is_preserved(spark, tmp_path, inbox):
    settings = make_settings(tmp_path, journal=SourceSettings(max_age_seconds=0.2))
    table = JOURNAL_SOURCE.table(spark, settings.data_dir)
    pipeline = Pipeline(spark, settings).register(
        SOURCE_WITHOUT_FAILURE_COUNTS, inbox.stream
    )

    def send_and_wait(*seqnums):
        inbox.land(lines(*seqnums))
        eventually(lambda: pipeline.progress["journal"]["rows"] == seqnums[-1])

    pipeline.follow()
    try:
        send_and_wait(1, 2)
        table.rewrite(
            [NOON_PARTITION], lambda df: send_and_wait(3) or df.where("seqnum = 2")
        )
    finally:
        pipeline.stop()
    assert collect_seqnums(table.read()) == [2, 3]
    assert compact_table(table) == {NOON_PARTITION} and collect_seqnums(
        table.read()
    ) == [2, 3]


def test_append_outside_declared_partitions_raises(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path), "journal", JOURNAL)
    table.replace(journal(spark, [make_journal_record(1)]))
    table.append(journal(spark, [make_journal_record(2)]), within=[NOON_PARTITION])
    with pytest.raises(ConcurrentWriteError, match="hour=12"):
        table.append(journal(spark, [make_journal_record(3)]), within=[])
    assert collect_seqnums(table.read()) == [1, 2]


def test_concurrent_append_rolls_back_rewrite(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path), "journal", JOURNAL)
    table.append(journal(spark, [make_journal_record(1)]))
    with pytest.raises(ConcurrentWriteError, match="taken back"):
        table.replace(
            journal(spark, [make_journal_record(5)]),
            [NOON_PARTITION],
            lambda _: table.append(journal(spark, [make_journal_record(2)])),
        )
    assert collect_seqnums(table.read()) == [1, 2]


@pytest.mark.parametrize("seconds", [0, 3600])
def test_append_detects_concurrent_rewrite_of_target_partition(
    spark, tmp_path, monkeypatch, seconds
):
    table = LakeTable(spark, str(tmp_path), "journal", JOURNAL)
    original_filed = LakeTable._filed
    table.append(journal(spark, [make_journal_record(1)]))

    def rewrite_then_delegate(*args):
        table.rewrite([NOON_PARTITION], lambda df: df)
        return original_filed(*args)

    monkeypatch.setattr(LakeTable, "_filed", rewrite_then_delegate)
    if seconds:
        table.append(journal(spark, [make_journal_record(2, seconds)]))
        assert collect_seqnums(table.read()) == [1, 2]
    else:
        with pytest.raises(ConcurrentWriteError, match="hour=12"):
            table.append(journal(spark, [make_journal_record(2)]))
