"""Tests for the streaming monitors, with a query restart between input batches."""

from collections import defaultdict
from itertools import count

import pytest

from hostlake.schemas import CPU_LAKE, CPU_RAW, JOURNAL, SOURCE_EVENTS
from hostlake.sources.lake import LakeTable
from hostlake.streaming.alerts import AlertSink, watch_alerts
from hostlake.streaming.dedup import append_new_records, store_once
from hostlake.streaming.monitors import (
    watch_last_seen,
    watch_new_errors,
    watch_sessions,
)
from hostlake.streaming.pairing import watch_errors_with_samples
from hostlake.streaming.queries import batch_writer, run_until_caught_up, start
from hostlake.streaming.trips import watch_trips
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import VALID_STAT, at, journal, make_journal_record, sample
from tests.streams import FileStreamInput


def run_monitor_on_batches(spark, tmp_path, job, schema, *batches, **options):
    stream_input = FileStreamInput(spark, tmp_path / "inbox", schema)
    for batch in batches:
        stream_input.land(batch)
        monitor = run_until_caught_up(
            lambda: job(stream_input.stream, str(tmp_path / "job"), **options)
        )
    return monitor


def test_batch_writer_skips_empty_batches(spark, tmp_path):
    stream_input = FileStreamInput(spark, tmp_path / "inbox", JOURNAL)
    sink_calls = []
    for batch in ([], [make_journal_record(1)]):
        stream_input.land(batch)
        writer = batch_writer(
            stream_input.stream,
            lambda batch_df, batch_id: sink_calls.append((batch_id, batch_df.count())),
        )
        start(writer, str(tmp_path / "checkpoint")).awaitTermination()
    assert sink_calls == [(1, 1)]


@pytest.mark.parametrize("after_totals", [False, True])
def test_failed_batch_is_retried_and_counted_once(spark, tmp_path, after_totals):
    class FlakyAlertSink(AlertSink):
        failed = False

        def add_to_totals(self, batch_df, batch_id):
            should_fail = batch_id == 1 and not self.failed
            if after_totals or not should_fail:
                super().add_to_totals(batch_df, batch_id)
            if should_fail:
                self.failed = True
                raise OSError("made-up fault")

    sink = FlakyAlertSink(spark, str(tmp_path / "sink"))
    batches = [make_journal_record(1, 9, priority=3)], [
        make_journal_record(2, priority=0),
        make_journal_record(2, priority=0),
        make_journal_record(3),
    ]
    monitor = run_monitor_on_batches(
        spark, tmp_path, watch_alerts, JOURNAL, *batches, sink=sink
    )
    assert sink.failed
    assert to_tuples(monitor.read()) == [("h", 4, at(9), 3)]


def test_drops_duplicates_but_keeps_unseen_late_records(spark, tmp_path):
    batches = [make_journal_record(9), make_journal_record(9)], [
        make_journal_record(9),
        make_journal_record(1, -(10**9)),
        make_journal_record(9, host="other"),
    ]
    monitor = run_monitor_on_batches(spark, tmp_path, store_once, JOURNAL, *batches)
    append_new_records(
        LakeTable(spark, str(tmp_path / "job"), "journal", JOURNAL),
        journal(spark, batches[1]),
    )
    assert_same_rows(
        to_tuples(monitor.read().select("host", "seqnum")),
        [("h", 1), ("h", 9), ("other", 9)],
    )


def test_late_record_merges_two_sessions(spark, tmp_path):
    batches = [
        make_journal_record(1, 0),
        make_journal_record(3, 600),
        make_journal_record(4, 90_000),
    ], [make_journal_record(2, 300, priority=2)]
    sessions_df = run_monitor_on_batches(
        spark, tmp_path, watch_sessions, JOURNAL, *batches
    ).read()
    assert_same_rows(
        to_tuples(sessions_df),
        [("h", at(0), at(600), 3, 1), ("h", at(90_000), at(90_000), 1, 0)],
    )


def test_late_event_is_counted_without_overwriting_latest_event(spark, tmp_path):
    batches = [(1, "h", None, at(5), None)], [(2, "h", None, at(0), "older")]
    status_df = run_monitor_on_batches(
        spark, tmp_path, watch_last_seen, SOURCE_EVENTS, *batches
    ).read()
    assert to_tuples(status_df) == [("h", None, 2, at(5), 1, None)]


@pytest.mark.parametrize(
    ("job", "last"), [(watch_sessions, "end_ts"), (watch_new_errors, "last_ts")]
)
def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(
    spark, tmp_path, job, last
):
    stream_input = FileStreamInput(spark, tmp_path / "inbox", JOURNAL)
    for batch_id in range(3):
        stream_input.land(
            [make_journal_record(batch_id, batch_id, priority=3, message="disk full")]
        )
        monitor = run_until_caught_up(
            lambda: job(stream_input.stream, str(tmp_path / "job")), attempts=1
        )
        for commit_file in (tmp_path / "job/checkpoint/commits").glob(f"*{batch_id}*"):
            commit_file.unlink()
    result = monitor.read().toArrow().to_pylist()
    assert [(row[last], row.get("records", 3)) for row in result] == [(at(2), 3)]


def test_late_error_updates_first_ts_without_duplicate_notification(spark, tmp_path):
    first_batch = [make_journal_record(5, 50, priority=3, message="disk 5 full")]
    second_batch = [
        make_journal_record(1, 10, priority=3, message="disk 1 full"),
        make_journal_record(6, 60, priority=3, message=""),
    ]
    monitor = run_monitor_on_batches(
        spark, tmp_path, watch_new_errors, JOURNAL, first_batch, second_batch
    )
    assert_same_rows(
        to_tuples(monitor.notices().select("pattern", "first_ts")),
        [("disk <*> full", at(50)), ("", at(60))],
    )
    assert_same_rows(
        to_tuples(monitor.read().select("pattern", "first_ts")),
        [("disk <*> full", at(10)), ("", at(60))],
    )


def test_circuit_breaker_trips_when_tied_timestamps_span_batches(spark, tmp_path):
    def make_snapshots(host, outcomes, start_seconds, boot_id="b\n"):
        return [
            (
                host,
                boot_id,
                at(start_seconds + n),
                VALID_STAT if outcome == "+" else None,
            )
            for n, outcome in enumerate(outcomes)
        ]

    batches = (
        make_snapshots("trips", "+---", 0) + make_snapshots("survives", "+---", 0),
        make_snapshots("trips", "---+", 3) + make_snapshots("survives", "---+", 3),
        make_snapshots("trips", "-", 6, boot_id="b")
        + make_snapshots("survives", "-", 7),
        make_snapshots("trips", "+------+", 8),
    )
    monitor = run_monitor_on_batches(spark, tmp_path, watch_trips, CPU_RAW, *batches)
    assert_same_rows(
        to_tuples(monitor.read()),
        [("trips", "b", at(6), 1, 3, 12), ("survives", "b", None, 2, 0, 6)],
    )
    assert to_tuples(monitor.notices()) == [("trips", "b", at(6))]


def test_stream_join_emits_pairs_once_despite_late_data_and_retries(
    spark, tmp_path, monkeypatch
):
    original_append = LakeTable.append
    append_counters = defaultdict(count)

    def fail_after_every_other_append(table, df, **options):
        original_append(table, df, **options)
        if next(append_counters[table.source]) % 2 == 0:
            raise OSError("made-up fault")

    monkeypatch.setattr(LakeTable, "append", fail_after_every_other_append)
    error_input = FileStreamInput(spark, tmp_path / "errors", JOURNAL)
    cpu_input = FileStreamInput(spark, tmp_path / "totals", CPU_LAKE)
    batches = (
        ([make_journal_record(1, 0, priority=3)], [sample(90_030)]),
        (
            [
                make_journal_record(1, 0, priority=3),
                make_journal_record(2, 90_000, priority=3),
            ],
            [sample(-30), sample(-30), sample(31)],
        ),
    )
    for records, samples in batches:
        error_input.land(records)
        cpu_input.land(samples)
        monitor = run_until_caught_up(
            lambda: watch_errors_with_samples(
                error_input.stream, cpu_input.stream, str(tmp_path / "job")
            ),
            5,
        )
    assert_same_rows(
        to_tuples(monitor.read().select("seqnum", "sample_ts")),
        [(1, at(-30)), (2, at(90_030))],
    )
