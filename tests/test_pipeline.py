import json
import logging
import shutil
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import assert_true, col, input_file_name

from hostlake.catalog import CPU_SOURCE, JOURNAL_SOURCE
from hostlake.operators.batching import BatchLimits
from hostlake.operators.parsing import ParseResult
from hostlake.plans.ingest.batch import ingest
from hostlake.plans.lake.upkeep import compact_table, delete_expired_records
from hostlake.schemas import CPU_RAW, JOURNAL_RAW, RECORD_KEY, SOURCE_EVENTS
from hostlake.streaming.channel import BUILT_IN_ROUTES, drain_channel, gauge_source
from hostlake.streaming.pipeline import Pipeline, PipelineFailedError
from hostlake.streaming.router import read_unregistered_events
from hostlake.streaming.settings import Settings, SettingsError, SourceSettings
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import VALID_STAT, NOON, at, export_line, make_raw_journal_df, sample
from tests.streams import FileStreamInput, eventually


@pytest.fixture
def settings(tmp_path):
    return Settings(str(tmp_path / "data"), str(tmp_path / "state"), attempts=2)


@pytest.fixture
def snapshots(spark, tmp_path):
    stream_input = FileStreamInput(spark, tmp_path / "snapshots", CPU_RAW)
    stream_input.land([("h", "b", NOON, VALID_STAT)])
    return stream_input


def make_flaky_source(source, times):
    """Return a copy of `source` whose parsed rows fail on write for the first `times` starts."""
    remaining_failures = iter(range(times))

    def parse(raw_df):
        valid_df, rejects_df = source.parse(raw_df)
        if next(remaining_failures, None) is not None:
            valid_df = valid_df.where(
                assert_true(col("cpu") == "all", "made-up fault").isNull()
            )
        return ParseResult(valid_df, rejects_df)

    return replace(source, parse=parse)


def test_settings_are_read_from_toml(tmp_path):
    path = tmp_path / "settings.toml"
    sources_toml = (
        "[sources.cpu]\nmax_age_seconds = 0.5\n[sources.journal]\nenabled = false"
    )
    path.write_text(f'data_dir = "d"\nstate_dir = "s"\n{sources_toml}')
    loaded = Settings.from_toml(path)
    assert loaded.sources["cpu"].limits(CPU_SOURCE.limits) == BatchLimits(
        10_000, timedelta(milliseconds=500)
    )
    assert not loaded.sources["journal"].enabled


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"data_dir": ""}, "data_dir"),
        ({"state_dir": None}, "state_dir"),
        ({"dat_dir": "d"}, "unknown settings: dat_dir"),
        ({"attempts": 0}, "attempts"),
        ({"sources": {"cpu": {"max_row": 5}}}, "unknown settings: max_row"),
        ({"sources": {"cpu": {"max_rows": 0}}}, "max_rows"),
        ({"sources": {"cpu": {"max_rows": 1.5}}}, "max_rows"),
        ({"sources": {"cpu": {"max_age_seconds": -1}}}, "max_age_seconds"),
        ({"sources": {"cpu": {"enabled": "no"}}}, "enabled"),
        ({"sources": {"cpu": {"partition_by": "host"}}}, "partition_by"),
        ({"sources": {"journal": {"resume": True}}}, "resume"),
        ({"sources": {"journal": {"start_at": "end"}}}, "start_at"),
        ({"sources": {"journal": {"start_at": "tail", "resume": "latest"}}}, "either"),
        (
            {"sources": {"journal": {"drop_overlaps": True, "resume": "latest"}}},
            "either",
        ),
        ({"sources": {"journal": {"drop_overlaps": "yes"}}}, "drop_overlaps"),
        ({"sources": {"journal": {"framing": "xml"}}}, "framing"),
        ({"sources": {"journal": {"stale_cursors": "hide"}}}, "stale_cursors"),
        ({"sources": {"journal": {"poll_seconds": 0}}}, "poll_seconds"),
        ({"first_pause_seconds": 0}, "first_pause_seconds"),
        ({"sources": {"cpu": True}}, "table"),
        ({"sources": ["cpu"]}, "table"),
    ],
)
def test_invalid_settings_are_rejected(change, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings.from_mapping({"data_dir": "d", "state_dir": "s"} | change)


def test_invalid_source_registrations_are_rejected(spark, settings, snapshots):
    with pytest.raises(ValueError, match="folder"):
        replace(CPU_SOURCE, name="../cpu")
    with pytest.raises(ValueError, match="column names"):
        replace(CPU_SOURCE, schema=SOURCE_EVENTS)
    with pytest.raises(SettingsError, match="already registered"):
        Pipeline(spark, settings).register(CPU_SOURCE, snapshots.stream).register(
            CPU_SOURCE, snapshots.stream
        )
    with pytest.raises(SettingsError, match="unknown sources: gpu"):
        Pipeline(spark, replace(settings, sources={"gpu": SourceSettings()})).drain()
    started_pipeline = Pipeline(spark, settings)
    started_pipeline.drain()
    with pytest.raises(SettingsError, match="after the start"):
        started_pipeline.register(CPU_SOURCE, snapshots.stream)


def test_disabled_source_is_skipped(spark, settings, snapshots, tmp_path):
    disabled_settings = replace(
        settings, sources={"cpu": SourceSettings(enabled=False)}
    )
    Pipeline(spark, disabled_settings).register(CPU_SOURCE, snapshots.stream).drain()
    assert not (tmp_path / "data").exists()


def test_restarts_write_late_rows_once_and_nothing_when_idle(
    spark, settings, snapshots, tmp_path
):
    def drain_and_list_files():
        Pipeline(spark, settings).register(CPU_SOURCE, snapshots.stream).drain()
        return sorted((tmp_path / "data").rglob("*.parquet"))

    drain_and_list_files()
    snapshots.land([("h", "b", at(-400 * 86_400), VALID_STAT)])
    assert drain_and_list_files() == drain_and_list_files()
    daily_counts_df = (
        CPU_SOURCE.table(spark, settings.data_dir).read().groupBy("date").count()
    )
    assert_same_rows(to_tuples(daily_counts_df), [("2025-03-10", 2), ("2024-02-04", 2)])


def test_uncommitted_files_from_earlier_run_are_ignored(
    spark, settings, snapshots, tmp_path
):
    partition_dir = tmp_path / "data/source=cpu/date=2025-03-10/hour=12"
    partition_dir.mkdir(parents=True)
    (partition_dir / "torn.parquet.tmp").write_text("made-up damage")
    Pipeline(spark, settings).register(CPU_SOURCE, snapshots.stream).drain()
    committed_file = next(
        tmp_path.glob(
            "data/streamed/cpu/source=cpu/date=2025-03-10/hour=12/*/*.parquet"
        )
    )
    committed_file.with_name("never-committed.parquet").write_bytes(
        committed_file.read_bytes()
    )
    snapshots.land([("h", "b", at(1), VALID_STAT)])
    Pipeline(spark, settings).register(CPU_SOURCE, snapshots.stream).drain()
    table = CPU_SOURCE.table(spark, settings.data_dir)
    assert table.read().count() == table.read(["date=2025-03-10/hour=12"]).count() == 4


def test_reusing_data_dir_without_its_checkpoints_fails(
    spark, settings, snapshots, tmp_path
):
    Pipeline(spark, settings).register(CPU_SOURCE, snapshots.stream).drain()
    new_pipeline = Pipeline(
        spark, replace(settings, state_dir=str(tmp_path / "elsewhere"))
    )
    with pytest.raises(PipelineFailedError):
        new_pipeline.register(CPU_SOURCE, snapshots.stream).drain()
    assert "another state_dir" in str(new_pipeline.errors["cpu"])


def test_failed_write_is_retried_without_data_loss_or_duplicates(
    spark, settings, snapshots
):
    pipeline = Pipeline(spark, settings).register(
        make_flaky_source(CPU_SOURCE, times=1), snapshots.stream
    )
    pipeline.drain()
    assert_same_rows(
        to_tuples(CPU_SOURCE.table(spark, settings.data_dir).read().select("cpu")),
        [("all",), ("0",)],
    )
    assert pipeline.progress == {"cpu": {"rows": 2, "rejects": 0}}


def test_drain_raises_for_failed_source_but_completes_others(
    spark, settings, snapshots
):
    after_store_calls = []
    pipeline = Pipeline(spark, settings).register(CPU_SOURCE, snapshots.stream)
    broken_source = replace(make_flaky_source(CPU_SOURCE, times=9), name="broken")
    pipeline.register(
        broken_source,
        snapshots.stream,
        after_store=lambda *args: after_store_calls.append(args),
    )
    with pytest.raises(PipelineFailedError, match="broken"):
        pipeline.drain()
    assert CPU_SOURCE.table(spark, settings.data_dir).read().count() == 2
    assert not after_store_calls


def test_follow_flushes_by_age_and_isolates_source_failures(spark, settings, snapshots):
    pipeline = Pipeline(
        spark, replace(settings, sources={"cpu": SourceSettings(max_age_seconds=0.2)})
    )
    pipeline.register(CPU_SOURCE, snapshots.stream)
    pipeline.register(
        replace(make_flaky_source(CPU_SOURCE, times=9), name="broken"), snapshots.stream
    ).follow()
    try:
        eventually(lambda: "broken" in pipeline.errors)
        snapshots.land([("h", "b", at(1), VALID_STAT)])
        eventually(lambda: pipeline.progress["cpu"]["rows"] == 4)
    finally:
        pipeline.stop()
    assert list(pipeline.errors) == ["broken"]
    assert not spark.streams.active


def test_stop_flushes_pending_rows(spark, settings, snapshots):
    pipeline = Pipeline(
        spark, replace(settings, sources={"cpu": SourceSettings(max_age_seconds=10**6)})
    )
    pipeline.register(CPU_SOURCE, snapshots.stream).follow()
    try:
        eventually(lambda: pipeline.progress["cpu"]["rows"] == 2)
        snapshots.land([("h", "b", at(1), VALID_STAT)])
    finally:
        pipeline.stop()
    assert CPU_SOURCE.table(spark, settings.data_dir).read().count() == 4


def test_cumulative_parse_failures_are_logged(spark, settings, tmp_path, caplog):
    stream_input = FileStreamInput(spark, tmp_path / "lines", JOURNAL_RAW)
    stream_input.land([(line_id, "h", NOON, "{}") for line_id in range(120)])
    with caplog.at_level(logging.WARNING):
        Pipeline(spark, settings).register(JOURNAL_SOURCE, stream_input.stream).drain()
    assert "journal has had 120 parse failures so far" in caplog.messages


def test_channel_events_are_routed_to_typed_tables(spark, settings, tmp_path):
    payload = json.dumps(sample(0, user=5) | {"ts": "2025-03-10T14:00:00.5+01:00"})
    stream_input = FileStreamInput(spark, tmp_path / "events", SOURCE_EVENTS)
    events = [
        ("cpu", payload),
        ("thermal", '{"degrees":"49"}'),
        ("ghost", "{}"),
        ("thermal", '{"degrees":49}'),
    ]
    events.append(("cpu", json.dumps(sample(0) | {"ts": "soon"})))
    stream_input.land(
        [
            (event_no, "h", source, NOON, text)
            for event_no, (source, text) in enumerate(events)
        ]
    )
    cpu_route = BUILT_IN_ROUTES[1]
    thermal_route = gauge_source("thermal", ["degrees"])
    drain_channel(stream_input.stream, [cpu_route, thermal_route], settings)

    def read_rows(table_factory, *columns):
        return to_tuples(
            table_factory(spark, settings.data_dir).read().select("event_no", *columns)
        )

    cpu_rows = sorted(read_rows(cpu_route.table, "ts", "user", "hour", "ts_unreadable"))
    assert cpu_rows == [(0, at(3600.5), 5, "13", False), (4, NOON, 0, "12", True)]
    assert read_rows(thermal_route.table, "degrees") == [(1, 49)]
    assert to_tuples(
        read_unregistered_events(spark, settings.data_dir).select("event_no", "source")
    ) == [(2, "ghost")]
    assert read_rows(thermal_route.quarantine, "reject_reason") == [(3, "bad_degrees")]


def get_restart_delays(caplog):
    return [record.args[1] for record in caplog.records if "restarts in" in record.msg]


@pytest.mark.parametrize(
    ("healthy_after", "expected"), [(60, [1, 2, 4, 8, 16, *[30] * 5]), (0, [1, 1, 1])]
)
def test_follow_retries_indefinitely_with_exponential_backoff(
    spark, settings, snapshots, monkeypatch, caplog, healthy_after, expected
):
    monkeypatch.setattr(
        "hostlake.streaming.runner.HEALTHY_UPTIME_SECONDS", healthy_after
    )
    backoff_overrides = {
        name: getattr(settings, name) / 1000
        for name in ("first_pause_seconds", "longest_pause_seconds")
    }
    pipeline = Pipeline(
        spark, Settings(settings.data_dir, settings.state_dir, **backoff_overrides)
    )
    pipeline.register(
        make_flaky_source(CPU_SOURCE, times=len(expected)), snapshots.stream
    ).follow()
    try:
        eventually(lambda: pipeline.progress["cpu"]["rows"] == 2)
    finally:
        pipeline.stop()
    assert [
        round(1000 * delay) for delay in get_restart_delays(caplog)
    ] == expected and not pipeline.errors
    assert CPU_SOURCE.table(spark, settings.data_dir).read().count() == 2


def test_stop_interrupts_backoff(spark, settings, snapshots, caplog):
    settings = replace(settings, first_pause_seconds=3600, longest_pause_seconds=3600)
    pipeline = Pipeline(spark, settings).register(
        make_flaky_source(CPU_SOURCE, times=1), snapshots.stream
    )
    pipeline.follow()
    try:
        eventually(lambda: get_restart_delays(caplog))
    finally:
        pipeline.stop()
    assert pipeline.progress["cpu"]["rows"] == 2


def test_input_is_read_once_for_rows_rejects_and_callbacks(spark, settings, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = make_raw_journal_df(spark, [export_line(1), export_line(2), "{torn"])
    ingest(
        JOURNAL_SOURCE, raw_df.mapInArrow(count_rows, raw_df.schema), settings.data_dir
    )
    assert rows_read.value == 3

    stream_input = FileStreamInput(spark, tmp_path / "lines", JOURNAL_RAW)
    stream_input.land(to_tuples(raw_df))
    counted_stream = stream_input.stream.mapInArrow(count_rows, raw_df.schema)
    Pipeline(spark, settings).register(
        JOURNAL_SOURCE, counted_stream, lambda batch_df, _: batch_df.collect()
    ).drain()
    assert (
        rows_read.value == 6
        and JOURNAL_SOURCE.table(spark, settings.data_dir).read().count() == 4
    )


def test_streaming_table_supports_compaction_and_retention_between_batches(
    spark, settings, tmp_path
):
    stream_input = FileStreamInput(spark, tmp_path / "lines", JOURNAL_RAW)
    table = JOURNAL_SOURCE.table(spark, settings.data_dir)

    def ingest_lines(*lines):
        stream_input.land([(line_id, "h", NOON, line) for line_id, line in lines])
        Pipeline(spark, settings).register(JOURNAL_SOURCE, stream_input.stream).drain()

    def get_files_by_line_id():
        rows = to_tuples(table.read().select("line_id", input_file_name()))
        assert len(dict(rows)) == len(rows)
        return dict(rows)

    ingest_lines(
        (1, export_line(1, -7200)),
        (2, export_line(2, -9, PRIORITY="3")),
        (3, export_line(3, 5)),
    )
    ingest_lines(
        (4, export_line(3, 5)), (5, export_line(4, -8)), (6, export_line(5, 6))
    )
    ingested_files = get_files_by_line_id()
    assert (
        len(set(ingested_files.values())) == 5
        and len(compact_table(table, RECORD_KEY)) == 2
    )
    compacted_files = get_files_by_line_id()
    assert compacted_files[1] == ingested_files[1]
    assert (
        sorted(compacted_files) == [1, 2, 3, 5, 6]
        and len(set(compacted_files.values())) == 3
    )

    assert sorted(to_tuples(delete_expired_records(table, NOON).select("line_id"))) == [
        (1,),
        (5,),
    ]
    ingest_lines((7, export_line(6, -7, PRIORITY="0")))
    assert sorted(get_files_by_line_id()) == [2, 3, 6, 7]
    assert compact_table(table, RECORD_KEY) == {
        "date=2025-03-10/hour=11"
    } and not compact_table(table)
    final_files = get_files_by_line_id()
    assert final_files == {
        2: final_files[7],
        7: final_files[7],
        3: compacted_files[3],
        6: compacted_files[3],
    }
    assert sum("micro_batch=" in path for path in table.superseded()) == 6
    for path in table.superseded():
        shutil.rmtree(path)
    assert get_files_by_line_id() == final_files
