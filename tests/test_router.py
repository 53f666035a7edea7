"""Test single-pass routing of a multiplexed channel to any number of sources."""

from dataclasses import replace
from datetime import timedelta

import pytest

from hostlake.operators.batching import BatchLimits
from hostlake.schemas import SOURCE_EVENTS
from hostlake.streaming.channel import drain_channel, gauge_source
from hostlake.streaming.pipeline import Pipeline, PipelineFailedError
from hostlake.streaming.router import read_unregistered_events
from tests.comparing import to_tuples
from tests.rows import NOON
from tests.streams import FileStreamInput, with_read_counter, make_settings

GAUGE_SOURCES = [
    gauge_source(name, ["value"], limits=BatchLimits(max_age=timedelta(seconds=0.3)))
    for name in "abcd"
]


@pytest.fixture
def channel(spark, tmp_path):
    return FileStreamInput(spark, tmp_path / "events", SOURCE_EVENTS)


def events(*sources):
    return [
        (event_no, "h", source, NOON, '{"value":"1"}')
        for event_no, source in enumerate(sources)
    ]


def count_stored_rows(spark, settings):
    return [
        source.table(spark, settings.data_dir).read().count()
        for source in GAUGE_SOURCES
    ]


def test_reads_channel_once_and_reports_unregistered_events(
    spark, tmp_path, channel, caplog
):
    settings, (stream, read_counter) = make_settings(tmp_path), with_read_counter(
        channel.stream
    )
    channel.land(events(*"aabcc", None, "A", "_unregistered"))
    drain_channel(stream, GAUGE_SOURCES, settings)
    assert read_counter.value == 8 and count_stored_rows(spark, settings) == [
        2,
        1,
        2,
        0,
    ]
    unregistered_df = read_unregistered_events(spark, settings.data_dir).sort(
        "event_no"
    )
    assert to_tuples(unregistered_df.select("source")) == [
        (None,),
        ("A",),
        ("_unregistered",),
    ]
    assert "dropped 3 events of unregistered sources" in caplog.text


def test_source_reads_only_its_partition_and_catches_up_after_failure(
    spark, tmp_path, channel
):
    def failing_parse(_):
        raise ValueError("made-up fault")

    settings = replace(make_settings(tmp_path), attempts=1)
    channel.land(events(*"abb"))
    with pytest.raises(PipelineFailedError, match="failed: b$"):
        drain_channel(
            channel.stream,
            [GAUGE_SOURCES[0], replace(GAUGE_SOURCES[1], parse=failing_parse)],
            settings,
        )
    assert count_stored_rows(spark, settings)[:2] == [1, 0]
    next(tmp_path.glob("data/channel/route=a/*.parquet")).write_bytes(b"made-up damage")
    drain_channel(channel.stream, GAUGE_SOURCES[:2], settings)
    assert count_stored_rows(spark, settings)[:2] == [1, 2]


def test_follow_mode_flushes_automatically_and_drains_on_stop(spark, tmp_path, channel):
    settings = replace(make_settings(tmp_path), attempts=1)
    pipeline = Pipeline(spark, settings).register_channel(
        channel.stream, GAUGE_SOURCES[:2]
    )
    pipeline.follow()
    try:
        pipeline.await_flush()
        channel.land(events(*"ab"))
        pipeline.await_flush()
        assert count_stored_rows(spark, settings)[:2] == [1, 1]
        channel.land(events(*"bb"))
    finally:
        pipeline.stop()
    assert not pipeline.errors and count_stored_rows(spark, settings)[:2] == [1, 3]
