"""Test pipeline settings for the journal start position and batch partitioning."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hostlake.catalog import CPU_SOURCE
from hostlake.schemas import CPU_RAW, JOURNAL_CURSORS, JOURNAL_RAW
from hostlake.streaming.pipeline import Pipeline
from hostlake.streaming.settings import SourceSettings
from tests.comparing import to_tuples
from tests.rows import VALID_STAT, at, journal
from tests.streams import FileStreamInput, make_settings


def get_stale_cursor_warnings(caplog):
    return [
        record.args[:4]
        for record in caplog.records
        if "is beyond sequence" in record.msg
    ]


def test_open_batch_persists_across_runs_and_retries(spark, tmp_path):
    settings = make_settings(
        tmp_path, cpu=SourceSettings(partition_by="first_row", max_rows=5)
    )
    stream_input = FileStreamInput(spark, tmp_path / "snapshots", CPU_RAW)
    failed_batch_ids = set()

    def fail_once(_, batch_id):
        if batch_id == 1 and not failed_batch_ids:
            failed_batch_ids.add(batch_id)
            raise OSError("made-up fault")

    for sample_times in ([-1], [1], [2, 301, 302]):
        stream_input.land(
            [("h", "b", at(seconds), VALID_STAT) for seconds in sample_times]
        )
        Pipeline(spark, settings).register(
            CPU_SOURCE, stream_input.stream, fail_once
        ).drain()
    batches = (
        CPU_SOURCE.batched_table(spark, settings.data_dir)
        .read()
        .groupBy("batch_no", "hour")
    )
    actual = to_tuples(
        batches.agg(count("*"), F.min("ts"), F.max("ts")).sort("batch_no")
    )
    assert actual == [
        (0, "11", 5, at(-1), at(2)),
        (1, "12", 3, at(2), at(301)),
        (2, "12", 2, at(302), at(302)),
    ]
    assert failed_batch_ids


def test_max_timestamp_starts_new_batch(spark, tmp_path):
    settings = make_settings(tmp_path, cpu=SourceSettings(partition_by="first_row"))
    stream_input = FileStreamInput(spark, tmp_path / "snapshots", CPU_RAW)
    stream_input.land([("h", "b", micros, VALID_STAT) for micros in (0, 2**63 - 1)])
    Pipeline(spark, settings).register(CPU_SOURCE, stream_input.stream).drain()
    batch_counts_df = (
        CPU_SOURCE.batched_table(spark, settings.data_dir)
        .read()
        .groupBy("batch_no")
        .count()
    )
    assert sorted(to_tuples(batch_counts_df)) == [(0, 2), (1, 2)]
