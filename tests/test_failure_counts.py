"""Tests for parse failure counts across batches and restarts. The invalid lines are synthetic."""

from functools import partial
from random import Random

from hostlake.catalog import JOURNAL_SOURCE
from hostlake.plans.quality.lines import count_parse_failures
from hostlake.schemas import JOURNAL_RAW
from hostlake.streaming.failures import watch_failure_counts
from hostlake.streaming.pipeline import Pipeline
from hostlake.streaming.queries import run_until_caught_up
from tests.comparing import assert_same_table
from tests.rows import NOON, export_line, make_df
from tests.streams import FileStreamInput, delete_last_commit, make_settings


def test_streaming_counts_match_batch_report_after_each_restart(spark, tmp_path):
    rng = Random(1)
    stream_input = FileStreamInput(spark, tmp_path / "lines", JOURNAL_RAW)
    landed_lines = []
    payloads = ["{}", "{}", "null", "{torn", " ", export_line()]
    line_ids = rng.sample(range(2**62, 2**62 + 90), 90)
    for batch in (line_ids[:10], line_ids[10:50], line_ids[50:]):
        lines = [
            (line_id, rng.choice("aaaabc"), NOON, rng.choice(payloads))
            for line_id in batch
        ]
        stream_input.land(lines)
        landed_lines += lines
        monitor = run_until_caught_up(
            partial(
                watch_failure_counts,
                stream_input.stream,
                str(tmp_path / "job"),
                warn_every=7,
            ),
            1,
        )
        assert_same_table(
            monitor.read(),
            count_parse_failures(
                make_df(spark, JOURNAL_RAW, landed_lines), warn_every=7
            ).toArrow(),
        )
        delete_last_commit(tmp_path / "job/checkpoint")


def test_warning_counts_persist_across_restarts_and_exclude_malformed_lines(
    spark, tmp_path, caplog
):
    stream_input = FileStreamInput(spark, tmp_path / "lines", JOURNAL_RAW)
    settings = make_settings(tmp_path)
    for num_failures in (60, 45, 90):
        stream_input.land(
            [
                (line_id, "h", NOON, "{}" if line_id < num_failures else "{torn")
                for line_id in range(200)
            ]
        )
        Pipeline(spark, settings).register(JOURNAL_SOURCE, stream_input.stream).drain()
        run_until_caught_up(
            partial(watch_failure_counts, stream_input.stream, str(tmp_path / "job"))
        )
    assert [
        record.getMessage()
        for record in caplog.records
        if record.name.startswith("hostlake")
    ] == [
        "journal has had 105 parse failures so far",
        "h has sent 105 unusable journal records so far",
    ]
