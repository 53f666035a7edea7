"""Tests for ``BatchAppender``, which user-defined sinks use to append to a table."""

import pytest

from hostlake.schemas import JOURNAL
from hostlake.streaming.appends import BatchAppender
from tests.comparing import to_tuples
from tests.rows import journal, make_journal_record
from tests.streams import files_listed


def test_file_listing_does_not_grow_with_batch_count(spark, tmp_path):
    appender = BatchAppender(spark, str(tmp_path), "alerts", JOURNAL, compact_every=4)
    file_counts = []
    for batch_id in range(20):
        appender.append(
            journal(
                spark,
                [make_journal_record(batch_id), make_journal_record(batch_id, 3600)],
            ),
            batch_id,
        )
        if batch_id in (3, 19):
            with files_listed(spark) as listed:
                assert appender.read().count() == 2 * batch_id + 2
            file_counts += listed
    assert file_counts == [2, 2]


@pytest.mark.parametrize(
    "interruption", ["within the commit", "after it", "after compaction"]
)
def test_replayed_batch_appends_only_missing_rows(spark, tmp_path, interruption):
    compact_every = 2 if interruption == "after compaction" else 9
    batch_df = journal(
        spark,
        [make_journal_record(1), make_journal_record(1), make_journal_record(2, 3600)],
    )
    for batch_id in (0, 1):
        existing_files = set(tmp_path.rglob("*.parquet"))
        BatchAppender(
            spark, str(tmp_path), "alerts", JOURNAL, compact_every=compact_every
        ).append(batch_df, batch_id)
    if interruption == "within the commit":
        min(set(tmp_path.rglob("*.parquet")) - existing_files).unlink()
    appender = BatchAppender(
        spark, str(tmp_path), "alerts", JOURNAL, compact_every=compact_every
    )
    for _ in range(2):
        appender.append(batch_df, 1)
    assert (
        sorted(to_tuples(appender.read().select("seqnum"))) == [(1,)] * 4 + [(2,)] * 2
    )
