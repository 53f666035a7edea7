"""Tests for replaying a stored table as a stream."""

from itertools import pairwise

from pyspark.sql.functions import col, lit, nullif

from hostlake.sources import tables
from hostlake.streaming import replay
from hostlake.streaming.queries import Monitor, batch_writer, start
from tests.comparing import to_tuples


def replayed_batches(*sources, **options):
    batches = []

    def collect_batches(*args):
        *streams, checkpoint_dir = args
        stream = streams[0].union(streams[1]) if len(streams) > 1 else streams[0]
        writer = batch_writer(
            stream,
            lambda batch_df, _: batches.append(
                [value for (value,) in to_tuples(batch_df)]
            ),
        )
        return Monitor(start(writer, checkpoint_dir), lambda: batches)

    return replay.replay(collect_batches, *sources, **options)


def test_replay_emits_ordered_batches_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_DELIVERY", 200)
    df = spark.range(1000).select(nullif(col("id") * col("id"), lit(0)).alias("id"))
    batches = [
        [value or 0 for value in batch]
        for batch in replayed_batches(df, order=col("id"))
    ]
    assert sorted(sum(batches, [])) == [number**2 for number in range(1000)]
    assert len(batches) == 5 and max(map(len, batches)) < 220
    assert all(max(earlier) < min(later) for earlier, later in pairwise(batches))


def test_tables_of_different_sizes_are_fully_replayed(spark, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_DELIVERY", 30)
    batches = replayed_batches(spark.range(10), spark.range(10, 100), order=col("id"))
    assert len(batches) == 3 and sorted(sum(batches, [])) == list(range(100))


def test_unordered_replay_splits_batches_by_max_bytes_per_trigger(spark, monkeypatch):
    monkeypatch.setitem(tables.FILE_STREAM_OPTIONS, "maxBytesPerTrigger", 1)
    batches = replayed_batches(spark.range(0, 100, numPartitions=2))
    assert len(batches) == 4 and sorted(sum(batches, [])) == list(range(100))
