"""Replays stored tables through a streaming job, for backfills or for testing on historical data before going live."""

import math
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, rand

from hostlake.operators.ordering import quantile_bucket
from hostlake.session import create_work_dir
from hostlake.sources import files
from hostlake.sources.tables import stream_parquet
from hostlake.streaming.queries import Monitor, run_until_caught_up

# For telemetry rows, this roughly matches the per-batch byte limit used by other streams.
ROWS_PER_DELIVERY = 500_000_000


def replay_in_chunks(
    rows: DataFrame, count: int = 2, order: Column | None = None
) -> Iterator[DataFrame]:
    """Publish all ``rows``, unchanged, in at least ``count`` chunks, yielding the same stream after each chunk.

    Without ``order``, rows are assigned to chunks at random, and Spark splits large chunks into micro-batches as usual.
    With an integer ``order``, chunks follow that order, nulls first. Splitting by file would break the ordering, so
    each chunk is one micro-batch, and large inputs use enough chunks to keep each near ``ROWS_PER_DELIVERY`` rows.
    """
    if order is None:
        return replay_by_chunk_number(
            rows, floor(rand(0) * count), count, one_batch_each=False
        )
    count = max(count, math.ceil(rows.count() / ROWS_PER_DELIVERY))
    return replay_by_chunk_number(rows, quantile_bucket(rows, order, count), count)


def replay_by_chunk_number(
    rows: DataFrame, chunk_number: Column, count: int, one_batch_each: bool = True
) -> Iterator[DataFrame]:
    """Like ``replay_in_chunks``, but assign rows to chunks by ``chunk_number``, in the range ``[0, count)``."""
    spark = rows.sparkSession
    work_dir = create_work_dir(spark, "replay")
    rows.withColumn("delivery", chunk_number).write.parquet(
        f"{work_dir}/waiting", partitionBy="delivery"
    )

    files.make_dirs(spark, f"{work_dir}/landed")
    read_options = {"maxBytesPerTrigger": sys.maxsize} if one_batch_each else {}
    stream = stream_parquet(spark, f"{work_dir}/landed/*", rows.schema, **read_options)
    for chunk_id in range(count):
        if files.exists(
            spark, pending_path := f"{work_dir}/waiting/delivery={chunk_id}"
        ):
            files.publish(spark, pending_path, f"{work_dir}/landed/{chunk_id}")
        yield stream


def replay(
    job: Callable[..., Monitor],
    *tables: DataFrame,
    count: int = 2,
    order: Column | None = None,
) -> DataFrame:
    """Run ``job(*streams, work_dir)`` after each chunk of ``tables`` is published, and return the final result.

    The job stops whenever it has caught up and resumes from its checkpoint, as it would on a schedule.
    """
    work_dir = create_work_dir(tables[0].sparkSession, "monitor")
    streams = ()
    for chunk_streams in zip_longest(
        *(replay_in_chunks(table, count, order) for table in tables)
    ):
        streams = streams or chunk_streams
        monitor = run_until_caught_up(partial(job, *streams, work_dir))
    return monitor.read()
