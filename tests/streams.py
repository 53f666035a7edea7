"""Helpers for testing streaming queries one micro-batch at a time."""

import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hostlake.sources.tables import stream_parquet
from hostlake.streaming.settings import Settings, SourceSettings
from tests.rows import make_arrow_table


class FileStreamInput:
    def __init__(
        self, spark: SparkSession, input_dir: Path, schema: StructType
    ) -> None:
        input_dir.mkdir()
        self._folder, self._schema = input_dir, schema
        self.stream = stream_parquet(spark, str(input_dir), schema)

    def land(self, rows: Iterable[dict | tuple]) -> None:
        staging_path = self._folder / "_landing"
        pq.write_table(make_arrow_table(self._schema, rows), staging_path)
        staging_path.rename(self._folder / f"{uuid4().hex}.parquet")


def eventually(condition: Callable[[], bool], timeout_seconds: float = 90) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "waited in vain"
        time.sleep(0.1)


def make_settings(base_dir: Path, **sources: SourceSettings) -> Settings:
    return Settings(
        str(base_dir / "data"),
        str(base_dir / "state"),
        sources=sources,
        first_pause_seconds=0.01,
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented ``df`` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def files_listed(spark: SparkSession) -> Iterator[list[int]]:
    """Count the files discovered by Spark's file listing in the block. The yielded list holds the count on exit."""
    counter = getattr(
        spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics"
    ).METRIC_FILES_DISCOVERED()
    initial_count, result = counter.getCount(), []
    yield result
    result.append(counter.getCount() - initial_count)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit log entry to simulate a crash just before the query committed its last batch."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)
