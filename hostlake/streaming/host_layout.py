"""Reproduce the hosts' layout: batch a stream by size or age, and partition each batch by the hour of its first row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct
from pyspark.sql.types import StructType

from hostlake.catalog import Source
from hostlake.operators.batching import assign_batches_by_count_and_age
from hostlake.schemas import INTEGER, TEXT, TIME, required
from hostlake.session import ScratchSpace
from hostlake.sources.versioned import VersionedTable

# Batch assignment processes full rows, one block per task.
ROWS_PER_BLOCK = 200_000

OPEN_BATCHES = StructType(
    [
        required("host", TEXT),
        required("batch_no", INTEGER),
        required("size", INTEGER),
        required("opened_at", TIME),
        required("batch_ts", TIME),
    ]
)
_BATCH_KEY = ["host", "batch_no"]


class HostLayout:
    """Assigns rows to batches for a source's ``batched_table``, independently of micro-batch boundaries.

    A batch's first row determines its partition, so rows are not buffered until the batch closes. The only state
    carried between micro-batches is one row per host describing its open batch.
    """

    def __init__(self, spark: SparkSession, source: Source, state_dir: str) -> None:
        self._source = source
        self._open = VersionedTable(
            spark, f"{state_dir}/batches/{source.name}", OPEN_BATCHES, key=["host"]
        )

    def cut(self, rows: DataFrame, batch_id: int, scratch: ScratchSpace) -> DataFrame:
        """Add ``batch_no`` and ``batch_ts`` (the timestamp of that batch's first row) to each row of a micro-batch."""
        source = self._source
        open_batches = self._open.read(before=batch_id)
        batched_rows = scratch.write(
            assign_batches_by_count_and_age(
                rows,
                source.limits,
                ROWS_PER_BLOCK,
                source.arrival,
                source.arrived_at,
                open_batches,
                scratch.write,
            )
        )
        batches = self._batches(batched_rows, open_batches)
        latest_batches = batches.groupBy("host").agg(
            max_by(struct(*OPEN_BATCHES.names), "batch_no").alias("batch")
        )
        self._open.upsert(latest_batches.select("batch.*"), batch_id)
        return batched_rows.join(batches.select(*_BATCH_KEY, "batch_ts"), _BATCH_KEY)

    def _batches(self, batched_rows: DataFrame, open_batches: DataFrame) -> DataFrame:
        """Summarise each batch in ``batched_rows``, merging in its state from earlier micro-batches."""
        arrival_order = col(self._source.arrival).alias("order")
        arrived_at = col(self._source.arrived_at).alias("at")
        first_row = F.min(struct(arrival_order, arrived_at, "ts"))
        increments = batched_rows.groupBy(*_BATCH_KEY).agg(
            count("*").alias("added"), first_row.alias("first")
        )
        return increments.join(open_batches, _BATCH_KEY, "left").select(
            *_BATCH_KEY,
            (col("added") + coalesce("size", lit(0))).alias("size"),
            coalesce("opened_at", "first.at").alias("opened_at"),
            coalesce("batch_ts", "first.ts").alias("batch_ts"),
        )
