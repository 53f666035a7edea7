"""Idempotent appends for custom ``foreachBatch`` sinks, which may receive the same batch more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hostlake.plans.lake.upkeep import compact_table
from hostlake.schemas import INTEGER, extend_schema, required
from hostlake.session import cached
from hostlake.sources.lake import LakeTable
from hostlake.sources.layout import get_target_partitions


class BatchAppender:
    """Appends micro-batches to a lake table partitioned by ``time``, compacting it every ``compact_every`` batches.

    Compaction limits each hourly partition to a few files regardless of the number of batches. Each row stores its
    ``batch_id``, so a retried batch appends only its missing rows, no matter where it was interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        schema: StructType,
        time: str = "ts",
        compact_every: int = 10,
    ) -> None:
        table_schema = extend_schema(schema, required("batch_id", INTEGER))
        self.table = LakeTable(
            spark, data_dir, name, table_schema, time=time, sort_by=[time]
        )
        self._columns = schema.names
        self._compact_every = compact_every
        self._last_tried: int | None = None
        # Partitions written since the last compaction. None until the first one, as earlier runs' writes are unknown.
        self._touched: set[str] | None = None

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows`` exactly once per ``batch_id``. Duplicate rows within a batch are preserved."""
        previous_batch_id, self._last_tried = self._last_tried, batch_id
        may_be_retry = previous_batch_id is None or batch_id <= previous_batch_id
        with cached(
            rows.select(*self._columns, lit(batch_id).cast("bigint").alias("batch_id"))
        ) as batch_df:
            if partitions := get_target_partitions(batch_df, self.table.time):
                new_df = (
                    self._missing(batch_df, partitions, batch_id)
                    if may_be_retry
                    else batch_df
                )
                self.table.append(new_df, within=partitions)
        if self._touched is not None:
            self._touched |= partitions
        if (batch_id + 1) // self._compact_every > (
            batch_id if may_be_retry else previous_batch_id + 1
        ) // self._compact_every:
            compact_table(self.table, among=self._touched)
            self._touched = set()

    def read(self) -> DataFrame:
        """Read all appended rows."""
        return self.table.read().select(*self._columns)

    def _missing(
        self, batch_df: DataFrame, partitions: set[str], batch_id: int
    ) -> DataFrame:
        existing_df = self.table.read(partitions).where(col("batch_id") == batch_id)
        return batch_df.exceptAll(existing_df.select(*batch_df.columns))
