"""Table maintenance between streaming runs, applied in place to the table that readers query."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hostlake.catalog import JOURNAL_SOURCE
from hostlake.plans.lake.upkeep import (
    DEFAULT_CUTOFF,
    compact_table,
    delete_expired_records,
)
from hostlake.schemas import LANDED_RECORD_KEY, RECORD_KEY
from hostlake.sources.tables import read_tables
from hostlake.streaming.ingest import create_temp_settings
from hostlake.streaming.pipeline import Pipeline
from hostlake.streaming.replay import replay_by_chunk_number

DEFAULT_UPKEEP_TIME = datetime(2025, 3, 12, tzinfo=UTC)


def journal_table_lifecycle(
    spark: SparkSession,
    tables_dir: str,
    maintenance_at: datetime = DEFAULT_UPKEEP_TIME,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Import history, stream new lines, run compaction and retention at ``maintenance_at``, then resume streaming.

    Imported rows have a null ``line_id``, so compaction keeps them in preference to a streamed duplicate.
    """
    history, lines = read_tables(spark, tables_dir, "journal_lake", "journal_raw")
    settings = create_temp_settings(spark)
    table = JOURNAL_SOURCE.table(spark, settings.data_dir)
    chunks = replay_by_chunk_number(
        lines, (col("landed_at") >= maintenance_at).cast("int"), count=2
    )

    table.append(history.withColumn("line_id", lit(None).cast("bigint")))
    Pipeline(spark, settings).register(JOURNAL_SOURCE, next(chunks)).drain()
    compact_table(table, LANDED_RECORD_KEY)
    delete_expired_records(table, cutoff)
    Pipeline(spark, settings).register(JOURNAL_SOURCE, next(chunks)).drain()
    return table.read().select(
        *RECORD_KEY, "cursor", "ts", "priority", "systemd_unit", "message"
    )
