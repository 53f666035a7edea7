"""Deduplicate the at-least-once journal stream into a lake table.

Duplicates can arrive arbitrarily late, so a watermark cannot bound the keys held in a state store. Each batch is
anti-joined against the target table instead. A duplicate has the same timestamp as the original, so only the
batch's own hourly partitions need to be read. This also makes the write idempotent when a batch is redelivered.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hostlake.operators.joins import anti_join_history
from hostlake.schemas import JOURNAL, RECORD_KEY
from hostlake.sources.lake import LakeTable
from hostlake.sources.layout import get_target_partitions
from hostlake.sources.tables import read_table
from hostlake.streaming.queries import Monitor, start
from hostlake.streaming.replay import replay


def append_new_records(table: LakeTable, journal: DataFrame) -> None:
    """Deduplicate ``journal`` (rows in the stored schema) and append the records not already in the table."""
    if partitions := get_target_partitions(journal):
        new_records = anti_join_history(
            journal.dropDuplicates(list(RECORD_KEY)), table.read(partitions), RECORD_KEY
        )
        table.append(new_records, within=partitions)


def store_once(
    journal: DataFrame, folder: str, every: timedelta | None = None
) -> Monitor:
    """Write each record of the stream exactly once to a lake table under ``folder``."""
    table = LakeTable(journal.sparkSession, folder, "journal", JOURNAL)
    writer = journal.writeStream.foreachBatch(
        lambda batch, _: append_new_records(table, batch)
    )
    return Monitor(start(writer, f"{folder}/checkpoint", every), table.read)


def stream_replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the stored journal, including duplicates, into a deduplicated table."""
    deduplicated = replay(store_once, read_table(spark, tables_dir, "journal_lake"))
    return deduplicated.select(*RECORD_KEY, "cursor", "ts", "priority", "message")
