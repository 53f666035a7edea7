"""An example of a custom ``foreachBatch`` sink that performs two idempotent writes per batch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit
from pyspark.sql.types import StructType

from hostlake.functions.telemetry import is_error
from hostlake.schemas import INTEGER, JOURNAL, TEXT, TIME, required
from hostlake.sources.tables import read_table
from hostlake.sources.versioned import VersionedTable
from hostlake.streaming.appends import BatchAppender
from hostlake.streaming.queries import Monitor, batch_writer, start
from hostlake.streaming.replay import replay

HOST_TOTALS = StructType(
    [required("host", TEXT), required("delivered", INTEGER), required("last_ts", TIME)]
)


class AlertSink:
    """Appends each batch's errors to hourly partitions, then updates the running totals per host.

    Both writes are tagged with the batch ID, so a retried batch writes only what is missing.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.alerts = BatchAppender(spark, folder, "alerts", JOURNAL)
        self.totals = VersionedTable(
            spark, f"{folder}/totals", HOST_TOTALS, key=["host"]
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store_alerts(batch_df, batch_id)
        self.add_to_totals(batch_df, batch_id)

    def store_alerts(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's errors to the alerts table."""
        self.alerts.append(batch_df.where(is_error()), batch_id)

    def add_to_totals(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the running totals for each host in the batch."""
        batch_totals_df = batch_df.groupBy("host").agg(
            count("*").alias("rows"), F.max("ts").alias("ts")
        )
        updated_df = batch_totals_df.join(
            self.totals.read(batch_id, keys_of=batch_df), "host", "left"
        ).select(
            "host",
            (coalesce("delivered", lit(0)) + col("rows")).alias("delivered"),
            greatest("last_ts", "ts").alias("last_ts"),
        )
        self.totals.upsert(updated_df, batch_id)

    def summary(self) -> DataFrame:
        """Return each host's totals and alert count."""
        alert_counts_df = (
            self.alerts.read().groupBy("host").agg(count("*").alias("alerts"))
        )
        return (
            self.totals.read().join(alert_counts_df, "host", "left").fillna(0, "alerts")
        )


def watch_alerts(
    journal: DataFrame,
    folder: str,
    every: timedelta | None = None,
    sink: AlertSink | None = None,
) -> Monitor:
    """Start a streaming query that writes each journal micro-batch to an ``AlertSink``."""
    sink = sink or AlertSink(journal.sparkSession, folder)
    return Monitor(
        start(batch_writer(journal, sink), f"{folder}/checkpoint", every),
        sink.summary,
        sink.alerts.read,
    )


def custom_batch_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the stored journal into the alert sink and return each host's totals."""
    return replay(watch_alerts, read_table(spark, tables_dir, "journal_lake"))
