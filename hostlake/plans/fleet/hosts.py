"""Host reports: collector status, boot history, identity groups and similarity."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lit,
    nullif,
    row_number,
    struct,
    when,
    xxhash64,
)

from hostlake.functions.clock import micros_between
from hostlake.functions.json_values import string_of
from hostlake.functions.telemetry import normalize_boot_id, is_error
from hostlake.functions.text import message_pattern
from hostlake.operators.copies import deduplicate_records
from hostlake.operators.graphs import connected_components_by_link
from hostlake.operators.parsing import member, with_members
from hostlake.operators.ranking import top_n_per_key
from hostlake.operators.similarity import find_nearest_neighbours
from hostlake.session import materialize
from hostlake.sources.tables import read_table, read_tables

DEFAULT_CHECK_TIME = datetime(2025, 3, 11, 12, tzinfo=UTC)


def get_collector_status(
    hosts_df: DataFrame,
    journal_df: DataFrame,
    cpu_df: DataFrame,
    as_of: datetime,
    stale_after: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Reconcile stored data with the inventory and return the status of each host and source at ``as_of``."""
    sources = {"journal": journal_df, "cpu": cpu_df}
    all_hosts_df = hosts_df.withColumn("listed", lit(True))
    for name, source_df in sources.items():
        all_hosts_df = all_hosts_df.join(
            source_df.groupBy("host").agg(F.max("ts").alias(f"{name}_ts")),
            "host",
            "full",
        )

    def build_collector_struct(name: str) -> Column:
        enabled = coalesce(f"{name}_enabled", lit(False))
        return struct(
            lit(name).alias("source"),
            enabled.alias("enabled"),
            col(f"{name}_ts").alias("last_ts"),
        )

    is_disabled = ~col("enabled")
    has_no_data = col("last_ts").isNull()
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(is_disabled & has_no_data, "off")
        .when(is_disabled, "unexpected")
        .when(has_no_data, "never_seen")
        .when(col("last_ts") < as_of - stale_after, "silent")
        .otherwise("ok")
    )
    collectors_df = all_hosts_df.select(
        "host", "listed", inline(array(*map(build_collector_struct, sources)))
    )
    return collectors_df.withColumn("status", status).drop("listed")


def build_boot_history(journal_df: DataFrame, cpu_df: DataFrame) -> DataFrame:
    """Summarise each host's boots, numbered by last event time, with the gap since the previous boot.

    Boots are ordered by their last timestamp because clocks often read 1970 just after startup.
    """
    boot_id = normalize_boot_id().alias("boot_id")
    records_df = deduplicate_records(
        journal_df.where(col("boot_id").isNotNull()), boot_id, "ts", "priority"
    )
    events_df = records_df.unionByName(
        cpu_df.select("host", boot_id, "ts").distinct(), allowMissingColumns=True
    )
    summary_df = events_df.groupBy("host", "boot_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("seqnum").alias("records"),
        count_if(is_error()).alias("errors"),
        count_if(col("seqnum").isNull()).alias("snapshots"),
    )
    window_spec = Window.partitionBy("host").orderBy("last_ts", "boot_id")
    return summary_df.select(
        "host",
        "boot_id",
        row_number().over(window_spec).cast("bigint").alias("boot_no"),
        "first_ts",
        "last_ts",
        "records",
        "errors",
        "snapshots",
        micros_between(lag("last_ts").over(window_spec), "first_ts").alias("unseen_us"),
    )


def get_last_records_per_boot(journal_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the last ``limit`` records per boot, excluding each host's current boot. ``place`` 1 is the latest."""
    with_boot_id_df = journal_df.where(col("boot_id").isNotNull())
    current_boots_df = with_boot_id_df.groupBy("host", "boot_id").agg(
        F.max("ts").alias("ts")
    )
    current_boots_df = current_boots_df.groupBy("host").agg(
        F.max(struct("ts", "boot_id"))["boot_id"].alias("boot_id")
    )
    output_cols = ["ts", "priority", "systemd_unit", "message"]
    records_df = deduplicate_records(
        with_boot_id_df, "boot_id", "monotonic_ts", *output_cols
    )
    newest_first = [desc(name) for name in ("monotonic_ts", "seqnum_id", "seqnum")]
    last_records_df = top_n_per_key(
        records_df, ["host", "boot_id"], newest_first, limit
    ).join(current_boots_df, ["host", "boot_id"], "anti")
    return last_records_df.select("host", "boot_id", "place", "seqnum", *output_cols)


def group_hosts_by_machine_id(journal_df: DataFrame) -> DataFrame:
    """Group hosts connected by shared machine IDs, labelling each group with its minimum host name."""
    machine_id = nullif(string_of(member("_MACHINE_ID")), lit("")).alias("machine_id")
    links_df = materialize(
        with_members(journal_df, "fields")
        .select(col("host").alias("node"), machine_id)
        .distinct()
    )
    hosts_df = links_df.groupBy("node").agg(count("machine_id").alias("machine_ids"))
    membership_df = hosts_df.join(
        connected_components_by_link(links_df, ["machine_id"]), "node", "left"
    ).select(
        col("node").alias("host"),
        "machine_ids",
        coalesce("group", "node").alias("group"),
    )
    groups_df = membership_df.groupBy("group").agg(
        F.min("host").alias("group_host"), count("*").alias("group_size")
    )
    return membership_df.join(groups_df, "group").drop("group")


def find_similar_hosts(journal_df: DataFrame) -> DataFrame:
    """Find each host's approximate nearest neighbour by its set of (program, message pattern) pairs."""
    feature_hash = xxhash64("syslog_identifier", message_pattern("message"))
    features_df = (
        journal_df.dropna(subset=["syslog_identifier", "message"])
        .select("host", feature_hash)
        .toDF("node", "feature")
    )
    return find_nearest_neighbours(features_df).withColumnsRenamed(
        {"node": "host", "features": "patterns"}
    )


def silent_collectors(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_CHECK_TIME
) -> DataFrame:
    """Flag sources that are stale, have never reported, or report despite being disabled."""
    return get_collector_status(
        *read_tables(spark, tables_dir, "fleet_hosts", "journal_lake", "cpu_lake"),
        as_of,
    )


def boot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruct each host's boot history from journal and CPU data."""
    return build_boot_history(
        *read_tables(spark, tables_dir, "journal_lake", "cpu_lake")
    )


def last_records_before_reboot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the last records each host logged before each reboot."""
    return get_last_records_per_boot(read_table(spark, tables_dir, "journal_lake"))


def host_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the hosts that were cloned, renamed or re-imaged from one another."""
    return group_hosts_by_machine_id(read_table(spark, tables_dir, "journal_lake"))


def similar_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each host to a peer with similar log patterns for comparison."""
    return find_similar_hosts(read_table(spark, tables_dir, "journal_lake"))
