"""Root cause analysis: incident grouping, error origin ranking and process ancestry."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    regexp_substr,
    struct,
    unix_micros,
    when,
)

from hostlake.functions.clock import MINUTE, to_micros, micros_between
from hostlake.functions.json_values import string_of
from hostlake.functions.telemetry import is_error
from hostlake.functions.text import message_pattern
from hostlake.operators.copies import deduplicate_records
from hostlake.operators.graphs import (
    connected_components_by_link,
    page_rank,
    find_roots,
)
from hostlake.operators.ordering import (
    ordering_by_seqnum,
    with_previous,
    with_running_aggregate,
)
from hostlake.operators.parsing import may_have_key, member, with_members
from hostlake.operators.sessions import with_session_start
from hostlake.schemas import JOURNAL_FEED_KEY, RECORD_KEY
from hostlake.session import materialize
from hostlake.sources.tables import read_table

_BOOT_KEY = [*JOURNAL_FEED_KEY, "boot_id"]


def find_incidents(journal_df: DataFrame, gap: timedelta = MINUTE) -> DataFrame:
    """Group errors into incidents of two or more errors, each identified by its first error.

    Errors within ``gap`` of each other are linked if they share a host, or a unit and a message pattern.
    To avoid enumerating pairs, errors are sessionised per host, and each unit/pattern session connects the
    host sessions it shares errors with.
    """
    pattern_keys = ["systemd_unit", "pattern"]
    pattern = message_pattern("message").alias("pattern")
    errors_df = deduplicate_records(
        journal_df.where(is_error()), "ts", "systemd_unit", pattern
    )
    host_session_id = concat_ws("@", unix_micros("start_ts"), "host")
    errors_df = materialize(
        with_session_start(errors_df, ["host"], gap)
        .withColumn("node", host_session_id)
        .drop("start_ts")
    )

    components_df = connected_components_by_link(
        with_session_start(errors_df.dropna(subset=pattern_keys), pattern_keys, gap),
        [*pattern_keys, "start_ts"],
    )
    by_incident = errors_df.join(components_df, "node", "left").groupBy(
        coalesce("group", "node")
    )
    summary_df = by_incident.agg(
        F.min(struct("ts", *RECORD_KEY)).alias("first"),
        F.max("ts").alias("end_ts"),
        count("*").alias("errors"),
        count_distinct("host").alias("hosts"),
        count_distinct("systemd_unit").alias("units"),
    )
    first_error_cols = [col("first")[name].alias(name) for name in RECORD_KEY]
    return summary_df.where(col("errors") > 1).select(
        *first_error_cols,
        col("first.ts").alias("start_ts"),
        "end_ts",
        "errors",
        "hosts",
        "units"
    )


def rank_error_origins(
    journal_df: DataFrame, max_gap: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Rank units by PageRank, with an edge from each error's unit to the previous error's unit if they differ."""
    unit = col("systemd_unit")
    previous_unit = col("previous_systemd_unit")
    errors_df = deduplicate_records(
        journal_df.where(is_error() & unit.isNotNull()), unit, "ts"
    )
    pairs_df = with_previous(
        errors_df, ordering_by_seqnum(*JOURNAL_FEED_KEY), "systemd_unit", "ts"
    )
    transitions_df = pairs_df.where(
        (unit != previous_unit)
        & micros_between("previous_ts", "ts").between(0, to_micros(max_gap))
    )
    edges_df = (
        transitions_df.groupBy(unit, previous_unit)
        .count()
        .toDF("node", "other", "weight")
    )
    return page_rank(edges_df).withColumnRenamed("node", "systemd_unit")


def resolve_process_parents(journal_df: DataFrame) -> DataFrame:
    """Return audited processes with their ``ppid`` and the parent's sequence number as ``parent``.

    PIDs are reused, so the parent is the most recent earlier spawn whose PID matches ``ppid``.
    """
    audit_df = journal_df.where(may_have_key("fields", "_PPID")).dropna(
        subset=["pid", "boot_id"]
    )
    ppid = (
        regexp_substr(string_of(member("_PPID")), lit(r"\A[0-9]{1,18}\z"))
        .cast("bigint")
        .alias("ppid")
    )
    processes_df = deduplicate_records(
        with_members(audit_df, "fields"), "boot_id", "pid", ppid
    ).dropna(subset="ppid")

    def build_pid_event(pid_col: str, is_owner: bool) -> Column:
        sort_key = struct("seqnum", lit(is_owner).alias("holds"))
        return struct(col(pid_col).alias("number"), sort_key.alias("turn"))

    # Each spawn emits two ordered events: a lookup of its parent PID, then the assignment of its own PID.
    events_df = processes_df.select(
        "*", inline(array(build_pid_event("ppid", False), build_pid_event("pid", True)))
    )
    ordering = ordering_by_seqnum(
        *_BOOT_KEY, "number", position="turn", seqnum="turn.seqnum"
    )
    resolved_df = with_running_aggregate(
        events_df, ordering, F.max, parent=when(col("turn.holds"), col("seqnum"))
    )
    return resolved_df.where(~col("turn.holds")).drop("number", "turn")


def trace_process_ancestry(journal_df: DataFrame) -> DataFrame:
    """Return each audited process with its parent, oldest recorded ancestor and depth in the process tree."""
    forest_df = materialize(resolve_process_parents(journal_df))
    roots_df = forest_df.where(col("parent").isNull()).select(
        *_BOOT_KEY, col("seqnum").alias("root"), col("pid").alias("root_pid")
    )
    ancestry_df = forest_df.join(
        find_roots(forest_df, ordering_by_seqnum(*_BOOT_KEY)), [*_BOOT_KEY, "seqnum"]
    ).join(roots_df, [*_BOOT_KEY, "root"])
    renamed_df = ancestry_df.withColumnsRenamed(
        {"parent": "parent_seqnum", "root": "root_seqnum"}
    )
    return renamed_df.select(
        *RECORD_KEY, "pid", "ppid", "parent_seqnum", "root_seqnum", "root_pid", "depth"
    )


def fleet_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group related errors across hosts into incidents."""
    return find_incidents(read_table(spark, tables_dir, "journal_lake"))


def error_origin_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank units by how often error cascades originate from them."""
    return rank_error_origins(read_table(spark, tables_dir, "journal_lake"))


def process_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace every audited process to the root of its process tree."""
    return trace_process_ancestry(read_table(spark, tables_dir, "journal_lake"))
