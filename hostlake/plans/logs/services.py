"""Service failure analysis: error bursts, restart loops, outages and co-occurring errors."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    col,
    collect_list,
    count,
    count_distinct,
    min_by,
    size,
    sort_array,
    struct,
    try_subtract,
    unix_micros,
    when,
)

from hostlake.functions.clock import FIVE_MINUTES, MINUTE, to_micros, window_start
from hostlake.functions.json_values import string_of
from hostlake.functions.telemetry import is_error
from hostlake.operators.copies import deduplicate_records
from hostlake.operators.ordering import (
    ordering_by_seqnum,
    merge_runs,
    with_trailing_sums,
)
from hostlake.operators.parsing import may_have_key, member, with_members
from hostlake.operators.sessions import with_session_start
from hostlake.schemas import JOURNAL_FEED_KEY, RECORD_KEY
from hostlake.session import materialize
from hostlake.sources.tables import read_table


def get_unit_events(journal: DataFrame) -> DataFrame:
    """Return service manager events with their ``unit``, a ``started`` flag and, for failures, ``unit_result``."""
    parsed = with_members(journal.where(may_have_key("fields", "UNIT")), "fields")
    job_type = string_of(member("JOB_TYPE"))
    job_result = string_of(member("JOB_RESULT"))
    return deduplicate_records(
        parsed,
        "boot_id",
        "ts",
        "monotonic_ts",
        string_of(member("UNIT")).alias("unit"),
        string_of(member("UNIT_RESULT")).alias("unit_result"),
        (job_type.eqNullSafe("start") & job_result.eqNullSafe("done")).alias("started"),
    ).where(col("unit").isNotNull())


def find_error_bursts(
    journal: DataFrame, gap: timedelta = MINUTE, min_errors: int = 5
) -> DataFrame:
    """Sessionize errors per host and unit by inactivity ``gap``, keeping sessions with at least ``min_errors``."""
    keys = ["host", "systemd_unit"]
    errors = deduplicate_records(
        journal.where(is_error()), "systemd_unit", "ts", "priority", "message"
    )
    sessions = with_session_start(errors, keys, gap).groupBy(*keys, "start_ts")
    return sessions.agg(
        F.max("ts").alias("end_ts"),
        count("*").alias("errors"),
        F.min("priority").alias("worst_priority"),
        min_by("message", struct("ts", "seqnum_id", "seqnum")).alias("first_message"),
        count_distinct("message").alias("distinct_messages"),
    ).where(col("errors") >= min_errors)


def find_restart_loops(
    journal: DataFrame, window: timedelta = timedelta(minutes=10), min_starts: int = 4
) -> DataFrame:
    """Return units started at least ``min_starts`` times within a sliding ``window``, with their peak window."""
    starts = (
        get_unit_events(journal).where("started").groupBy("host", "unit", "ts").count()
    )
    # Reverse the time axis so that the trailing sum acts as a forward-looking window.
    reversed_time = bitwise_not(unix_micros("ts"))
    windowed = with_trailing_sums(
        starts, ["host", "unit"], reversed_time, {"ahead": ("count", to_micros(window))}
    )
    unit_stats = windowed.groupBy("host", "unit").agg(
        F.sum("count").alias("starts"),
        F.max("ahead").alias("peak_starts"),
        min_by("ts", struct(-col("ahead"), "ts")).alias("peak_from"),
    )
    return unit_stats.where(col("peak_starts") >= min_starts)


def find_outages(journal: DataFrame) -> DataFrame:
    """Return one row per outage, from a unit's first failure to its next successful start in the same boot, if any.

    ``down_us`` is taken from the monotonic clock, so clock corrections do not distort it.
    """
    is_failure = col("unit_result").isNotNull()
    state_changes = get_unit_events(journal).where(is_failure | col("started"))
    segments = state_changes.withColumns(
        {
            "failures": is_failure.cast("bigint"),
            "recovery": when(~is_failure, struct("ts", "monotonic_ts")),
        }
    )
    first_event_aggs = {
        name: min_by(name, "seqnum") for name in ("unit_result", "ts", "monotonic_ts")
    }
    outages = merge_runs(
        segments,
        ordering_by_seqnum(*JOURNAL_FEED_KEY, "boot_id", "unit"),
        continues=lambda previous: previous("recovery").isNull(),
        merged=first_event_aggs
        | {"failures": F.sum("failures"), "recovery": F.max("recovery")},
        keep=col("failures") > 0,
    )
    return outages.select(
        *RECORD_KEY,
        "boot_id",
        "unit",
        "unit_result",
        col("ts").alias("down_ts"),
        col("recovery.ts").alias("up_ts"),
        try_subtract("recovery.monotonic_ts", "monotonic_ts").alias("down_us"),
        "failures",
    )


def find_frequent_unit_sets(
    journal: DataFrame, min_baskets: int = 2, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return sets of units that frequently log errors in the same *basket*, a five-minute window on one host.

    FP-growth mines the frequent itemsets without enumerating each basket's pairs or subsets.
    """
    errors = journal.where(is_error() & col("systemd_unit").isNotNull())
    items = errors.select(
        "host", window_start("ts", FIVE_MINUTES).alias("window"), "systemd_unit"
    ).distinct()
    baskets = materialize(
        items.groupBy("host", "window").agg(collect_list("systemd_unit").alias("items"))
    )
    basket_count = baskets.count()
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    # FPGrowth rounds minSupport * count up; subtract 0.5 so floating-point error cannot raise the threshold.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.where((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), ",").alias("units"),
        size("items").cast("bigint").alias("unit_count"),
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
    )


def error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group each unit's errors into bursts."""
    return find_error_bursts(read_table(spark, tables_dir, "journal_lake"))


def unit_restart_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find services that restart repeatedly."""
    return find_restart_loops(read_table(spark, tables_dir, "journal_lake"))


def unit_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each service outage and its duration."""
    return find_outages(read_table(spark, tables_dir, "journal_lake"))


def units_failing_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find sets of units whose errors frequently co-occur."""
    return find_frequent_unit_sets(read_table(spark, tables_dir, "journal_lake"))
