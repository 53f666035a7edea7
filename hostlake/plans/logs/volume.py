"""Log volume analysis: severity rollups, top units and rate spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    min_by,
    struct,
    to_date,
    try_divide,
    unix_micros,
    when,
)

from hostlake.functions.clock import MINUTE, to_micros, window_start
from hostlake.functions.telemetry import WARNING_PRIORITY, is_error
from hostlake.functions.text import utf8_byte_length
from hostlake.operators.copies import deduplicate_records
from hostlake.operators.ordering import with_trailing_sums
from hostlake.operators.ranking import top_n_per_key
from hostlake.session import materialize
from hostlake.sources.tables import read_table, read_tables


def compute_severity_rollup(journal: DataFrame, hosts: DataFrame) -> DataFrame:
    """Count records by severity at the ``host``, ``role``, ``site`` and ``fleet`` levels."""
    priority = col("priority")
    conditions = {
        "records": lit(True),
        "errors": is_error(),
        "warnings": priority == WARNING_PRIORITY,
        "routine": priority > WARNING_PRIORITY,
        "unrated": priority.isNull(),
    }
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    per_host = (
        deduplicate_records(journal, "priority")
        .groupBy("host")
        .agg(*counts)
        .join(hosts, "host", "left")
    )
    level = get(lit(["host", "role", "site", "fleet"]), bit_count(grouping_id()))
    rollup = per_host.rollup("site", "host_role", "host").agg(
        level.alias("level"),
        *(F.sum(name).alias(name) for name in conditions),
        count("*").alias("hosts")
    )
    error_share = (col("errors") / col("records")).alias("error_share")
    return rollup.select(
        "level", "site", "host_role", "host", *conditions, "hosts", error_share
    )


def rank_units_by_log_volume(journal: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` units by message bytes per host and day, with their share of the total across units."""
    unit_records = journal.where(col("systemd_unit").isNotNull())
    records = deduplicate_records(
        unit_records,
        to_date("ts").alias("day"),
        "systemd_unit",
        utf8_byte_length("message").alias("bytes"),
    )
    aggregates = [count("*").alias("records"), F.sum("bytes").alias("message_bytes")]
    unit_totals = materialize(
        records.groupBy("host", "day", "systemd_unit").agg(*aggregates)
    )
    daily_totals = unit_totals.groupBy("host", "day").agg(
        F.sum("message_bytes").alias("day_bytes")
    )
    top_units = top_n_per_key(
        unit_totals, ["host", "day"], [desc("message_bytes"), "systemd_unit"], top_n
    )
    byte_share = try_divide("message_bytes", "day_bytes").alias("byte_share")
    return top_units.join(daily_totals, ["host", "day"]).select(
        "host", "day", "place", "systemd_unit", "records", "message_bytes", byte_share
    )


def detect_rate_spikes(
    journal: DataFrame, prior_minutes: int = 30, factor: int = 5, min_records: int = 10
) -> DataFrame:
    """Return minutes in which a host logged more than ``factor`` times its mean over the previous ``prior_minutes``."""
    unit = col("systemd_unit")
    records = col("records")
    prior = col("prior_records")
    deduplicated = deduplicate_records(
        journal, window_start("ts", MINUTE).alias("minute_start"), unit
    )
    top_unit = min_by(unit, when(unit.isNotNull(), struct(-col("count"), unit)))
    per_unit = deduplicated.groupBy("host", "minute_start", unit).count()
    per_minute = per_unit.groupBy("host", "minute_start").agg(
        F.sum("count").alias("records"), top_unit.alias("top_unit")
    )
    sum_specs = {"recent": ("records", (prior_minutes + 1) * to_micros(MINUTE))}
    windowed = with_trailing_sums(
        per_minute, ["host"], unix_micros("minute_start"), sum_specs
    ).select(
        "host",
        "minute_start",
        records,
        (col("recent") - records).alias("prior_records"),
        "top_unit",
    )
    return windowed.where(
        (records >= min_records)
        & (prior > 0)
        & (prior_minutes * records > factor * prior)
    )


def fleet_severity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up record counts by severity, from individual hosts to the whole fleet."""
    return compute_severity_rollup(
        *read_tables(spark, tables_dir, "journal_lake", "fleet_hosts")
    )


def noisiest_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the top three units by log volume for each host and day."""
    return rank_units_by_log_volume(read_table(spark, tables_dir, "journal_lake"))


def log_rate_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find log rate spikes and the top contributing unit for each."""
    return detect_rate_spikes(read_table(spark, tables_dir, "journal_lake"))
