"""CPU capacity reports: contention, right-sizing and load by host role."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, percentile_approx, to_date, try_sum

from hostlake.functions.telemetry import is_host_total
from hostlake.operators.copies import count_distinct_cpus
from hostlake.operators.intervals import get_core_intervals, host_intervals
from hostlake.operators.ranking import (
    nearest_rank_percentile,
    top_n_per_key,
    with_ranks,
)
from hostlake.schemas import SNAPSHOT_KEY
from hostlake.sources.tables import read_tables

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def rank_hosts_by_contention(
    cpu_df: DataFrame, hosts_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` hosts per site by ``steal`` share and, separately, by ``iowait`` share."""
    sum_exprs = [try_sum(name).alias(name) for name in ("steal", "iowait", "total")]
    host_totals_df = (
        host_intervals(cpu_df)
        .groupBy("host")
        .agg(*sum_exprs)
        .join(hosts_df, "host", "left")
    )
    contention_df = host_totals_df.unpivot(
        ["site", "host", "total"], ["steal", "iowait"], "counter", "jiffies"
    )
    shares_df = contention_df.where(col("jiffies") > 0).withColumn(
        "share", col("jiffies") / col("total")
    )
    top_hosts_df = top_n_per_key(
        shares_df, ["site", "counter"], [desc("share"), "host"], top_n
    )
    return top_hosts_df.select("site", "counter", "place", "host", "jiffies", "share")


def capacity(cpu_df: DataFrame, hosts_df: DataFrame) -> DataFrame:
    """Compute each host's exact load percentiles, core count and cores used at the 95th percentile."""
    share = (col("busy") / col("total")).alias("share")
    ranked_df = with_ranks(
        host_intervals(cpu_df).groupBy("host", share).count(),
        ["host"],
        "share",
        "count",
    )
    percentiles = {
        f"p{percent}_share": nearest_rank_percentile("share", percent)
        for percent in (50, 95, 99)
    }
    load_df = ranked_df.groupBy("host").agg(
        F.sum("count").alias("intervals"),
        *(expr.alias(name) for name, expr in percentiles.items()),
    )
    snapshots_df = count_distinct_cpus(cpu_df.where(~is_host_total()), *SNAPSHOT_KEY)
    core_counts_df = snapshots_df.groupBy("host").agg(F.max("cpus").alias("cores"))
    enriched_df = (
        load_df.join(core_counts_df, "host", "left")
        .fillna(0, "cores")
        .join(hosts_df, "host", "left")
    )
    p95_cores = (col("p95_share") * col("cores")).alias("p95_cores")
    return enriched_df.select(
        "host", "host_role", "cores", "intervals", *percentiles, p95_cores
    )


def estimate_role_load_quantiles(
    cpu_df: DataFrame, hosts_df: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate per-core load quantiles by role and day, using sketches merged across tasks."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        col("busy") / col("total"), [p / 100 for p in percents], accuracy
    )
    by_role_day = (
        get_core_intervals(cpu_df)
        .join(hosts_df, "host", "left")
        .groupBy("host_role", to_date("ts").alias("day"))
    )
    summary_df = by_role_day.agg(
        count("*").alias("intervals"), quantiles.alias("quantiles")
    )
    quantile_cols = {
        f"p{percent}_share": col("quantiles")[index]
        for index, percent in enumerate(percents)
    }
    return summary_df.withColumns(quantile_cols).drop("quantiles")


def cpu_contention_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each site's top hosts by CPU steal time and I/O wait."""
    return rank_hosts_by_contention(
        *read_tables(spark, tables_dir, "cpu_lake", "fleet_hosts")
    )


def cpu_capacity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare provisioned and used cores for each host."""
    return capacity(*read_tables(spark, tables_dir, "cpu_lake", "fleet_hosts"))


def approx_busy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the daily distribution of per-core load for each role."""
    return estimate_role_load_quantiles(
        *read_tables(spark, tables_dir, "cpu_lake", "fleet_hosts")
    )
