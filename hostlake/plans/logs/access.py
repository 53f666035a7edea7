"""Login and request analytics, parsed from service log messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    regexp_extract,
    regexp_replace,
    when,
)

from hostlake.functions.clock import HOUR, window_start
from hostlake.operators.copies import deduplicate_records
from hostlake.operators.ranking import (
    nearest_rank_percentile,
    top_n_per_key,
    with_ranks,
)
from hostlake.session import materialize
from hostlake.sources.tables import read_table

_LOGIN_PATTERN = r"\ALogin (refused|accepted) for ([^ ]++) from ([^ ]++) port [0-9]++\z"
_REQUEST_PATTERN = (
    r"\Arequest method=([^ ]++) path=([^ ]++) status=([0-9]{3}) took_ms=([^ ]++)\z"
)


def parse_login_attempts(journal: DataFrame) -> DataFrame:
    """Return one row per login attempt, with its ``outcome``, ``account`` and ``address``."""
    return _extract_matching_records(
        journal, _LOGIN_PATTERN, ["outcome", "account", "address"], "ts"
    )


def requests(journal: DataFrame) -> DataFrame:
    """Parse request logs. ``route`` is the path with ``:id`` for numeric segments; ``took_ms`` is null if untimed."""
    parsed = _extract_matching_records(
        journal,
        _REQUEST_PATTERN,
        ["method", "path", "status", "took_ms"],
        "systemd_unit",
    )
    latency = col("took_ms")
    return parsed.withColumns(
        {
            "route": regexp_replace("path", "(?<![^/])[0-9]++(?![^/])", ":id"),
            "status": col("status").try_cast("int"),
            "took_ms": when(
                latency.rlike(r"\A[0-9]{1,18}\z"), latency.try_cast("bigint")
            ),
        }
    )


def detect_brute_force_logins(journal: DataFrame, threshold: int = 10) -> DataFrame:
    """Flag addresses that reach ``threshold`` failed logins in a clock hour across hosts, and count later successes."""
    keys = ["address", "hour_start"]
    attempts = materialize(
        parse_login_attempts(journal).withColumn("hour_start", window_start("ts", HOUR))
    )
    is_refused = col("outcome") == "refused"
    nth_failure = top_n_per_key(
        attempts.where(is_refused), keys, ["ts"], threshold
    ).where(col("place") == threshold)
    flagged = attempts.join(
        nth_failure.select(*keys, col("ts").alias("flagged_at")), keys
    )
    return flagged.groupBy(*keys).agg(
        count_if(is_refused).alias("refused"),
        count_distinct(when(is_refused, col("host"))).alias("hosts"),
        count_distinct(when(is_refused, col("account"))).alias("accounts"),
        F.min("flagged_at").alias("flagged_at"),
        count_if(~is_refused & (col("ts") > col("flagged_at"))).alias("accepted_after"),
    )


def compute_route_latency(journal: DataFrame) -> DataFrame:
    """Compute request counts, server error counts and exact latency percentiles per unit, method and route."""
    keys = ["systemd_unit", "method", "route"]
    by_latency = requests(journal).groupBy(*keys, "took_ms")
    histogram = by_latency.agg(
        count("*").alias("requests"),
        count_if(col("status").between(500, 599)).alias("server_errors"),
        count("took_ms").alias("timed"),
    )
    by_route = with_ranks(histogram, keys, "took_ms", "timed").groupBy(*keys)
    return by_route.agg(
        *(F.sum(name).alias(name) for name in ("requests", "server_errors", "timed")),
        *(
            nearest_rank_percentile("took_ms", percent).alias(f"p{percent}_ms")
            for percent in (50, 95, 99)
        ),
    )


def _extract_matching_records(
    journal: DataFrame, pattern: str, group_names: list[str], *columns: str
) -> DataFrame:
    captures = [
        regexp_extract("message", pattern, index).alias(name)
        for index, name in enumerate(group_names, 1)
    ]
    return deduplicate_records(
        journal.where(col("message").rlike(pattern)), *columns, *captures
    )


def login_attacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect brute-force login attempts by address and report any subsequent successful logins."""
    return detect_brute_force_logins(read_table(spark, tables_dir, "journal_lake"))


def request_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the traffic, failures and latency of each route."""
    return compute_route_latency(read_table(spark, tables_dir, "journal_lake"))
