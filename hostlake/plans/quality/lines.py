"""Data quality checks on the raw lines of each host's journal export."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
)

from hostlake.functions.clock import to_micros, micros_between
from hostlake.functions.json_values import json_type
from hostlake.operators.journal import (
    MALFORMED,
    OPTIONAL_FIELDS,
    validate_lines,
    is_blank_line,
    get_valid_lines,
)
from hostlake.operators.ordering import ordering_by_range, with_running_aggregate
from hostlake.operators.parsing import member, promoted_columns
from hostlake.operators.ranking import (
    nearest_rank_percentile,
    top_n_per_key,
    with_ranks,
)
from hostlake.schemas import JOURNAL_FEED_KEY, RECORD_KEY
from hostlake.session import materialize
from hostlake.sources.tables import read_table

FAILURES_PER_WARNING = 100
OUTCOMES = ("blank", "malformed", "parse_failures", "valid")


def with_line_outcome(lines_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column that classifies each line as one of ``OUTCOMES``.

    A parse failure is a well-formed record with a missing or invalid required field. Malformed lines are
    classified separately.
    """
    reason = col("reject_reason")
    outcome = (
        when(reason.isNull(), "valid")
        .when(is_blank_line(), "blank")
        .when(reason == MALFORMED, "malformed")
    )
    return validate_lines(lines_df).withColumn(
        "outcome", outcome.otherwise("parse_failures")
    )


def count_parse_failures(
    lines_df: DataFrame, warn_every: int = FAILURES_PER_WARNING
) -> DataFrame:
    """Count each host's lines by outcome, and its warnings (one per ``warn_every`` parse failures)."""
    classified_df = with_line_outcome(lines_df)
    outcome = col("outcome")
    is_failure = outcome == "parse_failures"
    failed_line_id = when(is_failure, col("line_id")).alias("line_id")
    outcome_counts_df = materialize(
        classified_df.groupBy("host", "outcome", failed_line_id).count()
    )

    host_counts_df = outcome_counts_df.groupBy("host").agg(
        F.sum("count").alias("lines"),
        *(
            F.sum(when(outcome == name, col("count")).otherwise(0)).alias(name)
            for name in OUTCOMES
        ),
    )
    first_failures_df = top_n_per_key(
        outcome_counts_df.where(is_failure), ["host"], ["line_id"], warn_every
    )
    first_warnings_df = first_failures_df.where(col("place") == warn_every).select(
        "host", col("line_id").alias("first_warning_line_id")
    )
    summary_df = host_counts_df.withColumn(
        "warnings", floor(col("parse_failures") / warn_every)
    )
    return summary_df.join(first_warnings_df, "host", "left")


def find_dropped_values(lines_df: DataFrame) -> DataFrame:
    """Find optional values in valid lines that are dropped because they cannot be parsed as their column's type."""
    columns = promoted_columns(OPTIONAL_FIELDS)
    field_checks = [
        struct(
            lit(field.key).alias("field_key"),
            when(columns[name].isNull(), json_type(member(field.key))).alias(
                "json_type"
            ),
        )
        for name, field in OPTIONAL_FIELDS.items()
    ]
    values_df = get_valid_lines(lines_df).select(
        "line_id", "host", inline(array(*field_checks))
    )
    return values_df.where(col("json_type") != "null")


def compute_landing_lag(
    lines_df: DataFrame, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute landing lag statistics for each host's valid lines, and count late and out-of-order arrivals."""
    lag = micros_between("ts", "landed_at").alias("lag")
    lag_df = materialize(get_valid_lines(lines_df).select(*RECORD_KEY, "line_id", lag))

    running_max_df = with_running_aggregate(
        *ordering_by_range(lag_df, JOURNAL_FEED_KEY, "line_id"),
        F.max,
        newest=col("seqnum"),
    )
    histogram_df = running_max_df.groupBy("host", "lag").agg(
        count("*").alias("lines"),
        count_if(col("seqnum") < col("newest")).alias("out_of_order"),
    )
    is_late = col("lag") > to_micros(late_threshold)
    by_host = with_ranks(histogram_df, ["host"], "lag", "lines").groupBy("host")
    return by_host.agg(
        F.sum("lines").alias("lines"),
        nearest_rank_percentile("lag", 50).alias("p50_lag_us"),
        nearest_rank_percentile("lag", 99).alias("p99_lag_us"),
        F.max("lag").alias("max_lag_us"),
        F.sum(when(is_late, col("lines")).otherwise(0)).alias("late_lines"),
        F.sum("out_of_order").alias("out_of_order"),
    )


def journal_parse_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each host's invalid lines to identify broken exporters."""
    return count_parse_failures(read_table(spark, tables_dir, "journal_raw"))


def journal_lost_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the values that strict typing drops from otherwise valid lines."""
    return find_dropped_values(read_table(spark, tables_dir, "journal_raw"))


def journal_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure late and out-of-order arrivals per host to help choose lateness thresholds."""
    return compute_landing_lag(read_table(spark, tables_dir, "journal_raw"))
