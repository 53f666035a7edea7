"""Journal message analysis: pattern extraction, search, word indexing and multiline merging."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_subtract,
)

from hostlake.functions.clock import HOUR, to_micros, window_start
from hostlake.functions.telemetry import is_error
from hostlake.functions.text import contains_phrase, message_pattern, words
from hostlake.operators.copies import deduplicate_records
from hostlake.operators.joins import join_null_safe
from hostlake.operators.ordering import (
    ordering_by_seqnum,
    merge_runs,
    filter_near_matches,
)
from hostlake.schemas import JOURNAL_FEED_KEY, RECORD_KEY
from hostlake.session import create_work_dir
from hostlake.sources.tables import read_table, write_table


def summarise_patterns(journal: DataFrame) -> DataFrame:
    """Return one row per program and message pattern, with record and host counts, time range and an example."""
    keys = ["syslog_identifier", "pattern"]
    pattern = message_pattern("message").alias("pattern")
    messages = journal.where(col("message").isNotNull())
    records = deduplicate_records(
        messages, "syslog_identifier", "message", "priority", "ts"
    )
    variants = records.groupBy("syslog_identifier", "message").agg(
        count("*").alias("records"),
        count_if(is_error()).alias("errors"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    patterns = variants.groupBy("syslog_identifier", pattern).agg(
        F.sum("records").alias("records"),
        F.sum("errors").alias("errors"),
        count("*").alias("variants"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("message").alias("example"),
    )
    host_counts = messages.groupBy("syslog_identifier", pattern).agg(
        count_distinct("host").alias("hosts")
    )
    return join_null_safe(patterns, host_counts, keys).select(
        *keys,
        "records",
        "errors",
        "hosts",
        "variants",
        "first_ts",
        "last_ts",
        "example",
    )


def search(journal: DataFrame, phrase: str, context: int = 2) -> DataFrame:
    """Return records whose message contains ``phrase``, plus ``context`` records before and after in the same feed."""
    is_hit = coalesce(contains_phrase(col("message"), phrase), lit(False)).alias(
        "is_hit"
    )
    records = deduplicate_records(journal, "ts", "systemd_unit", "message", is_hit)
    return filter_near_matches(
        records,
        ordering_by_seqnum(*JOURNAL_FEED_KEY),
        col("is_hit"),
        before=context,
        after=context,
    )


def word_index(journal: DataFrame) -> DataFrame:
    """Build an inverted index with record, occurrence and host counts per word and hour."""
    records = deduplicate_records(
        journal, window_start("ts", HOUR).alias("hour_start"), "message"
    )
    tokenised = records.select("host", "hour_start", words("message").alias("words"))
    # Explode each record's distinct words followed by all its words, to count records and occurrences in one pass.
    with_distinct = tokenised.withColumn("once", array_distinct("words")).withColumn(
        "distinct", size("once")
    )
    explode_expr = posexplode(concat("once", "words")).alias("index", "word")
    exploded = with_distinct.select("host", "hour_start", "distinct", explode_expr)
    is_distinct_entry = col("index") < col("distinct")
    per_host = exploded.groupBy("word", "hour_start", "host").agg(
        count_if(is_distinct_entry).alias("records"),
        count_if(~is_distinct_entry).alias("occurrences"),
    )
    return per_host.groupBy("word", "hour_start").agg(
        F.sum("records").alias("records"),
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("hosts"),
    )


def merge_multiline_messages(
    journal: DataFrame, max_gap: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Merge each block of multiline output, such as a stack trace, into a single message.

    An indented line is a continuation if it follows the same process's previous line within ``max_gap``.
    """
    stdout = journal.where(col("transport") == "stdout").dropna(
        subset=["pid", "message"]
    )
    lines = deduplicate_records(
        stdout,
        "boot_id",
        "pid",
        "ts",
        "systemd_unit",
        "message",
        col("monotonic_ts").alias("began"),
    ).withColumns({"ended": col("began"), "lines": lit(1)})
    is_indented = col("message").startswith(" ") | col("message").startswith("\t")
    sorted_messages = sort_array(collect_list(struct("seqnum", "message")))["message"]
    start_ts = col("began")
    max_gap_us = to_micros(max_gap)
    blocks = merge_runs(
        lines,
        ordering_by_seqnum(*JOURNAL_FEED_KEY, "boot_id", "pid"),
        continues=lambda previous: is_indented
        & try_subtract(start_ts, previous("ended")).between(0, max_gap_us),
        merged={
            "ts": min_by("ts", "seqnum"),
            "systemd_unit": min_by("systemd_unit", "seqnum"),
            "began": F.min("began"),
            "ended": F.max("ended"),
            "lines": F.sum("lines"),
            "message": array_join(sorted_messages, "\n"),
        },
        keep=col("lines") > 1,
    )
    return blocks.select(*RECORD_KEY, "ts", "pid", "systemd_unit", "lines", "message")


def message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate messages from all hosts by pattern."""
    return summarise_patterns(read_table(spark, tables_dir, "journal_lake"))


def log_search_context(
    spark: SparkSession, tables_dir: str, phrase: str = "timed out"
) -> DataFrame:
    """Search all journals for a phrase and return each match with its surrounding records."""
    return search(read_table(spark, tables_dir, "journal_lake"), phrase)


def log_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an inverted index that searches can use to prune hourly partitions."""
    index = word_index(
        read_table(spark, tables_dir, "journal_lake")
    ).sortWithinPartitions("word")
    return write_table(index, f"{create_work_dir(spark, 'data')}/word_index")


def multiline_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reassemble multiline messages that the journal stored as one record per line."""
    return merge_multiline_messages(read_table(spark, tables_dir, "journal_lake"))
