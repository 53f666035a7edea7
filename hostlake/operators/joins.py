"""Null-safe joins, joins to aggregates, anti-joins against history, as-of joins and range joins.

The last two add a time bucket to the join key, which makes them equi-joins and spreads a skewed host across tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, lead, least

from hostlake.functions.clock import shift_timestamp, window_start, window_starts

CELL_COL = "cell_start"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys compare equal."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_conditions, how
    ).drop(*right_key_aliases.values())


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join to an aggregate grouped by the same ``keys``, letting Spark split skewed keys across tasks.

    Spark would reuse the aggregate's partitioning, but skew join handling requires a shuffle on both sides.
    Wrapping the keys in a no-op expression hides that partitioning, at the cost of reshuffling the smaller side.
    """
    return rows.join(
        aggregated.withColumns({key: least(key, key) for key in keys}), list(keys), how
    )


def anti_join_history(
    rows: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose ``keys`` have no match in ``history``. Null keys never match.

    History is never broadcast: it compresses so well that its size on disk is a poor estimate of its size in memory.
    """
    return rows.join(history.select(*keys).hint("merge"), list(keys), "anti")


def join_as_of(
    events: DataFrame,
    samples: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the latest sample whose ``sample_ts`` is at most ``tolerance`` before the event's ``ts``.

    Unmatched events get nulls. Among samples with the same timestamp, the lowest by ``tie_break`` is used.
    """
    expiry = shift_timestamp("sample_ts", tolerance)
    bucketed_samples = samples.withColumn(
        CELL_COL, explode(window_starts("sample_ts", expiry, tolerance))
    )
    window = Window.partitionBy(*keys, CELL_COL).orderBy(
        "sample_ts", *map(desc, tie_break)
    )
    next_ts = lead("sample_ts").over(window)
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    valid_until = least(shift_timestamp(next_ts, -timedelta(microseconds=1)), expiry)
    candidates = bucketed_samples.withColumn("_until", valid_until).withColumnsRenamed(
        right_key_aliases
    )
    join_conditions = [
        *(col(key) == col(alias) for key, alias in right_key_aliases.items()),
        window_start("ts", tolerance) == col(CELL_COL),
        col("ts").between(col("sample_ts"), col("_until")),
    ]
    return events.join(candidates, join_conditions, "left").drop(
        *right_key_aliases.values(), CELL_COL, "_until"
    )


def join_range(
    events: DataFrame, spans: DataFrame, keys: Sequence[str], bucket_size: timedelta
) -> DataFrame:
    """Join each event to the spans for which ``span_start < ts <= span_end``.

    A span is replicated to every time bucket it overlaps, so choose a ``bucket_size`` near the typical span length.
    Grouping the result by at least ``keys`` and ``CELL_COL`` needs no additional shuffle.
    """
    bucketed_spans = spans.withColumn(
        CELL_COL, explode(window_starts("span_start", "span_end", bucket_size))
    )
    joined = events.withColumn(CELL_COL, window_start("ts", bucket_size)).join(
        bucketed_spans, [*keys, CELL_COL]
    )
    return joined.where(
        (col("ts") > col("span_start")) & (col("ts") <= col("span_end"))
    )
