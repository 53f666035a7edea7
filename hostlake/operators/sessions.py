"""Sessionisation: group each key's rows into sessions separated by inactivity longer than a given gap.

Rows are pre-aggregated into time buckets (cells) as wide as the gap, since a cell can never contain two sessions.
Only the cells are sorted, and their number depends on the time range rather than on a key's row count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from hostlake.functions.clock import to_micros, micros_between, window_start
from hostlake.operators.joins import CELL_COL, join_null_safe


def aggregate_session_cells(
    df: DataFrame, keys: Sequence[str], gap: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Aggregate ``first_ts``, ``last_ts`` and ``agg_exprs`` per key and cell. Also supports streaming input."""
    grouped = df.groupBy(*keys, window_start("ts", gap).alias(CELL_COL))
    return grouped.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *agg_exprs
    )


def sessionise_cells(
    cells_df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    output_col: str = "start_ts",
) -> DataFrame:
    """Add the session start timestamp to each cell."""
    window_spec = Window.partitionBy(*keys).orderBy(CELL_COL)
    is_same_session = micros_between(
        lag("last_ts").over(window_spec), "first_ts"
    ) <= to_micros(gap)
    starts_df = cells_df.withColumn(
        output_col, when(is_same_session, None).otherwise(col("first_ts"))
    )
    return starts_df.withColumn(output_col, F.max(output_col).over(window_spec))


def with_session_start(
    df: DataFrame, keys: Sequence[str], gap: timedelta, output_col: str = "start_ts"
) -> DataFrame:
    """Add the session start timestamp to each row."""
    starts_df = sessionise_cells(
        aggregate_session_cells(df, keys, gap), keys, gap, output_col
    ).select(*keys, CELL_COL, output_col)
    return join_null_safe(
        df.withColumn(CELL_COL, window_start("ts", gap)), starts_df, [*keys, CELL_COL]
    ).drop(CELL_COL)
