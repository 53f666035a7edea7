"""Top-N rows and exact percentiles per key, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from hostlake.operators.joins import join_null_safe
from hostlake.operators.ordering import ordering_by_range, with_running_aggregate


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based rank in ``place``.

    Written so that Spark keeps only ``n`` rows per key in each task before the shuffle. This applies for ``n`` up
    to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    ranked = rows.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col("place") <= n).withColumn(
        "place", col("place").cast("bigint")
    )


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str, frequency_col: str
) -> DataFrame:
    """Add cumulative and total counts for ``nearest_rank_percentile`` to a histogram with one row per key and value."""
    partitioned, ordering = ordering_by_range(histogram, keys, value_col)
    group_sizes = partitioned.groupBy(*keys).agg(F.sum(frequency_col).alias("_size"))
    return join_null_safe(
        with_running_aggregate(partitioned, ordering, F.sum, _rank=col(frequency_col)),
        group_sizes,
        keys,
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Return a per-key aggregate over ``with_ranks`` output that picks the value at rank ``ceil(percent * n / 100)``."""
    return F.min(when(100 * col("_rank") >= percent * col("_size"), col(value_col)))
