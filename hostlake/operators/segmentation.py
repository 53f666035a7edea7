"""Binary segmentation: split a series at its most significant mean shift, then recurse on both sides.

Segments that fit in one task are processed locally with NumPy. Larger segments are split in distributed
passes, one per recursion level, until they fit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, length, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hostlake.operators.ordering import ordering_by_time, with_running_aggregate
from hostlake.schemas import INTEGER, TEXT, extend_schema, optional_field
from hostlake.session import materialize

ROWS_PER_TASK = 500_000

_SPLIT_STATS = ("left_size", "left_sum", "size", "total")
_SPLIT_SCHEMA = StructType(
    [
        optional_field("segment", TEXT),
        *(optional_field(name, INTEGER) for name in _SPLIT_STATS),
    ]
)


@dataclass(frozen=True)
class SplitCriteria:
    """A split requires at least ``min_side`` values per side and a mean difference of at least ``min_shift``."""

    min_side: int = 10
    min_shift: int = 15

    def best(
        self, left_size: np.ndarray, left_sum: np.ndarray, size: int, total: int
    ) -> int:
        """Return the index of the candidate split that minimises squared error, preferring the earliest on ties.

        Floating point is only used to shortlist candidates, so ties are resolved with exact arithmetic.
        """
        sizes = left_size.astype(float)
        gain = (left_sum * float(size) - sizes * total) ** 2 / (sizes * (size - sizes))

        def exact_score(index: int) -> tuple[Fraction, int]:
            count = int(left_size[index])
            prefix_sum = int(left_sum[index])
            return (
                Fraction(
                    (prefix_sum * size - count * total) ** 2, count * (size - count)
                ),
                -count,
            )

        shortlist = np.flatnonzero(gain >= gain.max() * (1 - 1e-9))
        return (
            max(shortlist, key=exact_score) if gain.any() else int(left_size.argmin())
        )

    def keeps(self, left_size: int, left_sum: int, size: int, total: int) -> bool:
        """Check whether the two sides' means differ by at least ``min_shift``, using integer arithmetic."""
        return abs(
            left_sum * size - left_size * total
        ) >= self.min_shift * left_size * (size - left_size)

    def all_cuts(
        self, levels: np.ndarray, segment_id: str
    ) -> Iterator[tuple[int, tuple]]:
        """Yield each accepted split of an in-memory segment as ``(index, (parent segment ID, *split stats))``."""
        prefix_sums = np.concatenate([[0], levels.cumsum()])
        stack = [(segment_id, 0, len(levels))]
        while stack:
            current_id, start, end = stack.pop()
            size = end - start
            total = int(prefix_sums[end] - prefix_sums[start])
            if size < 2 * self.min_side:
                continue
            left_sizes = np.arange(self.min_side, size - self.min_side + 1)
            left_sums = prefix_sums[start + left_sizes] - prefix_sums[start]
            best_index = self.best(left_sizes, left_sums, size, total)
            stats = (
                int(left_sizes[best_index]),
                int(left_sums[best_index]),
                size,
                total,
            )
            if self.keeps(*stats):
                split_index = start + stats[0]
                yield split_index, (current_id, *stats)
                stack += [
                    (f"{current_id}<", start, split_index),
                    (f"{current_id}>", split_index, end),
                ]


def detect_change_points(
    df: DataFrame,
    keys: Sequence[str],
    criteria: SplitCriteria = SplitCriteria(),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Detect change points in the integer ``level`` column per key, ordered by ``ts``. Keys must not be null.

    In the result, ``ts`` is the timestamp of the first row after the split, ``depth`` is the 1-based recursion
    depth, and ``mean_before`` and ``mean_after`` are the means of the two sides.
    """
    segment_keys = [*keys, "segment"]
    pending_df = materialize(df.select(*keys, lit("").alias("segment"), "ts", "level"))
    split_dfs = []
    while True:
        sizes_df = pending_df.groupBy(*segment_keys).agg(
            F.count("*").alias("size"), F.sum("level").alias("total")
        )
        oversized_df = sizes_df.where(col("size") > rows_per_task)
        if oversized_df.isEmpty():
            split_dfs.append(
                _split_segments_locally(pending_df, segment_keys, criteria)
            )
            break
        split_dfs.append(
            _split_segments_locally(
                pending_df.join(oversized_df, segment_keys, "anti"),
                segment_keys,
                criteria,
            )
        )
        splits_df = materialize(
            _find_best_splits(
                pending_df.join(oversized_df, segment_keys),
                segment_keys,
                criteria,
                rows_per_task,
            )
        )
        split_dfs.append(splits_df)
        # A segment ID encodes its left/right path from the root, so its length is the recursion depth.
        side = when(col("ts") < col("cut_ts"), "<").otherwise(">")
        joined_df = pending_df.join(
            splits_df.select(*segment_keys, col("ts").alias("cut_ts")), segment_keys
        )
        pending_df = materialize(
            joined_df.withColumn("segment", concat("segment", side)).drop("cut_ts")
        )

    return reduce(DataFrame.unionByName, split_dfs).select(
        *keys,
        "ts",
        (length("segment") + 1).cast("bigint").alias("depth"),
        (col("left_sum") / col("left_size")).alias("mean_before"),
        ((col("total") - col("left_sum")) / (col("size") - col("left_size"))).alias(
            "mean_after"
        ),
    )


def _split_segments_locally(
    df: DataFrame, segment_keys: list[str], criteria: SplitCriteria
) -> DataFrame:
    def split_segment(series: pa.Table) -> pa.Table:
        series = series.sort_by("ts")
        splits = dict(
            criteria.all_cuts(series["level"].to_numpy(), series["segment"][0].as_py())
        )
        boundary_rows = series.take(pa.array(list(splits), pa.int64())).drop_columns(
            ["segment", "level"]
        )
        return boundary_rows.append_column(
            "cut", pa.array(list(splits.values()), to_arrow_type(_SPLIT_SCHEMA))
        )

    schema = extend_schema(
        df.drop("segment", "level").schema, optional_field("cut", _SPLIT_SCHEMA)
    )
    return (
        df.groupBy(*segment_keys)
        .applyInArrow(split_segment, schema)
        .select("*", "cut.*")
        .drop("cut")
    )


def _find_best_splits(
    df: DataFrame, segment_keys: list[str], criteria: SplitCriteria, rows_per_task: int
) -> DataFrame:
    """Return each oversized segment's best split, if accepted, reducing first per chunk and then per segment."""

    def select_best_split(candidates: pa.Table) -> pa.Table:
        left_sizes, left_sums, sizes, totals = (
            candidates[name].to_numpy() for name in _SPLIT_STATS
        )
        return candidates.slice(
            criteria.best(left_sizes, left_sums, int(sizes[0]), int(totals[0])), 1
        )

    def select_accepted_split(candidates: pa.Table) -> pa.Table:
        best = select_best_split(candidates)
        return (
            best
            if criteria.keeps(*(best[name][0].as_py() for name in _SPLIT_STATS))
            else best.slice(0, 0)
        )

    cumulative_df = with_running_aggregate(
        df,
        ordering_by_time(*segment_keys),
        F.sum,
        count=lit(1).cast("bigint"),
        sum=col("level"),
    )
    left_size = col("count") - 1
    left_sum = col("sum") - col("level")
    candidates_df = cumulative_df.where(
        left_size.between(criteria.min_side, col("size") - criteria.min_side)
    ).select(
        *segment_keys,
        "ts",
        left_size.alias("left_size"),
        left_sum.alias("left_sum"),
        "size",
        "total",
        floor(left_size / rows_per_task).alias("share"),
    )
    chunk_best_df = candidates_df.groupBy(*segment_keys, "share").applyInArrow(
        select_best_split, candidates_df.schema
    )
    return (
        chunk_best_df.groupBy(*segment_keys)
        .applyInArrow(select_accepted_split, candidates_df.schema)
        .drop("share")
    )
