"""Skew-resistant window operations that avoid sending all rows of a key to one task.

A plain window partitioned by host could sort a third of the fleet's rows in a single task. Instead, each key's rows
are split into consecutive blocks. The window runs per block, and only a few rows from each block are combined
per key to handle block boundaries. The results are identical to those of the plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    lead,
    least,
    lit,
    max_by,
    percentile_approx,
    pmod,
    shiftright,
    spark_partition_id,
    try_subtract,
    try_sum,
    when,
)

from hostlake.functions.clock import HOUR, window_start
from hostlake.session import materialize

BLOCK_COL = "_block"
SEQNUM_BLOCK_BITS = 16

_SEED_COL = "_seed"

# Rows at block boundaries share one window partition per key; all other rows stay partitioned by block.
_LANE_COL = "_lane"


@dataclass(frozen=True)
class Ordering:
    """A row order partitioned by ``keys`` and sorted by ``position``, along which ``block`` must be non-decreasing.

    Null is treated as a regular key value. Rows with the same key and position must be exact duplicates.
    """

    keys: Sequence[str]
    position: str
    block: Column

    def blocked(self, rows: DataFrame) -> DataFrame:
        """Add the block column to ``rows``."""
        return rows.withColumn(BLOCK_COL, self.block)

    def window(self, partition_col: str) -> WindowSpec:
        """Return a window partitioned by the keys and ``partition_col``, ordered by position."""
        return Window.partitionBy(*self.keys, partition_col).orderBy(self.position)


def ordering_by_seqnum(
    *keys: str, position: str = "seqnum", seqnum: str | None = None
) -> Ordering:
    """Return the ordering for a journal feed, in blocks of 65,536 sequence numbers."""
    return Ordering(keys, position, shiftright(seqnum or position, SEQNUM_BLOCK_BITS))


def ordering_by_time(
    *keys: str, position: str = "ts", time: str | None = None
) -> Ordering:
    """Return the ordering for a time series, in one-hour blocks whose size is bounded by the sampling rate."""
    return Ordering(keys, position, window_start(time or position, HOUR))


def ordering_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    blocks: int | None = None,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, Ordering]:
    """Range-partition rows with an unknown distribution into roughly equal blocks; return them with their ordering.

    Spark samples the range boundaries, so ``materialize_fn`` writes the rows once. Use the returned rows downstream.
    """
    partitioned = rows.repartitionByRange(
        *([blocks] if blocks else []), *keys, position
    )
    materialized = materialize_fn(
        partitioned.withColumn(BLOCK_COL, spark_partition_id())
    )
    return materialized, Ordering(keys, position, col(BLOCK_COL))


def quantile_bucket(rows: DataFrame, position: Column, num_buckets: int) -> Column:
    """Map an integer ``position`` to one of ``num_buckets`` zero-based approximate quantile buckets; null maps to 0.

    Only the boundaries are collected, and buckets are assigned by binary search. No rows are shuffled or written.
    """
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = rows.agg(
        percentile_approx(
            position, _array_literal(probabilities, "double"), 50 * num_buckets
        )
    ).first()[0]
    boundaries = _array_literal(quantiles or [], "long")
    steps = [2**power for power in reversed(range(num_buckets.bit_length()))]

    def advance_search(bucket: Column, step: Column) -> Column:
        return when(
            get(boundaries, bucket + step - 1) < position, bucket + step
        ).otherwise(bucket)

    return aggregate(_array_literal(steps, "int"), lit(0), advance_search)


def with_previous(rows: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add ``previous_<name>``, the previous row's value, for each of ``columns``. It is null in a key's first row."""
    blocked = ordering.blocked(rows)
    last_values = [max_by(name, ordering.position).alias(name) for name in columns]
    last_rows = blocked.groupBy(*ordering.keys, BLOCK_COL).agg(*last_values)
    seeds = last_rows.withColumn(
        BLOCK_COL, lead(BLOCK_COL).over(_cross_block_window(ordering))
    ).dropna(subset=BLOCK_COL)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"previous_{name}": F.lag(name).over(window) for name in columns}

    return _with_seeded_windows(blocked, seeds, ordering, build_lag_columns)


def with_running_aggregate(
    rows: DataFrame,
    ordering: Ordering,
    agg_fn: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Add a running ``F.sum``, ``F.min`` or ``F.max`` of each of ``values`` per key, including the current row."""
    blocked = ordering.blocked(rows).withColumns(values)
    block_aggregates = blocked.groupBy(*ordering.keys, BLOCK_COL).agg(
        *(agg_fn(name).alias(name) for name in values)
    )

    def build_running_columns(
        window: WindowSpec, frame_end: int = Window.currentRow
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: agg_fn(name).over(frame) for name in values}

    seeds = block_aggregates.withColumns(
        build_running_columns(_cross_block_window(ordering), frame_end=-1)
    )
    return _with_seeded_windows(blocked, seeds, ordering, build_running_columns)


def with_row_number(rows: DataFrame, ordering: Ordering, output_col: str) -> DataFrame:
    """Add a row number within each key, starting at 1."""
    return with_running_aggregate(
        rows, ordering, F.sum, **{output_col: lit(1).cast("bigint")}
    )


def filter_near_matches(
    rows: DataFrame,
    ordering: Ordering,
    is_match: Column,
    before: int,
    after: int,
    at_least: int = 1,
) -> DataFrame:
    """Keep rows with ``at_least`` matches or more in the frame from ``before`` rows earlier to ``after`` rows later."""
    radius = max(before, after)
    boundary_distance = col("_inset")

    def has_enough_matches(window: WindowSpec) -> Column:
        return count_if(is_match).over(window.rowsBetween(-before, after)) >= at_least

    block_window = ordering.window(BLOCK_COL)
    row_number = F.row_number().over(block_window)
    block_size = count("*").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    flagged = ordering.blocked(rows).withColumns(
        {
            "_near": has_enough_matches(block_window),
            "_inset": least(row_number - 1, block_size - row_number),
        }
    )
    # Re-evaluate rows whose frame may cross a block boundary, keeping just enough neighbours to fill the frame.
    is_boundary = boundary_distance < 2 * radius
    candidates = flagged.where(col("_near") | is_boundary).withColumn(
        _LANE_COL, when(~is_boundary, col(BLOCK_COL))
    )
    is_near = when(
        boundary_distance < radius, has_enough_matches(ordering.window(_LANE_COL))
    ).otherwise(col("_near"))
    return (
        candidates.withColumn("_near", is_near)
        .where("_near")
        .drop(BLOCK_COL, _LANE_COL, "_near", "_inset")
    )


def merge_runs(
    segments: DataFrame,
    ordering: Ordering,
    continues: Callable[[Callable[[str], Column]], Column],
    merged: Mapping[str, Column],
    keep: Column,
) -> DataFrame:
    """Merge consecutive segments into maximal runs, each at its first segment's position, and filter by ``keep``.

    ``continues(previous)`` tests whether a segment extends the preceding one, whose columns are available through
    ``previous(name)``. ``merged`` maps each column to its aggregate. Partial runs are merged again across block
    boundaries, so both must also work on already merged rows: use a sum of ones rather than a count.
    """
    aggregates = [F.min(ordering.position).alias(ordering.position)]
    aggregates += [column.alias(name) for name, column in merged.items()]

    def merge_segments(
        rows: DataFrame, partition_col: str, may_continue: Column
    ) -> DataFrame:
        window = ordering.window(partition_col)
        has_previous = F.lag(ordering.position).over(window).isNotNull()
        extends_run = (
            may_continue
            & has_previous
            & continues(lambda name: F.lag(name).over(window))
        )
        run_start_flag = when(extends_run, 0).otherwise(1)
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        with_run_ids = rows.withColumn("_opens", run_start_flag).withColumn(
            "_run", F.sum("_opens").over(running_frame)
        )
        return with_run_ids.groupBy(*ordering.keys, partition_col, "_run").agg(
            *aggregates
        )

    is_first = col("_run") == 1
    is_last = lead("_run").over(ordering.window(BLOCK_COL)).isNull()
    block_runs = merge_segments(ordering.blocked(segments), BLOCK_COL, lit(True))
    partitioned_runs = block_runs.withColumn(
        _LANE_COL, when(~(is_first | is_last), col(BLOCK_COL))
    )
    merged_runs = merge_segments(
        partitioned_runs.where(col(_LANE_COL).isNull() | keep), _LANE_COL, is_first
    )
    return merged_runs.where(keep).select(*ordering.keys, ordering.position, *merged)


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    sum_specs: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add a rolling sum for each ``{name: (column, span)}``, over positions in ``(position - span, position]``.

    Rows near the end of a block are replicated into the next block. Each sum is the difference of two running totals,
    so its cost is independent of the number of rows in the span.
    """
    max_span = max(span for _, span in sum_specs.values())
    width = 4 * max_span
    offset = pmod("_position", lit(width))
    source_block = expr(f"_position div {width} - int(_position % {width} < 0)")
    blocks = when(
        offset >= width - max_span, array(source_block, source_block + 1)
    ).otherwise(array(source_block))
    replicated = rows.withColumn("_position", position).withColumn(
        BLOCK_COL, explode(blocks)
    )
    with_offsets = replicated.withColumn(
        "_position", offset - width * (col(BLOCK_COL) - source_block)
    )
    window = Window.partitionBy(*keys, BLOCK_COL).orderBy("_position")

    def compute_running_total(column: str, lag: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -lag)
        return when(
            count(column).over(frame) > 0, try_sum(column).over(frame)
        ).otherwise(0)

    trailing_sums = {
        name: try_subtract(
            compute_running_total(column, 0), compute_running_total(column, span)
        )
        for name, (column, span) in sum_specs.items()
    }
    return (
        with_offsets.withColumns(trailing_sums)
        .where(col("_position") >= 0)
        .drop(BLOCK_COL, "_position")
    )


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return expr(f"array({', '.join(map(str, values))})").cast(f"array<{element_type}>")


def _cross_block_window(ordering: Ordering) -> WindowSpec:
    return Window.partitionBy(*ordering.keys).orderBy(BLOCK_COL)


def _with_seeded_windows(
    blocked: DataFrame,
    seeds: DataFrame,
    ordering: Ordering,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Evaluate window columns per block, prepending a seed row that carries the state of all earlier blocks."""
    seeded = blocked.withColumn(_SEED_COL, lit(False)).unionByName(
        seeds.withColumn(_SEED_COL, lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(*ordering.keys, BLOCK_COL).orderBy(
        desc(_SEED_COL), ordering.position
    )
    return (
        seeded.withColumns(build_columns(window))
        .where(~col(_SEED_COL))
        .drop(BLOCK_COL, _SEED_COL)
    )
