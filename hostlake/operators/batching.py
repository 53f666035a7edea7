"""Assign each host's rows to batches by size and age, matching how a collector batches them on arrival.

Each batch boundary depends on the previous one, so batching is sequential within a host. To avoid processing
a skewed host in a single task, its rows are split into blocks, and each block is summarised by its final batch
state for every row at which its first batch could start. A sequential pass over just those summaries resolves
the actual start offsets, after which all blocks assign batch numbers in parallel.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    unix_micros,
)

from hostlake.functions.clock import to_micros, shift_timestamp
from hostlake.operators.graphs import resolve_pointer_chains
from hostlake.operators.ordering import BLOCK_COL, ordering_by_range, with_row_number
from hostlake.schemas import INTEGER, extend_schema, optional_field
from hostlake.session import materialize

DEFAULT_MAX_ROWS = 10_000
ROWS_PER_BLOCK = 1_000_000

_ORDER, _ARRIVAL = "_order", "_arrival"
_BLOCK_SUMMARY_SCHEMA = (
    "host string, block int, size long, latest_arrival array<long>, "
    "batches array<long>, last_size array<long>, last_deadline array<long>"
)
_BLOCK_ENTRY_SCHEMA = "host string, block int, entry long, batches_before long"


@dataclass(frozen=True)
class BatchLimits:
    """Flush thresholds: a batch closes once it has ``max_rows`` rows or its oldest row reaches ``max_age``."""

    max_rows: int = DEFAULT_MAX_ROWS
    max_age: timedelta = timedelta(seconds=60)

    def __post_init__(self) -> None:
        if self.max_rows <= 0 or self.max_age <= timedelta(0):
            raise ValueError(
                f"limits must be positive, not {self.max_rows} rows and {self.max_age}"
            )


def assign_batches_by_count(
    lines: DataFrame, max_rows: int = DEFAULT_MAX_ROWS
) -> DataFrame:
    """Add a zero-based ``batch_no`` per host, with ``max_rows`` lines per batch in ``line_id`` order."""
    limits = BatchLimits(max_rows)
    numbered = with_row_number(*ordering_by_range(lines, ["host"], "line_id"), "_row")
    return numbered.withColumn(
        "batch_no", expr(f"(_row - 1) div {limits.max_rows}")
    ).drop("_row")


def assign_batches_by_count_and_age(
    lines: DataFrame,
    limits: BatchLimits,
    rows_per_block: int = ROWS_PER_BLOCK,
    order_col: str = "line_id",
    arrival_col: str = "landed_at",
    open_batches: DataFrame | None = None,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a zero-based ``batch_no`` per host, batching by row count and age in ``order_col`` order.

    A line starts a new batch if the current one is full, or if it arrived at least ``max_age`` after that batch's
    first line. ``arrival_col`` need not be monotonic in ``order_col``, but tied lines must share an arrival time.
    Hosts in ``open_batches`` resume their open batch, described by ``batch_no``, ``size`` and ``opened_at``.
    Pass a stored or cached table: ``lines`` is read three times and its columns are serialized to Python workers.
    """
    # Clamp arrivals so deadlines fit in 64 bits. Break ties by partition ID so duplicates cannot skew a block.
    arrival = least(
        unix_micros(arrival_col), lit(2**63 - 1 - to_micros(limits.max_age))
    )
    arrivals = lines.withColumns(
        {_ORDER: col(order_col), _ARRIVAL: arrival, "_tie": spark_partition_id()}
    )
    num_blocks = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        math.ceil(lines.count() / rows_per_block),
    )
    range_partitioned, _ = ordering_by_range(
        arrivals, ["host", _ORDER], "_tie", num_blocks, materialize_fn
    )
    block_rows = range_partitioned.drop("_tie").withColumnRenamed(BLOCK_COL, "block")
    blocks = block_rows.groupBy("host", "block")
    projected = block_rows.select("host", "block", _ORDER, _ARRIVAL)

    summaries = projected.groupBy("host", "block").applyInArrow(
        lambda block: _summarise_block(block, limits), _BLOCK_SUMMARY_SCHEMA
    )
    summaries_with_state = _with_open_batch_state(summaries, open_batches, limits)
    sorted_summaries = summaries_with_state.repartition("host").sortWithinPartitions(
        "host", "block"
    )
    entries = sorted_summaries.mapInPandas(
        partial(_resolve_block_entries, limits=limits), _BLOCK_ENTRY_SCHEMA
    )
    return blocks.cogroup(entries.groupBy("host", "block")).applyInArrow(
        lambda block, entry: _assign_block_batches(block, entry, limits),
        extend_schema(lines.schema, optional_field("batch_no", INTEGER)),
    )


def _with_open_batch_state(
    reports: DataFrame, open_batches: DataFrame | None, limits: BatchLimits
) -> DataFrame:
    """Add each host's prior batch count (``opened``) and its open batch's free capacity (``room``) and ``deadline``."""
    if open_batches is None:
        return reports.withColumns(
            dict.fromkeys(("opened", "room", "deadline"), lit(0))
        )
    initial_state = open_batches.select(
        "host",
        (col("batch_no") + 1).alias("opened"),
        greatest(limits.max_rows - col("size"), lit(0)).alias("room"),
        unix_micros(shift_timestamp("opened_at", limits.max_age)).alias("deadline"),
    )
    return reports.join(initial_state, "host", "left").fillna(
        0, ["opened", "room", "deadline"]
    )


def _find_next_batch_starts(arrivals: np.ndarray, limits: BatchLimits) -> np.ndarray:
    """For a batch starting at each row, return the next batch's start index, or the block size if past the end."""
    indices = np.arange(len(arrivals))
    deadlines = arrivals + to_micros(limits.max_age)
    timeout_indices = np.searchsorted(np.maximum.accumulate(arrivals), deadlines)
    for row in np.flatnonzero(timeout_indices <= indices):
        # An earlier row arrived after this row's deadline, so the running maximum is unusable. Scan forward instead.
        timeout_offsets = np.flatnonzero(
            arrivals[row : row + limits.max_rows] >= deadlines[row]
        )
        timeout_indices[row] = (
            row + timeout_offsets[0] if timeout_offsets.size else len(arrivals)
        )
    return np.minimum(timeout_indices, indices + limits.max_rows)


def _summarise_block(block: pa.Table, limits: BatchLimits) -> pa.Table:
    """Compute the batch count and final batch state for each possible start of the block's first batch."""
    arrivals = block.sort_by(_ORDER)[_ARRIVAL].to_numpy()
    size = len(arrivals)
    next_starts = _find_next_batch_starts(arrivals, limits)
    last_starts, hops = resolve_pointer_chains(
        np.where(next_starts < size, next_starts, np.arange(size))
    )
    last_starts = last_starts[: limits.max_rows]
    hops = hops[: limits.max_rows]
    summary = {
        "host": block["host"][0],
        "block": block["block"][0],
        "size": size,
        "latest_arrival": np.maximum.accumulate(arrivals[: limits.max_rows]),
        "batches": hops + 1,
        "last_size": size - last_starts,
        "last_deadline": arrivals[last_starts] + to_micros(limits.max_age),
    }
    return pa.Table.from_pylist([summary])


def _resolve_block_entries(
    reports: Iterable[pd.DataFrame], limits: BatchLimits
) -> Iterator[pd.DataFrame]:
    """Find the start offset of each block's first batch, streaming the block summaries without retaining them."""
    host = None
    batch_count = 0
    remaining_capacity = 0
    deadline = 0
    for chunk in reports:
        entries = []
        for summary in chunk.itertuples():
            if summary.host != host:
                host = summary.host
                batch_count = summary.opened
                remaining_capacity = summary.room
                deadline = summary.deadline
            start = min(
                remaining_capacity,
                int(np.searchsorted(summary.latest_arrival, deadline)),
            )
            entries.append((host, summary.block, start, batch_count))
            if start < summary.size:
                batch_count += summary.batches[start]
                remaining_capacity = limits.max_rows - summary.last_size[start]
                deadline = summary.last_deadline[start]
            else:
                remaining_capacity -= summary.size
        yield pd.DataFrame(
            entries, columns=["host", "block", "entry", "batches_before"]
        )


def _assign_block_batches(
    block: pa.Table, entry: pa.Table, limits: BatchLimits
) -> pa.Table:
    block = block.sort_by(_ORDER)
    next_starts = _find_next_batch_starts(block[_ARRIVAL].to_numpy(), limits)
    is_batch_start = np.zeros(len(block), dtype=np.int64)
    row = entry["entry"][0].as_py()
    while row < len(block):
        is_batch_start[row], row = 1, next_starts[row]
    batch_numbers = entry["batches_before"][0].as_py() - 1 + is_batch_start.cumsum()
    return block.drop_columns([_ORDER, _ARRIVAL, "block"]).append_column(
        "batch_no", pa.array(batch_numbers)
    )
