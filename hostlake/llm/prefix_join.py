"""A sort-merge range join of keys to their prefixes, for two tables of any size.

In sorted order, the keys that begin with a prefix form an interval that starts at the prefix itself, and any two such
intervals are nested or disjoint. A single pass over the sorted union of both tables therefore finds all matches using
a stack of open intervals. Rows are range-partitioned on sampled boundaries, and each prefix is replicated to every
range its interval overlaps. Keys are salted with a row hash, so a hot key spreads over as many ranges as it needs.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    substring,
    xxhash64,
)

from hostlake.session import ScratchSpace

# Limits on the sample used to choose range boundaries. They affect partition balance but not the join result.
SAMPLES_PER_RANGE = 20
BOUNDARY_BYTES = 256

_RangeBoundary = tuple[bytes, int]


def join_prefixes(
    probes: DataFrame,
    prefixes: DataFrame,
    scratch: ScratchSpace,
    longest_only: bool = False,
) -> DataFrame:
    """Return ``probe, match`` pairs where the ``key`` in ``probes`` starts with the ``key`` in ``prefixes``.

    Keys must be non-null strings or binary. The rows of ``probes`` should be distinct, and the keys of ``prefixes``
    must be unique. The result is only readable while ``scratch`` is open.
    """
    key = col("key").cast("binary").alias("key")
    merged_df = probes.select(
        key,
        xxhash64("key", "probe").alias("salt"),
        lit(True).alias("is_probe"),
        "probe",
    )
    prefix_df = prefixes.select(
        key, xxhash64("key").alias("salt"), lit(False).alias("is_probe"), "match"
    )
    merged_df = scratch.write(
        merged_df.unionByName(prefix_df, allowMissingColumns=True)
    )

    boundaries = _sample_range_boundaries(
        merged_df, int(merged_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def get_range_spans(truncated_keys: pa.Array, salts: pa.Array) -> pa.Array:
        spans = map(
            partial(_first_and_last_range, boundaries),
            truncated_keys.to_pylist(),
            salts.to_pylist(),
        )
        return pa.array(spans, pa.list_(pa.int32()))

    span = arrow_udf(get_range_spans, "array<int>")(
        substring("key", 1, BOUNDARY_BYTES), expr("if(is_probe, salt, NULL)")
    )
    exploded_df = merged_df.withColumn("span", span).withColumn(
        "range", explode(expr("sequence(span[0], span[1])"))
    )
    partitioned_df = exploded_df.drop("span", "salt").repartitionById(
        len(boundaries) + 1, col("range")
    )
    merge_join = partial(_merge_join_batches, longest_only=longest_only)
    return partitioned_df.sortWithinPartitions("range", "key", "is_probe").mapInArrow(
        merge_join, merged_df["probe", "match"].schema
    )


def _sample_range_boundaries(
    merged_df: DataFrame, num_ranges: int
) -> list[_RangeBoundary]:
    sample_size = SAMPLES_PER_RANGE * num_ranges
    sampled_df = merged_df.where(
        col("salt") % (merged_df.count() // sample_size + 1) == 0
    ).limit(2 * sample_size)
    sample_table = sampled_df.select(
        substring("key", 1, BOUNDARY_BYTES), "salt"
    ).toArrow()
    sample = sorted(
        zip(*(column.to_pylist() for column in sample_table.columns), strict=True)
    )
    return (
        sorted({sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)})
        if sample
        else []
    )


def _first_and_last_range(
    borders: list[_RangeBoundary], head: bytes, salt: int | None
) -> tuple[int, int]:
    """Return the first and last range ids for a key. A probe, identified by its salt, maps to a single range."""
    if salt is not None:
        return (bisect_right(borders, (head, salt)),) * 2
    return bisect_left(borders, (head,)), bisect_right(
        borders, head, key=lambda boundary: boundary[0][: len(head)]
    )


def _merge_join_batches(
    batches: Iterable[pa.RecordBatch], longest_only: bool
) -> Iterator[pa.RecordBatch]:
    prefix_stack = []
    match_stack = []
    current_range = None
    for batch in batches:
        rows, matches = [], []
        columns = (
            batch[name].to_pylist() for name in ("range", "key", "is_probe", "match")
        )
        for row, (range_id, key, is_probe, match) in enumerate(
            zip(*columns, strict=True)
        ):
            while prefix_stack and not (
                range_id == current_range and key.startswith(prefix_stack[-1])
            ):
                del prefix_stack[-1], match_stack[-1]
            current_range = range_id
            if is_probe:
                probe_matches = match_stack[-1:] if longest_only else match_stack
                rows += [row] * len(probe_matches)
                matches += probe_matches
            else:
                prefix_stack.append(key)
                match_stack.append(match)
        probes = batch["probe"].take(pa.array(rows, pa.int64()))
        yield pa.record_batch(
            {"probe": probes, "match": pa.array(matches, batch["match"].type)}
        )
