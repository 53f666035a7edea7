"""Tests that block-wise operators match standard window functions regardless of block boundaries."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lag, lit, shiftright

from hostlake.operators import ordering
from hostlake.operators.joins import join_as_of, join_range
from hostlake.operators.ranking import nearest_rank_percentile, with_ranks
from hostlake.operators.sessions import with_session_start
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import at, make_df

random = Random(7)
ROWS = [
    (key, position, random.choice([None, 0, 1, 5, 9]))
    for key, size in (("hot", 150), ("cold", 12), ("single", 1), (None, 30))
    for position in sorted(random.sample(range(-100, 100), size))
]


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(spark, "key string, position long, value long", ROWS)


@pytest.fixture(params=[0, 2, 5, "sampled"])
def blocked(request, rows):
    if request.param == "sampled":
        return ordering.ordering_by_range(rows, ["key"], "position", blocks=9)
    return rows, ordering.Ordering(
        ["key"], "position", shiftright("position", request.param)
    )


def plain():
    return Window.partitionBy("key").orderBy("position")


@pytest.mark.parametrize(
    "position", ["id", "xxhash64(id)", "if(id < 3000, id, id * id * id * id)"]
)
def test_quantile_buckets_are_balanced_and_ordered_across_distributions(
    spark, position
):
    positions_df = spark.range(8000).select(expr(position).alias("position"))
    bucketed_df = positions_df.select(
        "position", ordering.quantile_bucket(positions_df, col("position"), 16)
    )
    buckets = [bucket for _, bucket in sorted(to_tuples(bucketed_df))]
    assert buckets == sorted(buckets) and all(
        450 < buckets.count(bucket) < 550 for bucket in range(16)
    )


@pytest.mark.parametrize(
    ("positions", "count"),
    [([], 4), ([None], 4), ([7, 7, None], 4), ([1, 2], 1), ([3], 20_000)],
)
def test_degenerate_inputs_map_to_first_quantile_bucket(spark, positions, count):
    positions_df = make_df(
        spark, "position long", [(position,) for position in positions]
    )
    assert to_tuples(
        positions_df.select(
            ordering.quantile_bucket(positions_df, col("position"), count)
        )
    ) == [(0,)] * len(positions)


def test_with_previous_equals_lag(rows, blocked):
    result_df = ordering.with_previous(*blocked, "value", "position")
    expected_df = rows.select(
        "*", lag("value").over(plain()), lag("position").over(plain())
    )
    assert_same_rows(to_tuples(result_df), to_tuples(expected_df))


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_running_aggregate_equals_cumulative_window(rows, blocked, aggregate):
    result_df = ordering.with_running_aggregate(
        *blocked, aggregate, so_far=col("value")
    )
    assert_same_rows(
        to_tuples(result_df),
        to_tuples(rows.select("*", aggregate("value").over(plain()))),
    )


@pytest.mark.parametrize(
    ("before", "after", "at_least"), [(2, 2, 1), (5, 0, 2), (0, 0, 1)]
)
def test_filter_near_matches_equals_sliding_window(
    rows, blocked, before, after, at_least
):
    is_match = col("value") == 9
    result_df = ordering.filter_near_matches(
        *blocked, is_match, before, after, at_least
    )
    match_counts_df = rows.withColumn(
        "matches", count_if(is_match).over(plain().rowsBetween(-before, after))
    )
    assert_same_rows(
        to_tuples(result_df),
        to_tuples(match_counts_df.where(col("matches") >= at_least).drop("matches")),
    )


def test_runs_are_merged_across_blocks(blocked):
    df, order = blocked
    result_df = ordering.merge_runs(
        df.withColumns(
            {"high": coalesce(col("value") > 1, lit(False)), "size": lit(1)}
        ),
        order,
        continues=lambda previous: previous("high") == col("high"),
        merged={"high": F.max("high"), "size": F.sum("size")},
        keep=col("size") > 1,
    )
    runs = [
        (is_high, list(run))
        for (_, is_high), run in groupby(ROWS, lambda row: (row[0], (row[2] or 0) > 1))
    ]
    assert_same_rows(
        to_tuples(result_df),
        [(*run[0][:2], is_high, len(run)) for is_high, run in runs if len(run) > 1],
    )


def test_trailing_sums_equal_brute_force_sums(rows):
    result_df = ordering.with_trailing_sums(
        rows, ["key"], col("position"), {"a": ("value", 1), "b": ("value", 7)}
    )

    def compute_sum(key, end, span):
        return sum(
            value or 0
            for row_key, position, value in ROWS
            if row_key == key and end - span < position <= end
        )

    assert_same_rows(
        to_tuples(result_df),
        [(*row, compute_sum(*row[:2], 1), compute_sum(*row[:2], 7)) for row in ROWS],
    )


def test_hot_key_is_split_across_sampled_blocks(rows):
    blocked_df, _ = ordering.ordering_by_range(rows, ["key"], "position", blocks=9)
    assert (
        max(
            size
            for _, _, size in to_tuples(
                blocked_df.groupBy("key", ordering.BLOCK_COL).count()
            )
        )
        < len(ROWS) / 4
    )


def test_nearest_rank_percentiles(rows):
    histogram_df = rows.groupBy("key", "value").agg(F.count("value").alias("n"))
    percents = (1, 50, 75, 100)
    ranked_df = with_ranks(histogram_df, ["key"], "value", "n")
    result_df = ranked_df.groupBy("key").agg(
        *(nearest_rank_percentile("value", percent) for percent in percents)
    )

    def compute_percentiles(key):
        values = sorted(
            value for row_key, _, value in ROWS if row_key == key and value is not None
        )
        return [
            values[-(-percent * len(values) // 100) - 1] if values else None
            for percent in percents
        ]

    assert_same_rows(
        to_tuples(result_df),
        [(key, *compute_percentiles(key)) for key in {row[0] for row in ROWS}],
    )


def test_gap_equal_to_timeout_does_not_split_session(spark):
    expected_starts = {
        0: 0,
        59: 0,
        119: 0,
        179.000001: 179.000001,
        200: 179.000001,
        1000: 1000,
    }
    events_df = make_df(
        spark,
        "key string, ts timestamp",
        [(None, at(seconds)) for seconds in expected_starts],
    )
    result_df = with_session_start(events_df, ["key"], timedelta(seconds=60))
    assert_same_rows(
        to_tuples(result_df),
        [(None, at(seconds), at(start)) for seconds, start in expected_starts.items()],
    )


def test_as_of_join_selects_latest_sample_within_tolerance(spark):
    matches = {-1: None, 0: 0, 294: 0, 295: 295, 301: 295, 595: 295, 595.000001: None}
    events_df = make_df(
        spark,
        "key string, ts timestamp",
        [*(("k", at(s)) for s in matches), (None, at(0))],
    )
    samples_df = make_df(
        spark,
        "key string, sample_ts timestamp",
        [("k", at(0)), ("k", at(295)), ("other", at(300))],
    )
    expected = [
        ("k", at(seconds), None if match is None else at(match))
        for seconds, match in matches.items()
    ]
    result_df = join_as_of(events_df, samples_df, ["key"], timedelta(seconds=300))
    assert_same_rows(to_tuples(result_df), [*expected, (None, at(0), None)])


def test_range_join_excludes_start_and_includes_end(spark):
    events_df = make_df(
        spark,
        "key string, ts timestamp",
        [("k", at(seconds)) for seconds in (10, 11, 130, 180, 181)],
    )
    spans_df = make_df(
        spark,
        "key string, span_start timestamp, span_end timestamp",
        [("k", at(10), at(180))],
    )
    result_df = join_range(events_df, spans_df, ["key"], timedelta(seconds=60)).select(
        "ts"
    )
    assert_same_rows(to_tuples(result_df), [(at(11),), (at(130),), (at(180),)])
