from datetime import timedelta
from random import Random

import pytest

from hostlake.operators.batching import (
    BatchLimits,
    assign_batches_by_count,
    assign_batches_by_count_and_age,
)
from hostlake.operators.journal import parse_lines
from hostlake.plans.ingest.layout import store_in_host_layout
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import at, export_line, make_df, make_raw_journal_df

ARRIVALS_SCHEMA = "host string, line_id long, landed_at timestamp"


def reference_batches(lines, limits):
    open_batches = {}
    for host, line_id, landed_at in sorted(lines):
        batch_no, size, opened_at = open_batches.get(
            host, (-1, limits.max_rows, landed_at)
        )
        if size == limits.max_rows or landed_at - opened_at >= limits.max_age:
            batch_no = batch_no + 1
            size = 0
            opened_at = landed_at
        open_batches[host] = (batch_no, size + 1, opened_at)
        yield host, line_id, batch_no


@pytest.mark.parametrize(
    ("max_rows", "rows_per_block"),
    [(1, 50), (7, 30), (40, 10), (10_000, 25), (5, 10_000)],
)
def test_blockwise_batching_matches_sequential_reference(
    spark, max_rows, rows_per_block
):
    rng, lines = Random(max_rows), []
    for host, num_lines in (("hot", 300), ("cold", 20), ("single", 1)):
        seconds = 0
        for _ in range(num_lines):
            seconds += rng.choices([0, 1, 20, 60, -90], [30, 10, 4, 1, 1])[0]
            lines.append((host, len(lines) * 1000 + rng.randrange(1000), at(seconds)))
    limits = BatchLimits(max_rows)
    actual_df = assign_batches_by_count_and_age(
        make_df(spark, ARRIVALS_SCHEMA, lines), limits, rows_per_block
    )
    assert_same_rows(
        to_tuples(actual_df.drop("landed_at")), reference_batches(lines, limits)
    )


def test_splits_at_max_rows_and_keeps_final_partial_batch(spark):
    lines_df = make_df(
        spark,
        ARRIVALS_SCHEMA,
        [("h", line_id, at(0)) for line_id in (5, 70, 71, 900, 901, 902, 4000)],
    )
    actual_df = (
        assign_batches_by_count(lines_df, max_rows=3).sort("line_id").select("batch_no")
    )
    assert [batch_no for (batch_no,) in to_tuples(actual_df)] == [0, 0, 0, 1, 1, 1, 2]


def test_batch_is_partitioned_by_first_row_not_earliest_timestamp(spark, tmp_path):
    midnight = 12 * 3600
    lines = [
        export_line(1, midnight + 1),
        export_line(2, midnight - 1),
        export_line(3, midnight - 2),
    ]
    table = store_in_host_layout(
        parse_lines(make_raw_journal_df(spark, lines)).rows,
        str(tmp_path),
        BatchLimits(max_rows=2),
    )
    assert_same_rows(
        to_tuples(table.read().select("seqnum", "batch_no", "date", "hour")),
        [
            (1, 0, "2025-03-11", "00"),
            (2, 0, "2025-03-11", "00"),
            (3, 1, "2025-03-10", "23"),
        ],
    )


@pytest.mark.parametrize(
    "limits", [{"max_rows": 0}, {"max_rows": -1}, {"max_age": timedelta(0)}]
)
def test_limits_must_be_positive(limits):
    with pytest.raises(ValueError, match="positive"):
        BatchLimits(**limits)
