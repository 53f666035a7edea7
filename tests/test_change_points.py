from fractions import Fraction
from itertools import groupby
from random import Random

import pytest

from hostlake.operators.segmentation import detect_change_points
from hostlake.plans.cpu.usage import cpu_change_points
from hostlake.sql_specs import load_sql_spec
from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.rows import at, make_df


def brute_force_change_points(series, depth=1):
    """Yield ``(ts, depth, mean_before, mean_after)`` for each change point in a list of ``(ts, level)`` pairs."""

    def mean(segment):
        return Fraction(sum(level for _, level in segment), len(segment))

    def squared_error(segment):
        return sum(level**2 for _, level in segment) - mean(segment) ** 2 * len(segment)

    split = min(
        range(10, len(series) - 9),
        key=lambda n: squared_error(series[:n]) + squared_error(series[n:]),
        default=None,
    )
    if split and abs(mean(series[:split]) - mean(series[split:])) >= 15:
        yield series[split][0], depth, float(mean(series[:split])), float(
            mean(series[split:])
        )
        yield from brute_force_change_points(series[:split], depth + 1)
        yield from brute_force_change_points(series[split:], depth + 1)


@pytest.mark.parametrize("rows_per_task", [29, 1000])
def test_change_points_match_brute_force(spark, rows_per_task):
    rng = Random(11)
    levels = {
        "steps": [
            mean + rng.randrange(8)
            for mean in (10, 80, 30, 60)
            for _ in range(rng.randrange(12, 25))
        ],
        "tie": [0] * 10 + [90] * 10 + [0] * 10,
        "just enough": [0] * 15 + [15] * 15,
        "not enough": [0] * 15 + [15] * 14 + [14],
        "flat": [50] * 40,
        "short": [0] * 9 + [100] * 10,
    }
    series = {
        key: [(at(900 * index), level) for index, level in enumerate(values)]
        for key, values in levels.items()
    }
    df = make_df(
        spark,
        "key string, ts timestamp, level long",
        [(key, *row) for key in series for row in series[key]],
    )
    actual_df = detect_change_points(df, ["key"], rows_per_task=rows_per_task)
    assert_same_rows(
        to_tuples(actual_df),
        [
            (key, *change)
            for key, points in series.items()
            for change in brute_force_change_points(points)
        ],
    )


@pytest.mark.parametrize("fleet", ["awkward_fleet", "small_fleet"])
def test_cpu_change_points_job_matches_brute_force(request, spark, fleet):
    tables_dir = request.getfixturevalue(fleet)
    sql = f"SELECT host, boot_id, ts, 100 * busy // total FROM ({load_sql_spec('host_intervals')}) ORDER BY ALL"
    rows_by_boot = groupby(to_tuples(run_sql(sql, tables_dir)), lambda row: row[:2])
    expected = [
        (*boot_key, *change)
        for boot_key, rows in rows_by_boot
        for change in brute_force_change_points([row[2:] for row in rows])
    ]
    assert expected
    assert_same_rows(to_tuples(cpu_change_points(spark, tables_dir)), expected)
