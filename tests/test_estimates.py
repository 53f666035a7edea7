"""Tests that compare approximate and sampled results with exact values."""

import math
from collections import Counter, defaultdict

import pytest

from hostlake.plans.cpu.capacity import approx_busy_quantiles
from hostlake.plans.fleet.hosts import find_similar_hosts, similar_hosts
from hostlake.plans.logs.summaries import (
    approx_distinct_messages,
    find_heavy_hitters,
    journal_thinning,
    downsample_journal,
)
from hostlake.schemas import JOURNAL
from hostlake.sql_specs import load_sql_spec
from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.rows import journal, make_journal_record


@pytest.fixture(params=["awkward_fleet", "large_fleet"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, tables_dir):
    sql = """
        SELECT systemd_unit, ts::DATE AS day, count(*), count(DISTINCT message),
               count(DISTINCT (host, boot_id, pid)) FILTER (boot_id IS NOT NULL AND pid IS NOT NULL)
        FROM journal_lake GROUP BY GROUPING SETS ((systemd_unit, day), (systemd_unit))
    """
    exact = {row[:2]: row[2:] for row in to_tuples(run_sql(sql, tables_dir))}
    actual = to_tuples(approx_distinct_messages(spark, tables_dir))
    assert len(actual) == len(exact)
    for unit, day, row_count, *estimates in actual:
        expected_row_count, *distinct_counts = exact[unit, day]
        assert row_count == expected_row_count
        for estimate, count in zip(estimates, distinct_counts, strict=True):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables_dir):
    sql = f"""
        SELECT host_role, ts::DATE, list_sort(list(busy / total))
        FROM ({load_sql_spec("cpu_intervals")}) LEFT JOIN fleet_hosts USING (host) WHERE cpu <> 'all' GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in to_tuples(run_sql(sql, tables_dir))}
    actual = to_tuples(approx_busy_quantiles(spark, tables_dir))
    assert len(actual) == len(exact)
    for role, day, count, *estimates in actual:
        busy_ratios = exact[role, day]
        assert count == len(busy_ratios) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                busy_ratios[max(min_rank, 1) - 1]
                <= estimate
                <= busy_ratios[min(max_rank, count) - 1]
            )


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    messages = (
        [f"rare {index}" for index in range(4980)] + ["", "heavy"] * 10 + [None] * 50
    )
    df = journal(
        spark,
        [
            make_journal_record(seqnum, message=message)
            for seqnum, message in enumerate(messages)
        ],
    )
    assert_same_rows(
        to_tuples(find_heavy_hitters(df.repartition(3))),
        [("", 10, 5000), ("heavy", 10, 5000)],
    )


def test_downsampling_keeps_all_warnings_and_uniformly_samples_ten_percent_of_the_rest(
    spark, tables_dir
):
    sql = "SELECT DISTINCT host, seqnum_id, seqnum, ts, priority, systemd_unit, message FROM journal_lake"
    records = set(to_tuples(run_sql(sql, tables_dir)))
    low_severity = {row for row in records if row[4] is None or row[4] > 4}
    actual = to_tuples(journal_thinning(spark, tables_dir))
    sampled = [row[:-1] for row in actual if row[-1] == 10]
    assert_same_rows(
        [row[:-1] for row in actual if row[-1] == 1], records - low_severity
    )
    assert len(set(sampled)) == len(sampled) and set(sampled) <= low_severity
    for key_fn in (lambda row: None, lambda row: row[0], lambda row: row[5]):
        sample_counts = Counter(map(key_fn, sampled))
        for key, group_size in Counter(map(key_fn, low_severity)).items():
            assert (
                abs(sample_counts[key] - group_size / 10)
                <= 1.8 * math.sqrt(group_size) + 3
            )


def test_downsampling_is_deterministic_per_record(spark):
    records = [make_journal_record(seqnum) for seqnum in range(400)]
    expected = [
        row
        for row in to_tuples(downsample_journal(journal(spark, records)))
        if row[JOURNAL.names.index("seqnum")] >= 200
    ]
    assert_same_rows(
        to_tuples(downsample_journal(journal(spark, records[:199:-1] * 2))), expected
    )


def test_peer_similarity_is_near_optimal_for_most_hosts(spark, tables_dir):
    sql = f"""
        SELECT host, syslog_identifier, {load_sql_spec("message_pattern", "message")}
        FROM journal_lake WHERE syslog_identifier IS NOT NULL AND message IS NOT NULL
    """
    profiles = defaultdict(set)
    for host, *feature in to_tuples(run_sql(sql, tables_dir)):
        profiles[host].add(tuple(feature))

    def jaccard(host, other):
        return len(profiles[host] & profiles[other]) / len(
            profiles[host] | profiles[other]
        )

    actual = to_tuples(similar_hosts(spark, tables_dir))
    near_optimal = []
    assert sorted(row[0] for row in actual) == sorted(profiles)
    for host, profile_size, peer, similarity in actual:
        assert peer != host and (profile_size, similarity) == (
            len(profiles[host]),
            jaccard(host, peer),
        )
        if (
            max_similarity := max(
                jaccard(host, other) for other in profiles if other != host
            )
        ) >= 0.2:
            near_optimal.append(similarity >= 0.8 * max_similarity)
    assert sum(near_optimal) >= 0.95 * len(near_optimal) > 0


def test_single_eligible_host_has_no_peer(spark):
    records = [
        make_journal_record(1, syslog_identifier="api", message=""),
        make_journal_record(1, host="mute", message="no program"),
    ]
    assert to_tuples(find_similar_hosts(journal(spark, records))) == [
        ("h", 1, None, None)
    ]
