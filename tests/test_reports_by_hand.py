"""Test reports at their threshold boundaries against hand-computed expected results."""

import json

from hostlake.plans.cpu.usage import (
    resample_load_by_minute,
    compute_rolling_load,
    find_saturation_episodes,
)
from hostlake.plans.fleet.load import join_errors_with_load
from hostlake.plans.logs.access import login_attacks, request_latency
from hostlake.plans.logs.messages import merge_multiline_messages
from hostlake.plans.logs.services import (
    find_error_bursts,
    find_outages,
    find_restart_loops,
)
from hostlake.plans.logs.volume import detect_rate_spikes
from hostlake.plans.quality.feeds import (
    detect_clock_steps,
    find_replay_runs,
    find_sequence_gaps,
)
from hostlake.plans.quality.samples import reconcile_core_totals, find_sampling_gaps
from hostlake.schemas import FLEET_HOSTS
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import (
    at,
    cpu,
    make_df,
    journal,
    make_journal_record,
    sample,
    make_samples_at_load,
    write_tables,
)

STARTED = {"JOB_TYPE": "start", "JOB_RESULT": "done"}


def assert_report_rows(report_df, *expected_rows):
    assert_same_rows(to_tuples(report_df), expected_rows)


def make_unit_fields(unit, extra_fields):
    return json.dumps({"UNIT": unit} | extra_fields)


def test_login_attack_starts_at_tenth_failed_login_in_an_hour(spark, tmp_path):
    logins = [(second, "refused", "192.0.2.1") for second in range(11)]
    logins += [(second, "accepted", "192.0.2.1") for second in (9, 10)]
    logins += [(second, "refused", "192.0.2.2") for second in range(3591, 3601)]
    records = [
        make_journal_record(
            seqnum,
            second,
            message=f"Login {outcome} for user{second % 2} from {address} port 22",
        )
        for seqnum, (second, outcome, address) in enumerate(logins)
    ]
    attacks_df = login_attacks(spark, write_tables(tmp_path, journal_lake=records * 2))
    assert_report_rows(attacks_df, ("192.0.2.1", at(0), 11, 1, 2, at(9), 1))


def test_latency_percentiles_use_nearest_rank(spark, tmp_path):
    responses = [(499, 30), (500, 10), (599, 40), (600, 20), (200, "n/a")]
    records = [
        make_journal_record(
            seqnum,
            message=f"request method=GET path=/v1/{seqnum} status={status} took_ms={latency_ms}",
        )
        for seqnum, (status, latency_ms) in enumerate(responses)
    ]
    latency_df = request_latency(spark, write_tables(tmp_path, journal_lake=records))
    assert_report_rows(latency_df, (None, "GET", "/v1/:id", 5, 2, 4, 20, 40, 40))


def test_outage_spans_first_failure_to_next_start(spark):
    unit_events = [
        STARTED,
        {"UNIT_RESULT": "oom"},
        {"UNIT_RESULT": "exit"},
        STARTED,
        STARTED | {"UNIT_RESULT": "late"},
    ]
    records = [
        make_journal_record(seqnum, 10 * seqnum, fields=make_unit_fields("db", event))
        for seqnum, event in enumerate(unit_events)
    ]
    assert_report_rows(
        find_outages(
            journal(
                spark,
                [
                    *records,
                    make_journal_record(
                        5, 50, boot_id="b2", fields=make_unit_fields("db", STARTED)
                    ),
                ],
            )
        ),
        ("h", "s", 1, "b1", "db", "oom", at(10), at(30), 20_000_000, 2),
        ("h", "s", 4, "b1", "db", "late", at(40), None, None, 1),
    )


def test_restart_loop_requires_four_starts_in_under_ten_minutes(spark):
    starts = [("loops", second) for second in (-900, 0, 1, 2, 599)] + [
        ("calm", second) for second in (0, 1, 2, 600)
    ]
    records = [
        make_journal_record(seqnum, second, fields=make_unit_fields(unit, STARTED))
        for seqnum, (unit, second) in enumerate(starts)
    ]
    assert_report_rows(
        find_restart_loops(journal(spark, records)), ("h", "loops", 5, 4, at(0))
    )


def test_error_burst_continues_across_gap_of_exactly_one_minute(spark):
    seconds = [0, 60, 120, 180, 240, 300.000001, 301, 302, 303]
    records = [
        make_journal_record(n, second, priority=3 - n % 2, message=f"m{n % 2}")
        for n, second in enumerate(seconds)
    ]
    assert_report_rows(
        find_error_bursts(
            journal(spark, [*records, make_journal_record(20, 304, priority=4)])
        ),
        ("h", None, at(0), at(240), 5, 2, "m0", 2),
    )


def test_rate_spike_exceeds_five_times_trailing_half_hour_average(spark):
    baselines = {"spikes": (59, -1800), "steady": (60, -1), "was-silent": (5, -1801)}
    records = [
        make_journal_record(n, second, host=host)
        for host, (count, second) in baselines.items()
        for n in range(count)
    ]
    records += [
        make_journal_record(100 + n, n, host=host, systemd_unit="ba"[n % 2])
        for host in baselines
        for n in range(10)
    ]
    assert_report_rows(
        detect_rate_spikes(journal(spark, records)), ("spikes", at(0), 10, 59, "a")
    )


def test_multiline_merge_appends_indented_lines_within_one_second(spark):
    lines = [(0, 7, "Trace"), (0.5, 8, "other"), (1, 7, "\tat a"), (2.1, 7, " at b")]
    records = [
        make_journal_record(n, second, pid=pid, message=text, transport="stdout")
        for n, (second, pid, text) in enumerate(lines)
    ]
    assert_report_rows(
        merge_multiline_messages(journal(spark, records)),
        ("h", "s", 0, at(0), 7, None, 2, "Trace\n\tat a"),
    )


def test_minute_resampling_weights_intervals_by_overlap(spark):
    samples = make_samples_at_load([20, 80], step=45, start=30) + make_samples_at_load(
        [50], step=601, host="paused"
    )
    assert_report_rows(
        resample_load_by_minute(cpu(spark, samples)),
        ("h", at(0), 30_000_000, 0.2),
        ("h", at(60), 60_000_000, 0.65),
    )


def test_one_minute_rolling_window_excludes_lower_bound(spark):
    load_df = compute_rolling_load(
        cpu(spark, make_samples_at_load([10, 30, 80], step=30))
    ).select("ts", "busy_1m", "busy_5m")
    assert_report_rows(
        load_df, (at(30), 0.1, 0.1), (at(60), 0.2, 0.2), (at(90), 0.55, 0.4)
    )


def test_saturation_requires_ninety_percent_load_for_one_minute(spark):
    episodes_df = find_saturation_episodes(
        cpu(spark, make_samples_at_load([89, 90, 100, 89, 100], step=30))
    )
    assert_report_rows(episodes_df, ("h", "b-1", at(30), at(90), 2, 0.95))


def test_sampling_gap_exceeds_one_and_a_half_intervals(spark):
    gaps_df = find_sampling_gaps(
        cpu(spark, map(sample, [0, 15, 31, 56])), make_df(spark, FLEET_HOSTS, [])
    )
    assert_report_rows(
        gaps_df.select("gap_start", "gap_us", "missed"),
        (at(15), 16_000_000, 1),
        (at(31), 25_000_000, 2),
    )


def test_errors_join_latest_load_within_five_minute_lookback(spark):
    errors_df = journal(
        spark,
        [
            make_journal_record(second, second, priority=3)
            for second in (9, 10, 320, 321)
        ],
    )
    joined_df = join_errors_with_load(
        errors_df, cpu(spark, make_samples_at_load([10, 70]))
    ).select("seqnum", "busy_share")
    assert_report_rows(joined_df, (9, None), (10, 0.1), (320, 0.7), (321, None))


def test_detects_sequence_gaps_and_replay_runs(spark):
    journal_df = journal(
        spark,
        [make_journal_record(n, n) for n in (1, 1, 2, 2, 2, 3)]
        + [make_journal_record(7, 7, boot_id="b2")] * 2,
    )
    assert_report_rows(
        find_sequence_gaps(journal_df), ("h", "s", 4, 6, 3, at(3), at(7), True)
    )
    assert_report_rows(
        find_replay_runs(journal_df).select(
            "first_seqnum", "last_seqnum", "extra_rows"
        ),
        (1, 2, 3),
        (7, 7, 1),
    )


def test_clock_steps_over_one_second_are_reported_even_on_overflow(spark):
    clocks = [(0, 0), (1, 0), (1, 1_000_001), (1, -(2**63))]
    records = [
        make_journal_record(seqnum, second, monotonic_ts=monotonic)
        for seqnum, (second, monotonic) in enumerate(clocks)
    ]
    steps_df = detect_clock_steps(journal(spark, records)).select(
        "seqnum", "step_us", "direction"
    )
    assert_report_rows(steps_df, (2, -1_000_001, "backward"), (3, None, "forward"))


def test_cpu_total_may_exceed_core_sum_by_one_tick_per_core(spark):
    snapshots = [(12, 5, 5), (13, 5, 5), (9, 5, 5), (1, 2**63 - 1, 1)]
    samples = [
        sample(second, cpu=label, user=user)
        for second, values in enumerate(snapshots)
        for label, user in zip(("all", "0", "1"), values, strict=True)
    ]
    reconciled_df = (
        reconcile_core_totals(cpu(spark, samples))
        .where("counter = 'user'")
        .select("ts", "gap", "balanced")
    )
    assert_report_rows(
        reconciled_df,
        (at(0), 2, True),
        (at(1), 3, False),
        (at(2), -1, False),
        (at(3), None, False),
    )
