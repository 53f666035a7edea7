"""Tests for the ML models, using synthetic cases and accuracy on held-out rows."""

import re
from random import Random

import numpy as np
import pytest

from hostlake.plans.models.forecast import cpu_busy_forecast, build_forecast_examples
from hostlake.plans.models.severity import priority_from_message
from hostlake.plans.models.templates import (
    fit_template_model,
    learned_log_templates,
    match_templates,
)
from hostlake.plans.models.unusual_runs import log_sequence_anomalies
from hostlake.plans.models.unusual_windows import (
    host_window_anomalies,
    fit_role_baselines,
    score_windows,
)
from hostlake.plans.models.workloads import FEATURES, host_load_clusters
from hostlake.sql_specs import load_sql_spec
from tests.comparing import assert_same_rows, assert_same_table, run_sql, to_tuples
from tests.rows import (
    at,
    cpu,
    make_df,
    make_journal_record,
    make_samples_at_load,
    write_tables,
)

NEXT_DAY_OFFSET_SECONDS = 12 * 3600


@pytest.fixture(params=["awkward_fleet", "small_fleet", "large_fleet"])
def fleet(request):
    return request.param


@pytest.fixture
def tables_dir(request, fleet):
    return request.getfixturevalue(fleet)


def test_workload_clusters_have_low_within_cluster_variance(spark, tables_dir):
    result = host_load_clusters(spark, tables_dir).toArrow()
    assert_same_table(
        result.drop_columns("cluster"),
        run_sql(load_sql_spec("hourly_profiles"), tables_dir),
    )
    points = np.column_stack([result[name] for name in FEATURES])
    clusters = result["cluster"].to_numpy()
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_workload_clusters_are_deterministic(spark, awkward_fleet):
    assert_same_rows(
        *(to_tuples(host_load_clusters(spark, awkward_fleet)) for _ in range(2))
    )


def test_single_profile_forms_one_cluster(spark, tmp_path):
    result_df = host_load_clusters(
        spark, write_tables(tmp_path, cpu_lake=make_samples_at_load([50]))
    )
    assert to_tuples(result_df) == [("h", at(0), 0.5, 0.0, 0.0, 0.0, 0)]


def test_severity_model_has_high_recall_on_held_out_records(spark, fleet, tables_dir):
    result = priority_from_message(spark, tables_dir).toArrow()
    assert_same_table(
        result.drop_columns("predicted"),
        run_sql(load_sql_spec("records_to_rate"), tables_dir),
    )
    predictions = result.to_pandas()
    assert set(predictions["predicted"]) <= {"error", "warning", "routine"}
    # Priorities in awkward_fleet are random, so there is no signal to learn.
    if fleet != "awkward_fleet":
        assert (predictions["label"] == predictions["predicted"]).groupby(
            predictions["label"]
        ).mean().mean() >= 0.85


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], ["routine", "routine"]),
        ([("disk failed", 4)], ["warning", "warning"]),
        ([("disk failed", 2), ("all is well", 4)], ["error", "warning"]),
    ],
)
def test_severity_model_trains_only_on_earlier_labelled_records(
    spark, tmp_path, examples, expected
):
    rows = [
        make_journal_record(index, message=text, priority=priority)
        for index, (text, priority) in enumerate(examples)
    ]
    rows += [
        make_journal_record(
            10, NEXT_DAY_OFFSET_SECONDS, message="Disk 2 failed", priority=7
        ),
        make_journal_record(11, message="all is well", priority=8),
    ]
    result_df = priority_from_message(
        spark, write_tables(tmp_path, journal_lake=rows)
    ).sort("seqnum")
    assert to_tuples(result_df.select("label", "predicted")) == list(
        zip(["routine", None], expected, strict=True)
    )


def test_forecast_is_competitive_with_persistence_baseline(spark, fleet, tables_dir):
    result = cpu_busy_forecast(spark, tables_dir).toArrow()
    assert_same_table(
        result.drop_columns("predicted"),
        run_sql(load_sql_spec("windows_to_forecast"), tables_dir),
    )
    actual, previous, predicted = (
        result[name].to_numpy() for name in ("actual", "previous", "predicted")
    )
    assert ((predicted >= 0) & (predicted <= 1)).all()
    error_ratio = np.linalg.norm(predicted - actual) / np.linalg.norm(previous - actual)
    assert error_ratio < (1.0 if fleet == "large_fleet" else 1.1)


@pytest.mark.parametrize("training_windows", [0, 1, 5])
def test_forecast_has_no_target_leakage(spark, tmp_path, training_windows):
    start = NEXT_DAY_OFFSET_SECONDS - 300 * (4 + training_windows)
    history = [40] * (3 + training_windows)
    samples = [
        row
        for target_load in (0, 100)
        for row in make_samples_at_load(
            [*history, target_load], 300, start, host=f"h{target_load}"
        )
    ]
    result_df = cpu_busy_forecast(spark, write_tables(tmp_path, cpu_lake=samples))
    assert_same_rows(
        to_tuples(result_df),
        [
            ("h0", at(NEXT_DAY_OFFSET_SECONDS), 0.0, 0.4, 0.4),
            ("h100", at(NEXT_DAY_OFFSET_SECONDS), 1.0, 0.4, 0.4),
        ],
    )


def test_forecast_examples_include_next_window_with_null_label(spark):
    examples_df = build_forecast_examples(
        cpu(spark, make_samples_at_load([10, 20, 30], 300))
    )
    assert to_tuples(
        examples_df.select("window_start", "actual", "previous", "earliest")
    ) == [(at(1200), None, 0.3, 0.1)]


def test_templates_generalise_beyond_digit_masking_and_keep_most_tokens(
    spark, tables_dir
):
    result = learned_log_templates(spark, tables_dir).toArrow()
    assert_same_table(
        result.drop_columns("template"),
        run_sql(load_sql_spec("distinct_messages"), tables_dir),
    )
    digit_masked_patterns = set()
    literal_ratios = []
    template_by_tokens = {}
    for message, _, template in to_tuples(result):
        tokens, parts = re.findall(r"[^ \t\r\n]+", message), template.split(" ")
        assert all(
            part in (token, "<*>") for token, part in zip(tokens, parts, strict=True)
        )
        assert template_by_tokens.setdefault(tuple(tokens), template) == template
        digit_masked_patterns.add(
            tuple("<*>" if re.search("[0-9]", token) else token for token in tokens)
        )
        literal_ratios.append(np.mean([part != "<*>" for part in parts]))
    if result.num_rows >= 2000:
        assert len(set(template_by_tokens.values())) <= 0.9 * len(digit_masked_patterns)
        assert np.mean(literal_ratios) >= 0.55


def test_saved_templates_match_unseen_names(spark, tmp_path):
    training_messages = [
        f"session opened for {name} on tty1" for name in ("ann", "bo", "cy", "di")
    ] + ["link is up", "link is down"]
    fit_template_model(
        make_df(spark, "message string", zip(training_messages, strict=True)),
        str(tmp_path),
    )
    expected = {
        "session  opened for eve on tty7": "session opened for <*> on <*>",
        "link is down": "link is down",
        "something else 9": "something else <*>",
        None: None,
    }
    assert (
        dict(
            to_tuples(
                match_templates(
                    make_df(spark, "message string", zip(expected, strict=True)),
                    str(tmp_path),
                )
            )
        )
        == expected
    )


def test_window_scores_are_mahalanobis_distances(spark):
    rng, rows = Random(2), []
    for _ in range(200):
        records = rng.randrange(5, 200)
        rows.append(
            (
                None,
                records,
                rng.randrange(records // 4 + 1),
                min(1.0, records / 400 + rng.random() / 2),
            )
        )
    windows_df = make_df(
        spark, "host_role string, records long, errors long, busy_share double", rows
    )
    points = np.array(
        [
            (np.log1p(records), np.log1p(errors), load)
            for _, records, errors, load in rows
        ]
    )
    centred = points - points.mean(axis=0)
    distances = np.sqrt(
        (centred @ np.linalg.inv(np.cov(points.T, bias=True)) * centred).sum(axis=1)
    )
    result_df = score_windows(windows_df, fit_role_baselines(windows_df)).select(
        *windows_df.columns, "score"
    )
    assert_same_rows(
        to_tuples(result_df),
        [(*row, distance) for row, distance in zip(rows, distances, strict=True)],
    )


def test_windows_are_scored_against_their_role_baseline(spark, tmp_path):
    loads = {
        "web-1": [10, 12] * 30,
        "web-2": [11] * 40 + [95] + [11] * 19,
        "batch-1": [95, 93] * 30,
    }
    samples = [
        row
        for host, percents in loads.items()
        for row in make_samples_at_load(percents, 300, host=host)
    ]
    records = [
        make_journal_record(n, 300 * n, host=host, priority=6)
        for host in (*loads, "unsampled")
        for n in range(1, 61)
    ]
    records += [
        make_journal_record(100 + n, 3000, host="web-1", priority=2) for n in range(30)
    ]
    hosts = [{"host": host, "host_role": host[:-2]} for host in loads]
    tables_dir = write_tables(
        tmp_path, journal_lake=records, cpu_lake=samples, fleet_hosts=hosts
    )
    anomalies_df = (
        host_window_anomalies(spark, tables_dir)
        .where("is_anomaly")
        .select("host", "window_start", "cause")
    )
    assert_same_rows(
        to_tuples(anomalies_df),
        [("web-2", at(41 * 300), "load"), ("web-1", at(3000), "volume")],
    )


def test_flags_run_with_known_messages_out_of_order(spark, tmp_path):
    normal_run = [
        "starting",
        *["accepted job 7", "working", "finished job 7"] * 5,
        "stopping",
    ]
    runs = [normal_run] * 12 + [normal_run[::-1] * 20]
    records = [
        make_journal_record(
            1000 * pid + index, pid=pid, systemd_unit="api", message=message
        )
        for pid, messages in enumerate(runs)
        for index, message in enumerate(messages)
    ]
    records += [
        make_journal_record(-1, pid=99, systemd_unit="only-run", message="unheard of"),
        *records[:40],
    ]
    result_df = log_sequence_anomalies(
        spark, write_tables(tmp_path, journal_lake=records)
    )
    assert_same_rows(
        to_tuples(result_df.select("pid", "records", "is_anomaly")),
        [
            *((pid, len(messages), pid == 12) for pid, messages in enumerate(runs)),
            (99, 1, False),
        ],
    )


def test_flags_single_anomalous_step_in_long_run(spark, tmp_path):
    normal_run = [
        "starting",
        *["accepted job 7", "working", "finished job 7"] * 50,
        "stopping",
    ]
    swapped = [*normal_run[:70], normal_run[71], normal_run[70], *normal_run[72:]]
    interrupted = [*normal_run[:91], "unheard of", *normal_run[91:]]
    runs = [swapped, interrupted, normal_run[:3], *[normal_run] * 12, normal_run[:40]]
    records = [
        make_journal_record(
            1000 * pid + index, pid=pid, systemd_unit="api", message=message
        )
        for pid, messages in enumerate(runs)
        for index, message in enumerate(messages)
    ]
    anomalies_df = log_sequence_anomalies(
        spark, write_tables(tmp_path, journal_lake=records)
    ).where("is_anomaly")
    seqnum_by_pid = dict(to_tuples(anomalies_df.select("pid", "oddest_seqnum")))
    assert seqnum_by_pid.pop(0) in (70, 71, 72) and seqnum_by_pid == {1: 1091, 2: 2002}


@pytest.mark.parametrize("job", [host_window_anomalies, log_sequence_anomalies])
def test_scores_are_finite_and_anomaly_rate_is_low(spark, tables_dir, job):
    result = job(spark, tables_dir).toArrow()
    assert np.isfinite(result["score"].to_numpy()).all()
    assert np.mean(result["is_anomaly"].to_pylist()) < 0.1
