"""The parsers accept any 64-bit integer, so one host's extreme values must not fail a job or affect other hosts."""

import json
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql.functions import col

from hostlake.jobs import ready_made_jobs
from hostlake.schemas import CPU_COUNTER_COLUMNS
from hostlake.sql_specs import spec_files, load_sql_spec
from tests.comparing import assert_same_table, run_sql
from tests.rows import (
    NOON,
    at,
    epoch_micros,
    export_line,
    make_journal_record,
    sample,
    make_samples_at_load,
    write_tables,
)

JOBS = ready_made_jobs()
LEAST, GREATEST = -(2**63), 2**63 - 1
EXTREMES = [LEAST, LEAST + 1, -5, 0, 2**62, GREATEST - 1, GREATEST]
TIMES = [*EXTREMES, *(epoch_micros(at(60 * minute)) for minute in range(30))]
REPORTS = [
    {"UNIT": "a", "UNIT_RESULT": "oom", "_PPID": "1"},
    {"UNIT": "a", "JOB_TYPE": "start", "JOB_RESULT": "done"},
]
PER_HOST_JOBS = [
    *(
        "cpu_utilisation",
        "cpu_minute_grid",
        "cpu_moving_busy",
        "cpu_hourly_rollup",
        "cpu_core_reconcile",
    ),
    *(
        "journal_clock_steps",
        "journal_feed_completeness",
        "errors_with_cpu_asof",
        "host_health_hourly",
    ),
]


def make_valid_tables():
    return {
        "journal_lake": [
            make_journal_record(
                n, 40 * n, monotonic_ts=n, priority=n % 8, message="fine"
            )
            for n in range(0, 40, 2)
        ],
        "cpu_lake": make_samples_at_load([10, 95, 95, 40] * 5, step=60),
    }


def make_corrupt_tables():
    rng = Random(1)
    tables = {"journal_lake": [], "journal_raw": [], "cpu_lake": [], "cpu_raw": []}
    for seqnum in [*EXTREMES, *range(1, 120)]:
        ts = rng.choice(TIMES[:10])
        monotonic_ts = rng.choice(EXTREMES)
        int_values = {
            "priority": rng.choice([LEAST, 3, GREATEST]),
            "pid": rng.choice([1, GREATEST]),
        }
        string_values = {
            "message": " indented",
            "systemd_unit": rng.choice("ab"),
            "transport": "stdout",
        }
        fields = json.dumps(rng.choice(REPORTS))
        row = make_journal_record(
            seqnum,
            host="broken",
            seqnum_id="x",
            ts=ts,
            monotonic_ts=monotonic_ts,
            fields=fields,
        )
        tables["journal_lake"].append(row | int_values | string_values)
        line = export_line(
            seqnum,
            __REALTIME_TIMESTAMP=str(ts),
            __MONOTONIC_TIMESTAMP=str(monotonic_ts),
            __SEQNUM_ID="x",
        )
        tables["journal_raw"].append((len(tables["journal_raw"]), "broken", NOON, line))
    for index, ts in enumerate(sorted(TIMES)):
        extreme_counters = {name: rng.choice(EXTREMES) for name in CPU_COUNTER_COLUMNS}
        for boot_id, counters in {
            "b-1": {"user": index},
            "b-2": {"user": GREATEST * (index % 2)},
            "b-3": extreme_counters,
        }.items():
            key = {"host": "broken", "boot_id": boot_id, "ts": ts}
            tables["cpu_lake"] += [
                sample(0, cpu=cpu, **key, **counters) for cpu in ("all", "0", "1")
            ]
        stat = rng.choice(
            [None, " ".join(["cpu", *map(str, extreme_counters.values())])]
        )
        tables["cpu_raw"].append(("broken", "b-3", ts, stat))
    return tables


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently. Results go to Parquet because the timestamps overflow Python's datetime."""
    base_dir = tmp_path_factory.mktemp("extreme")
    tables = {
        name: rows + make_valid_tables().get(name, [])
        for name, rows in make_corrupt_tables().items()
    }
    tables_dir = write_tables(base_dir, **tables)

    def run_job(name):
        JOBS[name](spark, tables_dir).write.parquet(str(base_dir / name))
        return spark.read.parquet(str(base_dir / name))

    pool = ThreadPoolExecutor(6)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    yield {name: pool.submit(run_job, name) for name in dict.fromkeys(selected_jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_finishes(results, name):
    assert results[name].result().columns


@pytest.mark.parametrize("name", PER_HOST_JOBS)
def test_other_hosts_are_unaffected(results, tmp_path, name):
    assert name in spec_files()
    expected = run_sql(
        load_sql_spec(name), write_tables(tmp_path, **make_valid_tables())
    )
    assert expected.num_rows
    assert_same_table(results[name].result().where(col("host") != "broken"), expected)
