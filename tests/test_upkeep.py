"""Test idempotency and failure handling of ingestion, merges, compaction, retention and rollups."""

from dataclasses import replace
from datetime import date

import pytest

from hostlake.catalog import JOURNAL_SOURCE
from hostlake.operators.batching import BatchLimits
from hostlake.operators.parsing import PromotedField
from hostlake.plans.cpu.rollup import (
    compute_hourly_totals,
    refresh_day,
    get_rollup_table,
)
from hostlake.plans.ingest.batch import count_errors_by_unit_and_hour, ingest
from hostlake.plans.lake.merges import CpuHistory, JournalHistory
from hostlake.plans.lake.upkeep import (
    DataLossError,
    compact,
    delete_expired_records,
    get_journal_archive,
    journal_lake_compact,
)
from hostlake.plans.quality.fields import write_with_promoted_fields
from hostlake.plans.quality.lines import compute_landing_lag
from hostlake.schemas import CPU_COUNTER_COLUMNS
from hostlake.sources.lake import LakeTable
from hostlake.sources.layout import get_stored_partitions
from hostlake.sql_specs import load_sql_spec
from tests.comparing import assert_same_rows, assert_same_table, run_sql, to_tuples
from tests.rows import (
    at,
    cpu,
    export_line,
    journal,
    make_raw_journal_df,
    make_raw_cpu_df,
    make_journal_record,
    sample,
    make_samples_at_load,
)


def collect_seqnums(df):
    return sorted(seqnum for (seqnum,) in to_tuples(df.select("seqnum")))


def test_ingest_limits_rows_per_file_and_quarantines_malformed_lines(spark, tmp_path):
    source = replace(JOURNAL_SOURCE, limits=BatchLimits(max_rows=2))
    table = ingest(
        source,
        make_raw_journal_df(spark, [*map(export_line, range(5)), "{torn", ""]),
        str(tmp_path),
    )
    assert collect_seqnums(table.read()) == [0, 1, 2, 3, 4]
    assert len(list(tmp_path.glob("source=journal/date=*/hour=*/*.parquet"))) == 3
    quarantined_df = source.quarantine(spark, str(tmp_path)).read()
    assert to_tuples(quarantined_df.select("line", "reject_reason")) == [
        ("{torn", "malformed_json")
    ]


def test_extreme_timestamps_are_stored_without_failing_jobs(spark, tmp_path):
    timestamps = [-(2**63), -62_135_596_800_000_000, 0, 2**63 - 1]
    raw_df = make_raw_journal_df(
        spark,
        [
            export_line(n, __REALTIME_TIMESTAMP=str(ts))
            for n, ts in enumerate(timestamps)
        ],
    )
    stored_df = ingest(JOURNAL_SOURCE, raw_df, str(tmp_path / "data")).read()
    assert sorted(to_tuples(stored_df.selectExpr("unix_micros(ts)"))) == [
        (ts,) for ts in timestamps
    ]
    assert ("0001-01-01",) in to_tuples(stored_df.select("date"))
    assert count_errors_by_unit_and_hour(stored_df).count() == 4
    assert to_tuples(compute_landing_lag(raw_df).select("lines")) == [(4,)]

    archive = get_journal_archive(spark, str(tmp_path / "archive"))
    compact(stored_df, archive)
    compact(stored_df.withColumn("seqnum", stored_df["seqnum"] + 4), archive)
    assert collect_seqnums(delete_expired_records(archive, at(0))) == [0, 1, 2, 4, 5, 6]
    assert collect_seqnums(archive.read()) == [3, 7]


def test_journal_merge_is_idempotent(spark, tmp_path):
    history = JournalHistory(spark, str(tmp_path))
    history.adopt(journal(spark, [make_journal_record(1, message="stored")] * 2))
    lines = [
        export_line(1, 9000, MESSAGE="resent"),
        export_line(2, MESSAGE="first"),
        export_line(2, MESSAGE="second"),
    ]
    for _ in range(2):
        history.merge(make_raw_journal_df(spark, [*lines, "{torn"]))
    merged_df = history.table.read().select("seqnum", "message", "origin")
    assert_same_rows(
        to_tuples(merged_df), [(1, "stored", "stored"), (2, "first", "inserted")]
    )
    assert history.quarantine.read().count() == 1


def test_cpu_merge_is_insert_only_and_records_conflicts(spark, tmp_path):
    counters = dict.fromkeys(CPU_COUNTER_COLUMNS, 1)
    history = CpuHistory(spark, str(tmp_path))
    history.adopt(cpu(spark, [sample(seconds, **counters) for seconds in (0, 1, 9000)]))
    for _ in range(2):
        history.merge(
            make_raw_cpu_df(
                spark, ["cpu" + " 1" * 8, "cpu" + " 2" * 8, "cpu" + " 3" * 8, None]
            )
        )
    assert_same_rows(
        to_tuples(history.outcomes().select("ts", "user", "outcome")),
        [
            (at(0), 1, "matched"),
            (at(1), 1, "conflict"),
            (at(2), 3, "inserted"),
            (at(9000), 1, "stored"),
        ],
    )
    assert_same_rows(
        to_tuples(history.overlaps.read().select("user", "outcome")),
        [(1, "matched"), (2, "conflict")],
    )
    assert history.quarantine.read().count() == 1


def test_compaction_is_idempotent_and_preserves_archived_records(spark, tmp_path):
    archive = get_journal_archive(spark, str(tmp_path))
    compact(
        journal(
            spark,
            [
                make_journal_record(1),
                make_journal_record(1),
                make_journal_record(2, 3600),
            ],
        ),
        archive,
    )
    for expected_rewrites in ([("2025-03-10", "12", 2)], []):
        assert (
            to_tuples(
                compact(
                    journal(
                        spark, [make_journal_record(3), make_journal_record(2, 3600)]
                    ),
                    archive,
                )
            )
            == expected_rewrites
        )
    assert collect_seqnums(archive.read()) == [1, 2, 3]


def test_compaction_is_not_committed_on_data_loss(spark, tmp_path, monkeypatch):
    original_replace = LakeTable.replace

    def lossy_replace(table, df, partitions, verify):
        original_replace(table, df.where("seqnum > 1"), partitions, verify)

    monkeypatch.setattr(LakeTable, "replace", lossy_replace)
    archive = get_journal_archive(spark, str(tmp_path))
    with pytest.raises(DataLossError):
        compact(
            journal(spark, [make_journal_record(1), make_journal_record(2)]), archive
        )
    assert archive.read().isEmpty()


@pytest.mark.parametrize("fleet", ["awkward_fleet", "small_fleet"])
def test_compaction_report_matches_sql_spec(request, spark, fleet):
    tables_dir = request.getfixturevalue(fleet)
    report = journal_lake_compact(spark, tables_dir).toArrow()
    assert_same_table(
        report.drop_columns("files"),
        run_sql(load_sql_spec("compacted_folders"), tables_dir),
    )
    assert set(report["files"].to_pylist()) == {1}


def test_retention_preserves_errors_and_is_idempotent(spark, tmp_path):
    archive = get_journal_archive(spark, str(tmp_path))
    records = [
        make_journal_record(1, -7200),
        make_journal_record(2, -1, priority=3),
        make_journal_record(3, -1, priority=4),
        make_journal_record(4, 0, priority=7),
    ]
    archive.replace(journal(spark, records))
    assert collect_seqnums(delete_expired_records(archive, at(0))) == [1, 3]
    assert collect_seqnums(delete_expired_records(archive, at(0))) == []
    assert collect_seqnums(archive.read()) == [2, 4]
    assert len(archive.superseded()) == 2


def test_incremental_rollup_matches_full_recompute(spark, tmp_path):
    samples = make_samples_at_load([10, 20, 30, 40, 50, 60], step=9 * 3600)
    history_df = cpu(spark, samples[:2] + samples[4:])
    table = get_rollup_table(spark, str(tmp_path))
    refresh_day(table, cpu(spark, samples), date(2025, 3, 11))
    for day in (12, 10, 11):
        refresh_day(table, history_df, date(2025, 3, day))
    assert get_stored_partitions(table.read(), table.levels) == {
        "date=2025-03-10",
        "date=2025-03-12",
    }
    assert_same_rows(
        to_tuples(table.read().drop("date")),
        to_tuples(compute_hourly_totals(history_df)),
    )


def test_field_promotion_accepts_any_key_but_rejects_column_name_collisions(
    spark, tmp_path
):
    journal_df = journal(spark, [make_journal_record(1, fields='{"a.b[0]":"12"}')])
    promoted_df = write_with_promoted_fields(
        journal_df, {"odd": PromotedField("a.b[0]", "integer")}, str(tmp_path)
    ).read()
    assert to_tuples(promoted_df.select("odd", "fields")) == [(12, '{"a.b[0]":"12"}')]
    with pytest.raises(ValueError, match="already has"):
        write_with_promoted_fields(
            journal_df, {"pid": PromotedField("PID", "integer")}, str(tmp_path)
        )
