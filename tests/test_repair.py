import pytest

from hostlake.catalog import JOURNAL_SOURCE
from hostlake.operators.journal import parse_lines
from hostlake.plans.ingest.batch import ingest
from hostlake.plans.ingest.repair import JournalRepairs, repair_lines
from hostlake.plans.lake.upkeep import delete_expired_records
from hostlake.sources.versioned import VersionedTable
from tests.comparing import to_tuples
from tests.rows import ABSENT, EPOCH, NOON, at, export_line, make_raw_journal_df

CURSOR = "s=0a;i=1f;b=b;m=2;t=0;x=4"


def test_repair_recovers_only_invalid_fields_from_valid_cursor(spark):
    # The corruption in these lines and cursors is synthetic.
    invalid_cursors = [
        CURSOR + "\n",
        CURSOR.upper(),
        CURSOR[:-4],
        CURSOR.replace("1f", ""),
        CURSOR.replace("2", "8" * 16),
        7,
    ]
    lines = [
        export_line(5, __CURSOR=CURSOR, __SEQNUM=ABSENT, __SEQNUM_ID=ABSENT),
        export_line(
            5, __CURSOR=CURSOR, __REALTIME_TIMESTAMP=9, __MONOTONIC_TIMESTAMP=" 1"
        ),
        export_line(5, __CURSOR=CURSOR.replace("1f", "0007" + "f" * 15), __SEQNUM=5),
        export_line(5, __CURSOR=CURSOR),
        export_line(5, __CURSOR=CURSOR, __SEQNUM=ABSENT)[:-1],
        *(
            export_line(5, __CURSOR=cursor, __SEQNUM=ABSENT)
            for cursor in invalid_cursors
        ),
    ]
    repaired_df = repair_lines(
        parse_lines(make_raw_journal_df(spark, lines)).rejects
    ).sort("line_id")
    assert to_tuples(
        repaired_df.select(
            "reject_reason", "repaired", "ts", "monotonic_ts", "seqnum", "seqnum_id"
        )
    ) == [
        ("bad_seqnum", "seqnum,seqnum_id", NOON, 77, 31, "0a"),
        ("bad_ts", "ts,monotonic_ts", EPOCH, 2, 5, "s"),
        ("bad_seqnum", "seqnum", NOON, 77, 2**63 - 1, "s"),
    ]


def test_repair_is_idempotent_after_failure_or_record_expiry(
    spark, tmp_path, monkeypatch
):
    missing_seqnum_line = export_line(__CURSOR=CURSOR, __SEQNUM=ABSENT)
    table = ingest(
        JOURNAL_SOURCE,
        make_raw_journal_df(
            spark, [missing_seqnum_line, missing_seqnum_line, "{}", export_line()]
        ),
        str(tmp_path),
    )
    repairs = JournalRepairs(spark, str(tmp_path))

    def fail_append(*_):
        raise OSError("made-up fault")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "append", fail_append)
        repairs.run()
    repairs.run()
    assert sorted(to_tuples(table.read().select("line_id"))) == [(0,), (1,), (3,)]
    assert to_tuples(repairs.unrepaired().select("line")) == [("{}",)]

    delete_expired_records(table, at(1))
    repairs.run()
    assert table.read().isEmpty()
