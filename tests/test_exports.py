import json
import re

import pytest

from hostlake.operators.journal import OPTIONAL_FIELDS, REQUIRED_FIELDS, parse_lines
from hostlake.plans.lake.exports import journal_export, write_exports
from hostlake.schemas import JOURNAL
from hostlake.sources.landing import read_journal_exports
from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.rows import epoch_micros, journal, make_journal_record


def reference_export_line(row):
    try:
        fields = json.loads(row["fields"])
    except ValueError:
        fields = None
    fields = fields if isinstance(fields, dict) else {}
    for column, (key, _) in (REQUIRED_FIELDS | OPTIONAL_FIELDS).items():
        fields.pop(key, None)
        if row[column] is not None:
            fields[key] = str(
                epoch_micros(row[column]) if column == "ts" else row[column]
            )
    text = json.dumps(fields, ensure_ascii=False, sort_keys=True, separators=(",", ":"))
    return re.sub("[<>&\u2028\u2029]", lambda match: f"\\u{ord(match[0]):04x}", text)


@pytest.mark.parametrize("fleet", ["small_fleet", "awkward_fleet"])
def test_export_lines_match_reference_implementation(request, spark, fleet):
    tables_dir = request.getfixturevalue(fleet)
    records = run_sql("SELECT DISTINCT * FROM journal_lake", tables_dir).to_pylist()
    expected = [
        (row["host"], row["seqnum_id"], row["seqnum"], reference_export_line(row))
        for row in records
    ]
    assert_same_rows(to_tuples(journal_export(spark, tables_dir)), expected)


def test_export_round_trips_with_special_characters_in_host_names(spark, tmp_path):
    hosts = ["a/b:c", "50%", "%41", "a+b c", "é=\n", ""]
    records = [
        make_journal_record(
            -1, -2e9, host=host, message='\x1b"\r\n\u2028', fields='{"a":[1,null]}'
        )
        for host in hosts
    ]
    conflicting_record = make_journal_record(
        2, fields='{"MESSAGE":"stale","__SEQNUM":"9"}'
    )
    write_exports(
        journal(spark, [*records, *records, conflicting_record]), str(tmp_path / "out")
    )
    ingested_df = parse_lines(
        read_journal_exports(spark, str(tmp_path / "out"), str(tmp_path / "data"))
    ).rows
    assert_same_rows(
        to_tuples(ingested_df.select(*JOURNAL.names)),
        to_tuples(journal(spark, [*records, make_journal_record(2)])),
    )


def test_high_volume_host_is_split_across_files_in_seqnum_order(spark, tmp_path):
    seqnums = range(-50, 950)
    write_exports(
        journal(
            spark, [make_journal_record(seqnum) for seqnum in sorted(seqnums, key=str)]
        ),
        str(tmp_path / "out"),
    )
    part_files = sorted((tmp_path / "out/host=h").glob("part-*"))
    actual = [
        int(json.loads(line)["__SEQNUM"])
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert len(part_files) > 1 and actual == list(seqnums)
