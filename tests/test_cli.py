import json
from pathlib import Path

import pytest

from hostlake.catalog import JOURNAL_SOURCE
from hostlake.cli import EXIT_BAD_SETTINGS, main
from hostlake.jobs import ready_made_jobs
from hostlake.streaming.settings import Settings
from tests.comparing import to_tuples
from tests.rows import VALID_STAT, export_line, make_journal_record, write_tables

ROOT = Path(__file__).parent.parent


def test_ingest_writes_both_sources_exactly_once(spark, tmp_path, capsys):
    snapshot = json.dumps(
        {"boot_id": "b\n", "ts": "2025-03-10T12:00:00Z", "stat": VALID_STAT}
    )
    settings = f'data_dir = "{tmp_path}/data"\nstate_dir = "{tmp_path}/state"\n'
    for source, text in {
        "journal": f"{export_line()}\nnot json\n",
        "cpu": snapshot,
    }.items():
        (tmp_path / source / "host=a").mkdir(parents=True)
        (tmp_path / source / "host=a/1.jsonl").write_text(text)
        settings += f'[sources.{source}]\nlanding_dir = "{tmp_path / source}"\n'
    (tmp_path / "settings.toml").write_text(settings)

    assert [main(["ingest", str(tmp_path / "settings.toml")]) for _ in range(2)] == [
        0,
        0,
    ]
    assert capsys.readouterr().out.splitlines() == [
        "journal: 1 rows stored, 1 inputs refused",
        "cpu: 2 rows stored, 0 inputs refused",
        "journal: 0 rows stored, 0 inputs refused",
        "cpu: 0 rows stored, 0 inputs refused",
    ]

    assert main(["repair", str(tmp_path / "settings.toml")]) == 0
    assert capsys.readouterr().out.splitlines() == ["journal: 1 lines stay quarantined"]
    assert main(["export", str(tmp_path / "settings.toml"), str(tmp_path / "out")]) == 0
    assert [
        json.loads(part_file.read_text())
        for part_file in tmp_path.glob("out/host=a/part-*")
    ] == [json.loads(export_line())]

    for source in ("journal", "cpu"):
        (tmp_path / source / "host=a/2.jsonl").write_text(
            (tmp_path / source / "host=a/1.jsonl").read_text()
        )
    assert main(["ingest", str(tmp_path / "settings.toml")]) == 0
    capsys.readouterr()
    assert (
        main(
            ["upkeep", str(tmp_path / "settings.toml"), "--expire-before", "2025-03-11"]
        )
        == 0
    )
    expected_output = [
        "journal: 1 hours compacted",
        "cpu: 1 hours compacted",
        "journal: 1 records expired",
    ]
    assert capsys.readouterr().out.splitlines() == expected_output


def test_announce_queues_files_missing_from_manifests_for_next_ingest(
    spark, tmp_path, capsys
):
    assert ingest_exports(
        spark, tmp_path, f'manifest_dir = "{tmp_path}/manifests"', [export_line()]
    ).isEmpty()
    capsys.readouterr()
    for command, *options in (
        ["announce"],
        ["announce", "--after-hours", "0"],
        ["ingest"],
    ):
        assert main([command, str(tmp_path / "s.toml"), *options]) == 0
    expected_output = [
        "journal: 0 files announced",
        "journal: 1 files announced",
        "journal: 1 rows stored, 0 inputs refused",
    ]
    assert capsys.readouterr().out.splitlines() == expected_output


def ingest_exports(spark, tmp_path, options, *exports):
    (tmp_path / "landing/host=a").mkdir(parents=True)
    dir_settings = f'data_dir = "{tmp_path}/data"\nstate_dir = "{tmp_path}/state"\n'
    (tmp_path / "s.toml").write_text(
        f'{dir_settings}[sources.journal]\nlanding_dir = "{tmp_path}/landing"\n{options}'
    )
    for index, lines in enumerate(exports):
        (tmp_path / f"landing/host=a/{index}.log").write_text("\n".join(lines))
        assert main(["ingest", str(tmp_path / "s.toml")]) == 0
    return JOURNAL_SOURCE.table(spark, str(tmp_path / "data")).read().orderBy("line_id")


@pytest.mark.parametrize(
    ("options", "stored"),
    [
        ("", [1, 2, 3, 2, 3, 4]),
        ('resume = "earliest"', [1, 2, 3, 4]),
        ('resume = "latest"', [4]),
        ('start_at = "tail"', [4]),
        ("drop_overlaps = true", [1, 2, 3, 4]),
    ],
)
def test_resume_ingests_only_new_records_from_overlapping_export(
    spark, tmp_path, options, stored
):
    df = ingest_exports(
        spark,
        tmp_path,
        options,
        map(export_line, [1, 2, 3]),
        map(export_line, [2, 3, 4]),
    )
    assert to_tuples(df.select("seqnum")) == [(seqnum,) for seqnum in stored]


def test_batches_can_be_partitioned_by_first_row(spark, tmp_path):
    lines = [
        export_line(seqnum, 3600 * hour) for seqnum, hour in enumerate([1, 0, 2, 3, 4])
    ]
    df = ingest_exports(
        spark, tmp_path, 'partition_by = "first_row"\nmax_rows = 2', lines
    )
    assert to_tuples(df.select("hour")) == [("13",), ("13",), ("14",), ("14",), ("16",)]


def test_upkeep_command_preserves_batch_numbers(spark, tmp_path):
    ingest_exports(
        spark,
        tmp_path,
        'partition_by = "first_row"\nmax_rows = 2',
        map(export_line, range(3)),
    )
    assert main(["upkeep", str(tmp_path / "s.toml")]) == 0
    table = JOURNAL_SOURCE.batched_table(spark, str(tmp_path / "data"))
    assert table.superseded() and sorted(
        to_tuples(table.read().select("batch_no"))
    ) == [(0,), (0,), (1,)]


def test_missing_or_invalid_settings_are_reported(tmp_path, capsys):
    (tmp_path / "broken.toml").write_text("data_dir = ")
    for name in ("broken.toml", "absent.toml"):
        assert main(["ingest", str(tmp_path / name)]) == EXIT_BAD_SETTINGS
        assert name in capsys.readouterr().err


def test_run_command_writes_job_output(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, journal_lake=[make_journal_record(1), make_journal_record(5)]
    )
    assert (
        main(
            [
                "run",
                "journal_sequence_gaps",
                tables_dir,
                "--output",
                str(tmp_path / "gaps"),
            ]
        )
        == 0
    )
    assert to_tuples(
        spark.read.parquet(str(tmp_path / "gaps")).select("first_missing", "missing")
    ) == [(2, 3)]


def test_all_jobs_are_listed_and_documented_in_readme(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        ready_made_jobs()
    )
    readme = (ROOT / "README.md").read_text()
    assert [name for name in ready_made_jobs() if f"`{name}`" not in readme] == []


def test_example_settings_are_valid():
    assert set(Settings.from_toml(ROOT / "settings.example.toml").sources) == {
        "journal",
        "cpu",
    }
