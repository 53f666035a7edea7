"""Tests for the physical plan properties that determine how the jobs scale."""

import re
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from hostlake.jobs import ready_made_jobs
from hostlake.plans.logs.messages import word_index
from hostlake.schemas import JOURNAL
from hostlake.session import materialize, create_work_dir
from hostlake.sources import files
from hostlake.sources.lake import LakeTable
from tests.rows import at, journal, make_journal_record


@pytest.fixture
def plan(spark, small_fleet, capsys):
    def explain(job):
        (
            ready_made_jobs()[job](spark, small_fleet) if isinstance(job, str) else job
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", ["journal_lost_values", "union_sources"])
def test_parsing_avoids_shuffles_and_python_udfs(plan, job):
    assert not re.search("Exchange|Python|Pandas", plan(job))


def test_messages_are_tokenised_once(spark, plan):
    assert (
        plan(word_index(journal(spark, [make_journal_record(1, message="a b")]))).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("errors_with_cpu_asof")
    assert (
        "EqualTo(cpu,all)" in plan_text and "LessThanOrEqual(priority,3)" in plan_text
    )
    assert not any(
        re.search("message|fields|file_id", schema)
        for schema in re.findall("ReadSchema: .*", plan_text)
    )


@pytest.mark.parametrize(
    "job",
    [
        "cpu_utilisation",
        "journal_sequence_gaps",
        "log_search_context",
        "multiline_messages",
        "cpu_moving_busy",
    ],
)
def test_row_windows_are_partitioned_within_each_feed(plan, job):
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan(job)
    )
    assert window_specs and all(
        re.search("_block|_lane", spec) for spec in window_specs
    )


def test_time_joins_are_equi_joins(plan):
    assert not re.search("Cartesian|NestedLoop", plan("errors_with_cpu_asof"))


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("last_records_before_reboot"))


def test_exact_folders_option_enables_partition_pruning(spark, plan, tmp_path):
    table = LakeTable(spark, str(tmp_path), "journal", JOURNAL)
    table.append(journal(spark, [make_journal_record(1)]))
    assert "PartitionFilters" in plan(
        table.read_range(at(0), at(1), exact_folders=True)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_local_session_creates_checkpoint_dir_when_unset(monkeypatch, tmp_path):
    checkpoint_dirs, work_dirs = [None], []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    monkeypatch.setattr(
        files, "make_temporary_folder", lambda _, path: work_dirs.append(Path(path))
    )
    for _ in range(2):
        create_work_dir(SimpleNamespace(conf={}, sparkContext=context), "step")
    assert work_dirs[0] != work_dirs[1]
    assert (
        {path.parent for path in work_dirs}
        == set(tmp_path.iterdir())
        == {Path(checkpoint_dirs[-1])}
    )


def test_make_temporary_folder_rejects_existing_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_interrupted_dir_creation_is_cleaned_up(spark, tmp_path, monkeypatch):
    fs, hadoop_path = files._locate(spark, str(tmp_path / "new"))

    class InterruptingFileSystem:
        def __getattr__(self, name):
            return getattr(fs, name)

        def mkdirs(self, path):
            fs.mkdirs(path)
            raise InterruptedError

    monkeypatch.setattr(
        files, "_locate", lambda *_: (InterruptingFileSystem(), hadoop_path)
    )
    with pytest.raises(InterruptedError):
        files.create_exclusive_dir(spark, str(tmp_path / "new"))
    assert not list(tmp_path.iterdir())


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_work_dir(SimpleNamespace(conf={}, sparkContext=context), "step")
