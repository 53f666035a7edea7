"""Tests for importing host-written data directories."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

from hostlake.cli import main
from hostlake.schemas import CPU, JOURNAL
from hostlake.streaming.host_folders import (
    HOST_SOURCES,
    describe_imports,
    host_folder_pipeline,
)
from tests.comparing import to_tuples
from tests.rows import make_arrow_table, at, make_journal_record, sample
from tests.streams import delete_last_commit, make_settings


def store(tmp_path, source_dir, filename, table):
    path = tmp_path / "hosts" / source_dir / "date=1970-01-01/hour=00" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.drop_columns("host"), path)
    return path


def test_completed_files_are_imported_exactly_once_regardless_of_age(spark, tmp_path):
    def run_import():
        pipeline = host_folder_pipeline(spark, str(tmp_path / "hosts"), settings)
        pipeline.drain()
        return pipeline.progress["journal"]

    settings = make_settings(tmp_path)
    source_dir = "host=007%2F a/source=journal"
    first_file = store(
        tmp_path,
        source_dir,
        "1.parquet",
        make_arrow_table(JOURNAL, [make_journal_record(1, message="é")] * 2),
    )
    first_file.with_name("2.parquet.tmp").write_bytes(first_file.read_bytes()[:50])
    assert run_import() == {"rows": 2, "rejects": 0} and run_import() == {
        "rows": 0,
        "rejects": 0,
    }

    delete_last_commit(tmp_path / "state/streams/journal/sink")
    late_file = store(
        tmp_path,
        source_dir,
        "0.parquet",
        make_arrow_table(
            JOURNAL,
            [make_journal_record(2, -3600), make_journal_record(3, cursor=None)],
        ),
    )
    os.utime(late_file, (1, 1))
    assert run_import() == {"rows": 1, "rejects": 1}
    assert sorted(to_tuples(describe_imports(spark, settings.data_dir))) == [
        ("journal", "007/ a", "2025-03-10", "11", 1, at(-3600), at(-3600), 0, None),
        ("journal", "007/ a", "2025-03-10", "12", 2, at(0), at(0), 4, None),
    ]
    rejects_df = HOST_SOURCES[0].quarantine(spark, settings.data_dir).read()
    assert to_tuples(rejects_df.select("seqnum", "reject_reason")) == [
        (3, "missing_cursor")
    ]


def test_cli_imports_files_with_nanosecond_timestamps(spark, tmp_path, capsys):
    samples = make_arrow_table(CPU, [sample(5, idle=9)])
    nanosecond_samples = samples.set_column(
        2, "ts", samples["ts"].cast(pa.timestamp("ns", "UTC"))
    )
    store(tmp_path, "host=a/source=cpu", "1.parquet", nanosecond_samples)
    (tmp_path / "s.toml").write_text(
        f'data_dir = "{tmp_path}/data"\nstate_dir = "{tmp_path}/state"\n'
    )
    assert (
        main(
            [
                "import",
                str(tmp_path / "s.toml"),
                str(tmp_path / "hosts"),
                "--nanoseconds",
                "cpu",
            ]
        )
        == 0
    )
    assert "cpu: 1 rows stored, 0 inputs refused" in capsys.readouterr().out
    summary_df = describe_imports(spark, str(tmp_path / "data"))
    assert to_tuples(summary_df) == [
        ("cpu", "a", "2025-03-10", "12", 1, at(5), at(5), None, 9)
    ]


def test_import_launches_fewer_tasks_than_hosts(spark, tmp_path):
    def count_launched_tasks():
        return (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().taskAttemptId())
            .sum()
        )

    num_hosts = 40 * spark.sparkContext.defaultParallelism
    samples = make_arrow_table(CPU, [sample(0)])
    for host in range(num_hosts):
        store(tmp_path, f"host={host}/source=cpu", "1.parquet", samples)
    tasks_before = count_launched_tasks()
    pipeline = host_folder_pipeline(
        spark, str(tmp_path / "hosts"), make_settings(tmp_path)
    )
    pipeline.drain()
    assert count_launched_tasks() - tasks_before < num_hosts
    assert pipeline.progress["cpu"] == {"rows": num_hosts, "rejects": 0}
