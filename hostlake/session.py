"""Spark session configuration and helpers for materializing intermediate tables in a shared work directory."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from hostlake.sources import files

# Jobs rely on these settings: partitions and dates use UTC, duplicate JSON keys keep the last value, Parquet
# timestamps have statistics for predicate pushdown, the catalog tracks partition locations, and skewed join
# keys are split across tasks.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.hive.manageFilesourcePartitions": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. Every reader in ``hostlake.sources`` calls this."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return apply_default_settings(spark, _get_default_settings(spark))


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Apply ``settings`` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def create_work_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory accessible to all executors. It is deleted when the application exits."""
    path = _new_work_path(spark, prefix)
    files.make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame, **options: int) -> DataFrame:
    """Write ``rows`` to the shared work directory with the given Parquet ``options`` and read it back.

    This truncates the lineage in a way that survives executor loss and still allows column pruning.
    """
    return _write_and_read_back(
        rows, create_work_dir(rows.sparkSession, "step"), options
    )


def coalesce_for_write(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to at most two write tasks per core, each streaming several partitions into one file.

    Shuffles are sized for a job's widest table. For a narrow one, the overhead of one small file per partition
    exceeds the cost of writing the data.
    """
    return rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result with the value of the aggregate ``metric`` computed over it."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(metric).first()[0]


class ScratchSpace:
    """Context manager that deletes its intermediate tables on exit. Use ``materialize`` for longer-lived results."""

    def __init__(self) -> None:
        self._removers: dict[DataFrame, Callable[[], None]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        while self._removers:
            self._removers.popitem()[1]()

    def write(
        self, rows: DataFrame, replacing: DataFrame | None = None, **options: int
    ) -> DataFrame:
        """Materialize ``rows`` in scratch space. In a loop, pass the previous result as ``replacing`` to delete it."""
        scratch_dir = _new_work_path(rows.sparkSession, "scratch")
        self._removers[rows] = files.make_temporary_folder(
            rows.sparkSession, scratch_dir
        )
        materialized_df = _write_and_read_back(rows, scratch_dir, options)
        self._removers[materialized_df] = self._removers.pop(rows)
        if replacing is not None:
            self._removers.pop(replacing)()
        return materialized_df


def run_writes_concurrently(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run independent writes concurrently to keep executors busy during each write's final tasks and commit."""
    with ThreadPoolExecutor(max(len(writes), 1)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]:
            future.result()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions in a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_work_path(spark: SparkSession, prefix: str) -> str:
    return f"{_get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def _write_and_read_back(
    rows: DataFrame, work_dir: str, options: Mapping[str, int]
) -> DataFrame:
    rows.write.options(**options).parquet(f"{work_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{work_dir}/rows")


def _get_default_settings(spark: SparkSession) -> dict[str, str]:
    """Return tuning defaults, which apply only to settings not already set on the session.

    Telemetry compresses about 10x, and data from busy hosts compresses best. Processing cost per megabyte is
    therefore higher and more skewed than Spark's defaults assume, so use smaller tasks and several per core.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.files.minPartitionNum": str(3 * cores),
        # By default, Spark runs a separate listing task for each host directory and each new file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(3 * cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    if _is_local(spark):
        # On a local disk, the default checkpoint file manager spawns several processes per file.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["spark.sql.shuffle.partitions"] = str(cores)
        # With few cores, a skewed hour or key delays a stage long before it reaches cluster-scale skew thresholds.
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "8m"
        settings["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"] = "16m"
    else:
        # The monitors never evict window state, so a large fleet's state must be stored off-heap.
        settings["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
        settings[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    return settings


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hostlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")
