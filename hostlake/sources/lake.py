"""Lake tables stored as zstd Parquet under ``source=S/date=YYYY-MM-DD/hour=HH``, and their quarantine.

Spark handles all commits and file discovery; this module only defines which directories make up a table::

    source=S/date=/hour=                          batch appends, written through the cluster's own committer
    streamed/S/source=S/date=/hour=/micro_batch=  output of Spark's file sink, whose log lists the committed files
    rewritten/S/revision=/date=/hour=             partitions rewritten by maintenance jobs

Reads go through the session catalog, where each directory is registered as a partition with a location, so Spark
lists only the directories that remain after partition pruning. The catalog is session-scoped, so the locations of
rewritten partitions are also persisted in a log under ``rewritten/S/locations``.
"""

import json
import secrets
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    current_timestamp,
    expr,
    from_json,
    lit,
    struct,
    timestamp_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hostlake.functions.clock import partition_columns
from hostlake.schemas import (
    INTEGER,
    REJECT,
    TEXT,
    extend_schema,
    optional_field,
    required,
)
from hostlake.session import configure_session
from hostlake.sources import files
from hostlake.sources.layout import (
    PARTITION_COLUMNS,
    conform_to_schema,
    register_external_table,
    get_catalog_partitions,
    partition_path_column,
    is_in_partitions,
    list_partitions,
)
from hostlake.sources.tables import empty_table, stream_parquet

# Produces files of a few hundred megabytes. Ingest passes a smaller, source-specific limit.
BULK_ROWS_PER_FILE = 5_000_000

_SINK_LOG = "_spark_metadata"
_MICRO_BATCH, _FILE = "micro_batch", "_file"
_ORIGINAL, _REWRITTEN = "original", "rewritten"

RESERVED_COLUMNS = frozenset(
    ["source", *PARTITION_COLUMNS, "revision", _MICRO_BATCH, _FILE, REJECT]
)


class ConcurrentWriteError(RuntimeError):
    """Raised when a write conflicts with another writer."""


class _PartitionRevision(NamedTuple):
    """A partition's current revision and the last micro-batch whose streamed rows it includes."""

    revision: str = _ORIGINAL
    streamed_through: int = 0


@dataclass(frozen=True)
class LakeTable:
    """One source's table in a data directory, partitioned by the ``time`` column. Only complete files are visible.

    One stream, one batch append and one maintenance job may run concurrently, provided that the last two write to
    different partitions.
    """

    spark: SparkSession
    data_dir: str
    source: str
    schema: StructType
    max_rows_per_file: int = BULK_ROWS_PER_FILE
    levels: Sequence[str] = PARTITION_COLUMNS
    time: str = "ts"
    sort_by: Sequence[str] = ("host", "ts")

    def __post_init__(self) -> None:
        if self.max_rows_per_file <= 0:
            raise ValueError(
                f"max_rows_per_file must be positive, not {self.max_rows_per_file}"
            )
        configure_session(self.spark)

    @property
    def path(self) -> str:
        """The table's root directory. Sources have different schemas, so each is read separately."""
        return f"{self.data_dir}/source={self.source}"

    def append(
        self,
        rows: DataFrame,
        folder_time: str | None = None,
        within: Collection[str] | None = None,
    ) -> None:
        """Append ``rows``, partitioned by the ``folder_time`` column. Rows with a ``reject`` are quarantined.

        Rebalancing writes one file for a low-volume hour and splits a high-volume hour across as many tasks as needed.
        If the target partitions are known, pass them as ``within`` to skip all the others in a long-lived table.
        """
        if files.exists(self.spark, f"{self.path}/{_SINK_LOG}"):
            raise ConcurrentWriteError(
                f"{self.path} is kept by another file sink; import it into a new data folder"
            )
        root = files.qualify_path(self.spark, self.data_dir)
        revisions = {
            partition: rev
            for partition, rev in self._moves()[1].items()
            if within is None or partition in within
        }
        locations = {
            partition: f"{root}/{self._location(partition, rev)}"
            for partition, rev in revisions.items()
        }
        if REJECT in rows.columns:
            locations["/".join(f"{level}={REJECT}" for level in self.levels)] = (
                f"{root}/rejects/{self.source}"
            )
        partitioned_df = self._filed(
            rows, folder_time, dict.fromkeys(self.levels, lit(REJECT))
        )
        options = _append_options() | {"maxRecordsPerFile": self.max_rows_per_file}
        data_schema = partitioned_df.drop(*self.levels).schema
        table_name = register_external_table(
            self.spark,
            f"{root}/source={self.source}",
            data_schema,
            self.levels,
            locations,
            **options,
        )
        try:
            partitioned_df.hint("rebalance", *self.levels).write.insertInto(table_name)
            if unexpected_rewrites := {
                partition
                for partition, _ in self._moves()[1].items() ^ revisions.items()
            }:
                if conflicts := unexpected_rewrites & get_catalog_partitions(
                    self.spark, table_name
                ):
                    raise ConcurrentWriteError(
                        f"upkeep moved {sorted(conflicts)} unknown to an append, whose rows may be missing"
                    )
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def sink(
        self, stream_df: DataFrame, folder_time: str | None = None
    ) -> DataStreamWriter:
        """Build a streaming ``append``. Spark commits each batch's rows and rejects atomically and exactly once."""
        now = current_timestamp()
        source_partition = when(_is_valid_row(stream_df), self.source).otherwise(
            _rejects_table_name(self.source)
        )
        partitioned_df = self._filed(
            stream_df, folder_time, partition_columns(now)
        ).withColumn("source", source_partition)
        output_df = partitioned_df.hint("rebalance", "source", *self.levels).withColumn(
            _MICRO_BATCH, unix_millis(now)
        )
        writer = output_df.writeStream.format("parquet").partitionBy(
            "source", *self.levels, _MICRO_BATCH
        )
        return writer.options(
            path=_sink_path(self),
            compression="zstd",
            maxRecordsPerFile=self.max_rows_per_file,
        )

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in ``folders``, with ``date`` and ``hour`` as strings."""
        return self._in_folders(folders).drop(_MICRO_BATCH, _FILE)

    def read_range(
        self, start: datetime, end: datetime, exact_folders: bool = False
    ) -> DataFrame:
        """Read the rows with ``start <= ts < end``.

        Hosts write a whole batch to the partition of its first row's hour, so this filters on ``ts`` alone and relies
        on Parquet statistics for data skipping. Pass ``exact_folders`` to enable partition pruning if every row is
        partitioned by its own timestamp.
        """
        in_range = (col(self.time) >= start) & (col(self.time) < end)
        if not exact_folders:
            return self.read().where(in_range)
        first, last = (
            f"date={ts.date()}/hour={ts:%H}"
            for ts in (start.astimezone(UTC), end.astimezone(UTC))
        )
        df = self._snapshot(
            lambda partition: first[: len(partition)] <= partition <= last
        )
        lower_bound = "/".join(first.split("/")[: len(self.levels)])
        return df.where(
            partition_path_column(self.levels).between(lower_bound, last) & in_range
        ).drop(_MICRO_BATCH, _FILE)

    def read_nanoseconds(self) -> DataFrame:
        """Read externally written files anywhere under ``path``, flooring their nanosecond ``ts`` to microseconds."""
        schema = extend_schema(
            with_nanosecond_ts(self.schema),
            *(required(level, TEXT) for level in self.levels),
        )
        df = empty_table(self.spark, schema)
        if files.exists(self.spark, self.path):
            df = self.spark.read.schema(schema).parquet(
                self.path, pathGlobFilter="*.parquet"
            )
        return df.withColumn("ts", nanos_to_timestamp())

    def is_streamed(self) -> bool:
        """Return whether a streaming write was ever started on the table."""
        return files.exists(self.spark, f"{_sink_path(self)}/{_SINK_LOG}")

    def follow(self) -> DataFrame:
        """Read the output of the table's streaming sink as a stream. Rows appear only after they are committed."""
        return _read_sink_output(
            self, self.schema, self.levels, self.source, streaming=True
        ).select(*self.schema.names)

    def changed_folders(
        self, candidates: Collection[str] | None = None
    ) -> dict[str, int]:
        """Return the fragment count of each partition with files added since its last rewrite, if any.

        Each added file counts as one fragment, and all previously rewritten data counts as one more.
        """
        added_df = self._in_folders(candidates).where(
            ~col(_FILE).startswith(_REWRITTEN)
        )
        revisions = self._moves()[1]
        counts_df = added_df.groupBy(*self.levels).agg(
            count_distinct(_FILE).alias("files")
        )
        file_counts = counts_df.select(
            partition_path_column(self.levels), "files"
        ).collect()
        return {
            partition: count + (partition in revisions)
            for partition, count in file_counts
        }

    def rewrite(
        self, folders: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Atomically rewrite the partitions in ``folders`` with ``transform`` applied, and return the original rows.

        The stream can keep running: a batch committed during the rewrite is retained alongside the result.
        """
        snapshot_df = self._in_folders(folders)
        original_df = snapshot_df.drop(_MICRO_BATCH, _FILE)
        if folders:
            transformed_df = transform(original_df)
            self._move(
                transformed_df.withColumns(
                    conform_to_schema(transformed_df, self.schema)
                ).select(*original_df.columns),
                folders,
                snapshot_df,
            )
        return original_df

    def replace(
        self,
        rows: DataFrame,
        folders: Collection[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically overwrite the partitions that ``rows`` belong to, and empty any others listed in ``folders``.

        ``verify`` is called on the newly written data before the commit; if it raises, the table is left unchanged.
        """
        self._move(self._filed(rows), folders, self._snapshot(), verify)

    def superseded(self) -> list[str]:
        """List the directories that no new reader will open. They can be deleted while no job is using the table."""
        revisions = self._moves()[1]
        rewritten_dir = f"rewritten/{self.source}"
        original_partitions = list_partitions(self.spark, self.path, self.levels)
        rewritten_partitions = list_partitions(
            self.spark, f"{self.data_dir}/{rewritten_dir}", ["revision", *self.levels]
        )
        obsolete = [
            self._location(partition, _PartitionRevision())
            for partition in original_partitions
            if partition in revisions
        ]
        obsolete += {f"{rewritten_dir}/{name}" for name in rewritten_partitions} - {
            self._location(*entry) for entry in revisions.items()
        }
        streamed_dir = f"streamed/{self.source}/source={self.source}"
        for name in list_partitions(
            self.spark, f"{self.data_dir}/{streamed_dir}", [*self.levels, _MICRO_BATCH]
        ):
            partition, batch_ts = name.split(f"/{_MICRO_BATCH}=")
            if (
                int(batch_ts)
                <= revisions.get(partition, _PartitionRevision()).streamed_through
            ):
                obsolete.append(f"{streamed_dir}/{name}")
        return [f"{self.data_dir}/{name}" for name in sorted(obsolete)]

    @property
    def _saved_moves(self) -> str:
        return f"{self.data_dir}/rewritten/{self.source}/locations"

    def _moves(self) -> tuple[int, dict[str, _PartitionRevision]]:
        log_version, text = files.read_latest_log_entry(self.spark, self._saved_moves)
        return log_version, {
            partition: _PartitionRevision(*rev)
            for partition, rev in json.loads(text or "{}").items()
        }

    def _location(self, partition: str, rev: _PartitionRevision) -> str:
        if rev.revision == _ORIGINAL:
            return f"source={self.source}/{partition}"
        return f"rewritten/{self.source}/revision={rev.revision}/{partition}"

    def _filed(
        self,
        rows: DataFrame,
        folder_time: str | None = None,
        reject_partition: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Select the table's columns, then ``reject`` if applicable, then the partition columns."""
        columns = conform_to_schema(rows, self.schema)
        time_cols = partition_columns(folder_time or self.time)
        partition_cols = {level: time_cols[level] for level in self.levels}
        if reject_partition and REJECT in rows.columns:
            is_valid, columns[REJECT] = _is_valid_row(rows), col(REJECT)
            partition_cols = {
                level: when(is_valid, time_cols[level]).otherwise(
                    reject_partition[level]
                )
                for level in self.levels
            }
        return rows.select(
            *(column.alias(name) for name, column in (columns | partition_cols).items())
        )

    def _in_folders(self, folders: Collection[str] | None) -> DataFrame:
        if folders is None:
            return self._snapshot()
        included_paths = {*folders, *(path.partition("/")[0] for path in folders)}
        return self._snapshot(included_paths.__contains__).where(
            is_in_partitions(folders, self.levels)
        )

    def _snapshot(self, partition_filter: Callable[[str], bool] = bool) -> DataFrame:
        """Read at least the partitions matching the filter, adding each row's file and, if streamed, micro-batch."""
        revisions = self._moves()[1]
        partition_fields = [required(level, TEXT) for level in self.levels]
        schema = extend_schema(
            self.schema,
            *partition_fields,
            optional_field(_MICRO_BATCH, INTEGER),
            required(_FILE, TEXT),
        )
        df = empty_table(self.spark, schema)
        current_revisions = (
            dict.fromkeys(
                list_partitions(self.spark, self.path, self.levels, partition_filter),
                _PartitionRevision(),
            )
            | revisions
        )
        if current_revisions := {
            partition: rev
            for partition, rev in current_revisions.items()
            if partition_filter(partition)
        }:
            df = df.unionByName(
                self._catalogued(current_revisions), allowMissingColumns=True
            )
        if self.is_streamed():
            streamed_df = _read_sink_output(self, self.schema, self.levels, self.source)
            df = df.unionByName(
                streamed_df.where(col(_MICRO_BATCH) > self._streamed_through(revisions))
            )
        return df

    def _catalogued(self, revisions: dict[str, _PartitionRevision]) -> DataFrame:
        """Read via the catalog. The revision is part of the partition key, so a rewrite does not break existing readers."""
        root = files.qualify_path(self.spark, self.data_dir)
        partition_keys = [*self.levels, "revision"]
        locations = {
            f"{partition}/revision={rev.revision}": f"{root}/{self._location(partition, rev)}"
            for partition, rev in revisions.items()
        }
        table_name = register_external_table(
            self.spark,
            f"{root}/source={self.source}",
            self.schema,
            partition_keys,
            locations,
        )
        df = self.spark.table(table_name).withColumn(_FILE, col("_metadata.file_name"))
        return df.where(
            is_in_partitions(locations, partition_keys)
            & col(_FILE).endswith(".parquet")
        ).drop("revision")

    def _streamed_through(self, revisions: dict[str, _PartitionRevision]) -> Column:
        """Look up each partition's last rewritten micro-batch, by date first because Spark map lookups are linear."""
        batches_by_date = defaultdict(dict)
        for path, rev in revisions.items():
            batches_by_date[path.partition("/")[0]][path] = rev.streamed_through
        lookup = from_json(
            lit(json.dumps(batches_by_date)), "map<string, map<string, bigint>>"
        )
        return coalesce(
            lookup[partition_path_column(self.levels[:1])][
                partition_path_column(self.levels)
            ],
            lit(0),
        )

    def _move(
        self,
        partitioned_df: DataFrame,
        folders: Collection[str],
        snapshot_df: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write a new revision to a separate directory, then commit it atomically by logging its locations."""
        (log_version, revisions), revision_id = self._moves(), uuid4().hex
        old_paths_glob = files.build_paths_glob(
            self._location(partition, revisions.get(partition, _PartitionRevision()))
            for partition in folders
        )
        initial_file_count = files.count_matching(
            self.spark, self.data_dir, f"{old_paths_glob}/*.parquet"
        )
        latest_batch = (
            snapshot_df.where(col(_MICRO_BATCH).isNotNull())
            .agg(F.max(_MICRO_BATCH))
            .first()[0]
            or 0
        )

        path = f"{self.data_dir}/rewritten/{self.source}/revision={revision_id}"
        sort_columns = [
            name
            for name in (*self.levels, *self.sort_by)
            if name in partitioned_df.columns
        ]
        sorted_df = partitioned_df.hint("rebalance", *self.levels).sortWithinPartitions(
            *sort_columns
        )
        writer = sorted_df.write.option("mapreduce.output.basename", _REWRITTEN)
        writer.parquet(path, partitionBy=list(self.levels), compression="zstd")
        if verify:
            verify(self.spark.read.schema(partitioned_df.schema).parquet(path))
        written_partitions = set(list_partitions(self.spark, path, self.levels))
        for empty_partition in set(folders) - written_partitions:
            files.make_dirs(self.spark, f"{path}/{empty_partition}")

        new_revisions = {
            partition: _PartitionRevision(
                revision_id,
                max(
                    latest_batch,
                    revisions.get(partition, _PartitionRevision()).streamed_through,
                ),
            )
            for partition in written_partitions.union(folders)
        }
        files.write_text(
            self.spark,
            f"{self._saved_moves}/{log_version + 1}",
            json.dumps(revisions | new_revisions),
        )
        if (
            files.count_matching(
                self.spark, self.data_dir, f"{old_paths_glob}/*.parquet"
            )
            != initial_file_count
        ):
            files.write_text(
                self.spark,
                f"{self._saved_moves}/{log_version + 2}",
                json.dumps(revisions),
            )
            raise ConcurrentWriteError(
                f"{self.path} was appended to during upkeep, which has been taken back"
            )


@dataclass(frozen=True)
class Quarantine:
    """A source's rejected input, stored unmodified with the reason under ``rejects/SOURCE`` or in its streaming sink."""

    spark: SparkSession
    data_dir: str
    source: str
    schema: StructType

    @property
    def path(self) -> str:
        """The directory for records rejected by batch jobs."""
        return f"{self.data_dir}/rejects/{self.source}"

    def append(self, rejects: DataFrame) -> None:
        """Append ``rejects``. They are rare, so they are rebalanced to avoid writing a small file per task."""
        rebalanced_df = rejects.select(struct(*self.schema.names).alias(REJECT)).hint(
            "rebalance"
        )
        rebalanced_df.write.options(**_append_options()).parquet(
            self.path, mode="append"
        )

    def append_absent(self, rejects: DataFrame) -> None:
        """Append only the ``rejects`` that an earlier run has not already stored."""
        existing_df = self.read().select(struct(*self.schema.names).alias("_stored"))
        self.append(
            rejects.join(
                existing_df, struct(*self.schema.names) == col("_stored"), "anti"
            )
        )

    def read(self) -> DataFrame:
        """Read all rejected records from both batch and streaming jobs."""
        rejects = empty_table(self.spark, self._stored_schema)
        if files.exists(self.spark, self.path):
            rejects = self.spark.read.schema(self._stored_schema).parquet(self.path)
        if files.exists(self.spark, f"{_sink_path(self)}/{_SINK_LOG}"):
            rejects = rejects.union(self._streamed(streaming=False))
        return rejects.select(f"{REJECT}.*")

    def follow(self) -> DataFrame:
        """Stream the records rejected by the source's streaming job."""
        return self._streamed(streaming=True).select(f"{REJECT}.*")

    @property
    def _stored_schema(self) -> StructType:
        return StructType([optional_field(REJECT, self.schema.toNullable())])

    def _streamed(self, streaming: bool) -> DataFrame:
        return _read_sink_output(
            self,
            self._stored_schema,
            PARTITION_COLUMNS,
            _rejects_table_name(self.source),
            streaming,
        ).select(REJECT)


def with_nanosecond_ts(schema: StructType) -> StructType:
    """Return ``schema`` with ``ts`` as an integer, so that Spark can read nanosecond timestamps."""
    return StructType(
        [required("ts", INTEGER) if field.name == "ts" else field for field in schema]
    )


def nanos_to_timestamp() -> Column:
    """Convert ``ts`` from epoch nanoseconds to a timestamp, rounding down to microseconds."""
    return timestamp_micros(expr("ts div 1000 - if(ts % 1000 < 0, 1, 0)"))


def _is_valid_row(rows: DataFrame) -> Column:
    return col(REJECT).isNull() if REJECT in rows.columns else lit(True)


def _rejects_table_name(source: str) -> str:
    return f"{source}.rejects"


def _sink_path(table: LakeTable | Quarantine) -> str:
    return f"{table.data_dir}/streamed/{table.source}"


def _read_sink_output(
    table: LakeTable | Quarantine,
    schema: StructType,
    levels: Sequence[str],
    source_partition: str,
    streaming: bool = False,
) -> DataFrame:
    """Read the file sink's committed rows in ``source_partition``. Its metadata log avoids any directory listing."""
    partition_fields = [
        *(required(name, TEXT) for name in ("source", *levels)),
        required(_MICRO_BATCH, INTEGER),
    ]
    if streaming:
        df = stream_parquet(
            table.spark, _sink_path(table), extend_schema(schema, *partition_fields)
        )
    else:
        df = table.spark.read.schema(extend_schema(schema, *partition_fields)).parquet(
            _sink_path(table)
        )
    return (
        df.withColumn(_FILE, col("_metadata.file_name"))
        .where(col("source") == source_partition)
        .drop("source")
    )


def _append_options() -> dict[str, str | int]:
    """Return options that isolate the staging directory. By default it is shared, so a killed job's files get committed."""
    return {
        "compression": "zstd",
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
    }
