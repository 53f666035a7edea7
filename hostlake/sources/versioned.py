"""A Parquet table with versioned commits, which make writes idempotent."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from hostlake.operators.joins import join_null_safe
from hostlake.schemas import INTEGER, extend_schema, required
from hostlake.sources import files
from hostlake.sources.tables import empty_table

_VERSION_COLUMN = "table_version"
_VERSION_DIGITS = 10


class _Commit(NamedTuple):
    """A completed write that covers all versions from ``since`` through ``version``."""

    version: int
    since: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores each write in its own Parquet directory, committed by Spark's ``_SUCCESS`` marker.

    Writing an already committed version is a no-op, so a ``foreachBatch`` sink that uses the batch ID as the
    version stores each batch exactly once. A write without a version uses the next one.
    If ``key`` is set, a newer row supersedes older rows with the same key. Concurrent writers are not
    supported.

    Directories are nested by pairs of version digits, so finding the latest version takes a constant number of
    small listings regardless of how many versions exist.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    fold_after: int = 16
    skip_damaged_files: bool = False

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next((commit.version for commit in self._current_steps()), -1)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to the table."""
        version = self.latest_version() + 1 if version is None else version
        self._write(self._stamped(rows, version), version, since=version)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        version = self.latest_version() + 1 if version is None else version
        self._write(self._stamped(rows, version), version, since=0)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert or update ``rows``, one per key.

        Only the changes are written until readers would have to merge more than ``fold_after`` commits. The latest
        commits are then compacted into one, stopping at the first older commit that covers more versions than they
        do combined. Rows are therefore rewritten less often as they age.
        """
        if not self.key:
            raise ValueError("only a table with a key can be upserted into")
        commits = list(self._current_steps())
        if len(commits) < self.fold_after:
            return self.append(rows, version)
        commits_to_compact = commits[:1]
        for commit in commits[1:]:
            if commit.version - commit.since > version - commits_to_compact[-1].since:
                break
            commits_to_compact.append(commit)
        merged_df = self._newest(
            self._scan(commits_to_compact).unionByName(self._stamped(rows, version))
        )
        return self._write(merged_df, version, commits_to_compact[-1].since)

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version ``before``, optionally only for keys in ``keys_of``."""
        commits = list(self._current_steps(before))
        df = self._scan(commits)
        if keys_of is not None:
            df = join_null_safe(
                df, keys_of.select(*self.key).distinct(), self.key, "semi"
            )
        return (self._newest(df) if self.key and len(commits) > 1 else df).drop(
            _VERSION_COLUMN
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by ``version``."""
        commit = next(self._current_steps(before=version + 1), None)
        return (
            self._scan([commit] if commit else [])
            .where(col(_VERSION_COLUMN) == version)
            .drop(_VERSION_COLUMN)
        )

    def superseded(self) -> list[str]:
        """List the paths of obsolete versions and failed writes. They can be deleted while no job is using the table."""
        retained_paths = {
            commit.path
            for before in (None, self.latest_version())
            for commit in self._current_steps(before)
        }
        paths = [self.path]
        for _ in range(_VERSION_DIGITS // 2):
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in files.list_names(self.spark, path)
            ]
        return [path for path in paths if path not in retained_paths]

    def _write(self, versioned_df: DataFrame, version: int, since: int) -> None:
        if version > self.latest_version():
            digits = f"{version:0{_VERSION_DIGITS}d}"
            version_path = "/".join(
                digits[offset : offset + 2] for offset in range(0, _VERSION_DIGITS, 2)
            )
            versioned_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(
                f"{self.path}/{version_path}-{since}-{uuid4().hex}", compression="zstd"
            )

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        return rows.select(
            *self.schema.names, lit(version).cast("bigint").alias(_VERSION_COLUMN)
        )

    def _current_steps(self, before: int | None = None) -> Iterator[_Commit]:
        """Yield the active commits, newest first. Directories fully covered by a later commit are never listed."""
        upper_bound = math.inf if before is None else before
        stack = [""]
        while stack:
            subpath = stack.pop()
            digits, *suffix_parts = subpath.replace("/", "").split("-")
            if (version := int(digits.ljust(_VERSION_DIGITS, "0"))) >= upper_bound:
                continue
            if not suffix_parts:
                stack += (
                    f"{subpath}/{name}"
                    for name in files.list_names(self.spark, self.path + subpath)
                )
            elif files.exists(self.spark, f"{self.path}{subpath}/_SUCCESS"):
                upper_bound = int(suffix_parts[0])
                yield _Commit(version, upper_bound, self.path + subpath)

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = extend_schema(self.schema, required(_VERSION_COLUMN, INTEGER))
        if not commits:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "ignoreCorruptFiles", self.skip_damaged_files
        )
        return reader.parquet(*(commit.path for commit in commits))

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_record = max_by(
            struct(*self.schema.names, _VERSION_COLUMN), _VERSION_COLUMN
        )
        return (
            rows.groupBy(*self.key)
            .agg(latest_record.alias("newest"))
            .select("newest.*")
        )
