"""Ingests a single source into the lake.

Input is parsed once into a single stream of valid rows and rejects, which Spark's file sink partitions and commits.
Executors write each file to its final location, and a batch becomes visible atomically through one entry in the
sink's metadata log. Post-commit work, such as saving cursors, runs as separate downstream queries that read this log.

Some steps need a whole batch and cannot be expressed in a streaming plan: numbering lines, dropping overlaps and
splitting rows into per-host batches. A source with such steps is *staged*: a first query applies them and writes the
result to the state directory, which then feeds the same sink.
"""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from hostlake.catalog import Source
from hostlake.operators.parsing import ParseResult
from hostlake.schemas import REJECT, TIME, extend_schema, optional_field
from hostlake.session import ScratchSpace, run_writes_concurrently
from hostlake.sources import files
from hostlake.sources.lake import LakeTable
from hostlake.sources.layout import conform_to_schema
from hostlake.sources.tables import stream_parquet
from hostlake.streaming.failures import count_failures
from hostlake.streaming.host_layout import HostLayout
from hostlake.streaming.queries import (
    BatchSink,
    CommitTracker,
    Input,
    batch_writer,
    start,
    observe_counts,
)
from hostlake.streaming.runner import QueryRunner
from hostlake.streaming.settings import Settings, SettingsError

# Called with a micro-batch, its id and scratch space for intermediate tables. Must return the same rows on retry.
BatchTransform = Callable[[DataFrame, int, ScratchSpace], DataFrame]


def get_source_table(
    spark: SparkSession, source: Source, settings: Settings
) -> LakeTable:
    """Return the source's lake table, including any extra columns required by ``settings``."""
    is_batched = settings.of(source.name).partition_by == "first_row"
    return (source.batched_table if is_batched else source.table)(
        spark, settings.data_dir
    )


@dataclass(frozen=True)
class SourceRegistration:
    """A source, its input stream, and the hooks passed to ``Pipeline.register``."""

    spark: SparkSession
    settings: Settings
    source: Source
    raw: Input
    after_store: BatchSink | None = None
    prepare: BatchTransform | None = None
    select: BatchTransform | None = None
    set_up: Callable[[], None] | None = None

    def runner(self) -> QueryRunner:
        """Create the runner that ingests this source, with staging if required."""
        source_settings = self.settings.of(self.source.name)
        steps = [self.select] if self.select else []
        if source_settings.partition_by == "first_row":
            steps.append(
                HostLayout(self.spark, self.source, self.settings.state_dir).cut
            )
        if self.prepare or steps or source_settings.poll_seconds:
            return _StagedRunner(self, steps)
        return _SinkRunner(self, "sink", self.source.limits.max_age)

    def state(self, name: str) -> str:
        """Return the path of ``name`` under this source's state directory."""
        return f"{self.settings.state_dir}/streams/{self.source.name}/{name}"


class _SinkRunner(QueryRunner):
    """Streams a source directly into its table."""

    def __init__(
        self,
        registration: SourceRegistration,
        checkpoint_name: str,
        interval: timedelta,
    ) -> None:
        source = registration.source
        settings = registration.settings
        super().__init__(
            source.name,
            registration.raw,
            registration.state(checkpoint_name),
            interval,
            settings,
        )
        self.totals.update(rows=0, rejects=0)
        self._intake = registration
        self._set_up = registration.set_up
        self._folder_time = (
            "batch_ts" if settings.of(source.name).partition_by == "first_row" else None
        )
        self._table = get_source_table(registration.spark, source, settings)
        # Row total that downstream queries have caught up to. None at first, as a previous run's backlog is unknown.
        self._followed: int | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._sink(self._intake.source.parse(stream).together())

    def check(self) -> None:
        """Validate the checkpoint. A new one restarts at batch 0, and the sink silently skips ids it already has."""
        checkpoints = files.list_names(self._table.spark, self._intake.state(""))
        has_sink = "sink" in checkpoints
        has_staging = "staging" in checkpoints
        if self._table.is_streamed() and not has_sink:
            raise SettingsError(
                f"{self._table.path} was written with another state_dir than {self.settings.state_dir}"
            )
        if (has_sink or has_staging) and has_staging != isinstance(self, _StagedRunner):
            raise SettingsError(
                f"{self.name} was first run {'with' if has_staging else 'without'} staging its batches"
            )

    def recover(self) -> None:
        self._followed = None
        if self._set_up:
            self._set_up()
            self._set_up = None

    def tend(self, committed: int, is_final: bool) -> None:
        if committed >= 0 or is_final:
            self._run_followers()

    def is_settled(self) -> bool:
        return self._followed == self.totals.total() or not self.totals.total()

    def _sink(self, parsed: DataFrame) -> DataStreamWriter:
        observed = observe_counts(
            parsed, rows=count_if(col(REJECT).isNull()), rejects=count(REJECT)
        )
        return self._table.sink(observed, self._folder_time)

    def _run_followers(self) -> None:
        if self._followed != self.totals.total() and self._table.is_streamed():
            run_writes_concurrently(self._table.spark, *self._followers)
        self._followed = self.totals.total()

    @cached_property
    def _followers(self) -> list[Callable[[], None]]:
        registration, downstream_jobs = self._intake, []
        if registration.after_store:
            writer = batch_writer(
                self._table.follow().select(*registration.source.schema.names),
                registration.after_store,
            )
            downstream_jobs.append(
                lambda: start(
                    writer, registration.state("after_store")
                ).awaitTermination()
            )
        if registration.source.is_failure:
            rejects = registration.source.quarantine(
                registration.spark, self.settings.data_dir
            ).follow()
            failures = rejects.where(registration.source.is_failure())
            downstream_jobs.append(
                lambda: count_failures(
                    self.name, failures, registration.state("failures")
                )
            )
        return downstream_jobs


class _StagedRunner(_SinkRunner):
    """Writes each micro-batch to a staging directory, then flushes the staged batches to the sink.

    Flushes are immediate unless the source polls. If it does, they wait until ``max_rows`` rows are pending or the
    oldest row could exceed ``max_age``.
    """

    def __init__(
        self, registration: SourceRegistration, steps: Sequence[BatchTransform]
    ) -> None:
        limits = registration.source.limits
        poll_seconds = registration.settings.of(registration.source.name).poll_seconds
        interval = (
            min(timedelta(seconds=poll_seconds), limits.max_age)
            if poll_seconds
            else limits.max_age
        )
        super().__init__(registration, "staging", interval)
        self._steps = steps
        self._folder = registration.state("staged")
        time_fields = (
            [optional_field(self._folder_time, TIME)] if self._folder_time else []
        )
        self._schema = extend_schema(
            self._table.schema,
            *time_fields,
            optional_field(REJECT, registration.source.reject_schema),
        ).toNullable()
        self._patience = (limits.max_age - interval).total_seconds()
        self._pending_rows, self._due_at = 0, math.inf
        self._staged: dict[int, Callable[[], None]] = {}
        self._stored: list[Callable[[], None]] = []

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._stage)

    def recover(self) -> None:
        self._flush(committed=-1)
        super().recover()
        self._run_followers()

    def tend(self, committed: int, is_final: bool) -> None:
        if time.monotonic() >= self._due_at or (is_final and not self.is_settled()):
            self._flush(committed)
            self._run_followers()
        if is_final:
            self._stored += self._staged.values()
            self._staged.clear()
            self._remove_stored()

    def is_settled(self) -> bool:
        return self._due_at == math.inf and super().is_settled()

    def _stage(self, batch: DataFrame, batch_id: int) -> None:
        with self._busy:
            self.tend(batch_id - 1, is_final=False)
            # A retried batch that is already staged has an unknown age, so force an immediate flush.
            self._pending_rows += (
                math.inf
                if self._finished(f"{batch_id}-*")
                else self._write(batch, batch_id)
            )
            is_full = self._pending_rows >= self._intake.source.limits.max_rows
            self._due_at = min(
                self._due_at, time.monotonic() + (0 if is_full else self._patience)
            )

    def _write(self, batch: DataFrame, batch_id: int) -> int:
        path = f"{self._folder}/{batch_id}-{uuid4().hex}"
        observation = Observation()
        cleanup = files.create_exclusive_dir(self._table.spark, path)
        try:
            with ScratchSpace() as scratch:
                parsed = self._classified(batch, batch_id, scratch)
                conformed = parsed.withColumns(
                    conform_to_schema(parsed, self._table.schema)
                ).select(*self._schema.names)
                writer = conformed.observe(
                    observation, count_if(col(REJECT).isNull()).alias("rows")
                ).write
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
                ).parquet(path, mode="append")
        except Exception:
            cleanup()
            # Tasks from a cancelled write can still recreate the directory, so delete it again on the next flush.
            self._stored.append(cleanup)
            raise
        self._staged[batch_id] = cleanup
        return observation.get["rows"]

    def _classified(
        self, batch: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> DataFrame:
        prepare = self._intake.prepare
        parsed = self._intake.source.parse(
            prepare(batch, batch_id, scratch) if prepare else batch
        ).together()
        if not self._steps:
            return parsed
        rows, rejects = ParseResult.of(scratch.write(parsed))
        for step in self._steps:
            rows = step(rows, batch_id, scratch)
        return ParseResult(rows, rejects).together()

    def _flush(self, committed: int) -> None:
        """Write the staged batches to the sink.

        A staged batch is deleted only once it can no longer be retried and the sink query, which reopens its last
        input on restart, has moved past it.
        """
        if staged_dirs := self._finished("*"):
            pattern = f"{files.escape_glob(self._folder)}/{files.build_paths_glob(staged_dirs)}"
            staged = stream_parquet(self._table.spark, pattern, self._schema)
            tracker = CommitTracker(
                start(self._sink(staged), self._intake.state("sink")), self.totals
            )
            try:
                tracker.query.awaitTermination()
            finally:
                tracker.update()
        self._pending_rows, self._due_at = 0, math.inf
        self._remove_stored()
        self._stored = [
            self._staged.pop(batch_id)
            for batch_id in list(self._staged)
            if batch_id <= committed
        ]

    def _remove_stored(self) -> None:
        while self._stored:
            self._stored.pop()()

    def _finished(self, pattern: str) -> list[str]:
        markers = files.list_matching(
            self._table.spark, self._folder, f"{pattern}/_SUCCESS"
        )
        return [marker.removesuffix("/_SUCCESS") for marker in markers]
