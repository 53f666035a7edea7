"""Ingests any number of sources into one data directory.

Each source runs its own streaming queries, so a failing or lagging source does not block the others.
"""

import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hostlake.catalog import Source
from hostlake.streaming.queries import BatchSink, Input
from hostlake.streaming.router import CHANNEL, Router
from hostlake.streaming.runner import WATCH_INTERVAL_SECONDS, QueryRunner
from hostlake.streaming.settings import Settings, SettingsError
from hostlake.streaming.store import SourceRegistration, BatchTransform


class PipelineFailedError(RuntimeError):
    """Raised when all sources have terminated without a stop request and at least one of them failed."""


class Pipeline:
    """Register sources, then ``drain`` the available input or ``follow`` them continuously until ``stop``."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark, self.settings = spark, settings
        self._names: set[str] = set()
        self._runners: dict[str, QueryRunner] = {}
        self._runs: dict[str, Future] | None = None
        self._stop_asked = False

    def register(
        self,
        source: Source,
        raw_stream: Input,
        after_store: BatchSink | None = None,
        prepare: BatchTransform | None = None,
        select: BatchTransform | None = None,
        set_up: Callable[[], None] | None = None,
    ) -> Self:
        """Register a source and its raw input stream. Sources disabled in the settings are skipped.

        ``prepare`` transforms each batch before parsing, ``select`` filters the rows to write, and ``after_store``
        receives rows once they are committed. ``set_up`` runs before the first batch and has the same retry policy
        as a batch.
        """
        self._claim(source.name)
        if self.settings.of(source.name).enabled:
            registration = SourceRegistration(
                self.spark,
                self.settings,
                self._tuned(source),
                raw_stream,
                after_store,
                prepare,
                select,
                set_up,
            )
            self._runners[source.name] = registration.runner()
        return self

    def register_channel(self, events: DataFrame, sources: Sequence[Source]) -> Self:
        """Register sources that share one multiplexed stream, which is read only once for all of them."""
        self._claim(CHANNEL)
        router = self._runners[CHANNEL] = Router(
            events, list(map(self._tuned, sources)), self.settings
        )
        for source in sources:
            self.register(source, router.route(source.name))
            if runner := self._runners.get(source.name):
                runner.upstream = router
        return self

    def drain(self) -> None:
        """Ingest all available input, then return."""
        self._start(follow=False)
        self.wait()

    def follow(self) -> None:
        """Ingest continuously in the background, flushing each source at least once per its ``max_age``."""
        self._start(follow=True)

    def await_flush(self) -> None:
        """In follow mode, block until each source's scheduled flushes have written its available input, or it ends."""
        for name, future in (self._runs or {}).items():
            while not (future.done() or self._runners[name].await_flush()):
                time.sleep(WATCH_INTERVAL_SECONDS)

    def stop(self) -> None:
        """Flush pending input and shut down. Failures are reported in ``errors`` rather than raised."""
        self.ask_to_stop()
        self.wait()

    def ask_to_stop(self) -> None:
        """Request a ``stop`` without blocking, so that a signal handler can call it."""
        self._stop_asked = True
        for runner in self._runners.values():
            runner.stop_asked.set()

    def wait(self) -> None:
        """Block until all sources end. Raise ``PipelineFailedError`` if any failed and no stop was requested."""
        for future in (self._runs or {}).values():
            future.exception()
        if (errors := self.errors) and not self._stop_asked:
            raise PipelineFailedError(f"sources failed: {', '.join(errors)}") from next(
                iter(errors.values())
            )

    @property
    def errors(self) -> dict[str, BaseException]:
        """The exception that terminated each failed source, keyed by source name."""
        exceptions = {
            name: future.exception()
            for name, future in (self._runs or {}).items()
            if future.done()
        }
        return {name: error for name, error in exceptions.items() if error}

    @property
    def progress(self) -> dict[str, dict[str, int]]:
        """The number of ``rows`` and ``rejects`` each running source has written since startup."""
        return {name: dict(runner.totals) for name, runner in self._runners.items()}

    def _claim(self, name: str) -> None:
        if self._runs is not None:
            raise SettingsError(f"cannot register {name!r} after the start")
        if name in self._names:
            raise SettingsError(f"{name!r} is already registered")
        self._names.add(name)

    def _tuned(self, source: Source) -> Source:
        return replace(
            source, limits=self.settings.of(source.name).limits(source.limits)
        )

    def _start(self, follow: bool) -> None:
        if self._runs is not None:
            raise SettingsError(
                "a pipeline runs once; make a new one on the same settings to resume"
            )
        if unknown_sources := self.settings.sources.keys() - self._names:
            raise SettingsError(
                f"unknown sources: {', '.join(sorted(unknown_sources))}"
            )
        if self._stop_asked:
            self.ask_to_stop()
        pool = ThreadPoolExecutor(
            max(len(self._runners), 1), thread_name_prefix="source"
        )
        self._runs = {
            name: pool.submit(inheritable_thread_target(self.spark)(runner.run), follow)
            for name, runner in self._runners.items()
        }
        pool.shutdown(wait=False)
