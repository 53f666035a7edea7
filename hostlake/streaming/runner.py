"""Manages the lifecycle of a streaming query: start, monitor, restart on failure and drain on shutdown."""

import logging
import math
import threading
import time
from abc import ABC, abstractmethod
from collections import Counter
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hostlake.streaming.queries import CommitTracker, Input, opened, start
from hostlake.streaming.settings import Settings

log = logging.getLogger(__name__)

WATCH_INTERVAL_SECONDS = 0.2
MAX_DRAIN_ATTEMPTS = 3

# In follow mode, the failure count and restart backoff reset after this much uptime.
HEALTHY_UPTIME_SECONDS = 60

# In follow mode, a callable input is reopened at this interval.
RENEWAL_SECONDS = 3600


class QueryRunner(ABC):
    """Runs ``writer`` on a stream, triggering a micro-batch every ``interval`` in follow mode.

    A runner that reads the output of an ``upstream`` runner terminates after it, so no data is missed.
    """

    def __init__(
        self,
        name: str,
        stream: Input,
        checkpoint: str,
        interval: timedelta,
        settings: Settings,
    ) -> None:
        self.name = name
        self.settings = settings
        self.upstream = None
        self.totals: Counter[str] = Counter()
        self.ended = threading.Event()
        self.stop_asked = threading.Event()
        self._stream = stream
        self._checkpoint = checkpoint
        self._every = interval
        self._commits: CommitTracker | None = None
        self._busy = threading.Lock()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the query's stream writer. Called each time the query starts."""

    def check(self) -> None:
        """Validate that the query can resume from its existing directories. Failures here are not retried."""

    def recover(self) -> None:
        """Complete unfinished work from a previous run. Called before the first start and after every failure."""

    def tend(self, committed: int, is_final: bool) -> None:
        """Maintenance hook, called with the last committed batch id several times a second and again after a drain."""

    def is_settled(self) -> bool:
        """Return whether ``tend`` has no pending work for the batches processed so far."""
        return True

    def run(self, follow: bool) -> None:
        """Run the query until it completes or reaches the limit on consecutive failures."""
        try:
            self.check()
            self._run_with_restarts(follow)
        except Exception as error:
            log.error("%s gave up: %s", self.name, error)
            raise
        finally:
            self.ended.set()

    def await_flush(self) -> bool:
        """Wait for available input to be processed, and return whether the query is active with no work pending."""
        try:
            if not ((tracker := self._commits) and tracker.query.isActive):
                return False
            tracker.query.processAllAvailable()
        except StreamingQueryException:
            return False
        with self._busy:
            return (
                tracker.query.isActive and not tracker.has_news() and self.is_settled()
            )

    def _run_with_restarts(self, follow: bool) -> None:
        """Retry with exponential backoff. A stop request ends the wait and allows one last attempt to flush."""
        max_attempts = self.settings.attempts or (
            math.inf if follow else MAX_DRAIN_ATTEMPTS
        )
        failures = 0
        backoff = self.settings.first_pause_seconds
        while True:
            started_at = time.monotonic()
            is_last_attempt = self.stop_asked.is_set()
            try:
                return self._run_to_end(follow)
            except Exception as error:
                if follow and time.monotonic() - started_at > HEALTHY_UPTIME_SECONDS:
                    failures, backoff = 0, self.settings.first_pause_seconds
                failures += 1
                if is_last_attempt or failures >= max_attempts:
                    raise
                log.warning(
                    "%s failed and restarts in %g s: %s", self.name, backoff, error
                )
            self.stop_asked.wait(backoff)
            backoff = min(2 * backoff, self.settings.longest_pause_seconds)

    def _run_to_end(self, follow: bool) -> None:
        with self._busy:
            self.recover()
        is_last_pass = False
        while not is_last_pass:
            with opened(self._stream, self._checkpoint) as stream:
                if follow and not self._should_end():
                    self._run_query(stream, self._every)
                is_last_pass = not follow or self._should_end()
                if is_last_pass and self.upstream:
                    self.upstream.ended.wait()
                self._run_query(stream)

    def _should_end(self) -> bool:
        return self.stop_asked.is_set() or bool(
            self.upstream and self.upstream.ended.is_set()
        )

    def _run_query(self, stream: DataFrame, interval: timedelta | None = None) -> None:
        """Run until caught up or, with a trigger ``interval``, until shutdown or until the input must be reopened."""
        reopen_at = (
            time.monotonic() + RENEWAL_SECONDS if callable(self._stream) else math.inf
        )
        tracker = self._commits = CommitTracker(
            start(self.writer(stream), self._checkpoint, interval), self.totals
        )
        try:
            while not tracker.query.awaitTermination(WATCH_INTERVAL_SECONDS):
                with self._busy:
                    self.tend(tracker.update(), is_final=False)
                    if interval and (
                        self._should_end() or time.monotonic() > reopen_at
                    ):
                        break
        finally:
            tracker.query.stop()
            committed = tracker.update()
        with self._busy:
            self.tend(committed, is_final=not interval)
