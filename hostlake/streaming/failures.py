"""Running counts of parse failures, kept in Spark's checkpointed state so they survive restarts."""

import logging
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hostlake.plans.quality.lines import (
    FAILURES_PER_WARNING,
    OUTCOMES,
    with_line_outcome,
)
from hostlake.sources.tables import read_table
from hostlake.streaming.queries import Monitor, start_upsert_monitor, start
from hostlake.streaming.replay import replay

log = logging.getLogger(__name__)

_TOTAL_COLUMNS = [*OUTCOMES, "first_warning_line_id", "failures_before"]

# ``earliest`` holds the smallest failed line IDs, up to the number needed to trigger the first warning.
_PARTIAL_COUNTS_SCHEMA = ", ".join(
    [*(f"{outcome} long" for outcome in OUTCOMES), "earliest array<long>"]
)


def count_failures(
    source: str,
    failures: DataFrame,
    checkpoint_dir: str,
    warn_every: int = FAILURES_PER_WARNING,
) -> None:
    """Count a source's new ``failures``, and warn whenever the total crosses a multiple of ``warn_every``."""
    total = (
        failures.observe("added", count("*"))
        .groupBy()
        .count()
        .observe("total", F.max("count"))
    )
    query = start(
        total.writeStream.outputMode("complete").format("noop"), checkpoint_dir
    )
    query.awaitTermination()
    for metrics in (progress.observedMetrics for progress in query.recentProgress):
        if metrics and metrics["total"][0] % warn_every < metrics["added"][0]:
            log.warning(
                "%s has had %d parse failures so far", source, metrics["total"][0]
            )


def watch_failure_counts(
    lines: DataFrame,
    folder: str,
    every: timedelta | None = None,
    warn_every: int = FAILURES_PER_WARNING,
) -> Monitor:
    """Compute ``count_parse_failures`` incrementally over raw lines, and warn each time a host crosses a threshold.

    Lines may arrive out of order. They are pre-aggregated in the task that parses them, so a hot host key sends the
    stateful operator one row per several thousand lines. Per-host state is four counts and at most ``warn_every`` line IDs.
    """
    outcomes = with_line_outcome(lines).select("host", "line_id", "outcome")
    partial_counts = outcomes.mapInPandas(
        partial(_compute_partial_counts, warn_every=warn_every),
        f"host string, {_PARTIAL_COUNTS_SCHEMA}",
    )
    totals = partial_counts.groupBy("host").applyInPandasWithState(
        partial(_update_failure_totals, warn_every=warn_every),
        ", ".join(["host string", *(f"{name} long" for name in _TOTAL_COLUMNS)]),
        _PARTIAL_COUNTS_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    warning_count, previous_warning_count = (
        floor(col(name) / warn_every) for name in ("parse_failures", "failures_before")
    )
    counts = totals.select(
        "host",
        sum(map(col, OUTCOMES)).alias("lines"),
        *OUTCOMES,
        warning_count.alias("warnings"),
        "first_warning_line_id",
        (warning_count > previous_warning_count).alias("is_due"),
    )
    monitor = start_upsert_monitor(
        counts, ["host"], folder, every, after_change=_log_failure_warnings
    )
    return Monitor(monitor.query, lambda: monitor.read().drop("is_due"))


def _compute_partial_counts(
    batches: Iterable[pd.DataFrame], warn_every: int
) -> Iterator[pd.DataFrame]:
    for lines in filter(len, batches):
        host_codes, hosts = pd.factorize(lines["host"], use_na_sentinel=False)
        counts = {
            name: np.bincount(
                host_codes[lines["outcome"] == name], minlength=len(hosts)
            )
            for name in OUTCOMES
        }
        failed_lines = lines.assign(owner=host_codes)[
            lines["outcome"] == "parse_failures"
        ].sort_values(["owner", "line_id"])
        failed_ids_by_host = np.split(
            failed_lines["line_id"].to_numpy(), np.cumsum(counts["parse_failures"])[:-1]
        )
        yield pd.DataFrame(
            {
                "host": hosts,
                **counts,
                "earliest": [line_ids[:warn_every] for line_ids in failed_ids_by_host],
            }
        )


def _update_failure_totals(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState, warn_every: int
) -> Iterator[pd.DataFrame]:
    *counts, earliest_ids = state.get if state.exists else (*[0] * len(OUTCOMES), [])
    failures_before = counts[OUTCOMES.index("parse_failures")]
    for partial_counts in batches:
        counts = (
            partial_counts[list(OUTCOMES)].astype("int64").sum() + counts
        ).tolist()
        earliest_ids = sorted(
            [
                *earliest_ids,
                *np.concatenate(partial_counts["earliest"].to_list()).tolist(),
            ]
        )[:warn_every]
    state.update((*counts, earliest_ids))
    first_warning_line_id = (
        earliest_ids[-1] if len(earliest_ids) == warn_every else None
    )
    yield pd.DataFrame(
        [(*key, *counts, first_warning_line_id, failures_before)],
        columns=["host", *_TOTAL_COLUMNS],
        dtype=object,
    )


def _log_failure_warnings(changed: DataFrame) -> None:
    for host, failure_count in (
        changed.where("is_due").select("host", "parse_failures").toLocalIterator()
    ):
        log.warning(
            "%s has sent %d unusable journal records so far", host, failure_count
        )


def stream_parse_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the raw journal lines, with a restart midway, and return the running failure counts per host."""
    return replay(watch_failure_counts, read_table(spark, tables_dir, "journal_raw"))
