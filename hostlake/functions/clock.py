"""Timestamp arithmetic in integer microseconds, with epoch-aligned windows.

Hosts can report any 64-bit timestamp. Results that overflow are null, so one bad record cannot fail a job.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    try_add,
    try_subtract,
    unix_micros,
    when,
)

MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time(), UTC)


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return ``end_ts`` minus ``start_ts`` in microseconds."""
    return try_subtract(unix_micros(end_ts), unix_micros(start_ts))


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Add ``offset`` to ``ts``, clamping the result to the 64-bit timestamp range."""
    ts_micros = unix_micros(ts)
    offset_micros = to_micros(offset)
    bound = 2**63 - 1 if offset_micros > 0 else -(2**63)
    return timestamp_micros(
        when(
            ts_micros.isNotNull(),
            coalesce(try_add(ts_micros, lit(offset_micros)), lit(bound)),
        )
    )


def window_start(ts: Column | str, window_size: timedelta) -> Column:
    """Return the start of the tumbling window containing ``ts``. Supports pre-epoch timestamps."""
    ts_micros = unix_micros(ts)
    return timestamp_micros(
        try_subtract(ts_micros, pmod(ts_micros, lit(to_micros(window_size))))
    )


def window_starts(
    start_ts: Column | str, end_ts: Column | str, window_size: timedelta
) -> Column:
    """Return the start times of all windows covering ``start_ts`` through ``end_ts``, inclusive."""
    return sequence(
        window_start(start_ts, window_size),
        window_start(end_ts, window_size),
        lit(window_size),
    )


def partition_columns(ts: Column | str) -> dict[str, Column]:
    """Derive the ``date`` and two-digit ``hour`` partition columns from ``ts``."""
    return {"date": date_format(ts, "yyyy-MM-dd"), "hour": date_format(ts, "HH")}
