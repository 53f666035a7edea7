"""Shared expressions that keep error and CPU utilization definitions consistent across reports."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, try_add, try_divide, try_sum

from hostlake.functions.procstat import ALL_CPUS

# Syslog priorities run from 0 (emergency) to 7 (debug).
ERROR_PRIORITY = 3
WARNING_PRIORITY = 4
DEBUG_PRIORITY = 7

SATURATED_PERCENT = 90


def is_error() -> Column:
    """Check whether a journal record has error severity or worse. False if the priority is null."""
    return col("priority").isNotNull() & (col("priority") <= ERROR_PRIORITY)


def is_host_total() -> Column:
    """Check whether a CPU row is the kernel's host-wide total rather than a single core."""
    return col("cpu") == ALL_CPUS


def is_saturated() -> Column:
    """Check whether a CPU interval was at least 90% busy, using exact integer arithmetic."""
    return 100 * col("busy").cast("decimal(19)") >= SATURATED_PERCENT * col(
        "total"
    ).cast("decimal(19)")


def normalize_boot_id(boot_id: Column | str = "boot_id") -> Column:
    """Remove dashes so boot ids match across sources: the kernel includes them but the journal does not."""
    return replace(boot_id, lit("-"), lit(""))


def try_sum_columns(columns: Iterable[str]) -> Column:
    """Sum the columns row-wise, returning null on overflow."""
    return reduce(try_add, map(col, columns))


def cpu_time_fraction(*columns: str) -> Column:
    """Aggregate CPU intervals into the fraction of total time accounted for by the given columns."""
    return try_divide(try_sum(try_sum_columns(columns)), try_sum("total"))
