"""Convert cumulative CPU counters into the time spent in each state between consecutive samples."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, try_subtract

from hostlake.functions.clock import to_micros, micros_between
from hostlake.functions.telemetry import is_host_total, try_sum_columns
from hostlake.operators.copies import deduplicate_samples
from hostlake.operators.ordering import ordering_by_time, with_previous
from hostlake.schemas import CPU_COUNTER_COLUMNS, CPU_FEED_KEY, SAMPLE_KEY

# Over a longer gap between samples, the mean load is a poor estimate of the instantaneous load.
MAX_OBSERVED_INTERVAL = timedelta(minutes=10)


def pair_consecutive_samples(cpu_samples: DataFrame) -> DataFrame:
    """Deduplicate samples and add the ``previous_*`` timestamp and counters, dropping the first per CPU and boot."""
    paired = with_previous(
        deduplicate_samples(cpu_samples),
        ordering_by_time(*CPU_FEED_KEY, "cpu"),
        "ts",
        *CPU_COUNTER_COLUMNS,
    )
    return paired.where(col("previous_ts").isNotNull())


def cpu_intervals(cpu_samples: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive samples, covering ``previous_ts`` to ``ts``.

    The counter columns hold deltas; ``total`` is their sum and ``busy`` is that sum excluding idle and iowait.
    Intervals with a negative delta or a zero total are dropped because no rate can be derived from them.
    Intervals whose total overflows 64 bits are also dropped.
    """
    deltas = pair_consecutive_samples(cpu_samples).select(
        *SAMPLE_KEY,
        "previous_ts",
        micros_between("previous_ts", "ts").alias("elapsed_us"),
        *(
            try_subtract(name, f"previous_{name}").alias(name)
            for name in CPU_COUNTER_COLUMNS
        ),
    )
    valid_intervals = deltas.withColumn(
        "total", try_sum_columns(CPU_COUNTER_COLUMNS)
    ).where((least(*CPU_COUNTER_COLUMNS) >= 0) & (col("total") > 0))
    return valid_intervals.withColumn(
        "busy", try_subtract("total", try_sum_columns(["idle", "iowait"]))
    )


def get_core_intervals(cpu_samples: DataFrame) -> DataFrame:
    """Return per-core CPU intervals."""
    return cpu_intervals(cpu_samples.where(~is_host_total()))


def host_intervals(cpu_samples: DataFrame) -> DataFrame:
    """Return host-level CPU intervals."""
    return cpu_intervals(cpu_samples.where(is_host_total()))


def get_observed_intervals(cpu_samples: DataFrame) -> DataFrame:
    """Return host-level intervals short enough to approximate the instantaneous load."""
    return host_intervals(cpu_samples).where(
        col("elapsed_us") <= to_micros(MAX_OBSERVED_INTERVAL)
    )
