"""Anomaly detection for five-minute host windows against per-role baselines.

A role's baseline is a multivariate Gaussian over log volume, errors and CPU load. Features are scored in that
order, each conditioned on the previous ones: high error counts and load are less anomalous at high log volume.
The squared z-scores sum to the squared Mahalanobis distance, and the largest is reported as the cause.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    when,
)

from hostlake.functions.clock import FIVE_MINUTES
from hostlake.operators.joins import join_null_safe
from hostlake.plans.fleet.load import aggregate_host_activity
from hostlake.session import materialize, create_work_dir
from hostlake.sources.tables import read_tables, write_table

# Standard deviation floor per feature, so that a role with zero variance does not produce infinite z-scores.
MIN_STDDEV = {"volume": 0.25, "error": 0.25, "load": 0.02}
MAX_CORRELATION = 0.9

# The 99.9th percentiles of chi-squared with two and three degrees of freedom.
LIMIT_WITHOUT_LOAD = 13.816
LIMIT_WITH_LOAD = 16.266


def build_role_windows(
    journal: DataFrame, cpu: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Return each host's active five-minute windows, joined with its role."""
    windows = aggregate_host_activity(journal, cpu, FIVE_MINUTES).join(
        hosts, "host", "left"
    )
    return windows.select(
        "host", "host_role", "window_start", "records", "errors", "busy_share"
    )


def fit_role_baselines(windows: DataFrame) -> DataFrame:
    """Return one row per role with feature means, standard deviations and pairwise correlations."""
    features = _feature_columns()

    def stddev(name: str) -> Column:
        return greatest(stddev_pop(features[name]), lit(MIN_STDDEV[name]))

    def correlation(first: str, second: str) -> Column:
        covariance = coalesce(covar_pop(features[first], features[second]), lit(0.0))
        return _clip_correlation(covariance / (stddev(first) * stddev(second)))

    return windows.groupBy("host_role").agg(
        *(avg(value).alias(f"{name}_mean") for name, value in features.items()),
        *(stddev(name).alias(f"{name}_deviation") for name in features),
        *(
            correlation(*pair).alias("_with_".join(pair))
            for pair in combinations(features, 2)
        ),
    )


def score_windows(windows: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add each feature's conditional z-score (``*_surprise``), plus ``score``, ``cause`` and ``is_anomaly``.

    Windows without CPU samples are scored on log features only. Windows whose role has no baseline get nulls.
    """
    volume_z, error_z, load_z = (
        (value - col(f"{name}_mean")) / col(f"{name}_deviation")
        for name, value in _feature_columns().items()
    )
    volume_error_corr = col("volume_with_error")
    volume_load_corr = col("volume_with_load")
    partial_corr = _clip_correlation(
        _conditional_z_score(
            col("error_with_load"), volume_load_corr, volume_error_corr
        )
        / sqrt(1 - volume_load_corr**2)
    )
    error_z = _conditional_z_score(error_z, volume_z, volume_error_corr)
    z_scores = {
        "volume": volume_z,
        "error": error_z,
        "load": _conditional_z_score(
            _conditional_z_score(load_z, volume_z, volume_load_corr),
            error_z,
            partial_corr,
        ),
    }

    scored = join_null_safe(windows, baselines, ["host_role"], "left").select(
        *windows.columns,
        *(value.alias(f"{name}_surprise") for name, value in z_scores.items()),
    )
    squares = {name: col(f"{name}_surprise") ** 2 for name in z_scores}
    squared_distance = (
        squares["volume"] + squares["error"] + coalesce(squares["load"], lit(0.0))
    )
    max_square = greatest(*squares.values())
    threshold = when(squares["load"].isNull(), LIMIT_WITHOUT_LOAD).otherwise(
        LIMIT_WITH_LOAD
    )
    return scored.withColumns(
        {
            "score": sqrt(squared_distance),
            "cause": coalesce(
                *(when(square == max_square, name) for name, square in squares.items())
            ),
            "is_anomaly": squared_distance > threshold,
        }
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "volume": log1p("records"),
        "error": log1p("errors"),
        "load": col("busy_share"),
    }


def _conditional_z_score(
    z_score: Column, given_z_score: Column, correlation: Column
) -> Column:
    """Return the standardised residual of ``z_score`` after conditioning on the correlated ``given_z_score``."""
    return (z_score - correlation * given_z_score) / sqrt(1 - correlation**2)


def _clip_correlation(correlation: Column) -> Column:
    return greatest(lit(-MAX_CORRELATION), least(lit(MAX_CORRELATION), correlation))


def host_window_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save per-role baselines, then score every host window against them."""
    windows = materialize(
        build_role_windows(
            *read_tables(spark, tables_dir, "journal_lake", "cpu_lake", "fleet_hosts")
        )
    )
    return score_windows(
        windows,
        write_table(
            fit_role_baselines(windows),
            f"{create_work_dir(spark, 'models')}/role_norms",
        ),
    )
