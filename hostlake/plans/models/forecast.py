"""A linear forecast of each host's load over the next five minutes."""

from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    max_by,
    stddev_pop,
    struct,
    when,
)

from hostlake.functions.clock import FIVE_MINUTES, shift_timestamp, window_start
from hostlake.functions.telemetry import cpu_time_fraction
from hostlake.operators.intervals import host_intervals
from hostlake.session import materialize, create_work_dir
from hostlake.sources.tables import read_table

DEFAULT_TRAINED_UNTIL = datetime(2025, 3, 11, tzinfo=UTC)

# Regularization strength, expressed as a number of pseudo-examples with no change in load.
PRIOR_EXAMPLES = 20


def build_forecast_examples(cpu: DataFrame) -> DataFrame:
    """Return one row per host and window whose three preceding windows have loads; ``actual`` is null until known.

    ``previous``, ``earlier`` and ``earliest`` are the loads at lags 1, 2 and 3. ``closing`` is the load in
    the last interval of the preceding window.
    """
    windows = host_intervals(cpu).groupBy(
        "host", window_start("ts", FIVE_MINUTES).alias("start")
    )
    loads = windows.agg(
        cpu_time_fraction("busy").alias("load"),
        max_by(col("busy") / col("total"), struct("ts", "boot_id")).alias("closing"),
    )
    window_spec = Window.partitionBy("host").orderBy("start")
    start = col("start")

    def get_load_at(offset: int) -> Column:
        is_contiguous = lead(start, offset).over(window_spec) == shift_timestamp(
            start, offset * FIVE_MINUTES
        )
        return when(is_contiguous, lead("load", offset).over(window_spec))

    examples = loads.select(
        "host",
        shift_timestamp(start, FIVE_MINUTES).alias("window_start"),
        get_load_at(1).alias("actual"),
        col("load").alias("previous"),
        get_load_at(-1).alias("earlier"),
        get_load_at(-2).alias("earliest"),
        "closing",
    )
    return examples.dropna(subset=["previous", "earlier", "earliest"])


def fit_forecast_model(examples: DataFrame, model_dir: str) -> None:
    """Fit and save a ridge regression on the change in load, so small training sets shrink towards no change."""
    training = _with_features(examples).withColumn(
        "label", col("actual") - col("previous")
    )
    row_count, label_stddev = training.agg(count("*"), stddev_pop("label")).first()
    ridge = LinearRegression(
        solver="normal", regParam=label_stddev * PRIOR_EXAMPLES / row_count
    )
    ridge.fit(training).save(model_dir)


def predict_load(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's load forecast as ``predicted``, clipped to [0, 1]."""
    scored = LinearRegressionModel.load(model_dir).transform(_with_features(examples))
    predicted = greatest(lit(0.0), least(lit(1.0), col("previous") + col("prediction")))
    return scored.select(*examples.columns, predicted.alias("predicted"))


def _with_features(examples: DataFrame) -> DataFrame:
    differences = [
        col(name) - col("previous") for name in ("closing", "earlier", "earliest")
    ]
    return examples.withColumn(
        "features", array_to_vector(array("previous", *differences))
    )


def cpu_busy_forecast(
    spark: SparkSession,
    tables_dir: str,
    trained_until: datetime = DEFAULT_TRAINED_UNTIL,
) -> DataFrame:
    """Train on windows before ``trained_until`` and forecast the rest; without training data, predict no change."""
    examples = materialize(
        build_forecast_examples(read_table(spark, tables_dir, "cpu_lake")).dropna(
            subset="actual"
        )
    )
    is_training = col("window_start") < trained_until
    if examples.where(is_training).isEmpty():
        forecasts = examples.withColumn("predicted", col("previous"))
    else:
        model_dir = f"{create_work_dir(spark, 'models')}/forecast"
        fit_forecast_model(examples.where(is_training), model_dir)
        forecasts = predict_load(examples.where(~is_training), model_dir)
    return forecasts.select("host", "window_start", "actual", "previous", "predicted")
