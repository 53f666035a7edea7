"""Naive Bayes classification of severity from message text, for records without a valid priority."""

from datetime import UTC, datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    split,
    when,
)

from hostlake.functions.telemetry import (
    DEBUG_PRIORITY,
    ERROR_PRIORITY,
    WARNING_PRIORITY,
)
from hostlake.functions.text import ascii_lower, message_pattern
from hostlake.operators.copies import deduplicate_records
from hostlake.schemas import RECORD_KEY
from hostlake.session import materialize, create_work_dir
from hostlake.sources import files
from hostlake.sources.tables import read_table

DEFAULT_TRAINED_UNTIL = datetime(2025, 3, 11, tzinfo=UTC)
FALLBACK_LABEL = "routine"
NUM_HASH_FEATURES = 2**16


def severity_label() -> Column:
    """Map priority to ``error``, ``warning`` or ``routine``, or null if it is missing or outside the syslog range."""
    priority = col("priority")
    return (
        when(priority.between(0, ERROR_PRIORITY), "error")
        .when(priority == WARNING_PRIORITY, "warning")
        .when(priority.between(WARNING_PRIORITY + 1, DEBUG_PRIORITY), "routine")
    )


def fit_severity_model(examples: DataFrame, model_dir: str) -> None:
    """Fit and save a model from rows with a ``message`` and a ``label``.

    Examples are aggregated by pattern first. Each class gets the same total weight, so that routine records
    do not dominate the much rarer errors.
    """
    patterns = materialize(
        examples.groupBy(_normalised_pattern().alias("pattern"), "label").count()
    )
    class_sizes = dict(patterns.groupBy("label").sum("count").collect())
    labels = sorted(class_sizes) or [FALLBACK_LABEL]
    if len(labels) > 1:
        index = array_position(lit(labels), col("label")) - 1
        weight = get(
            lit([min(class_sizes.values()) / class_sizes[label] for label in labels]),
            index.cast("int"),
        )
        weighted = _with_features(patterns).withColumns(
            {"label": index, "weight": col("count") * weight}
        )
        NaiveBayes(smoothing=0.1, weightCol="weight").fit(weighted).save(
            f"{model_dir}/bayes"
        )
    files.write_text(examples.sparkSession, f"{model_dir}/labels", "\n".join(labels))


def predict_severity(records: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's severity label as ``predicted``. ``message`` must not be null."""
    labels = files.read_text(records.sparkSession, f"{model_dir}/labels").split("\n")
    if len(labels) == 1:
        return records.withColumn("predicted", lit(labels[0]))
    model = NaiveBayesModel.load(f"{model_dir}/bayes")
    scored = model.transform(
        _with_features(records.withColumn("pattern", _normalised_pattern()))
    )
    return scored.select(
        *records.columns,
        get(lit(labels), col("prediction").cast("int")).alias("predicted"),
    )


def _normalised_pattern() -> Column:
    return ascii_lower(message_pattern("message"))


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features. Bigrams distinguish "no failed" from "failed"."""
    tokens = split("pattern", " ")
    bigrams = regexp_extract_all("pattern", lit("(?<![^ ])(?=([^ ]++ [^ ]++))"), 1)
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("terms", concat(tokens, bigrams)))


def priority_from_message(
    spark: SparkSession,
    tables_dir: str,
    trained_until: datetime = DEFAULT_TRAINED_UNTIL,
) -> DataFrame:
    """Train on labelled records before ``trained_until`` and predict severity for all other records."""
    message_records = read_table(spark, tables_dir, "journal_lake").dropna(
        subset="message"
    )
    records = deduplicate_records(
        message_records, "ts", "message", severity_label().alias("label")
    )
    is_training = col("label").isNotNull() & (col("ts") < trained_until)
    model_dir = create_work_dir(spark, "models")
    fit_severity_model(records.where(is_training), model_dir)
    return predict_severity(records.where(~is_training), model_dir).select(
        *RECORD_KEY, "label", "predicted"
    )
