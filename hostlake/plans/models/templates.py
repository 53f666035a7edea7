"""Log template mining, based on which tokens vary between otherwise identical messages.

Tokens with digits are masked first. A *slot* is a token position together with all the other tokens of a
pattern, and it is variable if enough distinct tokens occur in it. Slots are grouped by hash, so training
is a single aggregation with no pairwise message comparisons.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hostlake.functions.text import WILDCARD, message_pattern
from hostlake.operators.copies import deduplicate_records
from hostlake.operators.parsing import with_columns_evaluated_once
from hostlake.session import materialize, create_work_dir
from hostlake.sources.tables import read_table, write_table

MIN_VARIANTS = 3
MIN_FIXED_TOKENS = 2


def fit_template_model(
    messages: DataFrame, model_dir: str, min_variants: int = MIN_VARIANTS
) -> None:
    """Find and save the variable slots in ``messages`` and the resulting templates."""
    patterns = materialize(_get_distinct_patterns(messages))
    slots = _extract_slots(patterns).groupBy("slot").agg(count("*").alias("variants"))
    variable_slots = write_table(
        slots.where(col("variants") >= min_variants), f"{model_dir}/slots"
    )
    write_table(
        _mask_variable_slots(patterns, variable_slots), f"{model_dir}/templates"
    )


def match_templates(messages: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``template`` for each ``message`` using the saved model. Unseen tokens in known slots are also masked."""
    reader = messages.sparkSession.read
    known = reader.schema("pattern string, template string").parquet(
        f"{model_dir}/templates"
    )
    variable_slots = reader.schema("slot bigint, variants bigint").parquet(
        f"{model_dir}/slots"
    )
    templates = known.union(
        _mask_variable_slots(
            _get_distinct_patterns(messages).join(known, "pattern", "anti"),
            variable_slots,
        )
    )
    matched = messages.withColumn("pattern", message_pattern("message")).join(
        templates, "pattern", "left"
    )
    return matched.select(*messages.columns, "template")


def _get_distinct_patterns(messages: DataFrame) -> DataFrame:
    return messages.select(message_pattern("message").alias("pattern")).distinct()


def _extract_slots(patterns: DataFrame) -> DataFrame:
    """Return ``shape, index, slot`` per unmasked token, for patterns with more than ``MIN_FIXED_TOKENS`` of them.

    ``shape`` is the XOR of all token hashes, so excluding one token takes constant time.
    """
    tokens = split("pattern", " ")
    maskable = patterns.where(size(array_remove(tokens, WILDCARD)) > MIN_FIXED_TOKENS)
    hashed = with_columns_evaluated_once(maskable, shape=_shape_hash())
    exploded = hashed.select("shape", posexplode(tokens).alias("index", "token"))
    slot_hash = xxhash64(col("shape").bitwiseXOR(xxhash64("index", "token")), "index")
    return exploded.where(col("token") != WILDCARD).select(
        "shape", "index", slot_hash.alias("slot")
    )


def _shape_hash() -> Column:
    hashes = transform(
        split("pattern", " "), lambda token, index: xxhash64(index, token)
    )
    return aggregate(
        hashes,
        lit(0).cast("bigint"),
        lambda acc, token_hash: acc.bitwiseXOR(token_hash),
    )


def _mask_variable_slots(patterns: DataFrame, variable_slots: DataFrame) -> DataFrame:
    """Return ``pattern, template``, masking highest-cardinality slots first and preserving ``MIN_FIXED_TOKENS``."""
    matches = _extract_slots(patterns).join(variable_slots, "slot").groupBy("shape")
    masks = matches.agg(
        sort_array(collect_list(struct("variants", "index")), asc=False)["index"].alias(
            "mask"
        )
    )
    tokens = split("pattern", " ")
    max_masked = size(array_remove(tokens, WILDCARD)) - MIN_FIXED_TOKENS
    joined = patterns.withColumn("shape", _shape_hash()).join(masks, "shape", "left")
    masked = with_columns_evaluated_once(
        joined, masked=F.slice("mask", 1, greatest(max_masked, lit(0)))
    )
    template = transform(
        tokens,
        lambda token, index: when(array_contains("masked", index), WILDCARD).otherwise(
            token
        ),
    )
    return masked.select("pattern", array_join(template, " ").alias("template"))


def learned_log_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine templates from the stored journal and assign one to each distinct message."""
    non_blank = read_table(spark, tables_dir, "journal_lake").where(
        col("message").rlike(r"[^ \t\r\n]")
    )
    messages = materialize(
        deduplicate_records(non_blank, "message")
        .groupBy("message")
        .agg(count("*").alias("records"))
    )
    model_dir = create_work_dir(spark, "models")
    fit_template_model(messages, model_dir)
    return match_templates(messages, model_dir)
