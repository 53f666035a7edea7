"""Profile the JSON ``fields`` column and promote selected keys to typed columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, when

from hostlake.functions.clock import micros_between
from hostlake.functions.json_values import json_type, string_of
from hostlake.operators.copies import deduplicate_records
from hostlake.operators.joins import join_null_safe
from hostlake.operators.parsing import (
    MEMBERS_COL,
    PromotedField,
    promoted_columns,
    with_members,
)
from hostlake.schemas import RECORD_KEY
from hostlake.session import create_work_dir
from hostlake.sources.lake import LakeTable
from hostlake.sources.tables import read_table

COMMON_PROMOTED_FIELDS = {
    "exe": PromotedField("_EXE", "text"),
    "machine_id": PromotedField("_MACHINE_ID", "text"),
    "gid": PromotedField("_GID", "integer"),
    "errno": PromotedField("ERRNO", "integer"),
    "source_ts": PromotedField("_SOURCE_REALTIME_TIMESTAMP", "time"),
}


def build_field_catalog(journal_df: DataFrame) -> DataFrame:
    """Compute the frequency, host count and string cardinality per transport, field key and JSON type."""
    records_df = with_members(
        deduplicate_records(journal_df, "transport", "fields"), "fields"
    )
    entries_df = records_df.select(
        "transport", "host", explode(MEMBERS_COL).alias("field_key", "value")
    )
    value_type = (
        when(col("text").isNotNull(), "string")
        .otherwise(json_type(col("value")))
        .alias("json_type")
    )
    typed_df = entries_df.withColumn("text", string_of(col("value")))
    value_counts_df = typed_df.groupBy(
        "transport", "field_key", value_type, "host", "text"
    ).count()
    key_stats_df = value_counts_df.groupBy("transport", "field_key", "json_type").agg(
        F.sum("count").alias("records"),
        count_distinct("host").alias("hosts"),
        count_distinct("text").alias("texts"),
    )
    transport_counts_df = (
        deduplicate_records(journal_df, "transport").groupBy("transport").count()
    )
    return join_null_safe(key_stats_df, transport_counts_df, ["transport"]).select(
        "transport",
        "field_key",
        "json_type",
        "records",
        "hosts",
        (col("records") / col("count")).alias("share"),
        when(col("json_type") == "string", col("texts")).alias("distinct_values"),
    )


def write_with_promoted_fields(
    journal_df: DataFrame, promoted_fields: Mapping[str, PromotedField], data_dir: str
) -> LakeTable:
    """Write the deduplicated journal with an additional typed column for each of ``promoted_fields``."""
    if conflicting_columns := promoted_fields.keys() & set(journal_df.columns):
        raise ValueError(
            f"the journal already has the columns {sorted(conflicting_columns)}"
        )
    promoted_df = (
        with_members(journal_df.distinct(), "fields")
        .withColumns(promoted_columns(promoted_fields))
        .drop(MEMBERS_COL)
    )
    table = LakeTable(journal_df.sparkSession, data_dir, "journal", promoted_df.schema)
    table.append(promoted_df)
    return table


def journal_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the keys in ``fields`` to identify candidates for promotion to columns."""
    return build_field_catalog(read_table(spark, tables_dir, "journal_lake"))


def journal_promote_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promote five common keys of the stored journal to columns; ``delay_us`` is the logging latency."""
    table = write_with_promoted_fields(
        read_table(spark, tables_dir, "journal_lake"),
        COMMON_PROMOTED_FIELDS,
        create_work_dir(spark, "data"),
    )
    delay = micros_between("source_ts", "ts").alias("delay_us")
    return table.read().select(*RECORD_KEY, *COMMON_PROMOTED_FIELDS, delay)
