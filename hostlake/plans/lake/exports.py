"""Converts stored records back to export files, for replay or for tools that read that format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    to_json,
    to_variant_object,
    unix_micros,
)

from hostlake.functions.json_values import canonical_json
from hostlake.operators.journal import (
    OPTIONAL_FIELDS,
    REQUIRED_FIELDS,
    validate_lines,
    residual_members,
)
from hostlake.operators.parsing import with_columns_evaluated_once, with_members
from hostlake.schemas import JOURNAL, RECORD_KEY
from hostlake.session import create_work_dir
from hostlake.sources.landing import scan_journal_exports
from hostlake.sources.tables import read_table

# Spark pads part file numbers to five digits, so with more writers the file names would not sort in partition order.
_MAX_WRITERS = 100_000


def to_export_lines(journal: DataFrame) -> DataFrame:
    """Return each row's key and its ``line``, serialised as canonical JSON that round-trips through ingestion.

    Null columns are omitted. Members of ``fields`` are appended, unless their name collides with a column's JSON key.
    """
    field_specs = REQUIRED_FIELDS | OPTIONAL_FIELDS
    keys = lit([spec.key for spec in field_specs.values()])
    values = array(
        *(_json_string(name, spec.kind) for name, spec in field_specs.items())
    )
    promoted = map_filter(
        map_from_arrays(keys, values), lambda _, value: value.isNotNull()
    )
    residual = coalesce(residual_members(), create_map().cast("map<string,variant>"))
    compact_json = to_json(to_variant_object(map_concat(promoted, residual)))
    serialised = with_columns_evaluated_once(
        with_members(journal, "fields"), compact=compact_json
    )
    return serialised.select(*RECORD_KEY, canonical_json(col("compact")).alias("line"))


def _json_string(name: str, kind: str) -> Column:
    return (
        (unix_micros(name) if kind == "time" else col(name))
        .cast("string")
        .cast("variant")
    )


def write_exports(journal: DataFrame, output_dir: str) -> None:
    """Write deduplicated records to a new ``output_dir``, partitioned by host. Files are visible only once complete.

    A high-volume host is split across many files; reading them in name order yields each feed in sequence.
    """
    num_partitions = min(
        int(journal.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_WRITERS
    )
    records = (
        journal.select(*JOURNAL.names)
        .distinct()
        .repartitionByRange(num_partitions, *RECORD_KEY)
    )
    lines = (
        to_export_lines(records)
        .sortWithinPartitions(*RECORD_KEY)
        .select("host", "line")
    )
    lines.write.partitionBy("host").option("maxRecordsPerFile", 0).text(output_dir)


def journal_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored journal, and return each record's line as read back from the files."""
    output_dir = f"{create_work_dir(spark, 'exports')}/journal"
    write_exports(read_table(spark, tables_dir, "journal_lake"), output_dir)
    return validate_lines(scan_journal_exports(spark, output_dir)).select(
        *RECORD_KEY, "line"
    )
