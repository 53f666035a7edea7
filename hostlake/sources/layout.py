"""Directory layout of time-partitioned tables, and partition registration in Spark's session catalog."""

import hashlib
import threading
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from hostlake.functions.clock import HOUR, partition_columns, window_start
from hostlake.schemas import REJECT
from hostlake.sources import files

PARTITION_COLUMNS = ("date", "hour")

_CATALOG_LOCK = threading.Lock()


class SchemaMismatchError(TypeError):
    """Raised when a DataFrame lacks a column of the target table or has the wrong type for it."""


def conform_to_schema(df: DataFrame, schema: StructType) -> dict[str, Column]:
    """Return column expressions for ``schema``, validating types immediately and non-null constraints at write time.

    All of the expressions are null for rows with a ``reject``.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = [
        field.simpleString()
        for field in schema
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatched_fields:
        raise SchemaMismatchError(
            f"rows lack {', '.join(mismatched_fields)}; they have {df.schema.simpleString()}"
        )

    def require_non_null(name: str) -> Column:
        return coalesce(col(name), raise_error(f"required column {name} is null"))

    columns = {
        field.name: col(field.name) if field.nullable else require_non_null(field.name)
        for field in schema
    }
    is_valid = col(REJECT).isNull()
    return (
        {name: when(is_valid, column) for name, column in columns.items()}
        if REJECT in actual_types
        else columns
    )


def partition_path_column(levels: Sequence[str] = PARTITION_COLUMNS) -> Column:
    """Build an expression for a stored row's relative partition path."""
    return expr(_partition_path_sql(levels))


def is_in_partitions(
    partitions: Collection[str], levels: Sequence[str] = PARTITION_COLUMNS
) -> Column:
    """Build a predicate for rows in ``partitions``. Spark uses it to prune partitions before listing their files."""
    in_list = ", ".join(map(_quote_sql_string, partitions))
    return (
        expr(f"{_partition_path_sql(levels)} IN ({in_list})")
        if partitions
        else lit(False)
    )


def get_stored_partitions(
    stored_df: DataFrame, levels: Sequence[str] = PARTITION_COLUMNS
) -> set[str]:
    """Return the distinct partition paths of the rows in ``stored_df``."""
    return {
        path
        for (path,) in stored_df.select(*levels)
        .distinct()
        .select(partition_path_column(levels))
        .collect()
    }


def get_target_partitions(df: DataFrame, time_col: str = "ts") -> set[str]:
    """Return the relative partition paths that ``df`` would be written to, collecting only one row per hour."""
    hours_df = df.groupBy(window_start(time_col, HOUR)).agg(F.min(time_col).alias("ts"))
    return {
        path
        for (path,) in hours_df.withColumns(partition_columns("ts"))
        .select(partition_path_column())
        .collect()
    }


def list_partitions(
    spark: SparkSession,
    root: str,
    levels: Sequence[str] = PARTITION_COLUMNS,
    partition_filter: Callable[[str], bool] = bool,
) -> list[str]:
    """List partition paths relative to ``root``. Directories that fail ``partition_filter`` are not traversed."""
    partitions = list(
        filter(partition_filter, files.list_matching(spark, root, f"{levels[0]}=*"))
    )
    for level in levels[1:]:
        if partitions:
            partitions = list(
                filter(
                    partition_filter,
                    files.list_matching(
                        spark, root, f"{files.build_paths_glob(partitions)}/{level}=*"
                    ),
                )
            )
    return partitions


def register_external_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    levels: Sequence[str],
    locations: Mapping[str, str],
    **options: str | int,
) -> str:
    """Ensure that the catalog has an external Parquet table with partitions at ``locations``, and return its name.

    Paths must be fully qualified. The entry is metadata only and can be recreated at any time, so the session's
    default in-memory catalog is sufficient.
    """
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    partition_ddl = ", ".join(f"{level} string" for level in levels)
    options_ddl = ", ".join(
        f"{_quote_sql_string(key)} {_quote_sql_string(str(value))}"
        for key, value in (options | {"path": path}).items()
    )
    table_ddl = f"({columns_ddl}) USING parquet OPTIONS ({options_ddl}) PARTITIONED BY ({partition_ddl})"
    table_name = f"spark_catalog.default.hostlake_{hashlib.sha256(table_ddl.encode()).hexdigest()[:24]}"
    with _CATALOG_LOCK:
        if is_new := not spark.catalog.tableExists(table_name):
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
    if new_partitions := sorted(
        locations.keys() - (() if is_new else get_catalog_partitions(spark, table_name))
    ):
        clauses = (
            f"PARTITION ({_partition_spec_sql(partition)}) LOCATION {_quote_sql_string(locations[partition])}"
            for partition in new_partitions
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(clauses)}")
    elif not is_new:
        spark.catalog.refreshTable(table_name)
    return table_name


def get_catalog_partitions(spark: SparkSession, table_name: str) -> set[str]:
    """Return the partitions registered in the catalog for a table."""
    return {
        partition
        for (partition,) in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    }


def _partition_path_sql(levels: Sequence[str]) -> str:
    return (
        "concat(" + ", '/', ".join(f"'{level}=', `{level}`" for level in levels) + ")"
    )


def _partition_spec_sql(partition: str) -> str:
    parts = (part.split("=", 1) for part in partition.split("/"))
    return ", ".join(f"{level} = {_quote_sql_string(value)}" for level, value in parts)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
