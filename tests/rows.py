"""Builders for small test inputs. All hosts, addresses, accounts and messages in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostlake.schemas import (
    CPU_COUNTER_COLUMNS,
    CPU_LAKE,
    CPU_RAW,
    JOURNAL,
    JOURNAL_RAW,
)
from hostlake.sources.tables import TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)
ABSENT = object()
VALID_STAT = "cpu  1 2 3 4 5 6 7 8 0 0\ncpu0 1 2 3 4 5 6 7 8 0 0\nintr 5 0 0\n"


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def epoch_micros(ts: datetime) -> int:
    return (ts - EPOCH) // timedelta(microseconds=1)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.toNullable())


def write_tables(tables_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write each table as Parquet and return the directory path. Tables not passed in are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


def export_line(seqnum: int = 1, seconds: float = 0, **members: object) -> str:
    required = {
        "__CURSOR": f"c{seqnum}",
        "__REALTIME_TIMESTAMP": str(epoch_micros(at(seconds))),
        "__MONOTONIC_TIMESTAMP": "77",
        "__SEQNUM": str(seqnum),
        "__SEQNUM_ID": "s",
    }
    return json.dumps(
        {
            key: value
            for key, value in (required | members).items()
            if value is not ABSENT
        }
    )


def make_raw_journal_df(
    spark: SparkSession, lines: Iterable[str], first_line_id: int = 0
) -> DataFrame:
    return make_df(
        spark,
        JOURNAL_RAW,
        [
            (line_id, "h", NOON, line)
            for line_id, line in enumerate(lines, first_line_id)
        ],
    )


def make_raw_cpu_df(spark: SparkSession, stats: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark,
        CPU_RAW,
        [("h", "b-1\n", at(index), stat) for index, stat in enumerate(stats)],
    )


def make_journal_record(seqnum: int, seconds: float = 0, **columns: object) -> dict:
    required = {
        "host": "h",
        "seqnum_id": "s",
        "seqnum": seqnum,
        "cursor": f"c{seqnum}",
        "fields": "{}",
    }
    return (
        required
        | {"ts": at(seconds), "monotonic_ts": int(seconds * 1e6), "boot_id": "b1"}
        | columns
    )


def journal(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, JOURNAL, records)


def sample(seconds: float, **columns: object) -> dict:
    key = {"host": "h", "boot_id": "b-1", "ts": at(seconds), "cpu": "all", "file_id": 1}
    return key | dict.fromkeys(CPU_COUNTER_COLUMNS, 0) | columns


def make_samples_at_load(
    busy_percents: Iterable[int], step: float = 10, start: float = 0, **columns: object
) -> list[dict]:
    """Build CPU samples whose consecutive intervals have the utilization given in ``busy_percents``."""
    samples = [sample(start, **columns)]
    for index, percent in enumerate(busy_percents, start=1):
        user_ticks = samples[-1]["user"] + percent
        samples.append(
            sample(
                start + index * step,
                user=user_ticks,
                idle=100 * index - user_ticks,
                **columns,
            )
        )
    return samples


def cpu(spark: SparkSession, samples: Iterable[dict]) -> DataFrame:
    return make_df(spark, CPU_LAKE, samples)
