"""Repairs quarantined records by filling missing or invalid required fields from the journal cursor.

Older exporters send no sequence numbers, but every journal cursor encodes its record's position and timestamps.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    regexp_extract,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

from hostlake.catalog import JOURNAL_SOURCE
from hostlake.operators.journal import (
    MALFORMED,
    NO_HOST,
    validate_lines,
    with_record_columns,
)
from hostlake.plans.ingest.batch import quarantine_rejects
from hostlake.schemas import INTEGER, JOURNAL, TEXT, required
from hostlake.session import ScratchSpace, create_work_dir
from hostlake.sources.layout import get_target_partitions
from hostlake.sources.tables import read_table
from hostlake.sources.versioned import VersionedTable

# Cursor fields, in hexadecimal: sequence id, sequence number, boot id, monotonic time, wall-clock time and checksum.
# The sequence number and both timestamps must be below 2^63.
_HEX = "[0-9a-f]++"
_NUMBER = "(?>0*([0-7]?[0-9a-f]{1,15});)"
_CURSOR_PATTERN = rf"\As=({_HEX});i={_NUMBER}b={_HEX};m={_NUMBER}t={_NUMBER}x={_HEX}\z"

_LINE_KEY = ["line_id", "host"]
REPAIRS_SCHEMA = StructType(
    [
        required("line_id", INTEGER),
        *(required(name, TEXT) for name in ("host", "reject_reason", "repaired")),
    ]
)
_COLUMNS = [*REPAIRS_SCHEMA.names, *(name for name in JOURNAL.names if name != "host")]


def repair_lines(rejects: DataFrame) -> DataFrame:
    """Return repaired records for the ``rejects`` with a valid cursor; ``repaired`` lists the columns filled from it.

    Values that passed validation are preserved, even if they conflict with the cursor.
    """
    decodable = rejects.where(~col("reject_reason").isin(MALFORMED, NO_HOST))
    repairable = validate_lines(decodable).where(col("cursor").rlike(_CURSOR_PATTERN))
    fallbacks = _parse_cursor_fields()
    repaired_cols = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in fallbacks)
    )
    filled = {name: coalesce(name, value) for name, value in fallbacks.items()}
    return with_record_columns(
        repairable.withColumns(filled | {"repaired": repaired_cols})
    ).select(*_COLUMNS)


def _parse_cursor_fields() -> dict[str, Column]:
    seqnum_id, *hex_values = (
        regexp_extract("cursor", _CURSOR_PATTERN, group) for group in range(1, 5)
    )
    seqnum, monotonic_ts, micros = (
        conv(digits, 16, 10).cast("bigint") for digits in hex_values
    )
    return {
        "ts": timestamp_micros(micros),
        "monotonic_ts": monotonic_ts,
        "seqnum": seqnum,
        "seqnum_id": seqnum_id,
    }


class JournalRepairs:
    """Appends repaired quarantine records to the journal table and logs their lines in ``repairs/journal``.

    The quarantine table is not modified.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._table = JOURNAL_SOURCE.table(spark, data_dir)
        self._quarantine = JOURNAL_SOURCE.quarantine(spark, data_dir)
        self._ledger = VersionedTable(
            spark, f"{data_dir}/repairs/journal", REPAIRS_SCHEMA
        )

    def run(self) -> None:
        """Append all repairable records. Idempotent: no line is written twice, even after an interrupted run."""
        with ScratchSpace() as scratch:
            records = scratch.write(repair_lines(self.unrepaired()))
            self._table.append(
                records.join(
                    self._table.read(get_target_partitions(records)), _LINE_KEY, "anti"
                )
            )
            self._ledger.append(records)

    def unrepaired(self) -> DataFrame:
        """Return the quarantined lines that have not been logged as repaired."""
        return self._quarantine.read().join(self._ledger.read(), _LINE_KEY, "anti")

    def read(self) -> DataFrame:
        """Return the repaired records with their reject reason and the names of the repaired columns."""
        return self._table.read().join(self._ledger.read(), _LINE_KEY).select(*_COLUMNS)


def journal_reject_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid journal lines, then store those that can be repaired from their cursors."""
    data_dir = create_work_dir(spark, "data")
    quarantine_rejects(
        JOURNAL_SOURCE, read_table(spark, tables_dir, "journal_raw"), data_dir
    )
    repairs = JournalRepairs(spark, data_dir)
    repairs.run()
    return repairs.read()
