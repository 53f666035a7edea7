"""Journal checkpoints: identify new records and compute the updated checkpoint for each sequence.

Cursors are opaque strings, so a checkpoint stores the cursor together with its record's sequence number.
"""

import logging
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from hostlake.functions.text import trim_white_space

log = logging.getLogger(__name__)

StartPosition = Literal["earliest", "latest"]


def is_valid_cursor() -> Column:
    """Check that a host-reported cursor has a sequence number and non-blank text; partial writes leave neither."""
    return col("seqnum").isNotNull() & coalesce(
        trim_white_space("cursor") != "", lit(False)
    )


def get_valid_cursors(reported_cursors: DataFrame) -> DataFrame:
    """Return the valid host-reported cursors, with whitespace trimmed."""
    return reported_cursors.where(is_valid_cursor()).withColumn(
        "cursor", trim_white_space("cursor")
    )


def with_is_new(
    records: DataFrame, checkpoints: DataFrame, start: StartPosition
) -> DataFrame:
    """Add ``is_new``, which is true if the record is strictly after its sequence's checkpoint.

    For a sequence without a checkpoint, ``earliest`` marks all records as new and ``latest`` marks none.
    ``checkpoints`` grows with the fleet, so there is no broadcast hint; Spark picks the join strategy by size.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    saved_seqnums = checkpoints.select("seqnum_id", col("seqnum").alias("_saved"))
    is_new = coalesce(col("seqnum") > col("_saved"), lit(start == "earliest"))
    return records.join(saved_seqnums, "seqnum_id", "left").select(
        *records.columns, is_new.alias("is_new")
    )


def filter_after_cursors(
    records: DataFrame, checkpoints: DataFrame, start: StartPosition = "earliest"
) -> DataFrame:
    """Return the records to ingest when resuming from ``checkpoints``."""
    return with_is_new(records, checkpoints, start).where("is_new").drop("is_new")


def get_head_positions(records: DataFrame) -> DataFrame:
    """Return the sequence number and cursor of the latest record in each sequence."""
    heads = records.groupBy("seqnum_id").agg(
        F.max(struct("seqnum", "cursor")).alias("head")
    )
    return heads.select("seqnum_id", "head.*")


def compare_to_heads(checkpoints: DataFrame, heads: DataFrame) -> DataFrame:
    """Join checkpoints (``saved_*``) to sequence heads (``head_*``), flagging those past the head as ``stale``."""
    saved_positions, head_positions = (
        df.select(
            "seqnum_id",
            *(col(name).alias(f"{prefix}_{name}") for name in ("seqnum", "cursor")),
        )
        for prefix, df in (("saved", checkpoints), ("head", heads))
    )
    is_stale = coalesce(col("saved_seqnum") > col("head_seqnum"), lit(False))
    return saved_positions.join(head_positions, "seqnum_id", "full").withColumn(
        "stale", is_stale
    )


def log_stale_cursors(comparison: DataFrame, consequence: str) -> None:
    """Log each stale cursor found by ``compare_to_heads``, fetching one partition at a time."""
    stale_cursors = comparison.where("stale").select(
        "saved_cursor", "saved_seqnum", "seqnum_id", "head_seqnum"
    )
    for row in stale_cursors.toLocalIterator():
        log.warning(
            "cursor %r at %d is beyond sequence %r, which ends at %d; %s",
            *row,
            consequence,
        )


def get_cursor_updates(checkpoints: DataFrame, records: DataFrame) -> DataFrame:
    """Return the checkpoints to upsert after ``records`` are stored. A checkpoint never moves backwards.

    ``action`` is ``inserted``, ``advanced`` or ``kept``, and ``previous_seqnum`` is the value before the update.
    For duplicate lines of a record, the highest ``line_id`` determines the cursor, even across loads. Checkpoints
    and records not derived from a landed line have a null ``line_id``; such a checkpoint is never replaced on a tie.
    """
    checkpoint_cols = ("seqnum", "line_id", "cursor")
    saved = struct(*checkpoint_cols)
    latest = col("newest")
    latest_records = records.groupBy("seqnum_id").agg(
        F.max(struct(*checkpoint_cols)).alias("newest")
    )
    action = (
        when(col("seqnum").isNull(), "inserted")
        .when(latest["seqnum"] > col("seqnum"), "advanced")
        .otherwise("kept")
    )
    new_checkpoint = when(
        (action == "kept") & col("line_id").isNull(), saved
    ).otherwise(greatest(saved, latest))
    updates = checkpoints.join(latest_records, "seqnum_id", "right").where(
        ~new_checkpoint.eqNullSafe(saved)
    )
    return updates.select(
        "seqnum_id",
        *(new_checkpoint[name].alias(name) for name in checkpoint_cols),
        col("seqnum").alias("previous_seqnum"),
        action.alias("action"),
    )
