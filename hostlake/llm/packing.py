"""Pack documents into as few fixed-capacity token sequences as possible, splitting only those that exceed the capacity.

Only the histogram of chunk lengths is collected to the driver. The packing plan built from it assigns each chunk to a
sequence by its rank among chunks of the same length. Token ids are stored as little-endian unsigned 32-bit integers.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hostlake.llm.corpus import null_to_empty
from hostlake.llm.mixing import golden_stride
from hostlake.llm.packing_plan import Configuration, plan_sequences
from hostlake.llm.tokens import (
    TOKEN_BYTES,
    serialize_token_ids,
    release_freed_memory,
    make_text_encoder,
)
from hostlake.operators.ordering import Ordering, with_row_number
from hostlake.session import materialize

CAPACITY = 2048

_PIECE_COLUMNS = {
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
}
_RUN_COLUMNS = [
    "length",
    "count",
    "stride",
    "first_turn",
    "last_turn",
    "pieces",
    "first_sequence",
    "first_offset",
]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. ``tokenizer_file`` is a ``tokenizers`` JSON file on the machine that
    submits the job. A null or empty text yields only ``eos_id``. Rows are chunked independently, so null and duplicate
    document ids pass through. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_encoder = cache(lambda: make_text_encoder(tokenizer_json))
        eos_bytes = serialize_token_ids([eos_id])
        chunk_size = capacity * TOKEN_BYTES
        for batch in batches:
            rows, chunks = [], []
            for row, text_ids in enumerate(get_encoder()(batch["text"])):
                ids = text_ids.as_py() + eos_bytes
                for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
                    chunk = ids[start : start + chunk_size]
                    rows.append(row)
                    chunks.append(
                        (
                            chunk_index,
                            chunk_index * capacity,
                            len(chunk) // TOKEN_BYTES,
                            chunk,
                        )
                    )
            output_batch = pa.RecordBatch.from_struct_array(
                pa.array(chunks, pa.struct(_PIECE_COLUMNS))
            )
            yield output_batch.add_column(0, "doc_id", batch["doc_id"].take(rows))
        get_encoder.cache_clear()
        release_freed_memory()

    texts_df = docs.select(
        "doc_id", make_valid_utf8(null_to_empty("text")).alias("text")
    )
    chunk_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts_df.mapInArrow(
        chunk_batches, StructType([texts_df.schema[0], *chunk_schema])
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within it, replacing those columns if present.

    Each row needs a ``length`` from 1 to ``capacity``. Offsets leave no gaps. Chunks of the same length are ordered by
    content hash, so the result is deterministic. Duplicate rows are kept and placed far apart among chunks of their
    length, and sequences with the same configuration are spread evenly over the ids. Empty input gives no sequences.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    # Rank the n chunks of the most common length in about sqrt(n) blocks.
    block = shiftright("draw", 63 - int(histogram.max()).bit_length() // 2)
    hashed_df = chunks.select(
        "length", xxhash64("*").alias("draw"), struct("*").alias("row")
    )
    ranked_df = with_row_number(hashed_df, Ordering(["length"], "draw", block), "rank")

    # Safe to broadcast: the plan's size is bounded by the capacity and solver iterations, regardless of corpus size.
    plan = plan_sequences(histogram)
    runs_df = broadcast(chunks.sparkSession.createDataFrame(_runs(plan, histogram)))
    num_sequences = plan.total()
    # Duplicates have consecutive ranks, so a golden-ratio stride spreads them as far apart as possible.
    slots_df = ranked_df.join(runs_df, "length").withColumn(
        "turn", _strided_index(col("rank"), col("stride"), col("count")) + 1
    )
    sequence_index = expr("first_sequence + (turn - first_turn) div pieces")
    return slots_df.where("turn between first_turn and last_turn").select(
        "row.*",
        _strided_index(
            sequence_index, golden_stride(num_sequences), num_sequences
        ).alias("sequence_id"),
        expr("first_offset + (turn - first_turn) % pieces * length").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed ``tokenize_and_chunk`` rows into training sequences ``sequence_id, ids, doc_ids, lengths``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences_df = (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", ids, "parts.doc_id", "parts.length")
    )
    return sequences_df.toDF("sequence_id", "ids", "doc_ids", "lengths")


def _strided_index(index: Column, stride: Column | int, count: Column | int) -> Column:
    return (index.cast("decimal(18)") * stride % count).cast("long")


def _runs(plan: Counter[Configuration], histogram: np.ndarray) -> pa.Table:
    """Return one row per configuration and chunk length, with the range of ``turn`` values that fills its sequences."""
    runs = []
    assigned = Counter()
    first_sequence = 0
    get_stride = cache(golden_stride)
    for configuration, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, num_chunks in configuration:
            count = int(histogram[length])
            slot_range = (
                assigned[length] + 1,
                assigned[length] + num_sequences * num_chunks,
            )
            runs.append(
                (
                    length,
                    count,
                    get_stride(count),
                    *slot_range,
                    num_chunks,
                    first_sequence,
                    offset,
                )
            )
            assigned[length] += num_sequences * num_chunks
            offset += length * num_chunks
        first_sequence += num_sequences
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T),
        names=_RUN_COLUMNS,
    )
