"""Cross-tokenizer alignment: count which tokens of one vocabulary map to which tokens of another across a corpus.

The counts are used to transfer embeddings or a teacher model's predictions to another vocabulary.

Texts are read once and never shuffled. The alignment task assigns them to blocks and builds an inverted index per
block, mapping each linked token id pair to compressed bitmaps over the block's documents. Bit plane ``k`` marks the
documents in which bit ``k`` of the pair's link count is set, and the OR of the planes is the pair's document bitmap.
Popcounts then give the document and link counts per pair. Even a pair that occurs in every document takes only a few
rows per block, so there are no hot keys. Documents are scored by joining the counts to the planes and mapping the set
bits back to documents.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_count, call_function, col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostlake.llm import bitmaps
from hostlake.llm.token_alignment import ID_BITS, Aligner, Links, Vocabularies
from hostlake.llm.tokens import release_freed_memory
from hostlake.operators.joins import join_aggregate
from hostlake.session import materialize

# Together with the number of slots per bitmap, this limits how much of the index a task holds in memory.
TEXT_BYTES_PER_BLOCK = 2**24

_BITMAPS_PER_BATCH = 2**12

_ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string"
_POSTINGS_SCHEMA = "a int, b int, plane int, occupied long, words binary"
_INDEX_ENTRY_SCHEMA = f"block long, slot int, {_ALIGNMENT_SCHEMA}, {_POSTINGS_SCHEMA}"
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class LinkIndex:
    """Inverted index of aligned ``documents``, keyed by ``block`` and ``slot``, and their ``postings``.

    A posting is a per-block bitmap for the token ids ``a`` and ``b``: either a bit plane, or the document bitmap if
    ``plane`` is null.
    """

    documents: DataFrame
    postings: DataFrame

    def pair_counts(self) -> DataFrame:
        """Count ``documents`` and ``links`` per pair. ``is_best`` flags the pairs with the most documents per ``a``."""
        bit_count = bitmap_count("words")
        plane = col("plane")
        counts = self.postings.groupBy("a", "b").agg(
            F.sum(when(plane.isNull(), bit_count)).alias("documents"),
            F.sum(call_function("shiftleft", bit_count, plane)).alias("links"),
        )
        counts = materialize(counts)
        max_counts = counts.groupBy("a").agg(F.max("documents").alias("highest"))
        is_best = col("documents") == col("highest")
        return join_aggregate(counts, max_counts, ["a"]).select(
            *counts.columns, is_best.alias("is_best")
        )

    def scored_documents(self) -> DataFrame:
        """Return each document with its link scores.

        ``n_links`` counts its links, ``n_best`` counts those whose pair ``is_best``, and ``count_sum`` sums the
        document count of each link's pair.
        """
        counts = self.pair_counts().drop("links")
        planes = self.postings.where(col("plane").isNotNull()).join(counts, ["a", "b"])
        blocks = self.documents.groupBy("block").cogroup(
            planes.toDF(*planes.columns).groupBy("block")
        )
        return blocks.applyInArrow(
            _score_block,
            ", ".join(
                [_ALIGNMENT_SCHEMA, *(f"{name} long" for name in _SCORE_COLUMNS)]
            ),
        )


def build_link_index(
    docs: DataFrame,
    vocabularies: Vocabularies,
    store_groups: Callable[[Column], Column] | None = None,
) -> LinkIndex:
    """Align the full ``text`` of each document under both vocabularies and materialize the index to shared storage.

    A document's ``groups`` are formatted as ``a1,a2|b1;a3|b2,b3``. They are several times longer than its text, so
    ``store_groups`` can convert them to a shorter string before they are stored.

    Special tokens are not added, and their names are treated as plain text. A text has no tokens and empty groups if
    it is null or empty, or fails to round-trip through either tokenizer. Every row counts as a document, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty input produces an empty index.
    """
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast(vocabularies)
    build_entries = partial(
        _build_index_entries,
        vocabularies=broadcast_vocabs,
        schema=to_arrow_schema(StructType.fromDDL(_INDEX_ENTRY_SCHEMA)),
    )
    entries = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        build_entries, _INDEX_ENTRY_SCHEMA
    )
    if store_groups:
        entries = entries.withColumn("groups", store_groups(col("groups")))
    materialized = materialize(entries)
    return LinkIndex(
        documents=materialized.dropna(subset="slot").select(
            "block", "slot", *StructType.fromDDL(_ALIGNMENT_SCHEMA).names
        ),
        postings=materialized.dropna(subset="a").select(
            "block", *StructType.fromDDL(_POSTINGS_SCHEMA).names
        ),
    )


class _BlockBuilder:
    """Accumulates the bit planes for a block of documents, with one part per added batch."""

    def __init__(self, block_id: int, schema: pa.Schema) -> None:
        self._number, self._schema = block_id, schema
        self._planes: dict[int, list[bitmaps.Bitmaps]] = defaultdict(list)
        self._size = self._text_bytes = 0

    def room(self) -> int:
        """Return the block's remaining capacity, in documents."""
        return (
            bitmaps.SLOTS - self._size if self._text_bytes < TEXT_BYTES_PER_BLOCK else 0
        )

    def add(self, docs: pa.RecordBatch, aligner: Aligner) -> pa.RecordBatch:
        """Align ``docs``, assign them to the next free slots and return their index entries."""
        aligned, links = aligner.align(docs["text"])
        self._add_planes(links)
        slots = self._size + np.arange(len(docs))
        self._size += len(docs)
        self._text_bytes += docs["text"].nbytes
        return self._entries(len(docs), slot=slots, doc_id=docs["doc_id"], **aligned)

    def postings(self) -> Iterator[pa.RecordBatch]:
        """Yield the index entries for each bit plane, followed by those for the document bitmaps."""
        planes = {plane: bitmaps.union(parts) for plane, parts in self._planes.items()}
        if planes:
            planes[None] = bitmaps.union(list(planes.values()))
        for plane, merged in planes.items():
            pairs, occupied, words = bitmaps.serialize_bitmaps(merged)
            a, b = np.divmod(pairs, 2**ID_BITS)
            yield self._entries(
                len(a),
                a=a,
                b=b,
                plane=pa.repeat(plane, len(a)),
                occupied=occupied,
                words=words,
            )

    def _add_planes(self, links: Links) -> None:
        keys = links.pairs << bitmaps.SLOT_BITS | self._size + links.texts
        unique_keys, link_counts = bitmaps.reduce_by_key(keys, links.times, np.add)
        for plane in range(int(link_counts.max(initial=0)).bit_length()):
            self._planes[plane].append(
                bitmaps.build_bitmaps(unique_keys[link_counts >> plane & 1 == 1])
            )

    def _entries(self, size: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        columns["block"] = np.full(size, self._number)
        all_columns = {
            name: columns.get(name, pa.nulls(size)) for name in self._schema.names
        }
        return pa.record_batch(all_columns).cast(self._schema)


def _build_index_entries(
    batches: Iterable[pa.RecordBatch], vocabularies: Broadcast, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    blocks = (
        _BlockBuilder(block_id, schema)
        for block_id in count(TaskContext.get().partitionId() << 32)
    )
    block, aligner = next(blocks), None
    for docs in batches:
        aligner = aligner or Aligner(vocabularies.value)
        while len(docs):
            capacity = block.room()
            yield block.add(docs[:capacity], aligner)
            docs = docs[capacity:]
            if not block.room():
                yield from block.postings()
                block = next(blocks)
    yield from block.postings()
    del block, aligner
    release_freed_memory()


def _score_block(documents: pa.Table, planes: pa.Table) -> pa.Table:
    totals = np.zeros((len(_SCORE_COLUMNS), bitmaps.SLOTS), dtype=np.int64)
    for batch in planes.to_batches(_BITMAPS_PER_BATCH):
        rows, slots = bitmaps.decode_set_bits(batch["occupied"], batch["words"])
        link_counts = np.int64(1) << batch["plane"].to_numpy()
        for total, weight in zip(
            totals, (1, batch["is_best"], batch["documents"]), strict=True
        ):
            np.add.at(total, slots, (link_counts * np.asarray(weight))[rows])
    scores = dict(
        zip(_SCORE_COLUMNS, totals[:, documents["slot"].to_numpy()], strict=True)
    )
    aligned = documents.drop_columns(["block", "slot"])
    return pa.table(
        dict(zip(aligned.column_names, aligned.columns, strict=True)) | scores
    )
