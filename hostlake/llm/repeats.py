"""Exact substring deduplication: remove every long repeated substring from a corpus, using sparse suffix arrays.

A *window* is a substring of ``length`` bytes. Its *anchor* is its minimizer, the position with the smallest hash, so
identical windows have their anchors at the same offset, followed by the same bytes. Consecutive windows that share
an anchor form a *segment*, and the bytes at the anchor determine the segment's *bucket*. Identical windows therefore
hash to the same bucket.

Buckets are counted first, and only those that occur more than once are joined to their text. Identical segments are
deduplicated before the shuffle. A skewed bucket with too many distinct segments is split by dividing them into
shorter segments that share more bytes, down to single windows if necessary. Each task then sorts the suffixes at the
anchors of its buckets.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from hostlake.llm.corpus import digest, null_to_empty, apply_text_udf
from hostlake.llm.suffix_sort import find_repeated_windows
from hostlake.llm.words import hash_words
from hostlake.operators.joins import join_aggregate
from hostlake.session import ScratchSpace, materialize

_HASHED_BYTES = 8
_WORD_BYTES = 4
_WINDOWS_PER_BATCH = 2**15
_SPLIT_FACTOR = 8
_RUN_COLUMNS = ["bucket", "start", "windows", "anchor", "repeats"]


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 400,
    segments_per_bucket: int = 1024,
    report_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings, and return ``doc_id, n_bytes, spans, kept`` for every input row.

    ``n_bytes`` is the original UTF-8 size, ``spans`` the maximal removed byte ranges, and ``kept`` the remaining bytes.

    A byte is removed if it lies in a window of ``length`` bytes that also occurs at any other position in the input,
    in the same document or another, overlapping or not. All occurrences are removed, and a span boundary may fall
    inside a character. Null text is treated as empty. Duplicate rows count as separate occurrences. Null ids pass
    through, and other columns are ignored. ``segments_per_bucket`` limits how many segments a task must sort
    together, and does not affect the result. Empty input returns no rows.

    A long passage of short words may be under ``length`` bytes. If ``report_words`` is set, an additional column
    ``n_repeated_words`` counts the input words that lie in a repeated sequence of that many words, ignoring case and
    punctuation. This runs the same search on texts in which each word is replaced by a 32-bit hash.
    """
    if (
        min(length, _WORD_BYTES * (report_words or length)) < _HASHED_BYTES
        or segments_per_bucket < 1
    ):
        raise ValueError(
            f"passages need {_HASHED_BYTES} bytes or two words, and segments_per_bucket must be positive"
        )
    data = null_to_empty("text").cast("binary")
    texts = docs.select(
        "doc_id", data.alias("data"), text_digest := digest(data).alias("digest")
    )
    with_spans = texts.join(
        _find_repeated_spans(texts.drop("doc_id"), length, segments_per_bucket),
        "digest",
        "left",
    )
    fields = StructType.fromDDL(
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
    if report_words:
        word_hashes = apply_text_udf(
            lambda text: hash_words(text).astype(f"<u{_WORD_BYTES}").tobytes(), "binary"
        )
        with ScratchSpace() as scratch:
            hashed_texts = scratch.write(
                docs.select(word_hashes.alias("data"), text_digest)
            )
            word_spans = _find_repeated_spans(
                hashed_texts, _WORD_BYTES * report_words, segments_per_bucket
            )
        with_spans = with_spans.join(
            word_spans.withColumnRenamed("spans", "word_spans"), "digest", "left"
        )
        fields.add("n_repeated_words", "long")
    return with_spans.drop("digest").mapInArrow(
        _remove_spans_from_batches, StructType([texts.schema[0], *fields])
    )


def iter_anchored_runs(
    texts: Iterable[bytes], length: int, choices: int
) -> Iterator[np.ndarray]:
    """Segment texts within a task, yielding arrays of (bucket, start, windows, anchor, repeats, text index) rows.

    An anchor is one of the first ``choices`` positions of its window. Periodic text would produce a segment per
    period, so consecutive identical segments are run-length encoded with a ``repeats`` count. Short texts are
    concatenated and processed in batches, which does not affect their segments.
    """
    shared_length = length - choices + 1
    for batch in _iter_chunk_batches(texts, length):
        text_indexes, offsets, chunks = zip(*batch)
        data, bounds = b"".join(chunks), np.cumsum([0, *map(len, chunks)])
        chunk_starts, chunk_stops, anchors = (
            bounds[:-1],
            bounds[1:] - length + 1,
            _find_anchors(data, length, choices),
        )
        is_split = np.concatenate(([True], anchors[1:] != anchors[:-1], [True]))
        is_split[chunk_starts] = is_split[chunk_stops] = True
        splits = np.flatnonzero(is_split)
        chunk_ids = np.searchsorted(chunk_starts, splits, side="right") - 1
        valid = np.flatnonzero(splits < chunk_stops[chunk_ids])
        starts, windows, chunk_ids = (
            splits[valid],
            np.diff(splits)[valid],
            chunk_ids[valid],
        )
        buckets = np.array(
            [
                xxhash.xxh3_64_intdigest(data[i : i + shared_length]) >> 1
                for i in anchors[starts].tolist()
            ]
        )

        is_new = np.append(
            True, (np.diff(buckets) | np.diff(windows) | np.diff(chunk_ids)) != 0
        )
        candidates = zip(
            starts[~is_new].tolist(), windows[~is_new].tolist(), strict=True
        )
        is_new[~is_new] = [
            data[i - n : i + length - 1] != data[i : i + n + length - 1]
            for i, n in candidates
        ]
        text_offsets = starts + (offsets - chunk_starts)[chunk_ids]
        repeats = np.diff(np.flatnonzero(is_new), append=len(is_new))
        runs = np.column_stack(
            [buckets, text_offsets, windows, anchors[starts] - starts]
        )[is_new]
        yield np.column_stack([runs, repeats, np.take(text_indexes, chunk_ids[is_new])])


def _iter_chunk_batches(
    texts: Iterable[bytes], length: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield batches of (text index, offset, chunk). Each window is fully contained in exactly one chunk."""
    batch, batch_bytes = [], 0
    for index, data in enumerate(texts):
        for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
            chunk = data[offset : offset + _WINDOWS_PER_BATCH + length - 1]
            if batch and batch_bytes + len(chunk) > 2 * _WINDOWS_PER_BATCH:
                yield batch
                batch, batch_bytes = [], 0
            batch.append((index, offset, chunk))
            batch_bytes += len(chunk)
    if batch:
        yield batch


def _find_anchors(data: bytes, length: int, choices: int) -> np.ndarray:
    """Return each window's anchor position. Positions are packed into a hash's low 16 bits, so ties go to the first."""
    n_positions = len(data) - length + choices
    hashes = np.ndarray(n_positions, "<u8", data, strides=1) * np.uint64(
        0x9E3779B97F4A7C15
    )
    minima = (hashes >> np.uint64(48)).astype(np.uint32) << np.uint32(16) | np.arange(
        n_positions, dtype=np.uint32
    )
    width = 1
    while step := min(width, choices - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima & 0xFFFF


def _find_repeated_spans(
    texts: DataFrame, length: int, segments_per_bucket: int
) -> DataFrame:
    """Return ``digest, spans`` for each distinct text that contains a repeated window. The spans may overlap."""
    choices = min(1024, length - max(_HASHED_BYTES, length // 4) + 1)
    texts = texts.where(F.length("data") >= length)
    with ScratchSpace() as scratch:
        schema = ", ".join(
            ["digest binary", *(f"{name} long" for name in _RUN_COLUMNS)]
        )
        runs = scratch.write(
            texts.mapInArrow(
                partial(_extract_runs, length=length, choices=choices), schema
            )
        )
        segments, finalized = (
            scratch.write(_build_candidate_segments(runs, texts, length)),
            [],
        )
        while choices > 1:
            bucket_sizes = segments.groupBy("bucket").agg(
                count_distinct("key").alias("size")
            )
            skewed_buckets = scratch.write(
                bucket_sizes.where(col("size") > segments_per_bucket).select("bucket")
            )
            if skewed_buckets.isEmpty():
                break
            finalized.append(segments.join(skewed_buckets, "bucket", "anti"))
            choices = -(-choices // _SPLIT_FACTOR)
            segments = scratch.write(
                _split_segments(
                    segments.join(skewed_buckets, "bucket", "semi"), length, choices
                )
            )
        segments = reduce(DataFrame.unionByName, finalized, segments)

        start = col("start")
        matches = segments.select("key", "digest", "start").join(
            _find_repeats_in_segments(segments, length), "key"
        )
        spans = matches.select("digest", start + col("low"), start + col("high")).union(
            runs.where("repeats > 1").select(
                "digest", start, start + expr("windows * repeats") + length - 1
            )
        )
        spans_agg = collect_list(struct("start", "end")).alias("spans")
        return materialize(
            spans.toDF("digest", "start", "end").groupBy("digest").agg(spans_agg)
        )


def _extract_runs(
    batches: Iterable[pa.RecordBatch], length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *columns, rows = np.concatenate(
            list(iter_anchored_runs(batch["data"].to_pylist(), length, choices))
        ).T
        yield pa.record_batch(
            [batch["digest"].take(rows), *columns], names=["digest", *_RUN_COLUMNS]
        )


def _build_candidate_segments(
    runs: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Return the segments of repeated buckets, once per distinct text, with their bytes in the ``piece`` column."""
    bucket_counts = runs.groupBy("bucket").agg(F.sum("repeats").alias("uses"))
    grouped_runs = join_aggregate(
        runs, bucket_counts.where("uses > 1"), ["bucket"]
    ).groupBy("digest")
    runs_by_text = grouped_runs.agg(collect_set(struct(*_RUN_COLUMNS)).alias("runs"))
    distinct_texts = texts.groupBy("digest").agg(
        first("data").alias("data"), count("*").alias("copies")
    )
    exploded = distinct_texts.join(runs_by_text, "digest").select(
        "digest", "data", "copies", inline("runs")
    )
    piece = _slice_bytes("data", col("start"), col("windows") + length - 1).alias(
        "piece"
    )
    segments = exploded.select(
        "digest",
        "bucket",
        "start",
        "anchor",
        expr("copies * repeats as occurrences"),
        piece,
    )
    return segments.withColumn("key", digest(col("piece")))


def _split_segments(segments: DataFrame, length: int, choices: int) -> DataFrame:
    """Split segments every ``choices`` windows before the anchor, and re-anchor each part at its split point.

    Split points depend only on a window's distance from its anchor, so identical windows still share a bucket.
    """
    min_distance = col("anchor") - (F.length("piece") - length)
    split_points = sequence(
        min_distance - min_distance % choices, col("anchor"), lit(choices)
    )
    low = greatest(min_distance, "cut")
    high = least("anchor", col("cut") + choices - 1)
    offset = col("anchor") - high
    shared_bytes = _slice_bytes(
        "piece", col("anchor") - col("cut"), lit(length - choices + 1)
    )
    subsegments = segments.withColumn("cut", explode(split_points)).withColumns(
        {
            "bucket": xxhash64(shared_bytes),
            "start": col("start") + offset,
            "anchor": high - col("cut"),
            "piece": _slice_bytes("piece", offset, high - low + length),
        }
    )
    return subsegments.drop("cut").withColumn("key", digest(col("piece")))


def _find_repeats_in_segments(segments: DataFrame, length: int) -> DataFrame:
    """Return ``key, low, high``: the byte ranges covered by repeated windows in each distinct segment."""

    def search_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, pieces, anchors, occurrences = batch["members"].flatten().flatten()
            is_repeated = occurrences.to_numpy() > 1
            sizes = batch["members"].value_lengths().to_numpy()
            indexes, *bounds = find_repeated_windows(
                pieces.to_pylist(), anchors.to_numpy(), is_repeated, sizes, length
            )
            yield pa.record_batch(
                [keys.take(indexes), *bounds], names=["key", "low", "high"]
            )

    distinct = segments.groupBy("bucket", "key", "piece", "anchor").agg(
        F.sum("occurrences").alias("occurrences")
    )
    members = collect_list(struct("key", "piece", "anchor", "occurrences")).alias(
        "members"
    )
    return (
        distinct.groupBy("bucket")
        .agg(members)
        .drop("bucket")
        .mapInArrow(search_buckets, "key binary, low long, high long")
    )


def _slice_bytes(data: str, start: Column, size: Column) -> Column:
    return col(data).substr((start + 1).cast("int"), size.cast("int"))


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, (rows, starts, ends) = batch["data"].to_pylist(), _merge_spans(
            batch["spans"]
        )
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).tolist()
        bounds = np.column_stack([starts, ends]).ravel().tolist()
        removed = (bounds[2 * low : 2 * high] for low, high in pairwise(offsets))
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "spans": pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            ),
            "kept": pa.array(map(_remove_byte_ranges, texts, removed), pa.binary()),
        }
        if "word_spans" in batch.schema.names:
            rows, starts, ends = _merge_spans(batch["word_spans"], _WORD_BYTES)
            columns["n_repeated_words"] = np.bincount(
                rows, ends - starts, len(batch)
            ).astype(np.int64)
        yield pa.record_batch(columns)


def _merge_spans(
    spans: pa.ListArray, unit_bytes: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans, and return sorted row indexes, starts and ends in whole units.

    Partial units are excluded, because a span may extend a byte or two into the hash of a non-matching word.
    """
    starts, ends = (column.to_numpy() for column in spans.flatten().flatten())
    row_prefixes = np.repeat(
        np.arange(len(spans)) << 32, spans.value_lengths().fill_null(0)
    )
    starts = np.sort(row_prefixes - (-starts // unit_bytes))
    ends = np.sort(row_prefixes + ends // unit_bytes)
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, overlaps + 1)
    ends = np.delete(ends, overlaps)
    return starts >> 32, starts % 2**32, ends % 2**32


def _remove_byte_ranges(data: bytes, removed: list[int]) -> bytes:
    """Return ``data`` without the ranges in ``removed``, a flat list of alternating start and end offsets."""
    bounds = [0, *removed, len(data)]
    return b"".join(
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
