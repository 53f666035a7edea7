"""Propagate person names detected in one document to the rest of the corpus.

Some documents have enough context to detect a name, while others use it with no context. A word is treated as a name
corpus-wide if it is rarely lowercase and is detected in a large enough fraction of the documents that capitalise it.
"Quillon" passes both checks, "Brown" fails the first, and a one-off false positive such as "Monday" fails the second.
When a given name passes, the capitalised word after it is also labelled as a surname.

The name table grows with the corpus, so it is joined rather than broadcast. Tasks receive only a fixed-size Bloom
filter, which drops most words before the join without affecting the result.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    expr,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from hostlake.llm.corpus import null_to_empty
from hostlake.llm.names import (
    FAMILY,
    FEMALE,
    MALE,
    SURNAME_ENDINGS,
    find_capitalised_words,
    surname_stem,
)
from hostlake.llm.tokens import release_freed_memory
from hostlake.llm.words import mix64
from hostlake.operators.joins import join_aggregate
from hostlake.session import ScratchSpace

# Thresholds for a name: minimum capitalised-to-lowercase ratio, and maximum number of texts per detection.
MIN_CAPITALISED_RATIO = 5
MAX_TEXTS_PER_DETECTION = 20

_FILTER_BITS = 2**26
_WORD = r"(?P<word>(?:\p{Lu}')?\pL[\pL\pM]*(?:-\p{Lu}[\pL\pM]+)?)"
_OCCURRENCE_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "value": pa.string(),
        "next": pa.string(),
        "times": pa.int64(),
    }
)


def build_name_gazetteer(
    texts: DataFrame, mentions: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``digest, kind, value`` for names in ``texts``, inferred corpus-wide from per-document ``mentions``.

    Each name's kind is chosen by majority vote over its detections. The vote also overrides the gender of a given
    name wherever it was detected, so the name resolves to a single entity across the corpus.
    """
    kind = col("kind")
    votes = struct("count", "kind")
    name_mentions = mentions.where(kind.isin(FAMILY, FEMALE, MALE))
    names = (
        name_mentions.groupBy("value", "kind")
        .count()
        .groupBy("value")
        .agg(
            F.sum("count").alias("introductions"),
            F.max(votes)["kind"].alias("usual_kind"),
            F.max(when(kind != FAMILY, votes))["kind"].alias("gender"),
        )
    )
    names = scratch.write(names)
    gender_overrides = name_mentions.join(names, "value").where(
        (kind != FAMILY) & (kind != col("gender"))
    )

    valid_texts = texts.select(
        "digest", make_valid_utf8(null_to_empty("text")).alias("text")
    )
    occurrences = scratch.write(
        valid_texts.mapInArrow(
            partial(_extract_occurrences, packed=_build_bloom_filter(names)),
            from_arrow_type(_OCCURRENCE_TYPE),
        )
    )
    matches = join_aggregate(
        occurrences.dropna(subset="digest"),
        _filter_distinctive_names(names, occurrences),
        ["value"],
    )
    surnames = (
        matches.where(col("usual_kind") != FAMILY)
        .select("digest", lit(FAMILY), "next")
        .dropna()
    )
    matched_names = matches.select("digest", col("usual_kind").alias("kind"), "value")
    return (
        matched_names.union(surnames)
        .union(gender_overrides.select("digest", "gender", "value"))
        .distinct()
    )


def _filter_distinctive_names(names: DataFrame, occurrences: DataFrame) -> DataFrame:
    is_capitalised = col("digest").isNotNull()
    frequency = col("times")
    word_stats = occurrences.groupBy("value").agg(
        F.count("digest").alias("texts"),
        F.sum(
            when(is_capitalised, frequency).otherwise(
                -MIN_CAPITALISED_RATIO * frequency
            )
        ).alias("surplus"),
    )
    has_enough_detections = col("texts") <= MAX_TEXTS_PER_DETECTION * col(
        "introductions"
    )
    return names.join(word_stats, "value").where(
        (col("surplus") >= 0) & has_enough_detections
    )


def _build_bloom_filter(names: DataFrame) -> bytes:
    """Build a compressed, single-hash Bloom filter over the names."""
    bit_indices = names.select(
        arrow_udf(_hash_to_bit_indices, "long")("value").alias("bit")
    )
    bitmap_words = (
        bit_indices.groupBy(shiftright("bit", 6))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return zlib.compress(bitmap.tobytes(), 1)


def _hash_to_bit_indices(words: pa.Array) -> pa.Array:
    """Hash the stem of each lowercase word to a bit index, so that inflected forms share the same bit."""
    stems = pc.binary_join_element_wise(
        pc.replace_substring_regex(words, f"{SURNAME_ENDINGS}+$", ""), "", " "
    )
    lengths = pc.binary_length(stems).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    data = np.frombuffer(stems.buffers()[2], np.uint8, lengths.sum())
    indexed_bytes = (np.arange(len(data)) - np.repeat(offsets, lengths)) << 8 | data
    return pa.array(
        np.add.reduceat(mix64(indexed_bytes.view(np.uint64)), offsets).view(np.int64)
        % _FILTER_BITS
    )


def _extract_occurrences(
    batches: Iterable[pa.RecordBatch], packed: bytes
) -> Iterator[pa.RecordBatch]:
    bitmap = np.frombuffer(zlib.decompress(packed, bufsize=_FILTER_BITS // 8), np.uint8)
    for batch in batches:
        occurrences = [
            (*key[:3], count)
            for key, count in _count_occurrences(batch, bitmap).items()
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(occurrences, _OCCURRENCE_TYPE))
    del bitmap
    release_freed_memory()


def _count_occurrences(texts: pa.RecordBatch, bitmap: np.ndarray) -> Counter[tuple]:
    """Count candidate names: capitalised occurrences per text, and lowercase ones per batch under a null digest."""
    tokens = pc.utf8_split_whitespace(texts["text"])
    encoded = tokens.flatten().dictionary_encode()
    words = _extract_first_words(encoded.dictionary)
    indices = encoded.indices.to_numpy()
    bit_indices = _hash_to_bit_indices(pc.utf8_lower(words)).to_numpy()
    hits = np.flatnonzero(bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1)

    occurrences = Counter()
    token_counts = np.bincount(indices)
    is_capitalised = np.zeros(len(words), dtype=bool)
    capitalised_words = set()
    for index, word in zip(hits, words.take(hits).to_pylist(), strict=True):
        if word[:1].isupper():
            is_capitalised[index] = True
            capitalised_words.add(word.lower())
        else:
            occurrences.update(
                {
                    (None, name, None): int(token_counts[index])
                    for name in (word.lower(), surname_stem(word))
                }
            )
    for row in set(
        pc.list_parent_indices(tokens).to_numpy()[is_capitalised[indices]].tolist()
    ):
        for word, next_stem in find_capitalised_words(texts["text"][row].as_py()):
            if word in capitalised_words:
                forms = {word, surname_stem(word)}
                occurrences.update(
                    (texts["digest"][row].as_py(), name, next_stem, row)
                    for name in forms
                )
    return occurrences


def _extract_first_words(tokens: pa.Array) -> pa.Array:
    """Extract the first word of each token. Most tokens only need trailing punctuation trimmed and skip the regex."""
    trimmed = pc.ascii_rtrim(tokens, ".,;:!?")
    needs_regex = pc.invert(pc.utf8_is_alpha(trimmed))
    [extracted] = pc.extract_regex(trimmed.filter(needs_regex), _WORD).flatten()
    return pc.replace_with_mask(trimmed, needs_regex, extracted.fill_null(""))
