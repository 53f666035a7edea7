"""Task-local helpers for computing Order MinHash sketches and verifying candidate pairs by sequence alignment.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019).
"""

import math

import numpy as np

from hostlake.llm.words import mix64, hash_words

_MULTIPLIER = np.uint64(0x9FB21C651E98DF25)
_RANKS_PER_BATCH = 2**21
_COLUMNS_PER_BATCH = 2**12
_INITIAL_BAND_WIDTH = 256


def hash_shingles(text: str, words_per_shingle: int) -> np.ndarray:
    """Hash each word shingle, in text order. A text shorter than a shingle gives one hash, or none without words."""
    word_hashes = hash_words(text)[:, 0]
    width = min(words_per_shingle, len(word_hashes))
    count = min(len(word_hashes), len(word_hashes) - width + 1)
    shingles = word_hashes[:count]
    for offset in range(1, width):
        shingles = shingles * _MULTIPLIER + word_hashes[offset : offset + count]
    return shingles


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by hashing each one with its occurrence index."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence_index = np.empty_like(shingles)
    occurrence_index[order] = np.arange(len(order)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return mix64(shingles + occurrence_index * _MULTIPLIER)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each defining a different pseudo-random permutation of the labelled shingles."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)


def compute_sketch(
    shingles: np.ndarray, multipliers: np.ndarray, num_minima: int
) -> np.ndarray:
    """Return one bucket per permutation: the hash of its ``num_minima`` smallest labelled shingles, in text order."""
    if not len(shingles):
        return np.empty(0, dtype=np.int64)
    labelled = label_occurrences(shingles)
    positions = np.empty(
        (len(multipliers), min(num_minima, len(labelled))), dtype=np.int64
    )
    batch_size = max(1, _RANKS_PER_BATCH // len(labelled))
    for start in range(0, len(multipliers), batch_size):
        ranks = multipliers[start : start + batch_size, None] * labelled.astype(
            np.uint32
        )
        for min_positions in positions[start : start + batch_size].T:
            min_positions[:] = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), min_positions] = 0xFFFFFFFF
    buckets = multipliers.astype(np.uint64)
    for selected in labelled[np.sort(positions)].T:
        buckets = buckets * _MULTIPLIER + selected
    return buckets.view(np.int64)


def min_match_ratio(threshold: float) -> float:
    """Return the minimum ratio of matches to combined length for similar sequences, minus a rounding tolerance."""
    return threshold / (1 + threshold) - 1e-12


def is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether two shingle sequences have an alignment with matches in at least ``threshold`` of its columns.

    Such an alignment cannot deviate from the diagonal by more than its number of gaps. A narrow band is tried first,
    since any alignment that meets the threshold allows an early exit.
    """
    min_matches = math.ceil((len(left) + len(right)) * min_match_ratio(threshold))
    if min_matches > min(len(left), len(right)):
        return False
    sorted_right = np.sort(right)
    if (
        np.count_nonzero(
            sorted_right.take(np.searchsorted(sorted_right, left), mode="clip") == left
        )
        < min_matches
    ):
        return False
    rows, columns = left.tolist(), right.tolist()
    band = _INITIAL_BAND_WIDTH
    max_band = max(len(rows), len(columns)) - min_matches
    while count_banded_matches(rows, columns, band) < min_matches:
        if band >= max_band:
            return False
        band = min(4 * band, max_band)
    return True


def count_banded_matches(rows: list[int], columns: list[int], band: int) -> int:
    """Return the longest common subsequence length within a blockwise band of ``band`` either side of the diagonal.

    Each dynamic programming row is stored as one integer, with a zero bit where the match count rises (Hyyrö,
    "Bit-parallel LCS-length computation revisited", 2004).
    """
    row_bits = matches = low = high = 0
    for start in range(0, min(len(rows), len(columns) + band), band):
        num_dropped = max(0, start - band) - low
        num_added = min(len(columns), start + 2 * band) - high
        matches += num_dropped - (row_bits & ((1 << num_dropped) - 1)).bit_count()
        row_bits = (row_bits | ((1 << num_added) - 1) << (high - low)) >> num_dropped
        low, high = low + num_dropped, high + num_added

        match_masks = dict.fromkeys(rows[start : start + band], 0)
        for position, shingle in enumerate(columns[low:high]):
            if shingle in match_masks:
                match_masks[shingle] |= 1 << position
        for shingle in rows[start : start + band]:
            match_bits = row_bits & match_masks[shingle]
            row_bits = (row_bits + match_bits) | (row_bits - match_bits)
        row_bits &= (1 << (high - low)) - 1
    return matches + high - low - row_bits.bit_count()


def overlaps(texts: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Count the labelled shingles each text at ``rows`` shares with every other, an upper bound on their matches."""
    labelled = np.concatenate([label_occurrences(shingles) for shingles in texts])
    order = np.argsort(labelled)
    is_duplicate = np.concatenate(([False], np.diff(labelled[order]) == 0))
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    text_indices = np.repeat(
        np.arange(len(texts)), [len(shingles) for shingles in texts]
    )[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared])

    counts = np.zeros((len(rows), len(texts)))
    for chunk in np.split(
        np.arange(len(columns)),
        np.flatnonzero(np.diff(columns // _COLUMNS_PER_BATCH)) + 1,
    ):
        offsets = columns[chunk] % _COLUMNS_PER_BATCH
        incidence = np.zeros((len(texts), offsets.max(initial=0) + 1), np.float32)
        incidence[text_indices[chunk], offsets] = 1
        counts += incidence[rows] @ incidence.T
    return counts
