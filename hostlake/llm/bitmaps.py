"""Vectorized executor-side helpers to build, merge and decode compressed bitmaps over 4,096-slot blocks.

A bitmap consists of 64 words of 64 bits. Only non-zero words are stored, and the 64-bit ``occupied`` mask records
which are present. Set bits can therefore be counted without decompression.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_BITS = 6
SLOT_BITS = 2 * WORD_BITS
SLOTS = 2**SLOT_BITS

_BIT_INDEX_MASK = 2**WORD_BITS - 1


class Bitmaps(NamedTuple):
    """Non-zero bitmap ``words`` sorted by ``places``, which are encoded as ``key << WORD_BITS | word_index``."""

    places: np.ndarray
    words: np.ndarray


def reduce_by_key(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and their ``values`` aggregated by ``reducer``. Keys must be non-negative."""
    if (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
    is_group_start = np.ones(len(keys), dtype=bool)
    is_group_start[1:] = keys[1:] != keys[:-1]
    group_starts = np.flatnonzero(is_group_start)
    return keys[group_starts], reducer.reduceat(values, group_starts)


def build_bitmaps(bit_positions: np.ndarray) -> Bitmaps:
    """Build bitmaps with the given bits set. Each position is encoded as ``key << SLOT_BITS | slot``."""
    return Bitmaps(
        *reduce_by_key(
            bit_positions >> WORD_BITS,
            1 << (bit_positions & _BIT_INDEX_MASK),
            np.bitwise_or,
        )
    )


def union(bitmaps: Sequence[Bitmaps]) -> Bitmaps:
    """Merge bitmaps that share a key using bitwise OR."""
    return Bitmaps(
        *reduce_by_key(*map(np.concatenate, zip(*bitmaps, strict=True)), np.bitwise_or)
    )


def serialize_bitmaps(bitmaps: Bitmaps) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Serialize each bitmap to one row: its key, its ``occupied`` mask and its words as little-endian bytes."""
    keys, occupied = build_bitmaps(bitmaps.places)
    offsets = 8 * np.append(
        np.searchsorted(bitmaps.places, keys << WORD_BITS), len(bitmaps.places)
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(bitmaps.words.astype("<i8")),
    ]
    return keys, occupied, pa.Array.from_buffers(pa.binary(), len(keys), buffers)


def decode_set_bits(
    occupied: pa.Array, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and slot of every set bit in the serialized bitmaps."""
    word_positions = _set_bit_indices(occupied.to_numpy().astype("<i8").tobytes())
    set_bits = _set_bit_indices(b"".join(words.to_pylist()))
    bit_positions = (
        word_positions[set_bits >> WORD_BITS] << WORD_BITS | set_bits & _BIT_INDEX_MASK
    )
    return bit_positions >> SLOT_BITS, bit_positions & (SLOTS - 1)


def _set_bit_indices(data: bytes) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little").view(bool)
    )
