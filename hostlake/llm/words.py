"""Executor-side tokenization and word hashing with NumPy.

A word is a lowercased run of letters, marks and digits. Chinese and Japanese are written without spaces, so
each of their characters is treated as a word.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import regex

WHOLE_WORD = 2**31

_GAP, _SPELLED, _IDEOGRAPH = range(3)
_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_CHARS = 2**18
_PRECOMPUTED_CHARS = 2**16
_SPACE = re.compile(r"[ \t\n\r]")
_WORD_BOUNDARY = regex.compile(
    r"(?![\p{Cased}\p{Case_Ignorable}])(?:[^\p{L}\p{M}\p{N}]|[\p{Han}\p{Hiragana}\p{Katakana}])"
)


def build_character_table(pattern: str) -> np.ndarray:
    """Build a lookup table of the code points matching a character class. Index it with ``take(..., mode="clip")``.

    The table covers the first four Unicode planes; higher planes contain no letters.
    """
    code_points = np.arange(0x40000, dtype="<u4")
    table = np.zeros(len(code_points), dtype=bool)
    for match in regex.finditer(
        f"{pattern}+", code_points.tobytes().decode("utf-32-le", "replace")
    ):
        table[match.start() : match.end()] = True
    return table


_CHAR_CLASSES = np.select(
    [
        build_character_table(r"[\p{Han}\p{Hiragana}\p{Katakana}]"),
        build_character_table(r"[\p{L}\p{M}\p{N}]"),
    ],
    [_IDEOGRAPH, _SPELLED],
    _GAP,
).astype(np.uint8)


def _compute_hash_powers(max_exponent: int) -> list[np.ndarray]:
    """Return powers 0 through ``max_exponent`` of the hash base and its inverse, modulo 2 ** 64."""
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
    return [
        np.repeat(np.array([1, base], np.uint64), [1, max_exponent]).cumprod()
        for base in bases
    ]


_PRECOMPUTED_POWERS = _compute_hash_powers(_PRECOMPUTED_CHARS)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to a uint32 array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def split_into_chunks(text: str) -> Iterator[str]:
    """Split text into chunks so that working memory scales with the longest word rather than the text length.

    Chunks end at whitespace, falling back to any other word boundary if there is none nearby.
    """
    start, end = 0, _CHUNK_CHARS
    while end < len(text) and (
        match := _SPACE.search(text, end, end + _CHUNK_CHARS)
        or _WORD_BOUNDARY.search(text, end)
    ):
        yield text[start : match.start()]
        start = match.start()
        end = match.start() + _CHUNK_CHARS
    yield text[start:]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to uint64 values, so every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(text: str, prefix_lengths: Sequence[int] = (WHOLE_WORD,)) -> np.ndarray:
    """Return 64-bit hashes of word prefixes, with one row per word and one column per prefix length."""
    return np.concatenate(
        [
            _hash_chunk_words(chunk, np.array(prefix_lengths))
            for chunk in split_into_chunks(text)
        ]
    )


def _hash_chunk_words(chunk: str, prefix_lengths: np.ndarray) -> np.ndarray:
    chars = to_code_points(f" {chunk.lower()} ")
    char_classes = _CHAR_CLASSES.take(chars, mode="clip")
    boundaries = np.flatnonzero(
        (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == _IDEOGRAPH)
    )
    is_word = char_classes[boundaries[1:]] != _GAP
    left_bounds = boundaries[:-1][is_word, None]
    right_bounds = boundaries[1:][is_word, None]

    # Polynomial rolling hash: subtract prefix sums to hash a substring, then cancel its offset with the inverse power.
    powers, inverses = (
        _PRECOMPUTED_POWERS
        if len(chars) <= _PRECOMPUTED_CHARS
        else _compute_hash_powers(len(chars))
    )
    prefix_sums = (chars * powers[1 : len(chars) + 1]).cumsum()
    substring_hashes = (
        prefix_sums[np.minimum(right_bounds, left_bounds + prefix_lengths)]
        - prefix_sums[left_bounds]
    )
    return mix64(substring_hashes * inverses[left_bounds])
