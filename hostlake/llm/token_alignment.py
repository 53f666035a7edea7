"""Executor-side token alignment between two tokenizers for a batch of texts.

Tokenizer A is a byte-level BPE, whose input is prefixed with a space. Tokenizer B is a SentencePiece model, which adds
that space itself. A text is split into groups at the byte offsets where both tokenizers end a token, and every A token
in a group is linked to every B token in that group.

Neither tokenizer produces tokens that span a word and the following space, and most words in a corpus repeat. Each
distinct word is therefore aligned once, and text alignments are assembled from the word alignments.
"""

import re
from collections.abc import Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# A token id pair is packed into one integer: the A id in the high bits, the B id in the low bits.
ID_BITS = 22

_SPACE_MARK = "\u2581"
_MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 32

# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Vocabularies(NamedTuple):
    """The ``tokenizers`` JSON definition of tokenizer A and the serialized ``sentencepiece`` model of tokenizer B."""

    byte_level: str
    pieces: bytes

    @classmethod
    def from_files(cls, byte_level_path: str, sentencepiece_path: str) -> Self:
        """Load both files on the driver, so executors do not need a copy of them."""
        return cls(
            Path(byte_level_path).read_text(encoding="utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )


class Links(NamedTuple):
    """Parallel arrays of text index, packed token id pair and link count. A pair may appear more than once."""

    texts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class Aligner:
    """Aligns batches of texts. Memory usage is a fixed overhead plus a multiple of the batch size."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        self._a = Tokenizer.from_str(vocabularies.byte_level)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=vocabularies.pieces)
        self._spellings = (
            _decode_byte_level_vocab(self._a),
            _decode_sentencepiece_vocab(self._b),
        )
        self._known = self._aligned(pa.array([b" a"], pa.large_binary()))

    def align(self, texts: pa.Array) -> tuple[dict[str, pa.Array], Links]:
        """Return the ``n_a``, ``n_b``, ``n_groups`` and ``groups`` columns, along with the token links.

        ``groups`` formats the token ids as ``a1,a2|b1;a3|b2,b3``. A text has no tokens if it is null or empty, or if
        it fails to round-trip through either tokenizer.
        """
        prefixed = [
            b" " + text if text else b""
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data, offsets = _to_bytes_and_offsets(pa.array(prefixed, pa.large_binary()))
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[offsets] = is_boundary[_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, boundaries).dictionary_encode()
        entries = self._entries(words.dictionary)
        indices = words.indices.to_numpy()
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
        )

        is_valid_text = np.ones(len(texts), dtype=bool)
        is_valid_text[text_idx[entries["n_groups"].to_numpy()[indices] == 0]] = False
        word_mask = is_valid_text[text_idx]
        valid, text_idx = (
            entries.drop_columns("word").take(indices[word_mask]),
            text_idx[word_mask],
        )
        columns = {
            name: pa.array(
                np.bincount(text_idx, valid[name], len(texts)).astype(np.int64)
            )
            for name in ("n_a", "n_b", "n_groups")
        }
        columns["groups"] = _join_lists(
            _to_list_array(valid["groups"], text_idx, len(texts)), ";"
        )
        link_text_idx = np.repeat(text_idx, valid["pairs"].value_lengths())
        return columns, Links(
            link_text_idx,
            valid["pairs"].flatten().to_numpy(),
            valid["times"].flatten().to_numpy(),
        )

    def _entries(self, words: pa.Array) -> pa.RecordBatch:
        """Return one alignment row per distinct word, caching the first words seen (usually the most frequent)."""
        cache_idx = pc.index_in(words, self._known["word"])
        is_new = cache_idx.is_null().to_numpy(zero_copy_only=False)
        parts = [self._known.take(cache_idx.drop_null())]
        if is_new.any():
            parts.append(self._aligned(words.filter(is_new)))
            if self._known.nbytes + parts[1].nbytes <= _MAX_CACHE_BYTES:
                self._known = pa.concat_batches([self._known, parts[1]])
        return pa.concat_batches(parts).take(
            np.argsort(np.argsort(is_new, kind="stable"))
        )

    def _aligned(self, words: pa.Array) -> pa.RecordBatch:
        token_ids, is_valid_word = self._tokens(words)
        word_ends = np.cumsum(pc.binary_length(words).to_numpy() * is_valid_word)
        lengths = (pc.binary_length(vocab).to_numpy() for vocab in self._spellings)
        token_ends = [
            np.cumsum(length[ids])
            for length, ids in zip(lengths, token_ids, strict=True)
        ]
        group_ends = np.intersect1d(*token_ends, assume_unique=True)
        group_to_word = np.searchsorted(word_ends, group_ends)
        a, b = (
            _Tokens(ids, np.searchsorted(group_ends, end))
            for ids, end in zip(token_ids, token_ends, strict=True)
        )
        link_groups, pairs, counts = _count_links(a, b)
        return pa.record_batch(
            {
                "word": words,
                "n_a": np.bincount(
                    group_to_word[a.groups], minlength=len(words)
                ).astype(np.int32),
                "n_b": np.bincount(
                    group_to_word[b.groups], minlength=len(words)
                ).astype(np.int32),
                "n_groups": np.bincount(group_to_word, minlength=len(words)).astype(
                    np.int32
                ),
                "groups": _format_groups(a, b, group_to_word, len(words)),
                "pairs": _to_list_array(pairs, group_to_word[link_groups], len(words)),
                "times": _to_list_array(counts, group_to_word[link_groups], len(words)),
            }
        )

    def _tokens(self, words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each tokenizer's ids for the words that round-trip through both, and a mask of those words.

        Words are encoded in chunks to amortize call overhead. A chunk that fails to round-trip is retried word by word.
        """
        data, offsets = _to_bytes_and_offsets(words)
        is_boundary = ~np.isin(offsets, _word_starts(data), kind="table")
        is_boundary[::_WORDS_PER_CALL] = True
        while True:
            chunks = _to_binary_array(data, offsets[is_boundary])
            token_ids = self._encoded(
                [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
            )
            is_valid_chunk = np.ones(len(chunks), dtype=bool)
            for ids, vocab in zip(token_ids, self._spellings, strict=True):
                decoded = _join_lists(
                    pa.LargeListArray.from_arrays(ids.offsets, vocab.take(ids.values)),
                    b"",
                )
                is_valid_chunk &= pc.equal(decoded, chunks).to_numpy(
                    zero_copy_only=False
                )
            is_valid_word = is_valid_chunk[np.cumsum(is_boundary[:-1]) - 1]
            if is_boundary[:-1][~is_valid_word].all():
                return [
                    ids.filter(is_valid_chunk).flatten().to_numpy() for ids in token_ids
                ], is_valid_word
            is_boundary[:-1] |= ~is_valid_word

    def _encoded(self, prefixed_texts: list[str]) -> list[pa.LargeListArray]:
        a = [
            self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in prefixed_texts
        ]
        b = self._b.encode([text[1:] for text in prefixed_texts], num_threads=1)
        return [pa.array(ids, pa.large_list(pa.int64())) for ids in (a, b)]


class _Tokens(NamedTuple):
    ids: np.ndarray
    groups: np.ndarray

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count each distinct token id per group, returning parallel arrays of group, id and count."""
        keys, counts = np.unique(self.groups << ID_BITS | self.ids, return_counts=True)
        return keys >> ID_BITS, keys & (2**ID_BITS - 1), counts


def _count_links(a: _Tokens, b: _Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of group index, packed token id pair and link count.

    In long repetitive text the tokenizers may never share a boundary, so ids are aggregated before the cross product.
    """
    (groups_a, ids_a, counts_a), (groups_b, ids_b, counts_b) = a.counted(), b.counted()
    sizes_b = np.bincount(groups_b)
    fanout = sizes_b[groups_a]
    left = np.repeat(np.arange(len(ids_a)), fanout)
    right = (
        np.arange(len(left)) + (np.cumsum(sizes_b)[groups_a] - np.cumsum(fanout))[left]
    )
    return (
        groups_a[left],
        ids_a[left] << ID_BITS | ids_b[right],
        counts_a[left] * counts_b[right],
    )


def _format_groups(
    a: _Tokens, b: _Tokens, group_to_word: np.ndarray, words: int
) -> pa.Array:
    segments = np.concatenate([2 * a.groups, 2 * b.groups + 1])
    order = np.argsort(segments, kind="stable")
    segments = segments[order]
    ids = pa.array(np.concatenate([a.ids, b.ids])[order]).cast(pa.large_string())
    word_idx = group_to_word[segments // 2]
    is_word_start = np.diff(word_idx, prepend=-1) > 0
    is_same_segment = np.diff(segments, prepend=-1) == 0
    separators = pa.array([";", "|", ",", ""], ids.type)
    prefixes = separators.take(
        np.select([is_word_start, is_same_segment], [3, 2], segments % 2)
    )
    return _join_lists(
        _to_list_array(
            pc.binary_join_element_wise(prefixes, ids, separators[3]), word_idx, words
        ),
        "",
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that are guaranteed not to follow whitespace and that precede a non-space byte."""
    spaces = (
        np.flatnonzero((data[:-2] > 32) & (data[1:-1] == 32) & (data[2:] != 32)) + 1
    )
    return spaces[
        (data[spaces - 1] < 128) | ~np.isin(data[spaces - 2], _WIDE_SPACE_BYTES)
    ]


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must be newly computed (not a slice)."""
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    return np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1]), offsets


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _to_list_array(
    values: Sequence, parent_idx: np.ndarray, num_lists: int
) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(
        np.searchsorted(parent_idx, np.arange(num_lists + 1)), values
    )


def _join_lists(lists: pa.LargeListArray, separator: str | bytes) -> pa.Array:
    return pc.binary_join(lists, pa.scalar(separator, lists.type.value_type))


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> pa.Array:
    """Decode each token to bytes. Printable Latin-1 bytes are stored as is, and the rest in order from U+0100."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if not (isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex):
        raise ValueError(
            "side A must be a byte-level tokenizer that splits text into words"
        )
    unprintable = chain(range(0x21), range(0x7F, 0xA1), [0xAD])
    to_latin = dict(enumerate(unprintable, 0x100))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return pa.array(
        [token.translate(to_latin).encode("latin-1", "replace") for token in tokens],
        pa.large_binary(),
    )


def _decode_sentencepiece_vocab(model: SentencePieceProcessor) -> pa.Array:
    pieces = [
        piece.replace(_SPACE_MARK, " ")
        for piece in model.id_to_piece(list(range(model.get_piece_size())))
    ]
    if any(" " in piece.lstrip(" ") for piece in pieces):
        raise ValueError("side B must have no piece that spans words")
    is_byte = re.compile("<0x[0-9A-F]{2}>").fullmatch
    token_bytes = [
        bytes.fromhex(piece[3:5]) if is_byte(piece) else piece.encode()
        for piece in pieces
    ]
    return pa.array(token_bytes, pa.large_binary())
