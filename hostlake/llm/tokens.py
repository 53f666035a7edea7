"""Executor-side encoding of texts to token ids, serialized as little-endian unsigned 32-bit integers."""

import ctypes
import re
import struct
import sys
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_BYTES = 4

Encoder = Callable[[pa.Array], pa.Array]

# These two settings limit worker memory: a slice's word tables are many times larger than the slice itself.
_REMEMBERED_WORDS = 2**16
_SLICE_BYTES = 2**21

_LATIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PUNCTUATION = '!"#$%&()*+,./:;?'
_PROBE_TEXT = (
    "  It's  Déjà vu,\tSTRASSE!!\r\n\n12.5% (of\x0bZürich's)\x0cΟΔΟΣ 東京 a-b end. "
)


def serialize_token_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def make_text_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder for non-null texts from a ``tokenizers`` JSON definition. Special tokens are not added.

    Most words in a corpus repeat. If the tokenizer uses an end-of-word suffix and ignores case and whitespace, it is
    called once per distinct word, which gives the same ids several times faster. Otherwise it encodes whole texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return serialize_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    if (
        getattr(tokenizer.model, "end_of_word_suffix", None)
        and tokenizer.pre_tokenizer is not None
    ):
        word_encoder = _make_word_encoder(
            tokenizer, lru_cache(_REMEMBERED_WORDS)(encode)
        )
        if word_encoder(pa.array([_PROBE_TEXT])).to_pylist() == [encode(_PROBE_TEXT)]:
            return partial(_encode_in_slices, word_encoder)
    return lambda texts: _encode_each(encode, texts)


def release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and their allocators would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _encode_in_slices(encoder: Encoder, texts: pa.Array) -> pa.Array:
    """Encode texts in slices of about ``_SLICE_BYTES`` bytes, without splitting any text."""
    slice_ids = pc.binary_length(texts).to_numpy().cumsum() // _SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return pa.concat_arrays(
        [encoder(texts[start:end]) for start, end in pairwise(boundaries)]
    )


def _make_word_encoder(tokenizer: Tokenizer, encode: Callable[[str], bytes]) -> Encoder:
    """Build an encoder that tokenizes each distinct word once.

    Latin letters are normalized independently, so a run of them can be passed directly to the tokenizer's model.
    """
    letters = "".join(re.findall(_LATIN_LETTER, "".join(map(chr, range(256)))))
    char_map = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in letters
    }
    tokenize = tokenizer.model.tokenize

    @lru_cache(_REMEMBERED_WORDS)
    def encode_letters(run: str) -> bytes:
        return serialize_token_ids(
            [
                token.id
                for token in tokenize(run if run.isascii() else run.translate(char_map))
            ]
        )

    def encode_by_word(texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        distinct = words.dictionary
        is_latin_word = pc.match_substring_regex(
            distinct, f"^{_LATIN_LETTER}+[{_PUNCTUATION}]*$"
        )
        runs = pc.if_else(
            is_latin_word, pc.utf8_lower(pc.ascii_rtrim(distinct, _PUNCTUATION)), ""
        )
        remainders = pc.if_else(
            is_latin_word, pc.utf8_ltrim(distinct, letters), distinct
        )
        ids = pc.binary_join_element_wise(
            _encode_each(encode_letters, runs), _encode_each(encode, remainders), b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        )

    return encode_by_word


def _encode_each(encode: Callable[[str], bytes], texts: pa.Array) -> pa.Array:
    distinct = texts.dictionary_encode()
    ids = map(encode, distinct.dictionary.to_numpy(zero_copy_only=False))
    return pa.array(list(ids), pa.binary()).take(distinct.indices)
