import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hostlake.llm import bitmaps
from hostlake.llm.queries import tokenizer_alignment
from hostlake.llm.token_alignment import Aligner, Vocabularies
from hostlake.llm.token_links import build_link_index
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import documents, prose, vocabulary

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  two  spaces ",
        "tab\tand\r\nlines\n\n x",
        "no\u00a0 break\u3000 wide",
        "it's 12,345.6",
    ),
    *(
        "<|endoftext|> <s> <unk> <0x41>",
        "a \u2581 mark",
        "東京 🙂 \x00 \ufffd",
        "er" * 200,
        "again " * 300,
    ),
]


@cache
def plain_tokenizers():
    tokenizer_a = Tokenizer.from_file(vocabulary(TOKENIZER_FILES[0]))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=vocabulary(TOKENIZER_FILES[1])
    )


@cache
def vocabularies():
    return Vocabularies.from_files(*map(vocabulary, TOKENIZER_FILES))


@cache
def aligner():
    return Aligner(vocabularies())


def reference_groups(text):
    """Encode the full text with both tokenizers and split the tokens into groups at shared byte boundaries.

    Each character of a byte-level token represents one byte.
    """
    if not text:
        return []
    tokenizer_a, tokenizer_b = plain_tokenizers()
    encoding_a = tokenizer_a.encode(" " + text, add_special_tokens=False)
    ids_b = tokenizer_b.encode(text)
    pieces = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("\u2581", " ").encode()
        )
        for piece in tokenizer_b.id_to_piece(ids_b)
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    offset_maps = [
        dict(zip(accumulate(map(len, tokens)), ids))
        for tokens, ids in ((encoding_a.tokens, encoding_a.ids), (pieces, ids_b))
    ]
    groups = [([], [])]
    for offset in sorted(offset_maps[0] | offset_maps[1]):
        for side, id_by_end_offset in zip(groups[-1], offset_maps):
            side += [id_by_end_offset[offset]] if offset in id_by_end_offset else []
        if all(offset in id_by_end_offset for id_by_end_offset in offset_maps):
            groups.append(([], []))
    return groups[:-1]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_report(docs):
    aligned = [reference_groups(text) for _, text in docs]
    links = [
        [pair for group in groups for pair in product(*group)] for groups in aligned
    ]
    doc_freq = Counter(pair for doc_links in links for pair in set(doc_links))
    max_freq = Counter()
    for (token_a, _), count in doc_freq.items():
        max_freq[token_a] = max(max_freq[token_a], count)
    report = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            format_groups(groups),
        )
        + (
            len(doc_links),
            sum(doc_freq[pair] == max_freq[pair[0]] for pair in doc_links),
            sum(doc_freq[pair] for pair in doc_links),
        )
        for (doc_id, _), groups, doc_links in zip(docs, aligned, links)
    ]
    totals = Counter(pair for doc_links in links for pair in doc_links)
    return report, [
        (*pair, count, totals[pair], count == max_freq[pair[0]])
        for pair, count in doc_freq.items()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t'sa1.é\u00a0\u0085\u2003\u2581東") | st.text() | st.none(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_alignment_matches_full_text_alignment(texts):
    columns, _ = aligner().align(pa.array(texts, pa.string()))
    assert columns["groups"].to_pylist() == [
        format_groups(reference_groups(text)) for text in texts
    ]


def test_scores_and_counts_match_brute_force_across_blocks(spark):
    random = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random, 30_000),
        *(prose(random, 3) for _ in range(9000)),
    ]
    docs = [*enumerate(texts), (20, texts[20]), (None, "no id"), (2**62, "no id")]
    index = build_link_index(documents(spark, docs), vocabularies())
    expected_report, expected_counts = reference_report(docs)
    assert_same_rows(to_tuples(index.scored_documents()), expected_report)
    assert_same_rows(to_tuples(index.pair_counts()), expected_counts)
    assert index.documents.select("block").distinct().count() >= 3


def test_large_group_is_counted_without_materializing_links():
    text = "er" * 200_000
    columns, links = aligner().align(pa.array([text]))
    groups = reference_groups(text)
    assert columns["n_groups"].to_pylist() == [len(groups)]
    assert (
        links.times.sum() == sum(len(a) * len(b) for a, b in groups) > 2**32
        and len(links.times) < 1000
    )


def test_invalid_utf8_yields_no_tokens_and_unsupported_tokenizer_is_rejected():
    columns, _ = aligner().align(pa.array([b"bad \xff byte", b"bad"]).view(pa.string()))
    assert columns["n_a"].to_pylist() == [0, 1]
    with pytest.raises(ValueError, match="side A"):
        Aligner(Vocabularies.from_files(vocabulary(), vocabulary(TOKENIZER_FILES[1])))


@given(st.lists(st.sets(st.integers(0, 3 * bitmaps.SLOTS - 1)), min_size=1, max_size=4))
def test_bitmap_union_matches_set_union(id_sets):
    merged = bitmaps.union(
        [bitmaps.build_bitmaps(np.array(list(ids), dtype=np.int64)) for ids in id_sets]
    )
    keys, occupied, words = bitmaps.serialize_bitmaps(merged)
    rows, slots = bitmaps.decode_set_bits(pa.array(occupied), words)
    assert list(keys[rows] * bitmaps.SLOTS + slots) == sorted(set().union(*id_sets))


def test_tables_without_tokens(spark):
    assert (
        build_link_index(documents(spark, []), vocabularies())
        .scored_documents()
        .isEmpty()
    )
    null_text_index = build_link_index(documents(spark, [(1, None)]), vocabularies())
    assert to_tuples(null_text_index.scored_documents()) == [(1, 0, 0, 0, "", 0, 0, 0)]


def test_tokenizer_alignment_reports_digest_of_groups(spark, small_fleet, tmp_path):
    docs = [
        *to_tuples(
            pq.read_table(
                f"{small_fleet}/documents.parquet", columns=["doc_id", "text"]
            )
        )[:150],
        (-1, ""),
    ]
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (*row[:4], *row[5:], row[4] and hashlib.sha256(row[4].encode()).hexdigest())
        for row in reference_report(docs)[0]
    ]
    assert_same_rows(to_tuples(tokenizer_alignment(spark, str(tmp_path))), expected)
