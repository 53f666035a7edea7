import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hostlake.llm.corpus import read_corpus_table
from hostlake.llm.packing import pack_chunks, assemble_sequences, tokenize_and_chunk
from hostlake.llm.packing_plan import solve_fractional_packing, plan_sequences
from hostlake.llm.queries import packed_documents
from hostlake.llm.tokens import serialize_token_ids, make_text_encoder
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import documents, prose, table, vocabulary

EDGE_CASE_FRAGMENTS = [*"aJÉßµİΣ'st.,!?-7 \t\n\x1c\x85\xa0̌́東", "<|endoftext|>", "'LL"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = vocabulary(request.param)
    return make_text_encoder(
        Path(path).read_text(encoding="utf-8")
    ), Tokenizer.from_file(path)


def expected_pieces(rows, capacity):
    encodings = Tokenizer.from_file(vocabulary()).encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    for (doc_id, *_), encoding in zip(rows, encodings, strict=True):
        ids = [*encoding.ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), serialize_token_ids(chunk)


def filled_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_tuples(packed.select(["sequence_id", "offset", "length"]))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return sequence_lengths


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_full_text_tokenization(encoders, texts):
    encode, tokenizer = encoders
    expected = [
        serialize_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, max_examples=30)
@given(st.lists(st.sampled_from([0, 0, 1, 7, 10**3, 10**11]), min_size=1, max_size=24))
def test_plan_assigns_every_chunk_exactly_once(counts):
    assigned = Counter()
    for configuration, n_sequences in plan_sequences(np.array([0, *counts])).items():
        assert (
            0
            < sum(length * n_chunks for length, n_chunks in configuration)
            <= len(counts)
        )
        assigned.update(
            {length: n_chunks * n_sequences for length, n_chunks in configuration}
        )
    assert assigned == Counter(dict(enumerate(counts, 1)))


def test_linear_program_outperforms_greedy_packing():
    # Greedy longest-first packing pairs 51 with 27 and needs 11,000 sequences.
    # Packing as 51 + 26 + 23 and 27 + 27 + 23 + 23 needs only 9,000.
    histogram = np.bincount([51, 27, 26, 23, 23], minlength=101) * 6000
    assert solve_fractional_packing(histogram).total() == pytest.approx(9000, rel=0.01)
    assert plan_sequences(histogram).total() <= 9045


def brute_force_min_sequences(lengths, capacity, loads=()):
    """Return the minimum number of sequences by trying every placement of each chunk."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate([*loads, 0])
    ]
    return min(
        brute_force_min_sequences(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@pytest.mark.parametrize("seed", range(8))
def test_small_plans_are_within_one_sequence_of_optimal(seed):
    lengths = Random(seed).choices(range(3, 16), k=9)
    assert (
        0
        <= plan_sequences(np.bincount(lengths, minlength=21)).total()
        - brute_force_min_sequences(lengths, 20)
        <= 1
    )


def test_duplicate_chunks_are_not_clustered(spark):
    chunks_df = table(
        spark,
        "doc_id long, length long",
        [(doc_id, 5 + doc_id % 8) for doc_id in range(600)] * 2,
    )
    sequence_ids = (
        pack_chunks(chunks_df, capacity=64).toPandas().groupby("doc_id")["sequence_id"]
    )
    random_baseline = 600 * 3 / sequence_ids.max().max()
    assert (
        sequence_ids.max() - sequence_ids.min() <= 1
    ).sum() <= random_baseline + 3 * random_baseline**0.5


def test_edge_case_rows_round_trip_through_sequences(spark):
    random = Random(1)
    rows = [
        (1, None),
        (2, ""),
        (None, "ka"),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, prose(random, 30_000)),
    ]
    rows += [(6, "lo mi tu")] * 40 + [
        (doc_id, prose(random, random.randint(1, 25))) for doc_id in range(7, 90)
    ]
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), vocabulary(), capacity=64),
        capacity=64,
    )
    expected = list(expected_pieces(rows, 64))
    actual = packed_df.toArrow()
    assert_same_rows([row[:5] for row in to_tuples(actual)], expected)
    assert (
        len(filled_sequences(actual, 64))
        <= sum(chunk[3] for chunk in expected) / 64 + 3
    )

    unpacked = []
    for _, ids, doc_ids, lengths in to_tuples(assemble_sequences(packed_df)):
        chunks = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)[:-1])
        unpacked += zip(doc_ids, (chunk.tobytes() for chunk in chunks), strict=True)
    assert_same_rows(unpacked, [(chunk[0], chunk[4]) for chunk in expected])


def test_empty_table(spark):
    assert (
        pack_chunks(tokenize_and_chunk(documents(spark, []), vocabulary())).count() == 0
    )


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            table(spark, "length long", [(9,), (0,), (None,), (8,)]), capacity=8
        )


def test_sample_corpus_packs_with_minimal_padding(spark, small_fleet):
    packed = packed_documents(spark, small_fleet).toArrow()
    expected = expected_pieces(
        to_tuples(read_corpus_table(spark, small_fleet, "documents")), 2048
    )
    assert_same_rows(
        [row[:5] for row in to_tuples(packed)],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    sequence_lengths = filled_sequences(packed, 2048)
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 + 2
