from collections import Counter
from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostlake.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from hostlake.llm.order_minhash import (
    count_banded_matches,
    is_similar,
    overlaps,
    permutation_multipliers,
    hash_shingles,
    compute_sketch,
)
from hostlake.llm.words import split_into_chunks, hash_words
from hostlake.operators.key_filter import may_match
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import documents, apply_random_edits, prose

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=40)


def common_subsequence(left, right, band=None):
    row = [0] * (len(right) + 1)
    for i, a in enumerate(left):
        prev_row, row = row, [0]
        for j, b in enumerate(right):
            row.append(
                max(
                    prev_row[j + 1],
                    row[j],
                    prev_row[j] + (a == b and (band is None or abs(i - j) <= band)),
                )
            )
    return row[-1]


def brute_force_clusters(rows):
    shingles = {
        doc_id: list(zip(*(text.split()[k:] for k in range(5)), strict=False))
        for doc_id, text in rows
    }
    counts, clusters = {
        doc_id: Counter(doc_shingles) for doc_id, doc_shingles in shingles.items()
    }, {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in combinations(shingles, 2):
        total = len(shingles[a]) + len(shingles[b])
        if (
            clusters[a] is not clusters[b]
            and 9 * (counts[a] & counts[b]).total() >= 4 * total
        ):
            if 9 * common_subsequence(shingles[a], shingles[b]) >= 4 * total:
                merged = clusters[a] | clusters[b]
                clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    ]


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 45))
def test_banded_match_count_is_between_strict_banded_and_full_lcs(left, right, band):
    assert common_subsequence(left, right, band) <= count_banded_matches(
        left, right, band
    )
    assert count_banded_matches(left, right, band) <= common_subsequence(left, right)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_similarity_and_overlap_are_exact(left, right):
    lcs_length = common_subsequence(left, right)
    sequences = [np.array(sequence, np.uint64) for sequence in (left, right)]
    assert is_similar(*sequences, 0.5) == (
        2 * lcs_length >= len(left) + len(right) - lcs_length
    )
    assert (
        overlaps(sequences, np.array([0]))[0, 1]
        == (Counter(left) & Counter(right)).total()
    )


def test_band_widens_for_long_insertion():
    sequence = np.arange(20_000, dtype=np.uint64)
    assert is_similar(sequence, sequence[4000:], 0.8) and is_similar(
        sequence[4000:], sequence, 0.8
    )
    assert not is_similar(sequence, np.roll(sequence, 3000), 0.8)


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = Random(1)
    passages = [prose(rng, 200) for _ in range(6)]

    def estimate_similarity(candidate):
        sketches = (
            compute_sketch(hash_shingles(text, 5), permutation_multipliers(300), 3)
            for text in (" ".join(passages), candidate)
        )
        return np.equal(*sketches).mean()

    assert estimate_similarity(apply_random_edits(rng, " ".join(passages), 6)) > 0.8
    assert estimate_similarity(" ".join(reversed(passages))) < 0.1
    assert estimate_similarity(" ".join(passages * 3)) < 0.1


def test_word_hashes_ignore_case_punctuation_and_position():
    assert (
        hash_words("“Déjà”, VU 東京")
        == hash_words("x " * 200_000 + "déjà vu! 東 京")[-4:]
    ).all()


@pytest.mark.parametrize("phrase", ["東京と大阪", "déjà,vu;ΟΔΟΣ.Α/"])
def test_long_text_without_whitespace_splits_on_word_boundaries(phrase):
    text = phrase * 200_000
    assert (
        "".join(split_into_chunks(text)) == text
        and max(map(len, split_into_chunks(text))) < 300_000
    )
    assert (hash_words(text) == np.tile(hash_words(phrase), (200_000, 1))).all()


@pytest.mark.parametrize("texts_per_block", [5, 512])
def test_clusters_match_brute_force(spark, texts_per_block):
    rng = Random(2)
    base_text = prose(rng, 110)
    shared_prefix = prose(rng, 70)
    edit_chain = [prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    prefixed_texts = [
        f"{shared_prefix} {prose(rng, rng.randint(5, 40))}" for _ in range(70)
    ]
    texts = (
        [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(90)]
        + edit_chain
        + prefixed_texts
    )
    texts += [apply_random_edits(rng, text, 1) for text in prefixed_texts[:25]] + [
        edit_chain[3]
    ] * 100
    texts += [prose(rng, 50) for _ in range(20)] + [
        "la " * count for count in (40, 48, 90)
    ]
    rng.shuffle(texts)

    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), MatchConfig(texts_per_block=texts_per_block)
    )
    assert_same_rows(to_tuples(clusters_df), brute_force_clusters(rows))


@pytest.fixture(scope="module")
def odd_rows():
    rng = Random(3)
    long_text = prose(rng, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Ka lo."),
        (5, "ka lo"),
        (6, "ka"),
        (None, "ka"),
        (None, "mi"),
    ]
    rows += [
        (7, "tu ren"),
        (7, "tu ren"),
        (7, "sa vo"),
        (8, long_text),
        (9, apply_random_edits(rng, long_text, 50)),
    ]
    return [*rows, (10, long_text[:200_000] + prose(rng, 30_000))]


def test_clusters_edge_case_rows(spark, odd_rows):
    assert_same_rows(
        to_tuples(cluster_near_duplicates(documents(spark, odd_rows))),
        [
            (1, 1, 2),
            (2, 1, 2),
            (3, 3, 1),
            (4, 4, 2),
            (5, 4, 2),
            (6, 6, 2),
            (None, 6, 2),
            (None, None, 1),
        ]
        + [(7, 7, 2), (7, 7, 2), (7, 7, 1), (8, 8, 2), (9, 8, 2), (10, 10, 1)],
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark, odd_rows):
    expected_df = documents(
        spark, [odd_rows[index] for index in (0, 2, 3, 5, 7, 8, 10, 11, 13)]
    )
    deduplicated_df = drop_near_duplicates(documents(spark, odd_rows))
    assert deduplicated_df.columns == expected_df.columns
    assert_same_rows(to_tuples(deduplicated_df), to_tuples(expected_df))


@pytest.mark.parametrize("max_words", [1, 1024])
def test_deduplication_is_independent_of_bitmap_filter_size(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(
        "hostlake.llm.near_duplicates.may_match",
        partial(may_match, max_words=max_words),
    )
    rng = Random(4)
    texts = [prose(rng, 120) for _ in range(150)]
    rows = list(
        enumerate(
            texts
            + texts[:30]
            + [apply_random_edits(rng, text, 1) for text in texts[20:60]]
        )
    )
    expected_ids = {(cluster_id,) for _, cluster_id, _ in brute_force_clusters(rows)}
    assert_same_rows(
        to_tuples(drop_near_duplicates(documents(spark, rows)).select("doc_id")),
        expected_ids,
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
