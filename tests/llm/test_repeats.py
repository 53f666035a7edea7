import hashlib
from collections import Counter
from random import Random

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from hostlake.llm.corpus import read_corpus_table
from hostlake.llm.queries import repeated_passages
from hostlake.llm.repeats import iter_anchored_runs, remove_repeated_substrings
from hostlake.llm.suffix_sort import SHALLOW_DEPTH, deep_shallow_argsort
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import documents, apply_random_edits, prose

WORD_PATTERN = r"(?V1)[\p{Han}\p{Hiragana}\p{Katakana}]|[[\p{L}\p{M}\p{N}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+"


def brute_force_repeats(rows, length):
    """Yield (doc_id, byte size, repeated spans, retained bytes) by counting every window of `length` bytes."""
    texts = [(row[1] or "").encode() for row in rows]
    windows = [
        [hash(data[start : start + length]) for start in range(len(data) - length + 1)]
        for data in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for row, data, doc_windows in zip(rows, texts, windows, strict=True):
        starts = np.flatnonzero([counts[window] > 1 for window in doc_windows])
        deltas = np.bincount(starts, minlength=len(data) + 1) - np.bincount(
            starts + length, minlength=len(data) + 1
        )
        is_repeated = np.cumsum(deltas) > 0
        spans = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).tolist()
        )
        retained = np.frombuffer(data, np.uint8)[~is_repeated[:-1]].tobytes()
        yield row[0], len(data), [
            {"start": start, "end": end} for start, end in spans
        ], retained


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a" * SHALLOW_DEPTH, b"a", b"\0", b"\xff"]), max_size=6
        ).map(b"".join)
    )
)
def test_deep_shallow_argsort_matches_builtin_sort(strings):
    order = deep_shallow_argsort(strings)
    assert sorted(order) == list(range(len(strings))) and [
        strings[index] for index in order
    ] == sorted(strings)


def test_periodic_text_produces_few_segments():
    runs = np.concatenate(list(iter_anchored_runs([b"ab" * 100_000], 400, 301)))
    assert len(runs) < 30 and (runs[:, 2] * runs[:, 4]).sum() == 200_000 - 399


def test_segmentation_is_independent_of_batching():
    random = Random(6)
    texts = [
        prose(random, random.choice([0, 30, 70, 400, 9000])).encode() for _ in range(60)
    ] + [b"ab" * 200] * 3
    batched_runs = np.concatenate(list(iter_anchored_runs(texts, 400, 301)))
    for index, text in enumerate(texts):
        unbatched_runs = [
            run[:5]
            for runs in iter_anchored_runs([text], 400, 301)
            for run in runs.tolist()
        ]
        assert batched_runs[batched_runs[:, 5] == index, :5].tolist() == unbatched_runs
        assert sum(run[2] * run[4] for run in unbatched_runs) == max(0, len(text) - 399)


@pytest.mark.parametrize(
    ("length", "segments_per_bucket"), [(400, 1024), (400, 3), (9, 50), (41, 1024)]
)
def test_substring_deduplication_matches_brute_force(
    spark, length, segments_per_bucket
):
    random = Random(length)
    passage = prose(random, 400)
    long_text = prose(random, 15_000)
    texts = [
        f"{prose(random, 70)}<{passage[:size]}>{prose(random, 70)}"
        for size in range(length - 4, length + 20)
    ]
    texts += [
        f"{delimiter}{long_text[9000 : 9000 + length - trim]}{delimiter}"
        for trim, delimiter in enumerate("[]")
    ]
    texts += [
        f"({long_text[32_700 : 32_700 + length]})",
        long_text,
        f"{long_text[-length:]}é{long_text[:length]}",
        passage[: length // 2],
    ]
    texts += [apply_random_edits(random, passage, n_edits) for n_edits in range(12)] + [
        passage[length // 2 : length]
    ]
    texts += [
        "x" * length,
        "y" * (length + 1),
        "päß" * 900,
        "".join(random.choices("ab", k=3000)),
        "ab" * 700 + "c",
    ]
    rows = [
        *enumerate(texts),
        (100, None),
        (101, ""),
        (None, prose(random, 99)),
        *[(102, prose(random, 99))] * 30,
    ]

    result_df = remove_repeated_substrings(
        documents(spark, rows), length, segments_per_bucket
    )
    assert_same_rows(to_tuples(result_df), brute_force_repeats(rows, length))


def test_empty_table_and_texts_shorter_than_window(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0
    assert (
        to_tuples(remove_repeated_substrings(documents(spark, [(1, "ka"), (1, "ka")])))
        == [(1, 2, [], b"ka")] * 2
    )


def brute_force_repeated_words(texts, n):
    """Yield the number of words in each text covered by an n-gram that occurs more than once in the corpus."""
    tokenized = [regex.findall(WORD_PATTERN, (text or "").lower()) for text in texts]
    ngrams = [
        [hash(tuple(words[i : i + n])) for i in range(len(words) - n + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for doc_ngrams in ngrams:
        yield len(
            {
                i + offset
                for i, ngram in enumerate(doc_ngrams)
                if counts[ngram] > 1
                for offset in range(n)
            }
        )


def test_repeated_ngrams_below_byte_threshold_are_reported_but_not_removed(spark):
    random = Random(5)
    passages = [prose(random, count, syllables="a b c") for count in (50, 51, 70)]
    texts = [
        f"{delimiter} {passage} {delimiter}"
        for passage in passages
        for delimiter in ("x", "y")
    ]
    texts += [passages[2].upper().replace(" ", ", "), None, "", "a " * 52]
    result_df = remove_repeated_substrings(
        documents(spark, enumerate(texts)), report_words=51
    ).sort("doc_id")
    assert to_tuples(result_df.select("n_repeated_words", "spans")) == [
        (count, []) for count in brute_force_repeated_words(texts, 51)
    ]
    assert list(brute_force_repeated_words(texts, 51)) == [
        0,
        0,
        51,
        51,
        70,
        70,
        70,
        0,
        0,
        52,
    ]


def test_sample_corpus_matches_brute_force(spark, small_fleet):
    rows = to_tuples(read_corpus_table(spark, small_fleet, "documents"))
    reference = zip(
        brute_force_repeats(rows, 400),
        brute_force_repeated_words([row[1] for row in rows], 51),
        strict=True,
    )
    expected = []
    for (doc_id, size, spans, retained), n_repeated_words in reference:
        report = (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        expected.append(
            (*report, n_repeated_words, spans, retained.decode(errors="replace"))
        )
    assert_same_rows(to_tuples(repeated_passages(spark, small_fleet)), expected)
