from random import Random

import pytest
from pyspark.sql.functions import col

from hostlake.llm.fingerprints import (
    fingerprint_to_hex,
    estimate_containment,
    estimate_distinct_shingles,
    fingerprint,
    fingerprint_documents,
    merge_fingerprints,
    estimate_jaccard,
)
from tests.comparing import to_tuples
from tests.llm.corpora import documents, apply_random_edits, prose, table


def shingles(text):
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_sketch_estimates(spark, pairs, k):
    sketches_df = table(spark, "a string, b string", pairs).select(
        *(fingerprint(col(name), k).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    return to_tuples(
        sketches_df.select(
            estimate_jaccard(a, b, k),
            estimate_containment(a, b, k),
            estimate_distinct_shingles(a, k),
        )
    )


def exact(text_a, text_b):
    a, b = shingles(text_a), shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_below_sketch_capacity(spark):
    rng = Random(1)
    text = prose(rng, 100)
    pairs = [(text, apply_random_edits(rng, text, num_edits)) for num_edits in range(8)]
    pairs += [
        (None, ""),
        (" \n", text),
        (text, None),
        ("Ka  LO", "ka\tlo"),
        ("ka lo", "lo ka"),
        ("a " * 999, "a " * 5),
    ]
    assert compute_sketch_estimates(spark, pairs, 128) == [
        pytest.approx(exact(*pair)) for pair in pairs
    ]


def test_estimates_for_long_texts_are_within_tolerance(spark):
    rng = Random(2)
    text_a, text_b, text_c = (prose(rng, 30_000) for _ in range(3))
    pairs = [
        (f"{text_a} {text_b}", f"{text_a} {text_c}"),
        (text_b, f"{text_a} {text_b} {text_c}"),
        (text_a, text_b),
    ]
    for estimates, pair in zip(
        compute_sketch_estimates(spark, pairs, 512), pairs, strict=True
    ):
        assert estimates == pytest.approx(exact(*pair), rel=0.2)


def test_fingerprint_is_independent_of_chunk_size(spark):
    rng = Random(3)
    docs_df = documents(
        spark,
        [(num_words, prose(rng, num_words)) for num_words in (1, 5, 6, 11, 12, 500)],
    )
    sketch_cols = (
        fingerprint(col("text"), 16, part_shingles=size).alias(f"by_{size}")
        for size in (1, 7, 10**6)
    )
    assert all(
        chunked_by_1 == chunked_by_7 == unchunked
        for chunked_by_1, chunked_by_7, unchunked in to_tuples(
            docs_df.select(*sketch_cols)
        )
    )


def test_merged_chunk_fingerprints_match_full_text_fingerprint(spark):
    words = prose(Random(4), 1000).split()
    chunks = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 1000, 100)
    ]
    fingerprints_df = fingerprint_documents(
        documents(spark, [*chunks, *chunks, (1, " ".join(words)), (2, None)])
    )
    merged = dict(
        to_tuples(
            merge_fingerprints(fingerprints_df, ["doc_id"]).select(
                "doc_id", fingerprint_to_hex(col("fingerprint"))
            )
        )
    )
    assert merged[None] == merged[1] and len(merged[1]) == 128 * 16 and merged[2] == ""


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    plan = (
        fingerprint_documents(documents(spark, [(1, "ka")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert fingerprint_documents(documents(spark, [])).count() == 0
