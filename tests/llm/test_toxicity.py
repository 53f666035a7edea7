import math
import re
from random import Random

import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hostlake.llm.corpus import read_corpus_table
from hostlake.llm.queries import document_toxicity
from hostlake.llm.toxicity import (
    SampleSize,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train_dictionaries,
    encode_words,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import documents, prose, table, words

LABELS_SCHEMA = "doc_id long, toxic int"

# Nonsense words that stand in for insults.
INSULTS = ["blorp", "zwiggle", "frumpoid", "quaxer"]


def abusive(random, count, insults=3):
    tokens = words(random, count)
    for _ in range(insults):
        tokens.insert(random.randrange(count), random.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def labelled():
    random = Random(1)
    rows = [
        (doc_id, (prose if doc_id % 5 else abusive)(random, random.randint(20, 200)))
        for doc_id in range(400)
    ]
    return rows, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]


def test_drops_unseen_toxic_rows_and_preserves_clean_rows(spark, labelled):
    random = Random(2)
    model = fit_toxicity(
        documents(spark, labelled[0]),
        table(spark, LABELS_SCHEMA, labelled[1]),
        SampleSize(documents=70),
    )
    assert model.dictionaries.ordinary and model.dictionaries.toxic

    clean = [
        (1, None),
        (2, ""),
        (None, "ka"),
        (3, "lo mi"),
        (3, "lo mi"),
        (4, prose(random, 100_000)),
    ]
    toxic = [
        (3, abusive(random, 80)),
        (None, "BLORP! Zwiggles."),
        (5, f"{clean[-1][1]} {abusive(random, 900, 300)}"),
    ]
    filtered_df = drop_toxic(documents(spark, clean + toxic), model)
    assert_same_rows(to_tuples(filtered_df), to_tuples(documents(spark, clean)))


def test_training_uses_full_texts_and_skips_oversized_documents(spark):
    random = Random(3)
    toxic_words = [f"blorp{letter}" for letter in "abcdefghijklmnopqrst"]
    rows = [
        (doc_id, f"{prose(random, 50)} {' '.join(random.sample(toxic_words, 20))}")
        for doc_id in range(40)
    ]
    rows += [(doc_id, f"{prose(random, 50)} lastword") for doc_id in range(40, 200)] + [
        (200, "giant " * 20_000)
    ]
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 40)) for doc_id in range(201)]
    )
    dictionaries = train_dictionaries(
        documents(spark, rows), labels_df, SampleSize(words=10_000)
    )
    assert all(
        encode_words(word)[1].tobytes() in dictionaries.toxic for word in toxic_words
    )
    assert [
        encode_words(word)[1].tobytes() in dictionaries.ordinary
        for word in ("lastword", "giant")
    ] == [True, False]


def reference_word_hash(word, salt=0):
    state = (
        sum(
            ord(char) * pow(0x9E3779B97F4A7C15, power, 2**64)
            for power, char in enumerate(word, 2)
        )
        % 2**64
    )
    for _ in range(2):
        state = (state ^ state >> 32) * 0xD6E8FEB86659FD93 % 2**64
    return (state ^ state >> 32 ^ salt).to_bytes(8, "little")


def reference_score(text, model):
    """Compute the toxicity score without vectorization, using a new compressor for each window."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=17,
        chain_log=16,
        search_log=3,
    )

    def get_compressed_size(window, dict_content):
        dictionary = zstandard.ZstdCompressionDict(
            b" " * 8 + dict_content + b" " * 8, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return len(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            ).compress(window)
        )

    encoded_words = [
        reference_word_hash(word[:5], 0x5851F42D4C957F2D) + reference_word_hash(word)
        for word in re.findall(r"\w+", text.lower())
    ]
    windows = [
        b"".join(encoded_words[start : start + 16]) + bytes(32)
        for start in range(0, len(encoded_words), 16)
    ]
    ordinary = model.dictionaries.ordinary
    toxic = model.dictionaries.toxic
    calibration = model.calibration
    gains = [
        get_compressed_size(window, ordinary)
        - get_compressed_size(window, toxic + ordinary)
        for window in windows
    ]
    excess = sum(
        gain - calibration.threshold for gain in gains if gain > calibration.threshold
    )
    logit = (
        calibration.intercept
        + calibration.per_excess * math.log1p(excess)
        + calibration.per_window * math.log1p(len(windows))
    )
    return 1 / (1 + math.exp(-logit))


def test_scores_match_python_reference(spark, labelled):
    rows = [*labelled[0][:200], (500, None), (501, "BLORP! Zwiggles.")]
    labels_df = table(spark, LABELS_SCHEMA, labelled[1])
    model = fit_toxicity(documents(spark, rows), labels_df)
    expected = [(doc_id, reference_score(text or "", model)) for doc_id, text in rows]
    assert sum(score > 0.5 for _, score in expected) > 30
    assert_same_rows(
        to_tuples(score_toxicity(documents(spark, rows), labels_df)), expected
    )


def test_scores_every_row_based_only_on_text(spark, labelled):
    rows = labelled[0] + [
        (500, None),
        (501, ""),
        (None, labelled[0][0][1]),
        labelled[0][1],
    ]
    scores = to_tuples(
        score_toxicity(documents(spark, rows), table(spark, LABELS_SCHEMA, labelled[1]))
    )
    score_by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        score_by_id[500] == score_by_id[501] < 0.5 < score_by_id[0] == score_by_id[None]
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], [(1, 1)]), ([(1, "blorp")], []), ([(1, "blorp")], [(1, 1)])],
)
def test_scores_are_zero_without_both_label_classes(spark, rows, labels):
    assert to_tuples(
        score_toxicity(documents(spark, rows), table(spark, LABELS_SCHEMA, labels))
    ) == [(1, 0.0)] * len(rows)


def test_held_out_precision_and_recall(spark, large_fleet):
    predictions_df = document_toxicity(spark, large_fleet).join(
        read_corpus_table(spark, large_fleet, "labels"), "doc_id"
    )
    aggregations = (
        F.sum(col("toxic") * col("predicted")),
        F.sum("toxic"),
        F.sum("predicted"),
    )
    true_positives, actual_positives, predicted_positives = (
        predictions_df.where("held_out").agg(*aggregations).first()
    )
    assert (
        true_positives / actual_positives > 0.9
        and true_positives / predicted_positives > 0.95
    )


def test_training_iterators_do_not_depend_on_shuffle_files(
    spark, labelled, monkeypatch, capsys
):
    # The iterated plans must not contain a shuffle, because Spark would clean up its files.
    docs_df = documents(spark, labelled[0])
    labels_df = table(spark, LABELS_SCHEMA, labelled[1])
    to_local_iterator = type(docs_df).toLocalIterator
    monkeypatch.setattr(
        type(docs_df),
        "toLocalIterator",
        lambda df: df.explain() or to_local_iterator(df),
    )
    train_dictionaries(docs_df, labels_df, SampleSize())
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and "Exchange" not in plans
