import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from hostlake.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    golden_stride,
    plan_mix,
    resample_documents,
    list_sources,
)
from hostlake.llm.queries import source_mix
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import documents, prose

RECIPE = MixConfig(
    {"hot": 2, "small": 5, "Zed": 1, None: 1, "void": 3},
    budget=1.2,
    max_epochs=2,
    block_words=16,
)


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["hot"] * 12 + ["small", "Zed", "Zed", None, "unlisted"]
    regular_rows = [
        (doc_id, prose(rng, rng.randint(1, 60)), None, sources[doc_id % 17])
        for doc_id in range(340)
    ]
    edge_case_rows = [
        (400, None, None, "void"),
        (401, "", None, "hot"),
        (402, " a\x0bb\xa0c\x1cd\n", None, "small"),
    ]
    edge_case_rows += [
        (None, "ka lo", None, "small"),
        (404, prose(rng, 20_000), None, "hot"),
    ]
    return regular_rows + edge_case_rows + [(403, "mi tu ren", None, "small")] * 3


@pytest.fixture(scope="module")
def mixed(spark, rows):
    mix_plan = plan_mix(documents(spark, rows), RECIPE)
    return to_tuples(mix_plan.documents), sorted(to_tuples(mix_plan.schedule))


def reference_budget_allocation(sizes, config):
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its cap."""
    targets, budget = dict.fromkeys(sizes, 0), config.budget * sum(sizes.values())
    uncapped_weights = {
        source: weight for source, weight in config.weights.items() if source in sizes
    }
    while True:
        targets |= {
            source: budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            sources_over_cap := [
                source
                for source in uncapped_weights
                if targets[source] > config.max_epochs * sizes[source]
            ]
        ):
            return targets
        for source in sources_over_cap:
            targets[source] = config.max_epochs * sizes[source]
            budget -= targets[source]
            del uncapped_weights[source]


def test_redistributes_excess_budget_until_no_source_exceeds_cap():
    config = MixConfig({"a": 5, "b": 2, "c": 1, "d": 1}, budget=1.5, max_epochs=2)
    assert compute_capped_targets({"a": 10, "b": 300, "c": 400, "d": 290}, config) == {
        "a": 20,
        "b": 600,
        "c": 440,
        "d": 440,
    }
    assert compute_capped_targets({"a": 10, "e": 990}, config) == {"a": 20, "e": 0}


@pytest.mark.parametrize("slots", [1, 2, 6, 30, 1000, 2**16])
def test_golden_stride_generates_permutation(slots):
    assert sorted(np.arange(slots) * golden_stride(slots) % slots) == list(range(slots))


def test_sources_sort_by_code_point_with_null_last(spark, rows):
    assert list_sources(documents(spark, rows)) == [
        "Zed",
        "hot",
        "small",
        "unlisted",
        "void",
        None,
    ]


def test_each_source_meets_target_word_count(rows, mixed):
    doc_sizes = [
        (row[0], len(re.findall(r"[^\x20\x09-\x0d]+", row[1] or "")), row[3])
        for row in rows
    ]
    source_sizes, sampled_words = Counter(), Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = reference_budget_allocation(source_sizes, RECIPE)
    expected = [
        (doc_id, size, source_sizes[source], float(targets[source]))
        for doc_id, size, source in doc_sizes
    ]
    assert_same_rows([row[:4] for row in mixed[0]], expected)
    for _, size, _, _, num_words, source, _ in mixed[0]:
        assert 0 <= num_words <= 2 * size
        sampled_words[source] += num_words
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }


def test_slots_are_full_blocks_and_every_prefix_is_balanced(mixed):
    words_by_slot = Counter()
    source_by_slot = {}
    read_offsets = defaultdict(int)
    for slot, offset, doc_id, source, epoch, start, num_words in mixed[1]:
        assert (
            offset == words_by_slot[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        assert doc_id == 403 or start == read_offsets[doc_id, epoch]
        words_by_slot[slot] += num_words
        read_offsets[doc_id, epoch] += num_words
    assert (
        list(words_by_slot) == list(range(len(words_by_slot)))
        and sum(size != 16 for size in words_by_slot.values()) <= 4
    )
    for source in set(source_by_slot.values()):
        source_mask = np.array(
            [slot_source == source for slot_source in source_by_slot.values()]
        )
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4


def test_mix_is_deterministic_regardless_of_partitioning(spark, rows, mixed):
    assert_same_rows(
        to_tuples(
            plan_mix(documents(spark, rows[::-1]).repartition(5), RECIPE).documents
        ),
        mixed[0],
    )


def test_resampling_repeats_full_rows_according_to_mix_plan(spark, rows, mixed):
    docs_df = documents(spark, rows)
    expected_counts = Counter()
    for doc_id, size, _, _, sampled_words, *_ in mixed[0]:
        expected_counts[doc_id] += int(sampled_words / max(size, 1) + 0.5)
    actual = to_tuples(resample_documents(docs_df, RECIPE))
    assert Counter(row[0] for row in actual) == expected_counts and set(actual) <= set(
        to_tuples(docs_df)
    )


def test_empty_table(spark):
    assert plan_mix(documents(spark, []), RECIPE).documents.count() == 0


def test_sample_corpus_meets_budget_and_interleaves_sources(spark, small_fleet):
    mix_pdf = source_mix(spark, small_fleet).toPandas()
    assert len(mix_pdf) == 1000 and mix_pdf["taken"].sum() == pytest.approx(
        1.5 * mix_pdf["size"].sum(), abs=10
    )
    source_by_slot = (
        mix_pdf.explode("slots")
        .dropna(subset="slots")
        .groupby("slots")["source"]
        .first()
    )
    assert list(source_by_slot.index) == list(range(len(source_by_slot)))
    for source in source_by_slot.unique():
        assert (
            np.abs(
                np.cumsum(
                    (source_by_slot == source) - (source_by_slot == source).mean()
                )
            ).max()
            < 4
        )
