import math

import numpy as np
import pytest

from hostlake.llm.corpus import read_corpus_table
from hostlake.llm.kmeans_tree import build_kmeans_tree
from hostlake.llm.neighbours import build_index, calibrate_nprobe, nearest_neighbours
from hostlake.llm.queries import embedding_neighbours
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import table, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_neighbours(vectors, query_ids, k=10):
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1)
        )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_tree_traversal_visits_every_leaf_once():
    points = np.random.default_rng(1).normal(size=(900, 4))
    tree = build_kmeans_tree(points, branching=3, leaf_size=10)
    assert sorted(tree.best_bins(points[0])) == [
        node for node, children in enumerate(tree.children) if not children
    ]
    assert (
        set(tree.leaves_of(points)) <= set(tree.best_bins(points[0]))
        and len(tree.children[0]) == 3
    )


def test_clustered_vectors_need_low_nprobe_and_duplicates_are_split_across_blocks(
    spark,
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 8)).repeat(50, axis=0) * 10 + rng.normal(
        size=(2000, 8)
    )
    vectors = dict(enumerate([*points.tolist(), *[points[0].tolist()] * 1000]))
    embeddings_df = embeddings(spark, vectors.items())
    index = build_index(embeddings_df, sample_size=1500, leaf_size=20, block_size=50)
    queries_df = embeddings_df.where("vec_id % 30 = 0")
    assert (
        index.sizes.sum() == 3000
        and max(len(ids) for _, _, ids, _ in to_tuples(index.blocks)) < 100
    )

    calibration_df = queries_df.selectExpr("vec_id", "embedding as vector")
    assert (
        calibrate_nprobe(index, calibration_df, 10, 0.95)
        < np.count_nonzero(index.sizes) / 5
    )
    actual = to_tuples(nearest_neighbours(index, queries_df))
    expected = list(brute_force_neighbours(vectors, range(0, 3000, 30)))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    assert_same_rows(
        [row for row in actual if row[0] >= 2000],
        [row for row in expected if row[0] >= 2000],
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {
        0: [1e9, 1.0],
        1: [1e9, 2.0],
        2: [1e9, 0.0],
        3: [1e9, 1.0],
        4: [1e9, 1.5],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, valid_vectors[1]),
        (2, [2e9, 0.0]),
    ]
    embeddings_df = embeddings(spark, rows)
    assert_same_rows(
        to_tuples(nearest_neighbours(build_index(embeddings_df), embeddings_df)),
        brute_force_neighbours(valid_vectors, valid_vectors),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert nearest_neighbours(build_index(embeddings_df), embeddings_df).count() == 0


def test_recall_on_sample_embeddings(spark, large_fleet):
    vectors = {
        row[0]: row[1]
        for row in to_tuples(read_corpus_table(spark, large_fleet, "embeddings"))
    }
    actual = to_tuples(embedding_neighbours(spark, large_fleet))
    assert (
        recall(
            actual, list(brute_force_neighbours(vectors, range(0, len(vectors), 100)))
        )
        >= 0.9
    )
    assert all(
        distance
        == pytest.approx(math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12)
        for query_id, _, vec_id, distance in actual
    )
