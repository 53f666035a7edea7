"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample. Each vector is assigned to a leaf and stored in a block of bounded size.
Queries traverse the tree in best-bin-first order, and query blocks are joined to the blocks of the leaves they visit.
The number of leaves to visit (nprobe) depends on the data, so it is calibrated against an exhaustive search.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from hostlake.llm.corpus import hash_to_unit_interval
from hostlake.llm.kmeans_tree import KMeansTree, build_kmeans_tree
from hostlake.operators.ranking import top_n_per_key
from hostlake.session import ScratchSpace, materialize

log = logging.getLogger(__name__)

_QUERIES_PER_BLOCK = 1024
_PAIRS_PER_BATCH = 2**14
_MIN_SAMPLES_PER_LEAF = 8
_HIT_DTYPE = np.dtype(
    [
        ("query_id", np.int64),
        ("distance", np.float64),
        ("vec_id", np.int64),
        ("leaf", np.int64),
    ]
)


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, its per-node vector and block counts, and the block table ``leaf, block, ids, vectors``."""

    tree: KMeansTree
    sizes: np.ndarray
    block_counts: np.ndarray
    blocks: DataFrame


def build_index(
    embeddings: DataFrame,
    sample_size: int = 32_768,
    branching: int = 16,
    leaf_size: int = 128,
    block_size: int = 256,
) -> VectorIndex:
    """Index each valid ``embedding`` by ``vec_id``, fitting the tree on at most ``sample_size`` vectors.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a null or non-finite
    value. Vectors without the most common dimension cannot be compared to the rest, so they are dropped and counted in
    a warning. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    Leaves target ``leaf_size`` vectors as far as the sample allows. Every leaf, including one skewed by duplicate
    vectors, is split into blocks of about ``block_size``.
    """
    with ScratchSpace() as scratch:
        valid_df = scratch.write(_clean_embeddings(embeddings))
        dim_counts = (
            valid_df.groupBy(F.size("vector").alias("dimension"))
            .count()
            .orderBy(desc("count"), "dimension")
        )
        dimension, count = dim_counts.first() or (1, 0)
        points = _filter_by_dimension(valid_df, dimension, "vectors")
        sample = _to_matrix(
            _sample_points(points, count, sample_size)
            .toArrow()["vector"]
            .combine_chunks(),
            dimension,
        )
        tree = build_kmeans_tree(
            sample,
            branching,
            max(_MIN_SAMPLES_PER_LEAF, leaf_size * len(sample) // max(count, 1)),
        )

        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(_to_matrix(vectors, dimension)))

        assigned_df = scratch.write(
            points.withColumn("leaf", arrow_udf(assign_leaves, "long")("vector"))
        )
        sizes = np.zeros(len(tree.children), np.int64)
        for leaf, size in assigned_df.groupBy("leaf").count().collect():
            sizes[leaf] = size
        block_counts = -(-sizes // block_size)
        layout_df = assigned_df.sparkSession.createDataFrame(
            pa.table({"leaf": np.arange(len(sizes)), "blocks": block_counts})
        )
        block = pmod(xxhash64("vec_id"), "blocks").alias("block")
        members = collect_list(struct("vec_id", "vector")).alias("members")
        blocks_df = (
            assigned_df.join(broadcast(layout_df), "leaf")
            .groupBy("leaf", block)
            .agg(members)
        )
        packed_df = blocks_df.selectExpr(
            "leaf",
            "block",
            "members.vec_id as ids",
            "flatten(members.vector) as vectors",
        )
        return VectorIndex(tree, sizes, block_counts, materialize(packed_df))


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    calibration_queries: int = 256,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, distance`` for each query's ``k`` nearest vectors found, or all if fewer.

    ``queries`` has ``vec_id`` and ``embedding`` columns and is cleaned as in ``build_index``. A query never matches its
    own id. Distances are exact, in double precision, and ties are broken by ascending ``vec_id``. The number of leaves
    visited is increased until a sample of at most ``calibration_queries`` reaches ``recall``. An empty index returns
    no rows.
    """
    queries = _filter_by_dimension(
        materialize(_clean_embeddings(queries)), index.tree.centres.shape[1], "queries"
    )
    count = queries.count()
    sample_queries = materialize(_sample_points(queries, count, calibration_queries))
    visits = calibrate_nprobe(index, sample_queries, k, recall)
    hits_df = search(
        index, queries.repartition(count // _QUERIES_PER_BLOCK + 1), k, visits
    )
    return hits_df.select(
        "query_id", col("place").cast("int").alias("rank"), "vec_id", "distance"
    )


def calibrate_nprobe(
    index: VectorIndex, sample_queries: DataFrame, k: int, recall: float
) -> int:
    """Return the number of leaves to visit for a small sample of queries to reach the target ``recall``.

    The mean recall must exceed the target by two standard errors, so that the result generalizes to other queries.
    """
    ground_truth = defaultdict(list)
    for hit in search(index, sample_queries, k, len(index.sizes)).collect():
        ground_truth[hit["query_id"]].append(hit["leaf"])
    leaf_ranks = []
    for query_id, vector in sample_queries.collect():
        if ground_truth[query_id]:
            visit_order = _select_leaves(
                index.tree, index.sizes, np.array(vector), len(index.sizes), k
            )
            leaf_ranks.append(
                np.array([visit_order.index(leaf) for leaf in ground_truth[query_id]])
            )

    visits = 1
    while leaf_ranks:
        recalls = np.array([np.mean(ranks < visits) for ranks in leaf_ranks])
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            recall, 1
        ):
            break
        visits = math.ceil(1.05 * visits)
    return visits


def search(index: VectorIndex, queries: DataFrame, k: int, visits: int) -> DataFrame:
    """Search ``visits`` leaves per ``vec_id, vector`` query and return ``query_id, distance, vec_id, leaf, place``."""
    route = partial(
        _route_queries,
        tree=index.tree,
        sizes=index.sizes,
        blocks=index.block_counts,
        visits=visits,
        k=k,
    )
    routed_df = queries.mapInArrow(
        route, "leaf long, blocks long, query_ids array<long>, queries array<double>"
    )
    tiles_df = routed_df.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    # Force a sort-merge join: Spark estimates the queries' size before routing and would broadcast them however large.
    hits_df = tiles_df.join(index.blocks.hint("merge"), ["leaf", "block"]).mapInArrow(
        partial(_scan, k=k), "query_id long, distance double, vec_id long, leaf long"
    )
    return top_n_per_key(hits_df, ["query_id"], ["distance", "vec_id"], k)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _filter_by_dimension(df: DataFrame, dimension: int, label: str) -> DataFrame:
    if mismatch_count := df.where(F.size("vector") != dimension).count():
        log.warning(
            "%d %s take no part, since they do not have %d dimensions",
            mismatch_count,
            label,
            dimension,
        )
    return df.where(F.size("vector") == dimension)


def _sample_points(points: DataFrame, count: int, max_samples: int) -> DataFrame:
    """Sample at most ``max_samples`` of ``count`` points, prefiltering by hash to keep the sort small."""
    sample_hash = xxhash64("vec_id", lit("sample"))
    return (
        points.where(hash_to_unit_interval(sample_hash) * count <= 1.2 * max_samples)
        .orderBy(sample_hash)
        .limit(max_samples)
    )


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimension)


def _select_leaves(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray, visits: int, k: int
) -> list[int]:
    """Return the best ``visits`` non-empty leaves, adding more until they hold ``k`` vectors besides the query."""
    leaves, num_vectors = [], 0
    for leaf in tree.best_bins(query):
        if len(leaves) >= visits and num_vectors > k:
            break
        if sizes[leaf]:
            leaves.append(leaf)
            num_vectors += sizes[leaf]
    return leaves


def _route_queries(
    batches: Iterable[pa.RecordBatch],
    tree: KMeansTree,
    sizes: np.ndarray,
    blocks: np.ndarray,
    visits: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query block and visited leaf, containing the queries routed to that leaf."""
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = _to_matrix(batch["vector"], tree.centres.shape[1])
        for start in range(0, len(ids), _QUERIES_PER_BLOCK):
            rows_by_leaf = defaultdict(list)
            for row in range(start, min(start + _QUERIES_PER_BLOCK, len(ids))):
                for leaf in _select_leaves(tree, sizes, vectors[row], visits, k):
                    rows_by_leaf[leaf].append(row)
            for leaf, rows in rows_by_leaf.items():
                columns = [leaf], [blocks[leaf]], [ids[rows]], [vectors[rows].ravel()]
                yield pa.record_batch(
                    list(columns), names=["leaf", "blocks", "query_ids", "queries"]
                )


def _scan(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = []
        for row, leaf in enumerate(batch["leaf"].to_pylist()):
            tile = (
                batch[name][row].values.to_numpy()
                for name in ("query_ids", "queries", "ids", "vectors")
            )
            hits.append(_search_tile(leaf, *tile, k))
        top_hits = _top_k_per_query(np.concatenate(hits), k)
        yield pa.record_batch(
            {name: top_hits[name].copy() for name in _HIT_DTYPE.names}
        )


def _search_tile(
    leaf: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> np.ndarray:
    """Prune most pairs with a matrix product, allowing for rounding error, then rank the rest by exact distance."""
    queries = queries.reshape(len(query_ids), -1)
    vectors = vectors.reshape(len(ids), -1)
    sq_norm_sums = np.square(queries).sum(axis=1)[:, None] + np.square(vectors).sum(
        axis=1
    )
    approx_sq_dist = sq_norm_sums - 2 * queries @ vectors.T
    tolerance = 1e-11 * sq_norm_sums
    kth = min(k, len(ids) - 1)
    is_pruned = (
        approx_sq_dist - tolerance
        > np.partition(approx_sq_dist + tolerance, kth)[:, kth, None]
    )
    rows, columns = np.nonzero(~is_pruned & (query_ids[:, None] != ids))

    hits = np.empty(len(rows), _HIT_DTYPE)
    hits["query_id"], hits["vec_id"], hits["leaf"] = query_ids[rows], ids[columns], leaf
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        hits["distance"][batch] = np.sqrt(
            np.square(queries[rows[batch]] - vectors[columns[batch]]).sum(axis=1)
        )
    return _top_k_per_query(hits, k)


def _top_k_per_query(hits: np.ndarray, k: int) -> np.ndarray:
    hits = hits[np.lexsort((hits["vec_id"], hits["distance"], hits["query_id"]))]
    return hits[
        np.arange(len(hits)) - np.searchsorted(hits["query_id"], hits["query_id"]) < k
    ]
