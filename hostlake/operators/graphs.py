"""Connected components, forest root finding and PageRank on edge DataFrames.

All three iterate joins and aggregations, regardless of graph size. Each iteration is checkpointed to the shared
scratch directory, replacing the previous one, so plans stay short and losing an executor costs part of one iteration.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from hostlake.operators.joins import join_aggregate
from hostlake.operators.ordering import BLOCK_COL, Ordering
from hostlake.schemas import FLAG, INTEGER, extend_schema, optional_field
from hostlake.session import ScratchSpace, coalesce_for_write, materialize

DAMPING = 0.85

_STEPS_PER_PASS = 6


def connected_components_by_link(
    memberships: DataFrame, link_keys: Sequence[str]
) -> DataFrame:
    """Return ``node, group`` for nodes connected, directly or transitively, by shared ``link_keys`` values.

    ``group`` is the smallest node in the component. Isolated nodes are excluded. Nodes that share a link key are
    connected to the smallest of them rather than pairwise, so the edge count is linear instead of quadratic.
    """
    min_nodes = memberships.groupBy(*link_keys).agg(F.min("node").alias("other"))
    return connected_components(join_aggregate(memberships, min_nodes, link_keys))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, group`` for each endpoint of the ``node, other`` edges, ignoring self-loops.

    ``group`` is the smallest reachable node. A node's parent is its smallest neighbour. Each iteration links nodes
    to their grandparents and moves other edges to their endpoints' parents, until the graph is a star forest. A chain
    converges in O(log n) iterations; see Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components" (2019).
    """
    node = col("node")
    other = col("other")
    parent = col("parent")
    with ScratchSpace() as scratch:
        current_edges = scratch.write(_canonicalise_edges(edges, node, other))
        while not _is_star_forest(current_edges):
            parents = current_edges.groupBy("node").agg(F.min("other").alias("parent"))
            with_parent = join_aggregate(current_edges, parents, ["node"])
            with_both_parents = join_aggregate(
                with_parent, parents.toDF("other", "above"), ["other"], "left"
            )
            next_edges = _canonicalise_edges(
                with_both_parents,
                when(other == parent, node).otherwise(parent),
                coalesce("above", other),
            )
            current_edges = scratch.write(next_edges, replacing=current_edges)
        roots = current_edges.select(other.alias("node"), other).distinct()
        return materialize(
            coalesce_for_write(current_edges.union(roots)).toDF("node", "group")
        )


def find_roots(forest: DataFrame, ordering: Ordering) -> DataFrame:
    """Return each node's keys, position, ``root`` and ``depth``. ``parent`` must be an earlier position or null.

    Paths are first compressed within each block. Cross-block links are then resolved by pointer doubling, in a
    number of iterations that is logarithmic in the number of blocks a chain crosses.
    """
    keys = list(ordering.keys)
    node_col = ordering.position
    parent_links = ordering.blocked(forest).select(
        *keys, BLOCK_COL, node_col, coalesce("parent", node_col).alias("root")
    )
    schema = extend_schema(
        parent_links.drop(BLOCK_COL).schema,
        optional_field("depth", INTEGER),
        optional_field("done", FLAG),
    )
    compressed = parent_links.groupBy(*keys, BLOCK_COL).applyInArrow(
        lambda block: _compress_block_paths(block, node_col), schema
    )

    with ScratchSpace() as scratch:
        nodes = scratch.write(compressed)
        while not (unresolved := nodes.where(~col("done"))).isEmpty():
            ancestors = nodes.select(
                *keys,
                col(node_col).alias("root"),
                struct("root", "depth", "done").alias("above"),
            )
            depth = (col("depth") + col("above.depth")).alias("depth")
            updated = unresolved.join(ancestors, [*keys, "root"]).select(
                *keys, node_col, "above.root", depth, "above.done"
            )
            nodes = scratch.write(
                nodes.where("done").unionByName(updated), replacing=nodes
            )
        return materialize(nodes.drop("done"))


def page_rank(edges: DataFrame, tolerance: float = 1e-13) -> DataFrame:
    """Run PageRank on distinct ``node, other, weight`` edges and return ``node, in_weight, out_weight, score``.

    Dangling nodes (no outgoing edges) distribute their score across all nodes. Scores sum to 1, and iteration stops
    when the total absolute change in one step is less than ``tolerance``.

    Only relative scores matter, so the teleport score that every node receives can stay fixed for all steps of a
    pass. No step then depends on a global aggregate, and each needs a single shuffle.
    """
    endpoints = edges.select(
        "node", lit(0).alias("in_weight"), col("weight").alias("out_weight")
    ).union(edges.select("other", "weight", lit(0)))
    weight_sums = [F.sum(name).alias(name) for name in ("in_weight", "out_weight")]
    score = col("score")
    stats_aggs = [
        F.sum(score).alias("total"),
        F.sum(F.abs(score - col("previous"))).alias("moved"),
        avg(when(col("out_weight") > 0, (1 - DAMPING) * score).otherwise(score)).alias(
            "spread"
        ),
    ]
    with ScratchSpace() as scratch:
        nodes = scratch.write(endpoints.groupBy("node").agg(*weight_sums))
        transition_weight = (DAMPING * col("weight") / col("out_weight")).alias("share")
        transitions = scratch.write(
            edges.join(nodes, "node").select("node", "other", transition_weight)
        )
        scores = scratch.write(
            nodes.withColumns({"score": lit(1.0), "previous": lit(0.0)})
        )
        while (stats := scores.agg(*stats_aggs).first())["total"] and stats[
            "moved"
        ] >= tolerance * stats["total"]:
            scores = scratch.write(
                _run_page_rank_pass(scores, transitions, stats["spread"]),
                replacing=scores,
            )
        return materialize(
            scores.drop("previous").withColumn("score", score / (stats["total"] or 1))
        )


def resolve_pointer_chains(pointers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the root and depth of each index in ``pointers``, computed in memory within a task.

    A root points to itself.
    """
    depths = (pointers != np.arange(len(pointers))).astype(np.int64)
    while depths[pointers].any():
        pointers, depths = pointers[pointers], depths + depths[pointers]
    return pointers, depths


def _canonicalise_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient each edge from its larger to its smaller endpoint, dropping duplicates and self-loops."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("other")
    return coalesce_for_write(edges.where(src != dst).select(*endpoints).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("other", "node")).alias("points", "end"))
    violation_flags = endpoints.groupBy("end").agg(
        ((F.max("points") == 1) & (count("*") > 1)).alias("is_tangled")
    )
    return not violation_flags.where("is_tangled").count()


def _compress_block_paths(block: pa.Table, node_col: str) -> pa.Table:
    """Point each node to its root, or to its nearest ancestor outside the block. A root points to itself."""
    node_ids = block[node_col].to_numpy()
    parent_ids = block["root"].to_numpy()
    parent_idx = pd.Index(node_ids).get_indexer(parent_ids)
    local_root_idx, depth = resolve_pointer_chains(
        np.where(parent_idx >= 0, parent_idx, np.arange(len(block)))
    )
    is_resolved = parent_ids[local_root_idx] == node_ids[local_root_idx]
    columns = {name: block[name] for name in block.column_names if name != BLOCK_COL}
    return pa.table(
        columns
        | {
            "root": parent_ids[local_root_idx],
            "depth": depth + ~is_resolved,
            "done": is_resolved,
        }
    )


def _run_page_rank_pass(
    scores: DataFrame, transitions: DataFrame, teleport_score: float
) -> DataFrame:
    """Run several PageRank steps in one plan. The last step also retains the node weights and its input scores."""

    def compute_contributions(source_scores: DataFrame) -> DataFrame:
        contribution = col("share") * col("score")
        return (
            transitions.join(source_scores.hint("shuffle_hash"), "node")
            .select("other", contribution)
            .toDF("node", "score")
        )

    base_scores = scores.drop("previous").withColumn("score", lit(teleport_score))
    current = scores.select("node", "score")
    for _ in range(_STEPS_PER_PASS - 1):
        current = (
            compute_contributions(current)
            .union(base_scores.select("node", "score"))
            .groupBy("node")
            .agg(F.sum("score").alias("score"))
        )
    combined = base_scores.unionByName(
        compute_contributions(current), True
    ).unionByName(current.toDF("node", "previous"), True)
    return combined.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in scores.columns[1:])
    )
