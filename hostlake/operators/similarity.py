"""Approximate nearest-neighbour search over sets by Jaccard similarity, without an all-pairs comparison.

The sets are sorted repeatedly, each time by a different short MinHash signature, so similar sets tend to be
adjacent (Bawa, Condie and Ganesan, "LSH Forest", 2005). Exact similarity is then computed for each adjacent
pair. The cost is linear in the number of sets, even when most of them are similar.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from hostlake.operators.ordering import ordering_by_range, with_previous
from hostlake.session import materialize

NUM_SORT_ORDERS = 32
HASHES_PER_ORDER = 5


def find_nearest_neighbours(
    features_df: DataFrame, num_orders: int = NUM_SORT_ORDERS
) -> DataFrame:
    """Find each node's approximate nearest neighbour from ``node, feature`` rows.

    Returns ``node, features, peer, similarity``. The similarity is exact for the pair, but the peer is not
    guaranteed to be the nearest; increasing ``num_orders`` improves recall. ``peer`` and ``similarity`` are
    null only if there is no other node.
    """
    features_df = materialize(features_df.distinct())
    sizes_df = features_df.groupBy("node").agg(count("*").alias("features"))

    candidates_df = _generate_candidate_pairs(features_df, num_orders).join(
        features_df, "node"
    )
    peer_features_df = features_df.select(
        col("node").alias("peer"), "feature", lit(1).alias("held")
    )
    by_pair = candidates_df.join(peer_features_df, ["peer", "feature"], "left").groupBy(
        "node", "peer"
    )
    overlaps_df = by_pair.agg(count("held").alias("shared"), count("*").alias("own"))
    similarity = col("shared") / (col("own") + col("features") - col("shared"))
    symmetric_pairs = array(
        struct("node", "peer"),
        struct(col("peer").alias("node"), col("node").alias("peer")),
    )
    scored_df = overlaps_df.join(
        sizes_df.withColumnRenamed("node", "peer"), "peer"
    ).select(inline(symmetric_pairs), similarity.alias("similarity"))
    nearest_df = scored_df.groupBy("node").agg(
        F.max(struct("similarity", "peer")).alias("best")
    )
    return sizes_df.join(nearest_df, "node", "left").select(
        "node", "features", "best.peer", "best.similarity"
    )


def _generate_candidate_pairs(features_df: DataFrame, num_orders: int) -> DataFrame:
    exploded_df = features_df.withColumn(
        "order", explode(sequence(lit(1), lit(num_orders)))
    )
    min_hashes = [
        F.min(xxhash64("order", lit(index), "feature"))
        for index in range(HASHES_PER_ORDER)
    ]
    signatures_df = exploded_df.groupBy("order", "node").agg(
        struct(*min_hashes, "node").alias("signature")
    )
    adjacent_df = with_previous(
        *ordering_by_range(signatures_df, ["order"], "signature"), "node"
    ).dropna(subset="previous_node")
    pair_cols = ("node", "previous_node")
    return adjacent_df.select(
        least(*pair_cols).alias("node"), greatest(*pair_cols).alias("peer")
    ).distinct()
