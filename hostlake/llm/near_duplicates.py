"""Cluster near-duplicate documents, using Order MinHash to find candidates and banded alignment to verify them.

Two texts share an *edge* if their word shingle sequences can be aligned with matches in at least 80% of the
positions. For texts with no repeated or reordered shingles, this ratio equals their Jaccard similarity. Clusters
are the connected components of the resulting graph.

Exact duplicates are merged first. Every pair of texts that shares a bucket is then resolved, without expanding
any bucket into all of its pairs:

1. Align each member with its bucket's hub, the most central member. This connects a cluster of any size in linear time.
2. In buckets that still span multiple clusters, prune members with too few shingles that occur in another cluster.
   This exact, linear-time filter removes the many documents that only share a passage.
3. Compare the remaining members in bounded-size tiles, aligning only pairs that could still merge two clusters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from hostlake.llm.corpus import digest, null_to_empty, apply_text_udf, to_uint64_arrays
from hostlake.llm.order_minhash import (
    is_similar,
    min_match_ratio,
    overlaps,
    permutation_multipliers,
    hash_shingles,
    compute_sketch,
)
from hostlake.operators.graphs import connected_components
from hostlake.operators.joins import join_aggregate
from hostlake.operators.key_filter import may_match
from hostlake.session import ScratchSpace, coalesce_for_write, materialize

# A text with more shingles than this counts as multiple texts towards the block size.
_SHINGLES_PER_PLACE = 1024


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and candidate search settings.

    Texts of similarity ``s`` share no bucket with a probability of about ``(1 - s ** minima) ** sketches``. With
    the defaults, this false negative rate is under one in a million at the threshold.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    sketches: int = 20
    minima: int = 3
    texts_per_block: int = 512

    def __post_init__(self) -> None:
        counts = (
            self.words_per_shingle,
            self.sketches,
            self.minima,
            self.texts_per_block,
        )
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                f"the threshold must be in (0, 1] and the counts positive: {self}"
            )


def cluster_near_duplicates(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size`` for each row of ``docs``; ``class_id`` is the cluster's minimum ``doc_id``.

    Full texts are compared, ignoring case and punctuation. Null text is treated as empty. A text shorter than one
    shingle matches only texts with the same words, and a text with no words matches only exact duplicates. Duplicate
    rows are each counted and returned. Null ids are preserved, and ``class_id`` is null only if every id in the
    cluster is null. Other columns are ignored. Empty input returns no rows.
    """
    doc_digests = docs.select("doc_id", _text_digest())
    return doc_digests.join(_cluster_distinct_texts(docs, config), "digest").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by ``cluster_near_duplicates``.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the row's content.
    Rows known to be in singleton clusters skip the shuffle.
    """
    non_text_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    rank = struct(isnull("doc_id"), "doc_id", xxhash64(to_json(struct(*non_text_cols))))
    rows = docs.select(_text_digest(), rank.alias("rank"), struct("*").alias("row"))
    clusters = _cluster_distinct_texts(docs, config)
    may_have_duplicates = may_match(rows, clusters.where("class_size > 1"), "digest")
    first_per_digest = (
        rows.where(may_have_duplicates)
        .groupBy("digest")
        .agg(min_by("row", "rank").alias("row"))
    )
    representatives = first_per_digest.join(
        clusters.where(~col("is_first")), "digest", "anti"
    )
    return (
        rows.where(~may_have_duplicates)
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _text_digest() -> Column:
    return digest(null_to_empty("text")).alias("digest")


def _cluster_distinct_texts(docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``digest, class_id, class_size, is_first`` for each distinct text."""
    texts = docs.select("doc_id", "text", _text_digest())
    with ScratchSpace() as scratch:

        def checkpoint(df: DataFrame) -> DataFrame:
            return scratch.write(coalesce_for_write(df))

        nodes = checkpoint(_sketch_texts(texts, config))
        candidates = scratch.write(
            _with_shingles(checkpoint(_find_candidates(nodes)), texts, config)
        )
        shingles = candidates.select("node", "shingles")
        members = checkpoint(_get_bucket_members(candidates))

        hub_components = connected_components(
            _find_hub_edges(members, shingles, config.threshold)
        )
        unresolved = checkpoint(
            _filter_multi_group_buckets(
                _apply_group_merges(
                    members.withColumn("group", col("node")), hub_components
                )
            )
        )
        tile_candidates = checkpoint(
            _filter_by_shingle_overlap(unresolved, shingles, config.threshold)
        )
        tile_components = connected_components(
            _find_tile_edges(tile_candidates, shingles, config)
        )

        singletons = nodes.select(
            "digest", "doc_id", "copies", col("node").alias("group")
        )
        grouped = _apply_group_merges(
            _apply_group_merges(singletons, hub_components), tile_components
        )
        representative = F.min(struct(isnull("doc_id"), "doc_id", "digest"))
        clusters = grouped.groupBy("group").agg(
            representative.alias("first"), F.sum("copies").alias("class_size")
        )
        is_first = (col("digest") == col("first.digest")).alias("is_first")
        class_id = col("first.doc_id").alias("class_id")
        clustered = join_aggregate(grouped, clusters, ["group"])
        return materialize(
            coalesce_for_write(
                clustered.select("digest", class_id, "class_size", is_first)
            )
        )


def _sketch_texts(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one ``node`` per distinct text, with its ``buckets``, minimum ``doc_id`` and number of ``copies``."""
    multipliers = permutation_multipliers(config.sketches)

    def compute_buckets(text: str) -> np.ndarray:
        return compute_sketch(
            hash_shingles(text, config.words_per_shingle), multipliers, config.minima
        )

    agg_exprs = (
        first("buckets").alias("buckets"),
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
    )
    distinct_texts = (
        texts.withColumn("buckets", apply_text_udf(compute_buckets, "array<long>"))
        .groupBy("digest")
        .agg(*agg_exprs)
    )
    return distinct_texts.withColumn("node", monotonically_increasing_id())


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes with shared ``buckets``. The centrality score ``central`` is the total size of those buckets."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    collisions = join_aggregate(
        entries, entries.groupBy("bucket").count().where(col("count") > 1), ["bucket"]
    )
    candidates = collisions.groupBy("node").agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("central")
    )
    return candidates.join(nodes.select("node", "digest"), "node")


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Add shingle hashes to each candidate. Most texts are not candidates and are filtered out during the scan."""
    distinct_texts = (
        texts.where(may_match(texts, candidates, "digest"))
        .select("digest", "text")
        .dropDuplicates(["digest"])
    )
    with_text = candidates.join(distinct_texts, "digest")
    shingles = apply_text_udf(
        lambda text: hash_shingles(text, config.words_per_shingle).view(np.int64),
        "array<long>",
    )
    shingled = with_text.select(
        "node", "buckets", "central", shingles.alias("shingles")
    )
    return shingled.withColumn("size", size("shingles"))


def _get_bucket_members(candidates: DataFrame) -> DataFrame:
    """Return the members of each bucket, excluding its ``hub`` (the most central node)."""
    members = candidates.select(
        "node", "central", "size", explode("buckets").alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(
        min_by("node", struct(-col("central"), "node")).alias("hub")
    )
    return join_aggregate(members, hubs, ["bucket"]).where(col("node") != col("hub"))


def _find_hub_edges(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(to_uint64_arrays(left), to_uint64_arrays(right), strict=True)
        return pa.array([is_similar(*pair, threshold) for pair in pairs], pa.bool_())

    pairs = members.select("node", col("hub").alias("other")).distinct()
    shingled_pairs = pairs.join(shingles, "node").join(
        shingles.toDF("other", "other_shingles"), "other"
    )
    return shingled_pairs.where(
        arrow_udf(verify_pairs, "boolean")("shingles", "other_shingles")
    ).select("node", "other")


def _apply_group_merges(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``group`` in ``df`` with the group it was merged into, if any."""
    merged = df.join(components.toDF("group", "merged"), "group", "left")
    return merged.withColumn("group", coalesce("merged", "group")).drop("merged")


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple groups, adding the size of each bucket's ``shortest`` text."""
    is_mixed = F.min("group") != F.max("group")
    bucket_stats = members.groupBy("bucket").agg(
        is_mixed.alias("is_mixed"), F.min("size").alias("shortest")
    )
    return join_aggregate(members, bucket_stats.where("is_mixed"), ["bucket"]).drop(
        "hub", "is_mixed"
    )


def _filter_by_shingle_overlap(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Prune members that share too few shingles with other groups to reach the similarity threshold."""
    texts = members.select("node", "group").distinct().join(shingles, "node")
    occurrences = texts.select("node", "group", explode("shingles").alias("shingle"))
    shingle_stats = occurrences.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("is_common")
    )
    overlap_counts = (
        join_aggregate(occurrences, shingle_stats.where("is_common"), ["shingle"])
        .groupBy("node")
        .count()
    )
    min_other_size = greatest("shortest", threshold * col("size"))
    has_enough_overlap = col("count") >= (
        col("size") + min_other_size
    ) * min_match_ratio(threshold)
    return (
        members.join(overlap_counts, "node")
        .where(has_enough_overlap)
        .drop("count", "shortest")
    )


def _find_tile_edges(
    members: DataFrame, shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find edges between groups by comparing texts within tiles.

    A tile is a pair of blocks from one bucket. Blocks of the bucket's largest group are never paired with each other.
    """
    group_weight = F.sum(ceil(col("size") / _SHINGLES_PER_PLACE))
    largest_group = F.max(struct("places", "group"))
    layouts = (
        members.groupBy("bucket", "group")
        .agg(group_weight.alias("places"))
        .groupBy("bucket")
        .agg(
            largest_group["group"].alias("main"),
            ceil(largest_group["places"] / config.texts_per_block).alias("inner"),
            ceil(
                (F.sum("places") - largest_group["places"]) / config.texts_per_block
            ).alias("outer"),
        )
    )
    in_minor_group = col("group") != col("main")
    minor_blocks = col("outer")
    main_blocks = col("inner")
    node_hash = xxhash64("node")
    block = when(in_minor_group, pmod(node_hash, minor_blocks)).otherwise(
        minor_blocks + pmod(node_hash, main_blocks)
    )
    paired_blocks = array_remove(
        sequence(
            lit(0),
            when(in_minor_group, minor_blocks + main_blocks).otherwise(minor_blocks)
            - 1,
        ),
        block,
    )
    tiles = transform(
        paired_blocks,
        lambda other: least(block, other) * (minor_blocks + main_blocks)
        + greatest(block, other),
    )
    tile_assignments = join_aggregate(
        members, layouts.where(minor_blocks > 0), ["bucket"]
    ).select(
        "bucket",
        "node",
        "group",
        in_minor_group.alias("is_outsider"),
        explode(tiles).alias("tile"),
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, config.threshold)

    return (
        tile_assignments.join(shingles, "node")
        .groupBy("bucket", "tile")
        .applyInArrow(find_edges, "node long, other long")
    )


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return verified edges that form a spanning forest over the groups in a tile."""
    texts = to_uint64_arrays(tile["shingles"].combine_chunks())
    groups = tile["group"].to_numpy()
    probe_indices = np.flatnonzero(tile["is_outsider"].to_numpy())
    sizes = np.array([len(shingles) for shingles in texts])
    is_candidate = overlaps(texts, probe_indices) >= (
        sizes[probe_indices, None] + sizes
    ) * min_match_ratio(threshold)

    components, edges = groups.copy(), []
    for probe, candidate_mask in zip(probe_indices, is_candidate, strict=True):
        for other in np.flatnonzero(candidate_mask & (components != components[probe])):
            if components[other] != components[probe] and is_similar(
                texts[probe], texts[other], threshold
            ):
                edges.append((groups[probe], groups[other]))
                components[components == components[probe]] = components[other]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "other"]
    )
