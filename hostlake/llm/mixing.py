"""Mix sources to target weights on a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into fixed-size blocks. The schedule has
one slot per block. Slot ``i`` maps to the point ``i`` times the golden ratio, modulo 1, which selects a source by
cumulative weight. A source's ``n``-th slot holds its ``n``-th block. In any window of the schedule, each source stays
within a few blocks of its share, whereas random sampling error would grow with the square root of the window length.

Sizes are measured in words, delimited by ASCII whitespace.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from hostlake.llm.corpus import null_to_empty
from hostlake.operators.joins import join_null_safe
from hostlake.operators.ordering import (
    Ordering,
    with_row_number,
    with_running_aggregate,
)
from hostlake.session import materialize

# Default row limit for the sources table, which is collected to the driver and broadcast.
MAX_SOURCES = 1_000_000

_CELLS = 2**16
_SOURCE_SCHEMA = pa.schema(
    {"source": pa.string(), "target": pa.float64()}
    | dict.fromkeys(["source_size", "quota", "first_point", "blocks"], pa.int64())
)

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    A total of ``budget`` times the corpus size is allocated by ``weights``; sources with no weight get nothing.
    Each source is capped at ``max_epochs`` times its own size, and the excess is redistributed to the others.
    Exceeding ``max_sources`` raises an error rather than dropping sources.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    seed: int = 0
    max_sources: int = MAX_SOURCES

    def __post_init__(self) -> None:
        if (
            min(
                self.budget,
                *self.weights.values(),
                self.max_epochs - 1,
                self.block_words - 1,
            )
            < 0
        ):
            raise ValueError(
                "weights and budget must not be negative, and epochs and blocks must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """Per-document usage and the block schedule for a mix.

    ``documents`` has ``doc_id, size, source_size, target, taken, source, slots`` for every input row, where ``slots``
    is the sorted list of slots containing its words. ``schedule`` has ``slot, offset, doc_id, source, epoch, start,
    words``: each row places a span of length ``words``, from word ``start`` of the document, at ``offset`` in the slot.
    """

    documents: DataFrame
    schedule: DataFrame


def list_sources(docs: DataFrame, max_sources: int = MAX_SOURCES) -> list[str | None]:
    """Return the distinct ``source`` values sorted by code point, nulls last."""
    return list(_aggregate_by_source(docs, count("*"), max_sources))


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Build a deterministic mix plan in which each source contributes its target, rounded to the nearest word.

    A null source is treated as a regular source. Null and empty texts have size 0 and are never selected. Long texts
    span multiple blocks. Each row is a separate document, even if its id is null or duplicated. Other columns are
    ignored, and empty input returns an empty plan.
    """
    documents, schedule = _build_schedule(_materialize_with_sizes(docs), config)
    report = documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "slots"
    )
    return MixPlan(report, schedule.drop("row_id"))


def resample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs``, with all its columns, as many times as ``plan_mix`` selects it.

    Texts are never truncated: the copy that crosses a source's target is included if at least half of it is selected.
    """
    documents, _ = _build_schedule(
        _materialize_with_sizes(docs, struct("*").alias("row")), config
    )
    num_copies = F.round(try_divide("taken", "size")).cast("int")
    return documents.select("row", explode(array_repeat(lit(0), num_copies))).select(
        "row.*"
    )


def compute_capped_targets(
    sizes: Mapping[str | None, int], config: MixConfig
) -> dict[str | None, Fraction]:
    """Compute each source's share of the budget as an exact fraction, applying caps in order of size-to-weight ratio."""
    weights = {
        source: Fraction(config.weights[source])
        for source in sizes
        if config.weights.get(source)
    }
    budget = Fraction(config.budget) * sum(sizes.values())
    total_weight = sum(weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            budget * weights[source] / total_weight,
            Fraction(config.max_epochs * sizes[source]),
        )
        budget = budget - targets[source]
        total_weight = total_weight - weights[source]
    return targets


def golden_stride(slots: int) -> int:
    """Return a stride near ``slots`` divided by the golden ratio, coprime with ``slots`` so it visits every point once.

    Discrepancy grows with the continued fraction terms of ``stride / slots``, so the nearby candidate with the
    smallest sum of terms is chosen.
    """

    def sum_partial_quotients(numerator: int, denominator: int) -> int:
        return (
            denominator // numerator
            + sum_partial_quotients(denominator % numerator, numerator)
            if numerator
            else 0
        )

    ideal = round(slots * (math.sqrt(5) - 1) / 2)
    radius = 2 + min(64, slots // 20)
    candidates = (
        stride
        for stride in range(max(1, ideal - radius), ideal + radius + 1)
        if math.gcd(stride, slots) == 1
    )
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride, slots), abs(stride - ideal)),
    )


def _aggregate_by_source(
    df: DataFrame, agg_expr: Column, max_sources: int
) -> dict[str | None, int]:
    rows = (
        df.groupBy("source")
        .agg(agg_expr)
        .orderBy(asc_nulls_last("source"))
        .head(max_sources + 1)
    )
    if len(rows) > max_sources:
        raise ValueError(
            f"there are more than {max_sources} sources; group them, or raise max_sources"
        )
    return dict(rows)


def _materialize_with_sizes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Compute word counts and materialize the result so that each ``row_id`` is stable."""
    size = regexp_count(null_to_empty("text"), lit(r"\S+")).cast("long").alias("size")
    id_cols = xxhash64("doc_id", "text").alias(
        "content"
    ), monotonically_increasing_id().alias("row_id")
    return materialize(
        docs.select("doc_id", col("source").cast("string"), size, *id_cols, *extra_cols)
    )


def _build_schedule(
    sized_docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    sizes = _aggregate_by_source(sized_docs, F.sum("size"), config.max_sources)
    targets = compute_capped_targets(sizes, config).values()
    quotas = [round(target) for target in targets]
    block_counts = [-(-quota // config.block_words) for quota in quotas]
    *first_points, slots = accumulate(block_counts, initial=0)
    columns = [
        list(sizes),
        list(map(float, targets)),
        list(sizes.values()),
        quotas,
        first_points,
        block_counts,
    ]
    sources = sized_docs.sparkSession.createDataFrame(
        pa.table(columns, schema=_SOURCE_SCHEMA)
    )

    documents = join_null_safe(sized_docs, broadcast(sources), ["source"])
    segments = _split_into_blocks(documents, config, sized_docs.count())
    schedule = segments.join(
        _rank_slots(sources, slots), ["first_point", "block"]
    ).select("slot", "offset", "doc_id", "source", "epoch", "start", "words", "row_id")
    doc_slots = sort_array(collect_set("slot")).alias("slots")
    doc_usage = documents.join(
        schedule.groupBy("row_id").agg(F.sum("words").alias("taken"), doc_slots),
        "row_id",
        "left",
    )
    return (
        doc_usage.fillna(0, "taken").withColumn("slots", coalesce("slots", array())),
        schedule,
    )


def _rank_slots(sources: DataFrame, slots: int) -> DataFrame:
    """Return ``slot, first_point, block``, giving each slot's source and its zero-based rank within that source."""
    cell_width = slots // _CELLS + 1
    cells = expr(
        f"sequence(first_point div {cell_width}, (first_point + blocks - 1) div {cell_width})"
    )
    source_ranges = sources.where("blocks > 0").select(
        "first_point", "blocks", explode(cells).alias("cell")
    )

    point = (col("id").cast("decimal(18)") * golden_stride(slots) % max(slots, 1)).cast(
        "long"
    )
    points = sources.sparkSession.range(slots).select(
        col("id").alias("slot"), point.alias("point")
    )
    candidates = points.withColumn("cell", expr(f"point div {cell_width}")).join(
        broadcast(source_ranges), "cell"
    )
    assignments = candidates.where(
        "point >= first_point and point < first_point + blocks"
    ).select("slot", "first_point")
    slot_order = Ordering(
        ["first_point"], "slot", shiftright("slot", slots.bit_length() // 2)
    )
    return with_row_number(assignments, slot_order, "rank").selectExpr(
        "slot", "first_point", "rank - 1 as block"
    )


def _split_into_blocks(
    documents: DataFrame, config: MixConfig, num_rows: int
) -> DataFrame:
    """Split documents into segments at their source's block boundaries, up to the source's quota."""
    doc_epochs = documents.where("size > 0 and quota > 0").selectExpr(
        *(
            "row_id",
            "doc_id",
            "content",
            "size",
            "source",
            "source_size",
            "quota",
            "first_point",
        ),
        "explode(sequence(0, (quota - 1) div source_size)) as epoch",
    )
    sort_hash = xxhash64("content", "epoch", lit(config.seed))
    shuffle_order = Ordering(
        ["first_point", "epoch"],
        "place",
        shiftright("place.draw", 63 - num_rows.bit_length() // 2),
    )
    with_sort_key = doc_epochs.withColumn(
        "place", struct(sort_hash.alias("draw"), "row_id")
    )
    with_running_size = with_running_aggregate(
        with_sort_key, shuffle_order, F.sum, so_far=col("size")
    )

    doc_end = col("epoch") * col("source_size") + col("so_far")
    spans = with_running_size.withColumns(
        {"low": doc_end - col("size"), "high": least(doc_end, "quota")}
    ).where("low < high")
    block_size = config.block_words
    segments = spans.withColumn(
        "block",
        explode(expr(f"sequence(low div {block_size}, (high - 1) div {block_size})")),
    )
    block_start = col("block") * block_size
    low = greatest("low", block_start)
    high = least("high", block_start + block_size)
    return segments.withColumns(
        {"offset": low - block_start, "start": low - col("low"), "words": high - low}
    )
