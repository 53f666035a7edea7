"""Document fingerprints: the ``k`` least hashes of a text's word shingles, in built-in functions only.

A fingerprint is a sorted ``array<bigint>``. Those of parts merge into that of their union, and two of them estimate
resemblance and containment (Broder, "On the resemblance and containment of documents", 1997). Fingerprints that
are not full hold every shingle, and then the estimates are exact. Compare only fingerprints of the same ``k``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hostlake.llm.corpus import null_to_empty, hash_to_unit_interval
from hostlake.operators.ranking import top_n_per_key

SKETCH_SIZE = 128


def fingerprint(
    text: Column,
    k: int = SKETCH_SIZE,
    words_per_shingle: int = 5,
    part_shingles: int = 2048,
) -> Column:
    """The fingerprint of a whole text, whose words are lower-cased and split at white space.

    The text is sketched in parts that are merged as they come, so no sort grows with its length. A text of fewer
    words than a shingle has one shingle. A null, empty or blank text has the empty fingerprint. Equal texts have
    equal fingerprints, and no other column or row plays a part.
    """

    def of_words(words: Column) -> Column:
        last = greatest(size(words) - words_per_shingle, lit(0))

        def shingle(start: Column) -> Column:
            return xxhash64(
                *(get(words, start + offset) for offset in range(words_per_shingle))
            )

        def with_part(sketch: Column, first: Column) -> Column:
            return merge(
                sketch,
                transform(
                    sequence(first, F.least(first + part_shingles - 1, last)), shingle
                ),
                k,
            )

        nothing = array().cast("array<bigint>")
        merged = aggregate(
            sequence(lit(0), last, lit(part_shingles)), nothing, with_part
        )
        return when(size(words) > 0, merged).otherwise(nothing)

    words = regexp_extract_all(lower(null_to_empty(text)), lit(r"\S+"), 0)
    return _evaluate_once(transform(words, lambda word: xxhash64(word)), of_words)


def fingerprint_documents(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id, fingerprint, shingles`` for every row, so none for an empty table.

    Null and repeated ids pass through; other columns do not.
    """
    sketched = docs.select("doc_id", fingerprint(col("text"), k).alias("fingerprint"))
    return sketched.withColumn(
        "shingles", estimate_distinct_shingles(col("fingerprint"), k)
    )


def merge(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """The fingerprint of the shingles of both."""
    return F.slice(sort_array(array_union(first, second)), 1, k)


def merge_fingerprints(
    rows: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """The keys and the merged ``fingerprint`` of their rows, such as the chapters of a book or a whole source.

    A task passes on only its own ``k`` least hashes of a key, so a key may hold any share of the rows.
    """
    hashes = rows.select(
        struct(*keys).alias("key"), explode_outer("fingerprint").alias("hash")
    ).distinct()
    least = top_n_per_key(hashes, ["key"], [asc_nulls_last("hash")], k)
    merged = least.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("fingerprint")
    )
    return merged.select("key.*", "fingerprint")


def estimate_jaccard(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of all the shingles of two texts that both have; 1 if neither has any."""
    both = size(array_intersect(first, second))
    either = (
        _count_comparable_hashes(first, second, k)
        + _count_comparable_hashes(second, first, k)
        - both
    )
    return coalesce(try_divide(both, either), lit(1.0))


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has; 1 if ``part`` has none.

    It is null if ``whole`` is so much larger that its fingerprint says nothing about any hash of ``part``.
    """
    found = try_divide(
        size(array_intersect(part, whole)), _count_comparable_hashes(part, whole, k)
    )
    return when(size(part) == 0, 1.0).otherwise(found)


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated number of distinct shingles, with a relative error of about ``1 / sqrt(k)``."""
    return coalesce(
        try_divide(lit(k - 1), hash_to_unit_interval(get(sketch, k - 1))), size(sketch)
    )


def fingerprint_to_hex(sketch: Column) -> Column:
    """A fingerprint as text, 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def _count_comparable_hashes(sketch: Column, other: Column, k: int) -> Column:
    """How many hashes of ``sketch`` are so small that ``other`` would hold them if its text had the shingle."""
    return size(
        F.filter(sketch, lambda value: coalesce(value <= get(other, k - 1), lit(True)))
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often a lambda in ``use`` reads it."""
    return transform(array(value), use)[0]
