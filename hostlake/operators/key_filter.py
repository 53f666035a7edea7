"""A single-hash Bloom filter that keeps wide rows with no possible match out of a join's shuffle.

A shuffle join moves every row on both sides, even when only a few match. A bitmap of one side's hashed keys lets
the scan of the other side filter out most unmatched rows. Unlike the key set itself, the bitmap has a bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# 16 MiB, which gives a false positive rate of about 3% with 4 million keys and 50% with 90 million.
MAX_WORDS = 2**21

_KEYS_PER_WORD = 2


def may_match(
    rows: DataFrame, others: DataFrame, key: str, max_words: int = MAX_WORDS
) -> Column:
    """Build a predicate on ``rows`` that is true whenever ``key`` occurs in ``others``, with rare false positives.

    Null is treated as a key, and the predicate is never null. It is only a pre-filter, so an exact join must follow.
    The bitmap has at most ``max_words`` 64-bit words; the false positive rate rises as it fills up.
    """
    common_type = rows.select(key).union(others.select(key)).schema[0].dataType
    num_words = min(max_words, others.count() // _KEYS_PER_WORD + 1)
    key_hash = xxhash64(col(key).cast(common_type))
    word_idx = pmod(key_hash, lit(num_words)).cast("int")
    bit_idx = shiftrightunsigned(key_hash, 58).cast("int")

    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    word_masks = (
        others.groupBy(word_idx.alias("word")).agg(bitmask.alias("ticks")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["ticks"].to_numpy()
    bitmap = rows.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    return bit_get(get(bitmap, word_idx), bit_idx) == 1
