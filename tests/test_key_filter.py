"""Tests for the bitmap filter that prunes rows with no matching key before a join."""

import pytest
from pyspark.sql.functions import col

from hostlake.operators.key_filter import MAX_WORDS, may_match
from tests.comparing import to_tuples


@pytest.mark.parametrize(
    ("max_words", "most_strangers"), [(MAX_WORDS, 900), (64, 8000), (1, 18_000)]
)
def test_no_false_negatives_at_any_bitmap_size(spark, max_words, most_strangers):
    probe_df = spark.range(20_000)
    build_df = spark.range(0, 20_000, 10)
    candidate_keys = {
        key
        for (key,) in to_tuples(
            probe_df.where(may_match(probe_df, build_df, "id", max_words))
        )
    }
    assert (
        candidate_keys >= set(range(0, 20_000, 10))
        and len(candidate_keys) <= 2000 + most_strangers
    )


def test_null_keys_match_and_types_are_widened_as_in_a_join(spark):
    probe_df = spark.createDataFrame([(None,), (-7,), (2**40,)], "id long")
    build_df = spark.createDataFrame([(None,), (-7,), (-7,)], "id int")
    match_by_key = dict(
        to_tuples(probe_df.select("id", may_match(probe_df, build_df, "id")))
    )
    assert match_by_key == {None: True, -7: True, 2**40: False}


def test_nothing_matches_an_empty_table(spark):
    df = spark.range(100).select(col("id").cast("string").cast("binary"))
    assert df.where(~may_match(df, df.limit(0), "id")).count() == 100
