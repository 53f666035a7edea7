from pyspark.sql.functions import col, explode, lit, sequence, when

from hostlake.operators.copies import count_distinct_cpus, deduplicate_samples
from hostlake.operators.intervals import cpu_intervals
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import at, cpu, sample, make_samples_at_load


def test_intervals_are_independent_of_duplicate_count(spark):
    duplicated_df = cpu(spark, make_samples_at_load([10, 20]) * 2)
    num_copies = when(col("ts") == at(10), 10_000).otherwise(1)
    skewed_df = duplicated_df.withColumn(
        "copy", explode(sequence(lit(1), num_copies))
    ).drop("copy")
    assert (
        deduplicate_samples(duplicated_df).count()
        == deduplicate_samples(skewed_df).count()
        == 3
    )
    for df in (duplicated_df, skewed_df):
        assert_same_rows(
            to_tuples(cpu_intervals(df).select("ts", "busy")),
            [(at(10), 10), (at(20), 20)],
        )


def test_distinct_cpu_count_is_exact(spark):
    labels = [
        *map(str, range(130)),
        "all",
        "07",
        "+7",
        "7\n",
        "-1",
        "",
        "9" * 9,
        "9" * 30,
    ]
    df = cpu(spark, [sample(0, cpu=label) for label in labels * 2] + [sample(1)])
    assert_same_rows(
        to_tuples(count_distinct_cpus(df, "ts")), [(at(0), len(labels)), (at(1), 1)]
    )
