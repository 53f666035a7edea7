"""Tests for URL allow and block rules. All hosts and paths are synthetic."""

import re
from itertools import product
from random import Random

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, spark_partition_id

from hostlake.llm.prefix_join import join_prefixes
from hostlake.llm.queries import URL_RULES, page_verdicts
from hostlake.llm.url_rules import RULES_SCHEMA, drop_blocked, apply_url_rules
from hostlake.session import ScratchSpace
from hostlake.sql_specs import load_sql_spec
from tests.comparing import assert_same_rows, assert_same_table, to_tuples
from tests.llm.corpora import table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "http://",
        "http://net",
        "http://net/",
        "http://a.net?x=/",
        "http://a.net#/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/1",
        "http://example.net/EN/",
        "http://badexample.net/en/",
        "http://example.net./en/",
    ),
    *(
        "http://example.net:80/en/",
        "http://u@example.com/de/",
        "x://É.org/fr/é\n#y",
        "a://b://c.net/",
        "://.net//",
    ),
    "http://" + "a." * 20_000 + "example.com/de/" + "x" * 1_000_000,
]


def reference_verdict(url, rules, default="allow"):
    without_scheme = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", without_scheme)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matches = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if (rule_host in ("", host) or host.endswith(f".{rule_host}"))
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matches, default=(default, None))
    return host, path, rule, verdict


def collect_verdicts(spark, urls, rules, **options):
    result_df = apply_url_rules(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, enumerate(urls))),
        table(spark, RULES_SCHEMA, rules),
        **options,
    )
    return [
        row[1:]
        for row in sorted(
            to_tuples(result_df.select("page_id", "host", "path", "rule", "verdict"))
        )
    ]


def test_many_nested_rules_match_brute_force(spark):
    random = Random(2)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3, 4)
        for labels in product(["a", "ab", "a-b"], repeat=depth)
    ]
    paths = [
        "/" + "".join(parts)
        for depth in range(4)
        for parts in product(["x", "/", "é", "x" * 300], repeat=depth)
    ]
    rules = [
        (
            random.choice(hosts),
            random.choice(["", *paths]),
            random.choice(["allow", "block"]),
        )
        for _ in range(900)
    ]
    rules += [
        ("", "/é", "block"),
        ("a.a", "/x", "allow"),
        ("a.a", "/x", "block"),
        ("a", "/xxx", "allow"),
    ]
    urls = [
        f"http://{random.choice(['a.a', *random.choices(hosts, k=2)])}{random.choice(paths)}"
        for _ in range(3000)
    ]
    urls += ["http://a.a/xxx", "http://other/é", "http://other/"]
    assert collect_verdicts(spark, urls, rules, default="block") == [
        reference_verdict(url, rules, "block") for url in urls
    ]


def test_page_verdicts_match_sql_spec_and_brute_force_on_sample_and_edge_case_urls(
    spark, small_fleet, tmp_path
):
    pages_df = spark.read.parquet(f"{small_fleet}/pages.parquet").select(
        "page_id", "url"
    )
    pages_df = pages_df.union(
        table(spark, PAGES_SCHEMA, [(None, url) for url in EDGE_CASE_URLS * 2])
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = page_verdicts(spark, str(tmp_path)).toArrow()
    assert_same_rows(
        to_tuples(actual),
        [
            (page_id, *reference_verdict(url, URL_RULES))
            for page_id, url in to_tuples(pages_df)
        ],
    )
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / "pages.parquet/*.parquet")).create_view(
            "pages"
        )
        assert_same_table(
            actual, connection.sql(load_sql_spec("page_verdicts")).to_arrow_table()
        )


def test_hot_key_is_distributed_across_partitions(spark):
    probes_df = spark.range(40_000).select(
        lit("com.hot.").alias("key"), col("id").alias("probe")
    )
    prefixes_df = table(
        spark,
        "key string, match long",
        [("com.", 1), ("com.hot.", 2), ("com.hot.x", 3), ("co.", 4)],
    )
    with ScratchSpace() as scratch:
        partition_sizes = dict(
            to_tuples(
                join_prefixes(probes_df, prefixes_df, scratch)
                .groupBy(spark_partition_id())
                .count()
            )
        )
    assert (
        sum(partition_sizes.values()) == 80_000
        and max(partition_sizes.values()) < 20_000
    )


def test_edge_case_rules_and_empty_tables(spark):
    rules = [
        ("A.example", None, "block"),
        (None, "/", "block"),
        ("b.example", "/", None),
        ("b/c", "", "block"),
    ]
    actual = collect_verdicts(spark, ["http://a.example", "http://b.example/"], rules)
    assert [row[2:] for row in actual] == [("a.example", "block"), (None, "allow")]
    assert collect_verdicts(spark, [], []) == []
    with pytest.raises(PySparkException, match="allow or block, not deny"):
        collect_verdicts(spark, [], [("a", "/", "deny")])


@pytest.mark.parametrize(("default", "kept"), [("allow", [1, 2, 3]), ("block", [1])])
def test_drops_blocked_pages_and_preserves_columns(spark, default, kept):
    urls = ["http://a.net/", "http://example.net/en/", "http://example.edu/", None]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, enumerate(urls))
    ).selectExpr("*", "0 AS host", "0 AS exception")
    allowed_df = drop_blocked(pages_df, table(spark, RULES_SCHEMA, URL_RULES), default)
    assert (
        allowed_df.columns == pages_df.columns
        and sorted(row[0] for row in to_tuples(allowed_df)) == kept
    )
