"""Tests for the graph operators against brute-force reference implementations."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import shiftright

from hostlake.operators.graphs import (
    DAMPING,
    connected_components_by_link,
    page_rank,
    find_roots,
)
from hostlake.operators.ordering import Ordering
from hostlake.plans.fleet.causes import rank_error_origins
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import make_df, journal, make_journal_record


def test_connected_components_span_long_chains(spark):
    rng = Random(3)
    chain = [f"chain-{number}" for number in rng.sample(range(3000), 3000)]
    star = [f"star-{number}" for number in range(40)]
    memberships = [
        (node, link) for index, node in enumerate(chain) for link in (index, index + 1)
    ]
    memberships += [(node, -1) for node in star] + [
        ("x", -2),
        ("y", -2),
        ("y", -2),
        ("alone", -3),
    ]
    memberships += [("x", None), ("alone", None)]

    components_df = connected_components_by_link(
        make_df(spark, "node string, link long", memberships), ["link"]
    )
    components = {}
    for node, component_id in to_tuples(components_df):
        components.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        sorted(chain),
        sorted(star),
        ["x", "y"],
    ]
    assert all(
        component_id == min(members) for component_id, members in components.items()
    )


@pytest.mark.parametrize("block_bits", [3, 16])
def test_find_roots_returns_root_and_depth(spark, block_bits):
    rng, base = Random(5), 2**60
    parents = {base: None}
    for node in range(base + 1, base + 150):
        parents[node] = rng.choices(
            [node - 1, rng.choice(list(parents)), None], [20, 4, 1]
        )[0]

    def walk_to_root(node):
        return (
            (node, 0)
            if parents[node] is None
            else (lambda root, depth: (root, depth + 1))(*walk_to_root(parents[node]))
        )

    forest_df = make_df(
        spark,
        "key string, node long, parent long",
        [("k", *edge) for edge in parents.items()],
    )
    roots_df = find_roots(
        forest_df, Ordering(["key"], "node", shiftright("node", block_bits))
    )
    assert_same_rows(
        to_tuples(roots_df), [("k", node, *walk_to_root(node)) for node in parents]
    )


def reference_ranks(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - DAMPING * transitions.T,
        np.full(len(nodes), (1 - DAMPING) / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def test_page_rank_solves_the_linear_system(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "c", 2),
        ("c", "a", 1),
        ("c", "sink", 4),
        ("source", "a", 1),
    ]
    edges += [(f"chain-{number}", f"chain-{number + 1}", 1) for number in range(30)]
    ranks_df = page_rank(
        make_df(spark, "node string, other string, weight long", edges)
    )
    assert dict(to_tuples(ranks_df.select("node", "score"))) == pytest.approx(
        reference_ranks(edges), abs=1e-12
    )


def test_errors_are_attributed_to_preceding_failed_unit(spark):
    errors = [
        (0, "db"),
        (30, "api"),
        (31, None),
        (32, "api"),
        (33, "web"),
        (64, "db"),
        (60, "api"),
        (61, "db"),
    ]
    rows = [
        make_journal_record(65_534 + index, seconds, priority=3, systemd_unit=unit)
        for index, (seconds, unit) in enumerate(errors)
    ]
    rows += [rows[1], make_journal_record(70_000, 62, priority=6, systemd_unit="quiet")]
    scores = reference_ranks([("api", "db", 1), ("web", "api", 1), ("db", "api", 1)])
    assert_same_rows(
        to_tuples(rank_error_origins(journal(spark, rows))),
        [
            ("api", 2, 1, scores["api"]),
            ("db", 1, 1, scores["db"]),
            ("web", 0, 1, scores["web"]),
        ],
    )
