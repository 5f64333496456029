"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from linkset.operators import minhash
from linkset.operators.graph import graph_links, graph_vertices
from linkset.sources.tables import load_table
from tests import brute_force
from tests.comparison import assert_rows_equal, connect
from tests.samples import SETS, random_sets


@pytest.fixture(scope="module")
def links(spark, medium_data) -> list[tuple]:
    return graph_links(load_table(spark, medium_data, "graph_edges")).collect()


@pytest.fixture(scope="module")
def nodes_by_hops(links) -> dict[int, Counter]:
    successors = brute_force.successors(links)
    return {
        node: Counter(brute_force.hops_from(successors, node).values())
        for node in brute_force.get_nodes(links)
    }


def test_minhash_handles_split_sets_and_skewed_buckets(table, tight_limits):
    rows = random_sets(14)
    actual = minhash.approximate_similarity_join(table(rows, SETS), 0.8, recall=0.99999)
    assert_rows_equal(actual, brute_force.similar_pairs(rows, 0.8))


def assert_betweenness(estimates: list[tuple], links: list[tuple]) -> None:
    exact = brute_force.betweenness(links)
    assert sorted(node for node, _ in estimates) == sorted(exact)
    for node, estimate in estimates:
        assert abs(estimate - exact[node]) <= (
            0.01 + exact[node] / 5 if exact[node] else 0
        )


PATH_GRAPHS = [
    (100 * path_id + n, 100 * path_id + n + 1)
    for path_id in range(40)
    for n in range(99)
]
GRID = [
    (n, n + step) for n in range(1_600) for step in (1, 40) if n % 40 < 39 and n < 1_560
]


def test_only_skewed_minhash_buckets_use_tiled_join(table, configure, monkeypatch):
    configure({"spark.linkset.tileRows": 6})
    rows = [(n, [*range(30), 100 + n]) for n in range(10)]
    rows += [(n, [*range(n // 2 * 100, n // 2 * 100 + 20), -n]) for n in range(10, 90)]
    original_tiled_join = minhash.tiled_join
    tiled_ids = set()

    def tiled_join_spy(left, right, on):
        tiled_ids.update(row.rid1 for row in left.collect())
        return original_tiled_join(left, right, on)

    monkeypatch.setattr(minhash, "tiled_join", tiled_join_spy)
    actual = minhash.approximate_similarity_join(table(rows, SETS), 0.5)
    assert_rows_equal(actual, brute_force.similar_pairs(rows, 0.5))
    assert tiled_ids == set(range(10))
