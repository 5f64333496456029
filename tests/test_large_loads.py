"""Tests for road loads and subtree aggregates on graphs larger than one block."""

from __future__ import annotations

from itertools import pairwise

import pytest

from linkset.operators.search import RouteGraph
from linkset.operators.trees import aggregate_subtrees
from linkset.session import BLOCK_EDGES
from tests.comparison import assert_rows_equal
from tests.samples import EDGES
from tests.shuffles import NO_AQE_NO_BROADCAST_CONF, record_shuffled_rows


@pytest.fixture(autouse=True)
def small_blocks(configure) -> None:
    configure({**NO_AQE_NO_BROADCAST_CONF, BLOCK_EDGES.key: 10})


def test_subtree_aggregation_does_not_shuffle_all_nodes_in_every_pass(
    spark, monkeypatch
):
    route_exprs = "id % 70 AS hops", "if(id % 70 = 0, id, id - 1) AS via", "1L AS n"
    forest = spark.range(1_400).selectExpr("id AS node", *route_exprs)
    shuffle_counts = record_shuffled_rows("checkpoint", spark, monkeypatch)
    totals = aggregate_subtrees(forest, n="sum")
    assert sum(shuffle_counts) < 15 * 1_400
    assert_rows_equal(
        totals.select("node", "n"), [(n, 70 - n % 70) for n in range(1_400)]
    )


def test_subtree_aggregation_follows_parent_pointers_regardless_of_depth(table):
    rows = [(n, max(n - 1 - n % 3, 0), n * n % 7 + min(n, 1), 1, n) for n in range(40)]
    sizes, max_ids = [1] * 40, list(range(40))
    for node, parent, *_ in reversed(rows[1:]):
        sizes[parent], max_ids[parent] = sizes[parent] + sizes[node], max(
            max_ids[parent], max_ids[node]
        )
    forest = table(rows, "node long, via long, hops long, n long, last long")
    expected = [(*row[:3], sizes[row[0]], max_ids[row[0]]) for row in rows]
    assert_rows_equal(aggregate_subtrees(forest, n="sum", last="max"), expected)


def test_candidate_labels_are_not_sent_back_to_parent(spark, table, monkeypatch):
    paths = [(0, *range(start, start + 3)) for start in range(1, 300, 3)]
    rows = [
        (*edge, 0.0)
        for path in paths
        for link in pairwise(path)
        for edge in (link, link[::-1])
    ]
    with RouteGraph(table(rows, EDGES)) as graph:
        shuffle_counts = record_shuffled_rows("checkpoint", spark, monkeypatch)
        actual = graph.search(graph.node(0), routes=True).select("node", "via")
    assert sum(shuffle_counts) < 330
    assert_rows_equal(
        actual, [(0, 0), *(link[::-1] for path in paths for link in pairwise(path))]
    )
