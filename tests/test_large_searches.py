"""Tests for searches on graphs larger than one block, where existing labels are not reshuffled."""

from __future__ import annotations

from itertools import pairwise

import pytest

from linkset.operators.paths import shortest_paths_to
from linkset.operators.search import NegativeCycleError, RouteGraph
from linkset.session import BLOCK_EDGES
from tests.comparison import assert_rows_equal
from tests.samples import EDGES
from tests.shuffles import NO_AQE_NO_BROADCAST_CONF, record_shuffled_rows

PATH_GRAPH = [
    edge for a, b in pairwise(range(40)) for edge in ((a, b, 1.0), (b, a, 1.0))
]


@pytest.fixture(autouse=True)
def small_blocks(configure) -> None:
    configure({**NO_AQE_NO_BROADCAST_CONF, BLOCK_EDGES.key: 10})


def test_only_candidate_labels_are_shuffled(spark, table, monkeypatch):
    with RouteGraph(table(PATH_GRAPH, EDGES)) as graph:
        shuffle_counts = record_shuffled_rows("checkpoint", spark, monkeypatch)
        actual = graph.search(graph.node(20), routes=True).select(
            "node", "distance", "hops"
        )
    assert sum(shuffle_counts) < 1.5 * len(PATH_GRAPH)
    assert_rows_equal(actual, [(n, float(abs(n - 20)), abs(n - 20)) for n in range(40)])


def test_null_search_key_is_allowed_and_unknown_seeds_are_ignored(table):
    seeds = table([(19, None), (20, 1), (99, 2)], "node long, name long")
    with RouteGraph(table(PATH_GRAPH, EDGES)) as graph:
        actual = graph.search(seeds, search_by=["name"])
    valid_seeds = {None: 19, 1: 20}.items()
    assert_rows_equal(
        actual,
        [
            (name, n, float(abs(n - seed)))
            for name, seed in valid_seeds
            for n in range(40)
        ],
    )


def test_detects_negative_cycle(table):
    with pytest.raises(NegativeCycleError):
        shortest_paths_to(table([*PATH_GRAPH, (2, 3, -1.5)], EDGES), 0)
