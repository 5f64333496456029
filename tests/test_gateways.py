"""Tests for gateway nodes (dominators), checked by removing each node in turn."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from linkset.operators import gateways
from linkset.operators.gateways import gateway_nodes
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import EDGES, NULL_ENDPOINT_ROWS, MINI_GRAPH, shuffled_node_ids

LINKS = "src long, dst long"


def test_only_nodes_on_every_path_are_dominators(table):
    actual = gateway_nodes(
        table([*MINI_GRAPH, *NULL_ENDPOINT_ROWS, (50, 99, None)], EDGES), 60
    )
    expected = [(60, None, 7), (10, 60, 2), (20, 10, 0), (30, 10, 0)]
    assert_rows_equal(
        actual, [*expected, (40, 60, 3), (50, 40, 1), (70, 40, 0), (99, 50, 0)]
    )


@pytest.mark.parametrize("source, expected", [(None, []), (1, [(1, None, 0)])])
def test_source_with_no_reachable_nodes(table, source, expected):
    assert_rows_equal(gateway_nodes(table([(1, 1), (2, 1)], LINKS), source), expected)


def test_dominators_of_random_trees_with_non_tree_edges(table, configure):
    configure({"spark.linkset.hotKeyRows": 50})
    rng, links = random.Random(1), []
    for root in range(1, 1_800, 30):
        nodes = range(root, root + 30)
        links += [(0, root)] + [
            (max(root, n - rng.randrange(1, 5)), n) for n in nodes[1:]
        ]
        links += [
            (rng.choice(nodes), rng.choice(nodes)) for _ in range(rng.randrange(12))
        ]
    assert_rows_equal(
        gateway_nodes(table(links, LINKS), 0), brute_force.gateways(links, 0)
    )


def test_join_count_is_logarithmic_in_path_length(table, monkeypatch):
    ids = shuffled_node_ids(900)
    left = ids[:300]
    right = ids[300:600]
    path = ids[600:]
    links = [*pairwise([0, *left, path[0]]), *pairwise([left[9], *right, path[99]])]
    links += [*pairwise(path), *pairwise(path[::-1])]
    original_counted, calls = gateways.counted, []
    monkeypatch.setattr(
        gateways, "counted", lambda *args: calls.append(1) or original_counted(*args)
    )
    assert_rows_equal(
        gateway_nodes(table(links, LINKS), 0), brute_force.gateways(links, 0)
    )
    assert len(calls) <= 5 * len(ids).bit_length()


def test_ancestor_traversal_skips_edges_into_nodes_reachable_from_two_branches(
    table, configure, monkeypatch
):
    configure({"spark.linkset.blockEdges": 1_000})
    rng = random.Random(2)
    links = [(0, n) for n in range(12)] + [(900, 205), (901, 900)]
    links += [(rng.randrange(200), rng.randrange(200)) for _ in range(1_200)]
    links += [
        (rng.randrange(n - 30, n + 2), n) for n in [*range(200, 280), *range(240, 260)]
    ]
    compute_lows = gateways._lows_by_side_edges
    edge_counts = []
    monkeypatch.setattr(
        gateways,
        "_lows_by_side_edges",
        lambda *args: edge_counts.append(args[2]) or compute_lows(*args),
    )
    assert_rows_equal(
        gateway_nodes(table(links, LINKS), 0), brute_force.gateways(links, 0)
    )
    assert sum(edge_counts) < len(links) / 4
