"""Test road network simplification, which contracts chains of pass-through nodes."""

from __future__ import annotations

import random
from itertools import pairwise, permutations

from linkset.operators.stretches import simplify_roads
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import EDGES, NULL_ENDPOINT_ROWS, INVALID_WEIGHT_ROWS, random_graph


def path_edges(*nodes: int) -> list[tuple]:
    return [(src, dst, 1.0) for src, dst in pairwise(nodes)]


def test_keeps_only_complete_paths_between_distinct_retained_nodes(table):
    bidirectional = (
        path_edges(1, 2, 3, 4) + path_edges(4, 3, 2, 1) + [(2, 3, -0.5), (2, 2, 1.0)]
    )
    attached_cycle = path_edges(4, 5, 6, 4)
    isolated_cycle = path_edges(10, 11, 12, 13, 10)
    converging = path_edges(20, 21, 22) + path_edges(24, 23, 22)
    anchored = path_edges(30, 31, 32, 33)
    edges = (
        bidirectional
        + attached_cycle
        + isolated_cycle
        + converging
        + anchored
        + NULL_ENDPOINT_ROWS
        + INVALID_WEIGHT_ROWS
    )
    actual = simplify_roads(
        table(edges, EDGES), table(zip([31, 31, None, 99]), "node long")
    )
    expected = [(1, 4, 1.5, 3, [1, 2, 3, 4]), (4, 1, 3.0, 3, [4, 3, 2, 1])]
    assert_rows_equal(
        actual, [*expected, (30, 31, 1.0, 1, [30, 31]), (31, 33, 2.0, 2, [31, 32, 33])]
    )


def test_contracts_long_chain_with_random_ids_to_single_edge(table):
    nodes = random.Random(3).sample(range(10**12), 2_000)
    actual = simplify_roads(table(path_edges(*nodes), EDGES), table([], "node long"))
    assert_rows_equal(actual, [(nodes[0], nodes[-1], 1_999.0, 1_999, nodes)])


def test_preserves_distances_between_retained_nodes(table, tight_limits):
    edges = random_graph(4, n_nodes=80)
    network = simplify_roads(table(edges, EDGES), table([], "node long"))
    simplified_edges = network.select("src", "dst", "weight").collect()
    trips = list(permutations(brute_force.get_nodes(simplified_edges), 2))
    assert len(simplified_edges) < len({edge[:2] for edge in edges})
    assert brute_force.trip_distances(
        simplified_edges, trips
    ) == brute_force.trip_distances(edges, trips)
