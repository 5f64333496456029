"""Tests for reachability, components, spanning forests and bridges against brute-force results."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from linkset.operators import components, forests, reach
from linkset.operators.graph import graph_links
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import EDGES, NULL_ENDPOINT_ROWS, INVALID_WEIGHT_ROWS, random_graph

ISOLATED_COMPONENT = [(900, 901, 1.0), (901, 900, 1.0), (901, 902, 1.0)]
VALID_WEIGHT_EDGES = random_graph(9, n_nodes=70) + ISOLATED_COMPONENT
GRAPH = VALID_WEIGHT_EDGES + INVALID_WEIGHT_ROWS
SUCCESSORS = brute_force.successors(GRAPH)


@pytest.fixture
def edges(table, tight_limits):
    return table(GRAPH + NULL_ENDPOINT_ROWS, EDGES)


def test_reachable_nodes_have_minimum_hop_counts(edges):
    assert_rows_equal(
        reach.reachable_nodes(edges, 0), brute_force.hops_from(SUCCESSORS, 0).items()
    )


@pytest.mark.parametrize(
    ("source", "expected"), [(902, [(902, 0)]), (777, []), (None, [])]
)
def test_source_is_included_only_if_in_graph(edges, source, expected):
    assert_rows_equal(reach.reachable_nodes(edges, source), expected)


def test_deep_graph_is_fully_traversed(table):
    cycle_df = table([(a, b, 1.0) for a, b in pairwise([*range(100), 0])], EDGES)
    assert_rows_equal(
        reach.reachable_nodes(cycle_df, 0), [(node, node) for node in range(100)]
    )
    counts = reach.reach_counts(cycle_df, table(zip([0, 1]), "node long"))
    assert_rows_equal(counts, [(0, 99, 99), (1, 99, 99)])


def test_reach_counts_include_every_anchor(table, edges):
    anchors = [0, 0, 900, 902, 999, 12345]
    hops_by_anchor = {
        anchor: brute_force.hops_from(SUCCESSORS, anchor) for anchor in anchors
    }
    expected = [
        (anchor, len(hops) - 1, max(hops.values()))
        for anchor, hops in hops_by_anchor.items()
    ]
    assert_rows_equal(
        reach.reach_counts(edges, table(zip([*anchors, None]), "node long")), expected
    )


def test_reach_zones_classify_nodes_relative_to_hub(edges):
    upstream = brute_force.hops_from(
        brute_force.successors(brute_force.reverse_edges(GRAPH)), 0
    )
    downstream = brute_force.hops_from(SUCCESSORS, 0)
    zones = {
        node: "attached" if brute_force.is_connected(GRAPH, 0, node) else "apart"
        for node in brute_force.get_nodes(GRAPH)
    }
    zones |= dict.fromkeys(upstream, "upstream") | dict.fromkeys(
        downstream, "downstream"
    )
    zones |= dict.fromkeys(upstream.keys() & downstream.keys(), "core")
    assert len(set(zones.values())) == 5
    assert_rows_equal(reach.reach_zones(edges, 0), zones.items())


def test_weak_components_of_long_paths_with_random_ids(table, tight_limits):
    ids = random.Random(10).sample(range(1_000, 9_000), 240)
    rows = GRAPH + [
        (a, b, 1.0) for path in (ids[:200], ids[200:]) for a, b in pairwise(path)
    ]
    actual = components.weak_components(table(rows + NULL_ENDPOINT_ROWS, EDGES))
    assert_rows_equal(actual, brute_force.weak_components(rows))


def test_strong_components_when_reachability_classes_exceed_block_size(
    table, tight_limits
):
    linked_cycles = [
        [2_000 + 3 * i + offset for offset in (0, 1, 2, 0, 3)] for i in range(12)
    ]
    rows = [
        *GRAPH,
        (0, 2_000, 1.0),
        *((a, b, 1.0) for cycle in linked_cycles for a, b in pairwise(cycle)),
    ]
    rows += [(2_036 + a, 2_036 + b, 1.0) for a in range(4) for b in range(4)]
    actual = components.strong_components(table(rows + NULL_ENDPOINT_ROWS, EDGES))
    assert_rows_equal(actual, brute_force.strong_components(rows))


def test_spanning_forest_matches_brute_force(table, tight_limits):
    rows = [*VALID_WEIGHT_EDGES, (5, 6, -2.0), (8, 9, -0.0)]
    actual = forests.spanning_forest(
        table(rows + INVALID_WEIGHT_ROWS + NULL_ENDPOINT_ROWS, EDGES)
    )
    assert_rows_equal(actual, brute_force.spanning_forest(rows))


def test_bridges(edges):
    assert_rows_equal(forests.bridges(edges), brute_force.bridges(GRAPH))


def test_hub_component_is_excluded_from_multi_source_search(
    table, configure, monkeypatch
):
    configure({"spark.linkset.blockEdges": 200})
    star_edges = [(a, b, 1.0) for n in range(1, 120) for a, b in ((0, n), (n, 0))]
    rows = [*star_edges, *ISOLATED_COMPONENT, (5, 900, 1.0), (800, 7, 1.0)]
    original_reach_classes = components._reach_classes
    link_counts = []

    def reach_classes_spy(links, attempt):
        link_counts.append(links.count())
        return original_reach_classes(links, attempt)

    monkeypatch.setattr(components, "_reach_classes", reach_classes_spy)
    actual = components.strong_components(table(rows, EDGES))
    assert_rows_equal(actual, brute_force.strong_components(rows))
    assert link_counts == [len(ISOLATED_COMPONENT)]
