"""Tests for mean weights and structural summaries of edge tables."""

from __future__ import annotations

from datetime import UTC, date, datetime
from itertools import combinations

import pytest

from linkset.operators import graph, means
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import (
    EDGES,
    NULL_ENDPOINT_ROWS,
    MINI_GRAPH,
    INVALID_WEIGHT_ROWS,
    random_graph,
)


def test_means_include_all_rows_with_valid_weights(table):
    edges = table(
        [
            (1, 2, 1.0),
            (1, 2, 1.0),
            (2, 2, -5.0),
            *NULL_ENDPOINT_ROWS,
            *INVALID_WEIGHT_ROWS,
        ],
        EDGES,
    )
    assert_rows_equal(means.avg_in_weight(edges), [(2, -1.0), (1, 1.0)])
    assert_rows_equal(means.avg_out_weight(edges), [(1, 1.0), (2, -5.0), (777, 1.0)])
    assert_rows_equal(
        means.node_length_profile(edges), [(1, 0, 2, None, 1.0), (2, 3, 1, -1.0, -5.0)]
    )


def test_ranking_breaks_ties_by_node(table):
    ranked = means.rank_by_avg_out(table(MINI_GRAPH, EDGES)).collect()
    assert [row.node for row in ranked] == [20, 10, 30, 40, 80, 60, 50]


def test_edge_at_exactly_five_times_mean_is_not_flagged(table, tight_limits):
    at_threshold = [(n, 1, 0.0) for n in range(4)] + [(9, 1, 0.7)]
    above_threshold = [(n, 2, 1.0) for n in range(18)] + [(None, 2, 91.0)] * 2
    flagged = means.unusually_long_edges(table(at_threshold + above_threshold, EDGES))
    assert_rows_equal(flagged, [(None, 2, 91.0, 10.0)] * 2)


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_rolling_means_weight_edges_equally_and_use_utc_days(table, kind):
    tz = UTC if kind == "timestamp" else None
    observations = [(1, 0, 1.0), (1, 23, 3.0), (7, 0, 8.0), (8, 0, 2.0)]
    rows = [
        (1, 5, weight, datetime(2025, 3, day, hour, tzinfo=tz))
        for day, hour, weight in observations
    ]
    edges = table([*rows, (1, 5, 99.0, None)], f"{EDGES}, observed_at {kind}")
    expected = [(1, 2.0, 2), (7, 4.0, 3), (8, 5.0, 2)]
    assert_rows_equal(
        means.rolling_incoming_means(edges),
        [(5, date(2025, 3, day), *stats) for day, *stats in expected],
    )


def test_structural_summaries_ignore_null_endpoints(table):
    edges = table(
        [(1, 2, 3.0), (1, 2, 2.0), (2, 1, -1.0), (3, 3, None), *NULL_ENDPOINT_ROWS],
        EDGES,
    )
    assert_rows_equal(graph.graph_vertices(edges), [(1,), (2,), (3,)])
    assert_rows_equal(graph.degree_distribution(edges), [("in", 1, 3), ("out", 1, 3)])
    assert_rows_equal(graph.collapse_parallel_edges(edges), [(1, 2, 2.0, 2, False)])


def test_reverse_adjacency_includes_all_predecessors_of_hub(table, tight_limits):
    edges = random_graph(3) + [(7, 0, 1.0)] * 30
    expected = []
    for node in {dst for _, dst, _ in edges}:
        entries = sorted((src, weight) for src, dst, weight in edges if dst == node)
        expected += [
            (node, pos, *entry, len(entries)) for pos, entry in enumerate(entries)
        ]
    assert_rows_equal(
        graph.reverse_adjacency(table(edges + INVALID_WEIGHT_ROWS, EDGES)), expected
    )


def test_triangle_counts_are_exact_for_hubs(table, tight_limits):
    edges = random_graph(4, n_nodes=30, n_edges=200) + INVALID_WEIGHT_ROWS
    non_loop_edges = [edge for edge in edges if edge[0] != edge[1]]
    adjacency = brute_force.successors(
        non_loop_edges + brute_force.reverse_edges(non_loop_edges)
    )
    expected = []
    for node, neighbours in adjacency.items():
        is_triangle = [b in adjacency[a] for a, b in combinations(neighbours, 2)]
        expected.append(
            (
                node,
                len(neighbours),
                sum(is_triangle),
                sum(is_triangle) / max(len(is_triangle), 1),
            )
        )
    assert_rows_equal(
        graph.triangle_counts(table(edges + NULL_ENDPOINT_ROWS, EDGES)), expected
    )
