"""Tests for road closure detours, checked against a full search for each closure."""

from __future__ import annotations

from itertools import pairwise

import pytest

from linkset.operators import detours
from linkset.operators.detours import closure_detours
from linkset.plans import routes
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import (
    EDGES,
    NULL_ENDPOINT_ROWS,
    INVALID_WEIGHT_ROWS,
    random_graph,
    shuffled_node_ids,
)


def test_detour_can_pass_through_nodes_upstream_of_closure(table):
    edges = [
        (1, 0, 1.0),
        (1, 0, 2.0),
        (1, 1, 0.0),
        (2, 1, 1.0),
        (1, 2, 1.0),
        (2, 0, 5.0),
    ]
    edges += [
        (1, 3, 4.0),
        (3, 0, 4.0),
        (4, 3, 1.0),
        (3, 4, 1.0),
        (1, 9, 0.0),
        (4, 0, -1.0),
    ]
    actual = closure_detours(
        table(edges + NULL_ENDPOINT_ROWS + INVALID_WEIGHT_ROWS, EDGES), 0
    )
    assert_rows_equal(
        actual,
        [(1, 0, 1.0, 6.0), (2, 1, 2.0, 5.0), (3, 0, 4.0, None), (4, 3, 5.0, None)],
    )


def test_detours_match_brute_force_with_hub_and_cycle(table, tight_limits):
    cycle = [(a, b, 0.5) for a, b in pairwise([1, *range(800, 830), 1])]
    edges = random_graph(6) + cycle + brute_force.reverse_edges(cycle)
    assert_rows_equal(
        closure_detours(table(edges, EDGES), 1), brute_force.closure_detours(edges, 1)
    )


def test_paths_cycles_and_leaves_require_no_detour_search(table, monkeypatch):
    monkeypatch.delattr(detours, "_searched_losses")
    ids = shuffled_node_ids(200)
    path = ids[:40]
    cycle = ids[40:120]
    leaves = ids[120:]
    links = [*pairwise([0, *path]), *pairwise([0, *cycle, 0]), *zip(cycle, leaves)]
    edges = [(a, b, 1.5) for a, b in links] + [(b, a, 2.0) for a, b in links]
    assert_rows_equal(
        closure_detours(table(edges, EDGES), 0), brute_force.closure_detours(edges, 0)
    )


@pytest.mark.parametrize("target", [None, 7])
def test_null_or_unknown_target_returns_no_rows(table, target):
    assert_rows_equal(closure_detours(table([(1, 2, 1.0)], EDGES), target), [])
