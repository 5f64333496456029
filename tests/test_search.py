"""Tests for the frontier joins used by all searches, checked against Dijkstra and Bellman-Ford."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from linkset.operators import search
from linkset.operators.paths import shortest_paths_to
from linkset.operators.search import NegativeCycleError, RouteGraph
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import EDGES, shuffled_node_ids


@pytest.fixture
def early_bypasses(monkeypatch):
    monkeypatch.setattr(search, "PLAIN_STEPS", 1)


def record_step_plans(monkeypatch) -> list[str]:
    """Patch ``search.measure`` and return a list that records each step's physical plan."""
    plans, original_measure = [], search.measure

    def measure_spy(df, **aggregates):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_measure(df, **aggregates)

    monkeypatch.setattr(search, "measure", measure_spy)
    return plans


def bidirectional_edges(links, weight: float) -> list[tuple]:
    return [edge for a, b in links for edge in ((a, b, weight), (b, a, weight))]


def test_grouped_shortest_paths_with_negative_weights(table):
    rng, rows, expected = random.Random(1), [], []
    for graph_id in range(400):
        edges = [
            (*rng.choices(range(-2, 7), k=2), rng.randint(-1, 4) / 2) for _ in range(16)
        ]
        if 0 in brute_force.get_nodes(edges) and not brute_force.has_negative_cycle(
            edges, 0
        ):
            rows += [(graph_id, *edge) for edge in edges]
            routes = brute_force.shortest_paths(edges, 0)
            expected += [(graph_id, node, *route) for node, route in routes.items()]
    assert_rows_equal(
        shortest_paths_to(table(rows, f"graph int, {EDGES}"), 0, by=["graph"]), expected
    )


def test_long_path_with_random_ids_converges_in_few_steps(table, early_bypasses):
    ids = shuffled_node_ids(20_000)
    with RouteGraph(table(bidirectional_edges(pairwise(ids), 0.1), EDGES)) as graph:
        for n_steps, step in enumerate(graph.steps(graph.node(ids[0])), 1):
            assert n_steps <= 12
    assert_rows_equal(
        step.labels, [(node, position / 10) for position, node in enumerate(ids)]
    )


def test_shortcuts_preserve_routes_on_ladder_graph_with_ties(table, early_bypasses):
    ids = shuffled_node_ids(300)
    rng = random.Random(2)
    rail_edges = [
        (a, b, rng.randint(1, 3) / 10)
        for a, b, _ in bidirectional_edges(zip(ids, ids[2:]), 0)
    ]
    edges = rail_edges + bidirectional_edges(zip(ids[::2], ids[1::2]), 0.0)
    expected = brute_force.shortest_paths(edges, ids[0])
    actual = shortest_paths_to(table(edges, EDGES), ids[0], max_steps=8)
    assert_rows_equal(actual, [(node, *route) for node, route in expected.items()])


def test_detects_long_negative_cycle_using_shortcuts(table, early_bypasses):
    ids = shuffled_node_ids(1_000)
    cycle = [(a, b, 0.1) for a, b in pairwise(ids)] + [(ids[-1], ids[0], -100.0)]
    with pytest.raises(NegativeCycleError):
        shortest_paths_to(table(cycle, EDGES), ids[0], max_steps=12)


def test_search_raises_when_max_steps_exceeded(table):
    with pytest.raises(RuntimeError, match="after 1 steps"):
        shortest_paths_to(
            table(bidirectional_edges(pairwise(range(99)), 1.0), EDGES), 0, max_steps=1
        )


def test_step_runs_in_jvm_without_shuffling_edges(table, tight_limits, monkeypatch):
    with RouteGraph(
        table(bidirectional_edges(pairwise(range(24)), 1.0), EDGES)
    ) as graph:
        plans = record_step_plans(monkeypatch)
        graph.search(graph.node(0))
    assert len(plans) == 2
    for plan in plans:
        assert plan.count("InMemoryTableScan") == search.HOPS_PER_STEP
        assert not any(
            keyword in plan for keyword in ("Python", "Arrow", "Pandas", "NestedLoop")
        )


def get_last_plan_after_searches(table, monkeypatch) -> str:
    seeds = table([(0, 1), (23, 2), (5, None)], "node long, name long")
    with RouteGraph(
        table(bidirectional_edges(pairwise(range(24)), 1.0), EDGES)
    ) as graph:
        plans = record_step_plans(monkeypatch)
        actual = graph.search(seeds, search_by=["name"])
    seed_rows = seeds.collect()
    assert_rows_equal(
        actual,
        [
            (name, n, float(abs(n - seed)))
            for seed, name in seed_rows
            for n in range(24)
        ],
    )
    return plans[-1]


def test_searches_over_broadcast_edges_shuffle_once_per_step(
    table, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert (
        get_last_plan_after_searches(table, monkeypatch).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_searches_over_large_graph_are_partitioned_by_node(
    table, tight_limits, monkeypatch
):
    plan = get_last_plan_after_searches(table, monkeypatch)
    assert plan.count("Exchange hashpartitioning(src") == search.HOPS_PER_STEP
    assert "hashpartitioning(name" not in plan


def test_search_over_multiple_graphs_shuffles_labels_once_per_hop(
    table, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    with RouteGraph.both_ways(
        table(bidirectional_edges(pairwise(range(24)), 1.0), EDGES)
    ) as graph:
        plans = record_step_plans(monkeypatch)
        actual = graph.search(graph.node(0))
    assert plans[-1].count("Exchange hashpartitioning(src") == search.HOPS_PER_STEP
    assert "hashpartitioning(coalesce" not in plans[-1]
    assert_rows_equal(
        actual, [(outward, n, float(n)) for outward in (False, True) for n in range(24)]
    )


def test_search_preserves_session_config(spark, table, configure):
    configure({"spark.sql.constraintPropagation.enabled": "true"})
    conf_before = spark.conf.getAll
    with RouteGraph(table([(1, 0, 1.0)], EDGES)) as graph:
        assert_rows_equal(graph.search(graph.node(0)), [(0, 0.0), (1, 1.0)])
    assert spark.conf.getAll == conf_before
