"""Property-based tests for the per-block kernels, run on small graphs without Spark."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkset.operators import kernels
from tests import brute_force

property_test_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def graphs(least_weight: int) -> st.SearchStrategy[list[tuple]]:
    node = st.integers(-2, 6)
    return st.lists(
        st.tuples(node, node, st.integers(least_weight, 4).map(float)), min_size=1
    )


def edge_table(edges: list[tuple]) -> pa.Table:
    return pa.table(dict(zip(("src", "dst", "weight"), zip(*edges))))


def label_components(assignments: list[dict]) -> list[tuple]:
    members_by_node = {
        row["node"]: [
            other["node"] for other in assignments if other["piece"] == row["piece"]
        ]
        for row in assignments
    }
    return sorted(
        (node, min(members), len(members)) for node, members in members_by_node.items()
    )


@property_test_settings
@given(graphs(least_weight=0))
def test_component_labels_match_brute_force(edges):
    (weak,) = kernels.label_weak_components(edge_table(edges), seed=len(edges))
    strong = kernels.label_strong_components(edge_table(edges))
    assert label_components(weak.to_pylist()) == sorted(
        brute_force.weak_components(edges)
    )
    assert label_components(strong.to_pylist()) == sorted(
        brute_force.strong_components(edges)
    )


@property_test_settings
@given(graphs(least_weight=-2), st.integers(1, 40))
def test_safe_links_belong_to_spanning_forest(edges, block_size):
    arcs = sorted(edges + brute_force.reverse_edges(edges))
    table = edge_table(arcs)
    for column_name, agg_fn in ("node1", min), ("node2", max):
        table = table.append_column(
            column_name, pa.array([agg_fn(arc[:2]) for arc in arcs])
        )
    is_single_block = len(arcs) <= block_size
    batches = kernels.map_blocks(
        lambda block: kernels.find_safe_links(block, is_single_block),
        block_size,
        table.to_batches(7),
    )
    actual = {
        (r["node1"], r["node2"], r["weight"])
        for batch in batches
        for r in batch.to_pylist()
    }
    forest = set(brute_force.spanning_forest(edges))
    assert actual == forest if is_single_block else actual <= forest
