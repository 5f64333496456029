"""Tests for path reconstruction in forests larger than one block."""

from __future__ import annotations

import pytest

from linkset.operators.search import NegativeCycleError
from linkset.operators.trees import route_paths
from linkset.session import BLOCK_EDGES
from tests.comparison import assert_rows_equal
from tests.shuffles import (
    NO_AQE_NO_BROADCAST_CONF,
    measure_shuffle,
    record_shuffled_rows,
)

FOREST = "graph long, node long, via long, hops long, distance double"


@pytest.fixture(autouse=True)
def small_blocks(configure) -> None:
    configure({**NO_AQE_NO_BROADCAST_CONF, BLOCK_EDGES.key: 10})


def test_path_reconstruction_does_not_shuffle_all_nodes_in_every_pass(
    spark, monkeypatch
):
    route_exprs = (
        "id % 70 AS hops",
        "if(id % 70 = 0, id, id - 1) AS via",
        "0D AS distance",
    )
    forest = spark.range(1_400).selectExpr("id AS node", *route_exprs)
    shuffle_counts = record_shuffled_rows("checkpoint", spark, monkeypatch)
    paths = route_paths(forest)
    assert measure_shuffle(paths) + sum(shuffle_counts) < 11 * 1_400
    assert_rows_equal(
        paths, [(n, 0.0, list(range(n, n - n % 70 - 1, -1))) for n in range(1_400)]
    )


def test_paths_follow_parent_pointers_regardless_of_depth(table):
    depth_fns = {
        0: lambda n: n,
        1: lambda n: 2 * n,
        2: lambda n: min(n, 1),
        3: lambda n: n * n,
    }
    rows = [
        (g, n, max(n - 1, 0), depth_fn(n), 0.5)
        for g, depth_fn in depth_fns.items()
        for n in range(14)
    ]
    expected = [(g, n, 0.5, list(range(n, -1, -1))) for g, n, *_ in rows]
    assert_rows_equal(route_paths(table(rows, FOREST), ["graph"]), expected)


def test_cyclic_parent_pointers_raise_negative_cycle_error(table):
    with pytest.raises(NegativeCycleError):
        route_paths(
            table([(0, n, (n - 1) % 12, n + 1, 0.0) for n in range(12)], FOREST)
        )
