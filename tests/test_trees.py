"""Test pointer jumping on a skewed forest where many nodes share the same ancestors."""

from __future__ import annotations

import pytest

from linkset.operators.trees import route_paths, aggregate_subtrees
from linkset.session import HOT_KEY_ROWS
from tests.comparison import assert_rows_equal
from tests.shuffles import NO_AQE_NO_BROADCAST_CONF, record_shuffled_rows

N_NODES = 30_000


@pytest.fixture
def broom(spark, configure):
    """Return a broom graph: a path of nodes 0 to 5, with all other nodes as children of node 5."""
    configure({**NO_AQE_NO_BROADCAST_CONF, HOT_KEY_ROWS.key: 10_000})
    route_exprs = (
        "least(id, 6) AS hops",
        "least(greatest(id - 1, 0), 5) AS via",
        "0D AS distance",
    )
    return spark.range(N_NODES).selectExpr("id AS node", *route_exprs, "1L AS n")


def test_route_paths_does_not_recompute_joins(spark, broom, monkeypatch):
    shuffled_row_counts = record_shuffled_rows("take", spark, monkeypatch)
    paths = route_paths(broom)
    assert 0 < max(shuffled_row_counts) < 100
    assert (
        paths.filter("node > 5 AND path = array(node, 5, 4, 3, 2, 1, 0)").count()
        == N_NODES - 6
    )


def test_aggregate_subtrees_does_not_recompute_joins(spark, broom, monkeypatch):
    shuffled_row_counts = record_shuffled_rows("take", spark, monkeypatch)
    totals = aggregate_subtrees(broom, n="sum")
    assert 0 < max(shuffled_row_counts) < 100
    assert_rows_equal(
        totals.filter("n > 1").select("node", "n"), [(n, N_NODES - n) for n in range(6)]
    )
