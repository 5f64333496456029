"""Tests for resuming a search on a graph larger than one block."""

from __future__ import annotations

from itertools import pairwise

from linkset.jobs.restart import resumable_shortest_paths
from linkset.session import BLOCK_EDGES
from linkset.sources.store import Store
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import EDGES
from tests.shuffles import NO_AQE_NO_BROADCAST_CONF, record_shuffled_rows


def test_saved_labels_are_not_shuffled_at_every_hop(
    spark, table, configure, tmp_path, monkeypatch
):
    configure({**NO_AQE_NO_BROADCAST_CONF, BLOCK_EDGES.key: 10})
    rows = [(b, a, 1.0) for a, b in pairwise(range(21))] + [
        (n, 0, -0.5) for n in range(100, 400)
    ]
    edges = table(rows, EDGES)
    store_path = str(tmp_path / "search")
    assert (
        resumable_shortest_paths(Store(spark, store_path), edges, 0, stop_after=1)
        is None
    )
    shuffle_counts = record_shuffled_rows("checkpoint", spark, monkeypatch)
    actual = resumable_shortest_paths(Store(spark, store_path), edges, 0)
    assert sum(n < 5 for n in shuffle_counts) >= 6
    expected = brute_force.shortest_paths(rows, 0)
    assert_rows_equal(actual, [(node, *route) for node, route in expected.items()])
