"""Tests for graphs that are searched in both directions."""

from __future__ import annotations

from linkset.operators.search import RouteGraph
from tests.samples import EDGES
from tests.shuffles import NO_AQE_NO_BROADCAST_CONF, record_shuffled_rows


def test_parallel_edge_deduplication_shuffles_each_edge_once(
    spark, table, configure, monkeypatch
):
    configure(NO_AQE_NO_BROADCAST_CONF)
    shuffle_counts = record_shuffled_rows("checkpoint", spark, monkeypatch)
    with RouteGraph.both_ways(
        table([(n, n + 1, 1.0) for n in range(50)], EDGES)
    ) as graph:
        assert (shuffle_counts[0], graph.n_edges) == (50, 100)
