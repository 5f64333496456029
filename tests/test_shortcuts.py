"""Tests that building two-hop shortcuts shuffles only narrow edge rows."""

from __future__ import annotations

from linkset.operators.shortcuts import ArcBuilder
from tests.comparison import assert_rows_equal
from tests.shuffles import NO_AQE_NO_BROADCAST_CONF, measure_shuffle


def test_building_shortcuts_shuffles_edges_instead_of_arcs(spark, configure):
    configure(NO_AQE_NO_BROADCAST_CONF)
    path_edges = spark.range(500).selectExpr(
        "id AS src", "id + 1 AS dst", "double(id) AS weight"
    )
    arcs = ArcBuilder((), bottleneck=False).stays_and_leaps(path_edges)
    assert measure_shuffle(arcs, "dataSize") <= 2 * 500 * 48
    two_hop_arcs = arcs.filter("span = 2").select(
        "src", "turn", "dst", "lead", "weight"
    )
    assert_rows_equal(
        two_hop_arcs, [(n, n + 1, n + 2, float(n), n + 1.0) for n in range(499)]
    )
