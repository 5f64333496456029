"""Reachability along directed edges. Edge weights are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.operators.components import label_connected_nodes
from linkset.operators.graph import graph_links, create_single_node_df
from linkset.operators.search import RouteGraph


def reachable_nodes(edges: DataFrame, source: int | None) -> DataFrame:
    """Return ``(node, hops)`` for the source and every node reachable from it.

    The result is empty if the source does not appear in any edge.
    """
    return _compute_min_hops(edges, create_single_node_df(edges.sparkSession, source))


def reachable_count(edges: DataFrame, source: int) -> DataFrame:
    """Count the nodes reachable from the source, excluding itself, as one ``n_reachable`` row."""
    reached = _compute_min_hops(
        edges, create_single_node_df(edges.sparkSession, source)
    )
    return reached.filter("hops > 0").agg(F.count("*").alias("n_reachable"))


def reach_counts(edges: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return ``(anchor, n_reachable, max_hops)`` for each distinct ``node`` in ``anchors``."""
    seeds = (
        anchors.filter("node IS NOT NULL")
        .selectExpr("node AS anchor", "node")
        .distinct()
    )
    return (
        _compute_min_hops(edges, seeds)
        .unionByName(seeds.withColumn("hops", F.lit(0)))
        .groupBy("anchor")
        .agg(
            F.expr("count_if(hops > 0) AS n_reachable"), F.max("hops").alias("max_hops")
        )
    )


def reach_zones(edges: DataFrame, hub: int | None) -> DataFrame:
    """Classify each node by its reachability to and from the hub, returning ``(node, zone)``.

    ``core`` nodes can reach the hub and are reachable from it, ``upstream`` nodes can only reach
    it, and ``downstream`` nodes are only reachable from it. The remaining nodes are ``attached``
    if they are in the hub's weakly connected component, and ``apart`` otherwise.
    """
    with RouteGraph.both_ways(
        graph_links(edges).withColumn("weight", F.lit(0.0))
    ) as graph:
        reached = graph.search(graph.node(hub))
    components = label_connected_nodes(edges)
    hub_component = (
        components.filter(F.col("node") == hub).agg(F.min("piece")).first()[0]
    )
    zone_expr = """CASE WHEN count(outward) = 2 THEN 'core' WHEN any(outward) THEN 'downstream'
                   WHEN count(outward) = 1 THEN 'upstream' WHEN any(attached) THEN 'attached'
                   ELSE 'apart' END AS zone"""
    return (
        components.select("node", (F.col("piece") == hub_component).alias("attached"))
        .unionByName(reached.select("node", "outward"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.expr(zone_expr))
    )


def earliest_reach_dates(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``(node, reached_on)``, the first date each node is reachable via edges loaded so far.

    ``edges`` must have a ``loaded_on`` column. ``start_nodes`` holds the nodes already known to be
    reached, with their ``reached_on`` dates. Only nodes that appear in an edge are returned.
    """
    dated_edges = edges.selectExpr(
        "dst AS src", "src AS dst", "double(unix_date(loaded_on)) AS weight"
    )
    seeds = start_nodes.selectExpr("node", "double(unix_date(reached_on)) AS distance")
    with RouteGraph(dated_edges, bottleneck=True) as graph:
        labels = graph.search(seeds)
    return labels.selectExpr("node", "date_from_unix_date(int(distance)) AS reached_on")


def _compute_min_hops(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for the seeds in the graph and every node reachable from them.

    Seed columns other than ``node`` identify independent searches.
    """
    search_keys = [name for name in seeds.columns if name != "node"]
    reversed_edges = graph_links(edges).selectExpr(
        "dst AS src", "src AS dst", "1D AS weight"
    )
    with RouteGraph(reversed_edges) as graph:
        labels = graph.search(seeds, search_by=search_keys)
    return labels.selectExpr(*search_keys, "node", "bigint(distance) AS hops")
