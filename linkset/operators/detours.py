"""Replacement paths: each node's detour when the first edge of its shortest path is closed.

A closure affects only the node's subtree in the shortest-path tree, so a detour search can stop at
the first node outside that subtree. Nodes are numbered so that each subtree is an interval, and
each edge is weighted by its *loss* (reduced cost): the distance it adds to the path to the target.
Each node then falls into one of three cases.

- No edge leaves its subtree, or none could beat the node's own best exit edge. Aggregates suffice.
- It lies on a chain: ignoring dead ends, the only way into its subtree is through a single child.
  Its detour derives from that child's, and pointer jumping propagates it along the chain.
- It needs a search within its subtree. All such searches share one copy of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.operators.routes import DECIMALS, roads
from linkset.operators.search import RouteGraph
from linkset.operators.skew import skew_join
from linkset.operators.trees import fold_to_roots, subtree_intervals, aggregate_subtrees
from linkset.scratch import counted, materialize, release

_INFINITY = "double('infinity')"
#: The search radius is rounded up to a log-scale ``level`` with this many steps per doubling. A level
#: is much more compact than a double, and serves as a join key that avoids reshuffling the labels.
_LEVELS = 32
_RADIUS_EXPR = f"pow(2, level / {_LEVELS})"


def closure_detours(edges: DataFrame, target: int | None) -> DataFrame:
    """Return ``(node, next_node, distance, detour_distance)`` for each other node that reaches the target.

    The best route is the shortest, with ties broken by fewest edges and then by smallest
    ``next_node``. The detour is the shortest route once all edges from the node to that next node
    are closed, or null if there is none. Closures are evaluated independently. Only rows with both
    endpoints and a finite, non-negative weight count as edges.
    """
    with RouteGraph(roads(edges)) as graph:
        forest = graph.search(graph.node(target), routes=True, decimals=DECIMALS)
        tree = materialize(forest.join(subtree_intervals(forest), "node"))
        links = materialize(_classify_edges(graph.edges, tree, graph.n_edges))
    junctions, n_unresolved = counted(_junctions(tree, links), "is_open")
    if n_unresolved:
        search_losses = _searched_losses(
            links, junctions.filter("is_open"), graph.n_edges
        )
        junctions = junctions.join(search_losses, "first", "left")
        junctions = junctions.withColumn("loss", F.least("loss", "found"))
    release(tree, links)

    # Each chain segment tracks its minimum loss so far and the loss of backtracking along all of it.
    chains = junctions.selectExpr(
        "node", "via", "distance", "struct(loss, back) AS trail", "jump"
    )
    merge_expr = "struct(least(trail.loss, trail.back + rest.loss) loss, trail.back + rest.back back)"
    return fold_to_roots(chains, merge_expr).selectExpr(
        "node",
        "via AS next_node",
        "distance",
        f"distance + nullif(trail.loss, {_INFINITY}) AS detour_distance",
    )


def _classify_edges(network: DataFrame, tree: DataFrame, n_edges: int) -> DataFrame:
    """Return ``(src, dst, weight, kind)`` using the tree's node numbering, with losses as weights.

    ``kind`` is ``up`` for a tree edge, ``down`` for its reverse and ``across`` for any other edge.
    """
    for endpoint in ("dst", "src"):
        node_attrs = tree.selectExpr(
            f"node AS {endpoint}", f"struct(first, via, distance) AS at_{endpoint}"
        )
        network = skew_join(network, node_attrs, [endpoint], at_most=n_edges)
    return network.filter("src <> dst").selectExpr(
        "at_src.first AS src",
        "at_dst.first AS dst",
        "if(dst = at_src.via, 0, greatest(weight + at_dst.distance - at_src.distance, 0)) weight",
        "if(dst = at_src.via, 'up', if(src = at_dst.via, 'down', 'across')) AS kind",
    )


def _junctions(tree: DataFrame, links: DataFrame) -> DataFrame:
    """Return the non-root nodes, each with the ``loss`` of its own best edge out of its subtree.

    For a node on a chain, ``jump`` is the next child and ``back`` is the loss of moving to it.
    For any other node, ``is_open`` is true if a search might find a shorter detour.
    """
    summary = materialize(_with_non_tree_edge_summary(tree, links))
    aggs = {"out_low": "min", "out_high": "max", "any_low": "min", "any_high": "max"}
    nodes = summary.drop(*aggs).join(
        aggregate_subtrees(summary, **aggs).select("node", *aggs), "node"
    )
    nodes = nodes.filter("hops > 0")
    viable_children = (
        nodes.filter("any_low < first OR any_high > last")
        .groupBy(F.col("via").alias("node"))
        .agg(
            F.expr("count(*) AS n_ways"),
            F.expr("min(node) AS way"),
            F.expr("min(descent) back"),
        )
    )
    is_chain = "n_inner = 0 AND coalesce(n_ways, 0) <= 1"
    has_exit = "(out_low < first OR out_high > last) IS TRUE"
    return nodes.join(viable_children, "node", "left").selectExpr(
        *tree.columns,
        "loss",
        f"coalesce(back, {_INFINITY}) AS back",
        f"if({is_chain} AND back IS NOT NULL, way, NULL) AS jump",
        f"NOT ({is_chain}) AND {has_exit} AND at_least < loss AS is_open",
    )


def _with_non_tree_edge_summary(tree: DataFrame, links: DataFrame) -> DataFrame:
    """Add aggregates over each node's incident non-tree edges to the tree."""
    incident = links.filter("kind <> 'up'").selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (first, other, leaves)",
        "weight",
        "kind",
    )
    incident = skew_join(incident, tree.select("first", "last"), ["first"])
    in_subtree = "other BETWEEN first AND last"
    is_across = "kind = 'across'"
    aggs = {
        "loss": f"min(weight) FILTER (WHERE leaves AND NOT {in_subtree})",
        "at_least": f"min(weight) FILTER (WHERE leaves AND {in_subtree})",
        "descent": "min(weight) FILTER (WHERE NOT leaves AND kind = 'down')",
        "n_inner": f"count_if({is_across} AND {in_subtree})",
        "out_low": f"min(other) FILTER (WHERE {is_across} AND leaves)",
        "out_high": f"max(other) FILTER (WHERE {is_across} AND leaves)",
        "any_low": f"min(other) FILTER (WHERE {is_across})",
        "any_high": f"max(other) FILTER (WHERE {is_across})",
    }
    per_node = incident.groupBy("first").agg(
        *(F.expr(sql).alias(name) for name, sql in aggs.items())
    )
    defaults = {"loss": float("inf"), "at_least": float("inf"), "n_inner": 0}
    return tree.join(per_node, "first", "left").fillna(defaults)


def _searched_losses(links: DataFrame, closures: DataFrame, n_edges: int) -> DataFrame:
    """Return ``(first, found)``: the minimum loss of a detour through each closure's subtree."""
    level_expr = f"ceil(least(log2(loss), 1024) * {_LEVELS}) + 1 AS level"
    searches = closures.selectExpr("first AS src", "first", "last", "loss", level_expr)
    seeds = (
        skew_join(links, searches, ["src"], at_most=n_edges)
        .filter("dst BETWEEN first AND last AND weight <= loss")
        .selectExpr("first", "last", "level", "dst AS node", "weight AS distance")
    )
    with RouteGraph(links.selectExpr("dst AS src", "src AS dst", "weight")) as graph:
        keys = ["first", "last", "level"]
        labels = graph.search(
            seeds, search_by=keys, radius=_RADIUS_EXPR, inside=("first", "last")
        )
    exits = labels.filter("node NOT BETWEEN first AND last")
    return exits.groupBy("first").agg(F.min("distance").alias("found"))
