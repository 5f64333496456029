"""Shortest distances and paths from every node to one target."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.operators.graph import create_single_node_df, filter_weighted_edges
from linkset.operators.search import RouteGraph
from linkset.operators.skew import skew_join
from linkset.operators.trees import route_paths


def shortest_paths_to(
    edges: DataFrame,
    target: int,
    *,
    by: Sequence[str] = (),
    max_steps: int | None = None,
) -> DataFrame:
    """Return ``(*by, node, distance, path)`` for the target and every node that can reach it.

    Each path runs from the node to the target. Ties are broken by fewest edges, then by smallest
    node ids. The result is empty if the target does not appear in any edge. Each value of the
    ``by`` columns identifies a separate graph; all graphs are searched together.

    Negative weights are allowed. A negative cycle that can reach the target raises
    :class:`~linkset.operators.search.NegativeCycleError`, and a search that has not converged
    after ``max_steps`` raises ``RuntimeError``.
    """
    with RouteGraph(edges, by) as graph:
        for step in islice(graph.steps(graph.node(target), routes=True), max_steps):
            if step.done:
                return route_paths(step.labels, by)
    raise RuntimeError(f"distances were still improving after {max_steps} steps")


def empty_route(spark: SparkSession, target: int | None) -> DataFrame:
    """Return the target's own ``(node, distance, path)``, the seed for :func:`relax_paths`."""
    return create_single_node_df(spark, target).selectExpr(
        "node", "0D AS distance", "array(node) AS path"
    )


def relax_paths(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend known paths backwards by one edge, returning ``(node, distance, path, improved)``.

    ``improved`` flags nodes that are new or whose distance strictly decreased. If the result is
    passed back in, only the improved paths are extended, since the others already have been.
    """
    frontier = paths.filter("improved") if "improved" in paths.columns else paths
    candidates = skew_join(
        filter_weighted_edges(edges).select("src", "dst", "weight"),
        frontier.selectExpr("node AS dst", "distance", "path"),
        ["dst"],
    ).selectExpr(
        "src AS node",
        "distance + weight AS distance",
        "concat(array(src), path) AS path",
        "true AS improved",
    )
    existing_paths = paths.selectExpr("node", "distance", "path", "false AS improved")
    return (
        existing_paths.unionByName(candidates)
        .groupBy("node")
        .agg(F.expr("min(struct(distance, improved, size(path), path)) AS best"))
        .select("node", "best.distance", "best.path", "best.improved")
    )
