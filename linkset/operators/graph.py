"""Structural views and summary statistics for edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.functions.values import is_finite
from linkset.operators.ranking import with_row_positions
from linkset.operators.skew import HotKeys
from linkset.scratch import materialize, measure

_HAS_ENDPOINTS = "src IS NOT NULL AND dst IS NOT NULL"


def graph_links(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for rows with non-null endpoints, keeping duplicates and self-loops."""
    return edges.filter(_HAS_ENDPOINTS).select("src", "dst")


def filter_weighted_edges(edges: DataFrame, *, negative: bool = True) -> DataFrame:
    """Keep rows with non-null endpoints and a finite weight, non-negative unless ``negative``."""
    valid_edges = edges.filter(_HAS_ENDPOINTS).filter(is_finite("weight"))
    return valid_edges if negative else valid_edges.filter("weight >= 0")


def undirected_links(edges: DataFrame) -> DataFrame:
    """Return one ``(src, dst)`` row with ``src < dst`` for each pair of neighbours."""
    ordered_endpoints = ("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return edges.filter("src <> dst").selectExpr(*ordered_endpoints).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, using a single scan."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints as ``(node)``, ignoring rows with a null endpoint."""
    return graph_links(edges).selectExpr("explode(array(src, dst)) AS node").distinct()


def get_min_node_id(edges: DataFrame) -> int | None:
    """Return the smallest node id, or None if there are no edges."""
    return graph_links(edges).selectExpr("min(least(src, dst))").first()[0]


def create_single_node_df(spark: SparkSession, node: int | None) -> DataFrame:
    """Create a single-row ``(node)`` DataFrame, or an empty one if ``node`` is None."""
    node_df = spark.range(0, 1, numPartitions=1).select(
        F.lit(node).cast("long").alias("node")
    )
    return node_df.filter("node IS NOT NULL")


def reverse_adjacency(edges: DataFrame) -> DataFrame:
    """Return each node's predecessors as ``(node, pos, src, weight, n_edges)``.

    The adjacency lists are flattened to one row per entry, so a hub's list can span tasks. ``pos``
    is the zero-based position when ordered by ``src`` and ``weight``.
    """
    entries = filter_weighted_edges(edges).selectExpr("dst AS node", "src", "weight")
    numbered = with_row_positions(entries, ["node"], ["src", "weight"], size="n_edges")
    return numbered.select("node", "pos", "src", "weight", "n_edges")


def node_degrees(links: DataFrame) -> DataFrame:
    """Return each node's in-degree and out-degree as ``(node, n_in, n_out)``, counting all rows."""
    endpoints = links.selectExpr("stack(2, dst, true, src, false) AS (node, incoming)")
    return endpoints.groupBy("node").agg(
        F.expr("count_if(incoming) AS n_in"), F.expr("count_if(NOT incoming) AS n_out")
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return ``(direction, degree, n_nodes)`` for the 'in' and 'out' degrees of distinct edges."""
    return (
        node_degrees(graph_links(edges).distinct())
        .selectExpr("stack(2, 'in', n_in, 'out', n_out) AS (direction, degree)")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("n_nodes"))
    )


def collapse_parallel_edges(edges: DataFrame) -> DataFrame:
    """Return the minimum-weight edge per ordered pair as ``(src, dst, weight, n_edges, two_way)``.

    Self-loops and negative weights are dropped. Both directions of a pair are aggregated in the
    same group, so ``two_way`` needs no join.
    """
    valid_edges = filter_weighted_edges(edges, negative=False).filter("src <> dst")
    pairs = valid_edges.groupBy(
        F.expr("least(src, dst) AS low"), F.expr("greatest(src, dst) AS high")
    )
    return (
        pairs.agg(
            F.expr("min(weight) FILTER (WHERE src < dst) AS up"),
            F.expr("min(weight) FILTER (WHERE src > dst) AS down"),
            F.expr("count_if(src < dst) AS n_up"),
            F.expr("count_if(src > dst) AS n_down"),
        )
        .selectExpr(
            "stack(2, low, high, up, n_up, high, low, down, n_down) AS (src, dst, weight, n_edges)",
            "n_up > 0 AND n_down > 0 AS two_way",
        )
        .filter("n_edges > 0")
    )


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree, n_triangles, clustering)`` for every node with a neighbour.

    Direction is ignored. Each edge is stored at its lower-degree endpoint, which limits every
    adjacency list, even a hub's, to sqrt(2 * edges) entries (Suri and Vassilvitskii, WWW 2011). An
    edge's triangles are then the intersection of two short lists. The lists are sorted by degree,
    so each edge only carries the entries after its higher-degree endpoint into the join.
    """
    links = materialize(undirected_links(edges))
    degrees, stats = measure(
        node_degrees(links).selectExpr("node", "n_in + n_out AS degree"),
        degree="coalesce(max(degree), 0)",
    )
    hot_keys = HotKeys.find(degrees, ["node"], count="degree", at_most=stats["degree"])

    with_src_degree = hot_keys.join(links.selectExpr("src AS node", "dst"), degrees)
    with_both_degrees = hot_keys.join(
        with_src_degree.selectExpr(
            "dst AS node", "node AS other", "degree AS other_degree"
        ),
        degrees,
    )
    oriented = with_both_degrees.selectExpr(
        "if(degree < other_degree, node, other) AS node",
        "if(degree < other_degree, other, node) AS high",
        "greatest(degree, other_degree) AS degree",
    )
    sorted_neighbours = F.expr(
        "sort_array(collect_list(struct(degree, high))).high AS higher"
    )
    adjacency = materialize(oriented.groupBy("node").agg(sorted_neighbours))
    candidates = (
        adjacency.selectExpr(
            "node AS low", "higher", "posexplode(higher) AS (pos, node)"
        )
        .filter("pos + 1 < size(higher)")
        .selectExpr("low", "node", "slice(higher, pos + 2, size(higher)) AS above_low")
    )
    triangle_nodes = (
        hot_keys.join(candidates, adjacency)
        .selectExpr(
            "low", "node", "explode(array_intersect(above_low, higher)) AS high"
        )
        .selectExpr(
            "explode(array(low, node, high)) AS node", "0L AS degree", "1L AS n"
        )
    )
    return (
        triangle_nodes.unionByName(degrees.withColumn("n", F.lit(0)))
        .groupBy("node")
        .agg(F.max("degree").alias("degree"), F.sum("n").alias("n_triangles"))
        .withColumn(
            "clustering",
            F.expr("if(degree > 1, n_triangles / (degree * (degree - 1D) / 2), 0D)"),
        )
    )
