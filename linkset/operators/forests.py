"""Minimum spanning forests and bridges of undirected graphs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.operators import kernels
from linkset.operators.blocks import BlockPartitioner
from linkset.operators.components import label_connected_nodes
from linkset.operators.graph import (
    symmetrize_edges,
    undirected_links,
    filter_weighted_edges,
)
from linkset.operators.search import RouteGraph
from linkset.operators.skew import skew_join
from linkset.operators.trees import aggregate_subtrees
from linkset.scratch import counted, materialize, release

_LINK_COLUMNS = ("node1", "node2", "weight")


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges ``(node1, node2, weight)`` of the minimum spanning forest, ignoring direction.

    Edges are ordered by weight, node1 and node2, which makes the forest unique. Each pass selects
    every node's minimum-weight edge (Boruvka's rule) plus any others that a block can prove are in
    the forest. Contracting them at least halves the node count, and usually reduces it much more.
    """
    spark = edges.sparkSession
    weighted_edges = filter_weighted_edges(edges).selectExpr(
        "bigint(src) AS src",
        "bigint(dst) AS dst",
        "least(src, dst) AS node1",
        "greatest(src, dst) AS node2",
        "weight",
    )
    links, n_links = counted(_get_min_weight_links(weighted_edges))
    selected: list[DataFrame] = []
    while True:
        arcs = symmetrize_edges(links)
        blocks = BlockPartitioner.for_edges(
            spark, 2 * n_links, use_all_cores=not selected
        )
        kernel = partial(kernels.find_safe_links, only_block=blocks.is_single)
        safe_links = blocks.apply(arcs, kernel, arcs.schema)
        if blocks.is_single:
            return reduce(
                DataFrame.union,
                [df.select(*_LINK_COLUMNS) for df in [*selected, safe_links]],
            )
        min_links = arcs.groupBy("src").agg(
            F.expr("min(struct(weight, node1, node2, dst)) AS best")
        )
        safe_links = safe_links.unionByName(min_links.select("src", "best.*"))
        selected.append(materialize(_get_min_weight_links(safe_links)))

        components = label_connected_nodes(selected[-1])
        previous_links = links
        for endpoint in ("src", "dst"):
            joined = skew_join(
                links, components.toDF(endpoint, "piece"), [endpoint], at_most=n_links
            )
            links = joined.drop(endpoint).withColumnRenamed("piece", endpoint)
        links, n_links = counted(_get_min_weight_links(links))
        release(previous_links, components)


def bridges(edges: DataFrame) -> DataFrame:
    """Return ``(node1, node2)`` for edges on no cycle, ignoring direction, weights and duplicates.

    A bridge is a spanning tree edge that is the only edge leaving the subtree below it. Each edge
    gets a 128-bit hash. XORing the hashes of the edges at every node of a subtree cancels the
    internal edges, so a tree edge is a bridge if the result equals its own hash (Pritchard and
    Thurimella, TALG 2011). There are no false negatives; the false positive rate is 2^-128 per edge.
    """
    links = materialize(undirected_links(edges))
    roots = label_connected_nodes(links).filter("node = piece").select("node")
    with RouteGraph(symmetrize_edges(links).withColumn("weight", F.lit(0.0))) as graph:
        forest = graph.search(roots, routes=True)
    node_hashes = (
        links.selectExpr("explode(array(src, dst)) AS node", "src", "dst")
        .groupBy("node")
        .agg(
            F.expr("bit_xor(xxhash64(src, dst)) AS low"),
            F.expr("bit_xor(xxhash64(dst, src)) AS high"),
        )
    )
    hashed_forest = materialize(forest.join(node_hashes, "node"))
    subtree_hashes = aggregate_subtrees(hashed_forest, low="bit_xor", high="bit_xor")
    release(links, hashed_forest)
    return (
        subtree_hashes.filter("hops > 0")
        .selectExpr(
            "least(node, via) AS node1", "greatest(node, via) AS node2", "low", "high"
        )
        .filter("low = xxhash64(node1, node2) AND high = xxhash64(node2, node1)")
        .select("node1", "node2")
    )


def _get_min_weight_links(links: DataFrame) -> DataFrame:
    """Keep the minimum-weight edge for each unordered pair of endpoints, dropping self-loops."""
    return (
        links.filter("src <> dst")
        .groupBy(F.expr("least(src, dst) AS src"), F.expr("greatest(src, dst) AS dst"))
        .agg(F.expr("min(struct(weight, node1, node2)) AS best"))
        .select("src", "dst", "best.*")
    )
