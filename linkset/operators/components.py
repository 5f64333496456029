"""Connected and strongly connected components."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.functions.values import unit_hash
from linkset.operators import kernels
from linkset.operators.blocks import BlockPartitioner
from linkset.operators.graph import graph_links, graph_vertices, node_degrees
from linkset.operators.search import RouteGraph
from linkset.operators.skew import skew_join, with_group_aggregates
from linkset.scratch import counted, materialize, release
from linkset.session import BLOCK_EDGES

_LABEL_SCHEMA = "node long, piece long"


def weak_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, n_nodes)``, ignoring direction. A component's id is its smallest node."""
    return _assign_component_ids(label_connected_nodes(edges))


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, n_nodes)`` for the strongly connected components (SCCs).

    Given an ordering of pivots, each node is labeled with the first pivot it reaches and the first
    that reaches it. If they are equal, the node is in that pivot's SCC. Otherwise its SCC lies
    within the class of nodes with the same two labels, so all edges between classes can be dropped
    (Blelloch et al., SPAA 2016). Classes that fit in a block are solved locally, and the others
    are split again. The first iteration orders hubs first, which usually resolves the giant
    component immediately; later orderings are random. For a large graph, the SCC of the top hub is
    removed up front by a forward-backward search that traverses each edge once per direction.
    """
    endpoints = graph_links(edges).selectExpr(
        "bigint(src) AS src", "bigint(dst) AS dst"
    )
    links, n_links = counted(endpoints.filter("src <> dst").distinct())
    label_dfs = [graph_vertices(edges).selectExpr("node", "bigint(NULL) AS piece")]
    if n_links > BLOCK_EDGES.get(edges.sparkSession):
        label_dfs.append(hub_component := _find_hub_component(links))
        for endpoint in ("src", "dst"):
            previous_links = links
            members = hub_component.select(F.col("node").alias(endpoint))
            links, n_links = counted(
                skew_join(links, members, [endpoint], "left_anti", at_most=n_links)
            )
            release(previous_links)
    attempt = 0
    while n_links:
        classes = _reach_classes(links, attempt)
        resolved_labels, remaining_links = _resolve_small_classes(
            links, n_links, classes
        )
        label_dfs += [
            classes.filter("up = down").selectExpr("node", "up AS piece"),
            resolved_labels,
        ]
        links, n_links = counted(remaining_links)
        attempt += 1
    labels = reduce(DataFrame.union, label_dfs).groupBy("node")
    return _assign_component_ids(
        materialize(labels.agg(F.expr("coalesce(max(piece), node) AS piece")))
    )


def label_connected_nodes(edges: DataFrame) -> DataFrame:
    """Return ``(node, piece)``, where ``piece`` is a representative node of the connected component.

    Each block of edges contracts its local components. Local components from different blocks
    that share a node form the much smaller graph of the next level, so the number of levels does
    not depend on the graph's diameter.
    """
    spark = edges.sparkSession
    endpoints = ("bigint(least(src, dst)) AS src", "bigint(greatest(src, dst)) AS dst")
    links, n_links = counted(graph_links(edges).selectExpr(*endpoints).distinct())
    levels: list[tuple[DataFrame, int]] = []
    while True:
        blocks = BlockPartitioner.for_edges(spark, n_links, use_all_cores=not levels)
        local_labels = blocks.apply(
            links,
            partial(kernels.label_weak_components, seed=len(levels)),
            _LABEL_SCHEMA,
        )
        if blocks.is_single:
            labels = materialize(local_labels)
            release(links)
            break
        merged = local_labels.groupBy("node").agg(
            F.expr("sort_array(collect_set(piece)) AS pieces")
        )
        level, n_nodes = counted(merged)
        levels.append((level, n_nodes))
        release(links)
        contracted_links = level.selectExpr(
            "pieces[0] AS src", "explode(pieces) AS dst"
        )
        links, n_links = counted(contracted_links.filter("src < dst").distinct())

    for level, n_nodes in reversed(levels):
        coarse_labels = labels
        members = level.selectExpr("node", "pieces[0] AS piece")
        joined = skew_join(
            members,
            coarse_labels.toDF("piece", "top"),
            ["piece"],
            "left",
            at_most=n_nodes,
        )
        labels = materialize(joined.selectExpr("node", "coalesce(top, piece) AS piece"))
        release(level, coarse_labels)
    return labels


def _find_hub_component(links: DataFrame) -> DataFrame:
    """Return ``(node, piece)`` for the SCC of the node that maximizes min(in-degree, out-degree)."""
    hub = node_degrees(links).agg(F.max_by("node", F.least("n_in", "n_out"))).first()[0]
    with RouteGraph.both_ways(links.withColumn("weight", F.lit(0.0))) as graph:
        reached = graph.search(graph.node(hub))
    mutually_reachable = reached.groupBy("node").count().filter("count = 2")
    return materialize(
        mutually_reachable.select("node", F.lit(hub).cast("long").alias("piece"))
    )


def _reach_classes(links: DataFrame, attempt: int) -> DataFrame:
    """Return reachability labels ``(node, up, down)``. Pivots need both an in-edge and an out-edge."""
    priority = (
        unit_hash("node", F.lit(attempt)) if attempt else -F.least("n_in", "n_out")
    )
    pivots = node_degrees(links).filter("n_in > 0 AND n_out > 0")
    seeds = pivots.withColumn("distance", priority.cast("double")).selectExpr(
        "node", "distance", "node AS origin", "explode(array(false, true)) AS outward"
    )
    with RouteGraph.both_ways(links.withColumn("weight", F.lit(0.0))) as graph:
        labels = graph.search(seeds)
    return materialize(
        labels.groupBy("node").agg(
            F.expr("min(origin) FILTER (WHERE outward) AS up"),
            F.expr("min(origin) FILTER (WHERE NOT outward) AS down"),
        )
    )


def _resolve_small_classes(
    links: DataFrame, n_links: int, classes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``(node, piece)`` for unresolved classes that fit in a block, and the others' links."""
    unresolved = classes.filter("up <> down").selectExpr("node", "xxhash64(up, down)")
    for endpoint in ("src", "dst"):
        links = skew_join(
            links,
            unresolved.toDF(endpoint, f"{endpoint}_class"),
            [endpoint],
            at_most=n_links,
        )
    internal_links, n_internal = counted(links.filter("src_class = dst_class"))
    with_sizes = with_group_aggregates(
        internal_links, ["src_class"], at_most=n_internal, size=F.count("*")
    )
    block_size = BLOCK_EDGES.get(links.sparkSession)
    bucket = F.pmod("src_class", 1 + 4 * n_internal // block_size).alias("bundle")
    small_classes = (
        with_sizes.filter(f"size <= {block_size}")
        .select(bucket, "src", "dst")
        .groupBy("bundle")
    )
    remaining_links = with_sizes.filter(f"size > {block_size}").select("src", "dst")
    return (
        small_classes.applyInArrow(kernels.label_strong_components, _LABEL_SCHEMA),
        remaining_links,
    )


def _assign_component_ids(labels: DataFrame) -> DataFrame:
    components = with_group_aggregates(
        labels, ["piece"], component=F.min("node"), n_nodes=F.count("*")
    )
    return components.select("node", "component", "n_nodes")
