"""K-core decomposition of an undirected graph."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.operators.blocks import BlockPartitioner
from linkset.operators.components import label_connected_nodes
from linkset.operators.graph import symmetrize_edges, undirected_links
from linkset.operators.kernels import concat_ranges
from linkset.operators.skew import HotKeys, RepeatedJoin, skew_join
from linkset.scratch import counted, measure, release, stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A cascade is worth its cost if it lowers at least this many times as many bounds as a regular pass.
_MIN_GAIN_FACTOR = 8
#: Number of regular passes to run after a cascade that was not worth its cost.
_CASCADE_COOLDOWN_PASSES = 24


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(node, core_number)`` for every node with a neighbour.

    The core number is the largest k for which the node is in a subgraph of minimum degree k.
    Direction, weights, duplicate edges and self-loops are ignored.

    Each node starts with its degree as an upper bound, and lowers it to the largest k for which
    k neighbours have a bound of at least k. The fixed point is exact (Montresor et al., IEEE TPDS
    2013). Each node tracks its surplus of supporting neighbours in ``spare``, and a pass follows
    only the edges of nodes with a deficit, so the long tail of passes with few updates shuffles
    little data. No bound can drop below the smallest one set in a pass, so the nodes at or below
    that floor are final.

    A decrease would propagate along a chain by only one edge per pass. To avoid this, a cascade
    contracts nodes with no surplus into components and lowers each component as a whole. One such
    pass removes a tree's chains, and with them half of its leaves; ladder graphs behave similarly.
    """
    endpoints = edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")
    links, n_links = counted(symmetrize_edges(undirected_links(endpoints)), save=stage)
    blocks = BlockPartitioner.for_edges(
        edges.sparkSession, n_links, use_all_cores=False
    )
    if blocks.is_single:
        return blocks.apply(
            links, _compute_block_core_numbers, "node long, core_number long"
        )

    links = links.toDF("node", "other")
    degrees = links.groupBy("node").agg(
        F.expr("count(*) AS bound"), F.expr("-1L AS spare")
    )
    bounds, stats = measure(degrees, floor="min(bound)", most="max(bound)")
    hot_keys = HotKeys.find(bounds, ["node"], count="bound", at_most=stats["most"])
    floor = stats["floor"]
    finalized = []
    cooldown = 0
    should_cascade = False
    with RepeatedJoin(links, ["node"], at_most=stats["most"], n_saved=n_links) as graph:
        while True:
            to_release, new_floor = [bounds], floor
            if should_cascade:
                lowered = _cascade_bound_decreases(
                    graph, bounds, hot_keys, floor, stats["ceiling"]
                )
                lowered, n_lowered = counted(lowered, "bound < old")
                cooldown = (
                    1
                    if n_lowered >= _MIN_GAIN_FACTOR * stats["n_short"]
                    else _CASCADE_COOLDOWN_PASSES
                )
            else:
                lowered = _lower_bounds(graph, bounds, hot_keys, floor)
                lowered, pass_stats = measure(
                    lowered, floor="min(if(bound < old, bound, NULL))"
                )
                new_floor, cooldown = pass_stats["floor"] or floor, cooldown - 1
            updated = _update_support_counts(graph, lowered, hot_keys, new_floor)
            if new_floor > floor:
                finalized.append(
                    lowered.filter(f"bound <= {new_floor}").select("node", "bound")
                )
                updated, floor = updated.filter(f"bound > {new_floor}"), new_floor
            else:
                to_release.append(lowered)
            bounds, stats = measure(
                updated,
                n_short=f"count_if(bound > {floor} AND spare < 0)",
                n_frail=f"count_if(bound > {floor} AND spare <= 0)",
                ceiling="max(if(spare < 0, bound, NULL))",
            )
            release(*to_release)
            if not stats["n_short"]:
                break
            should_cascade = (
                cooldown <= 0
                and stats["n_frail"] >= _MIN_GAIN_FACTOR * stats["n_short"]
            )
    cores = reduce(DataFrame.union, finalized, bounds.select("node", "bound"))
    return cores.toDF("node", "core_number")


def _lower_bounds(
    graph: RepeatedJoin, bounds: DataFrame, hot_keys: HotKeys, floor: int
) -> DataFrame:
    """Recompute the bounds of nodes with a support deficit, returning ``(node, old, bound, spare)``.

    Window partitions stay small even for hubs: one row per distinct neighbour level.
    """
    has_deficit = f"bound > {floor} AND spare < 0"
    neighbours = graph.join(
        bounds.filter(has_deficit).selectExpr("node", "bound AS own")
    )
    neighbours = neighbours.selectExpr("node AS asker", "other AS node", "own")
    new_bounds = (
        hot_keys.join(
            neighbours, bounds.filter(f"bound > {floor}").select("node", "bound")
        )
        .groupBy(F.col("asker").alias("node"), F.least("own", "bound").alias("level"))
        .count()
        .withColumn(
            "n", F.expr("sum(count) OVER (PARTITION BY node ORDER BY level DESC)")
        )
        .groupBy("node")
        .agg(F.expr("max(struct(least(level, n) AS level, n)) AS best"))
    )
    return bounds.join(new_bounds, "node", "left").selectExpr(
        "node",
        "bound AS old",
        f"if({has_deficit}, greatest(best.level, {floor}), bound) AS bound",
        "coalesce(best.n - best.level, spare) AS spare",
    )


def _update_support_counts(
    graph: RepeatedJoin, lowered: DataFrame, hot_keys: HotKeys, floor: int
) -> DataFrame:
    """Return ``(node, bound, spare)`` after subtracting the support lost from lowered neighbours."""
    decreases = graph.join(
        lowered.filter("bound < old").selectExpr("node", "old", "bound AS new")
    )
    messages = decreases.selectExpr("other AS node", "old", "new")
    decrements = (
        hot_keys.join(
            messages, lowered.filter(f"bound > {floor}").select("node", "bound")
        )
        .filter("new < bound AND bound <= old")
        .selectExpr("node", "bound", "-1L")
    )
    counts = lowered.select("node", "bound", "spare").union(decrements)
    return counts.groupBy("node", "bound").agg(F.sum("spare").alias("spare"))


def _cascade_bound_decreases(
    graph: RepeatedJoin, bounds: DataFrame, hot_keys: HotKeys, floor: int, ceiling: int
) -> DataFrame:
    """Propagate decreases from nodes with a support deficit, returning ``(node, old, bound, spare)``.

    A node with no surplus support must be lowered whenever a neighbour with the same bound is.
    Its bound drops by one, and its support has to be recounted.
    """
    at_risk = bounds.filter(f"bound > {floor} AND bound <= {ceiling} AND spare <= 0")
    deficient = at_risk.filter("spare < 0").select("node")
    at_risk = at_risk.select("node", "bound")
    neighbours = graph.join(at_risk).selectExpr(
        "node AS src", "other AS node", "bound AS own"
    )
    same_bound_links = hot_keys.join(neighbours.filter("src < node"), at_risk).filter(
        "bound = own"
    )
    labels = label_connected_nodes(same_bound_links.selectExpr("src", "node AS dst"))
    affected_components = (
        labels.join(deficient, "node", "left_semi").select("piece").distinct()
    )
    affected_nodes = skew_join(
        labels, affected_components, ["piece"], "left_semi", at_most=graph.n_rows
    )
    return bounds.join(affected_nodes, "node", "left").selectExpr(
        "node",
        "bound AS old",
        "if(piece IS NULL, bound, bound - 1) AS bound",
        "if(piece IS NULL, spare, -1) AS spare",
    )


def _compute_block_core_numbers(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compute core numbers by peeling a single-block graph whose edges are sorted by ``src``."""
    ids, offsets, degree = np.unique(
        block["src"].to_numpy(), return_index=True, return_counts=True
    )
    dst = ids.searchsorted(block["dst"].to_numpy())
    residual_degree = degree.copy()
    core = np.zeros(len(ids), np.int64)
    while len(remaining := np.flatnonzero(core == 0)):
        level = residual_degree[remaining].min()
        frontier = remaining[residual_degree[remaining] == level]
        while len(frontier):
            core[frontier] = level
            neighbours, decrements = np.unique_counts(
                dst[concat_ranges(offsets[frontier], degree[frontier])]
            )
            residual_degree[neighbours] -= decrements
            frontier = neighbours[
                (core[neighbours] == 0) & (residual_degree[neighbours] <= level)
            ]
    yield pa.record_batch({"node": ids, "core_number": core})
