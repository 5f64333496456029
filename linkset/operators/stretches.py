"""Simplify a road network by contracting chains of pass-through junctions into single edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.operators.graph import (
    symmetrize_edges,
    undirected_links,
    filter_weighted_edges,
)
from linkset.operators.skew import skew_join
from linkset.scratch import counted, materialize, release

_JUMPS_PER_PASS = 4


def simplify_roads(edges: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight, hops, path)`` for a contracted network with the same distances.

    A junction is contracted if it has exactly two neighbours, ignoring direction, and is not a
    ``node`` in ``anchors``. All others are retained. The result has one row per directed path
    between two retained junctions with no retained junction in between. Chains that return to
    their start, isolated cycles, and chains blocked by an opposing one-way road produce no row.

    Self-loops and rows with a null endpoint or without a finite weight are ignored. Parallel edges
    are deduplicated by minimum weight, and weights may be negative.
    """
    valid_edges = filter_weighted_edges(edges).filter("src <> dst")
    roads, n_roads = counted(
        valid_edges.groupBy(
            F.expr("bigint(src) AS src"), F.expr("bigint(dst) AS dst")
        ).agg(F.expr("double(min(weight)) AS weight"))
    )
    pass_through = materialize(_find_pass_through_junctions(roads, anchors))
    with_neighbours = skew_join(
        roads,
        pass_through.toDF("src", "one", "other"),
        ["src"],
        "left",
        at_most=n_roads,
    )
    with_positions = _with_chain_positions(with_neighbours)
    release(roads)
    chains = (
        with_positions.groupBy("start")
        .agg(F.expr("sort_array(collect_list(struct(pos, dst, weight))) AS roads"))
        .selectExpr(
            "start.src",
            "element_at(roads, -1).dst AS dst",
            "aggregate(roads.weight, 0D, (total, weight) -> total + weight) AS weight",
            "bigint(size(roads)) AS hops",
            "concat(array(start.src), roads.dst) AS path",
        )
    )
    invalid_ends = pass_through.selectExpr("node AS dst")
    complete_chains = skew_join(
        chains.filter("src <> dst"), invalid_ends, ["dst"], "left_anti", at_most=n_roads
    )
    return complete_chains.select(chains.columns)


def _find_pass_through_junctions(roads: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return ``(node, one, other)``: each non-anchor junction of degree 2 and its neighbours."""
    return (
        symmetrize_edges(undirected_links(roads))
        .groupBy(F.col("src").alias("node"))
        .agg(
            F.min("dst").alias("one"),
            F.max("dst").alias("other"),
            F.count("*").alias("degree"),
        )
        .filter("degree = 2")
        .join(anchors.select("node").distinct(), "node", "left_anti")
        .drop("degree")
    )


def _with_chain_positions(roads: DataFrame) -> DataFrame:
    """Add each road's chain ``start`` (a road leaving a retained junction) and position ``pos``.

    Uses pointer jumping: each road points to an earlier one, and each pass composes four pointers
    into one. Rows have a fixed size, and the number of passes is logarithmic in the length of the
    longest chain. Roads with a dangling pointer are dropped. If a pass resolves no roads, the
    remaining ones lie on cycles.
    """
    predecessor_expr = "named_struct('src', if(dst = one, other, one), 'dst', src)"
    state, n_open = counted(
        roads.selectExpr(
            "src",
            "dst",
            "weight",
            f"if(one IS NULL, struct(src, dst), {predecessor_expr}) AS start",
            "if(one IS NULL, 0L, 1L) AS pos",
            "one IS NOT NULL AS is_open",
        ),
        "is_open",
    )
    prev_n_open = None
    while n_open not in (0, prev_n_open):
        pointers = state.selectExpr(
            "struct(src, dst) AS start", "struct(start, pos, is_open) AS next"
        )
        active = state.filter("is_open")
        for _ in range(_JUMPS_PER_PASS - 1):
            active = active.join(pointers, "start").selectExpr(
                "src",
                "dst",
                "weight",
                "next.start",
                "pos + next.pos AS pos",
                "next.is_open",
            )
        prev_state, prev_n_open = state, n_open
        state, n_open = counted(
            state.filter("NOT is_open").unionByName(active), "is_open"
        )
        release(prev_state)
    return state.filter("NOT is_open")
