"""Paths and subtree aggregates over a shortest-path forest, in O(log depth) joins.

A forest is the output of a search with ``routes=True``: each ``node`` is ``hops`` edges from its
root and has the parent ``via``. The operators use pointer jumping: every node holds a ``jump``
pointer to an ancestor, and each pass composes four pointers into one. Joins are salted to handle
skew from ancestors shared by many nodes.

If a forest has more nodes than the per-task edge limit, the first pass advances each node only to
its *checkpoint node*, the nearest ancestor whose depth is a multiple of four. Later passes process
only this smaller set of nodes, and the results are joined back to the other nodes at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.operators.search import NegativeCycleError
from linkset.operators.skew import HotKeys, get_sampling_stride, skew_join
from linkset.scratch import counted, materialize, release
from linkset.session import BLOCK_EDGES

_JUMPS_PER_PASS = 4
_INITIAL_JUMP_EXPR = "if(hops > 0, via, NULL) AS jump"
_INITIAL_TRAIL_EXPR = "array(node) AS trail"
#: Hash buckets used to number a node's children, so that no single task gets all children of a hub.
_SIBLING_GROUPS = 4_096

#: Takes a materialized state and the number of its nodes with a non-null ``jump``.
_PassFn = Callable[[DataFrame, int], DataFrame]


def route_paths(forest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, node, distance, path)``, where ``path`` runs from the node to its root."""
    run_pass = partial(_chain_jumps, by=by)

    def resolve_via_checkpoints(state: DataFrame, n_open: int) -> DataFrame:
        segments = _jump_to_checkpoints(state, n_open, by).drop("hops")
        active = segments.filter("jump IS NOT NULL")
        checkpoint_ids = active.selectExpr(*by, "jump AS node").distinct()
        checkpoints = segments.drop("distance").join(
            checkpoint_ids, [*by, "node"], "left_semi"
        )
        suffixes = _jump_to_roots(checkpoints, run_pass).selectExpr(
            *by, "node AS jump", "trail AS rest"
        )
        with_suffixes = skew_join(active, suffixes, [*by, "jump"], at_most=n_open)
        full_paths = with_suffixes.withColumn("trail", F.concat("trail", "rest")).drop(
            "rest"
        )
        return full_paths.unionByName(segments.filter("jump IS NULL"))

    initial_state = forest.selectExpr(
        *by, "node", "distance", "hops", _INITIAL_TRAIL_EXPR, _INITIAL_JUMP_EXPR
    )
    paths = _jump_to_roots(initial_state, run_pass, resolve_via_checkpoints)
    return paths.selectExpr(*by, "node", "distance", "trail AS path")


def find_flagged_subtree_nodes(forest: DataFrame, flag: str) -> DataFrame:
    """Return ``(node)`` for the nodes that are flagged or have a flagged ancestor."""
    # Pointer jumping stops at the first flagged node, which becomes the only element of the trail.
    initial_state = forest.selectExpr(
        "node",
        f"if({flag}, array(node), array()) AS trail",
        f"if(hops > 0 AND NOT {flag}, via, NULL) AS jump",
    )
    return (
        _jump_to_roots(initial_state, _chain_jumps)
        .filter("size(trail) > 0")
        .select("node")
    )


def aggregate_subtrees(forest: DataFrame, **aggregates: str) -> DataFrame:
    """Return ``(node, via, hops)`` and each named column aggregated over the node's subtree.

    The subtree includes the node itself. ``aggregates`` maps a column to the name of an
    associative SQL aggregate, such as ``sum``.
    """
    node_exprs = [
        f"max({name}) FILTER (WHERE pos = 0) AS {name}"
        for name in ("via", "hops", "jump")
    ]
    agg_exprs = [
        f"{function}({name}) AS {name}" for name, function in aggregates.items()
    ]

    def aggregate_along_paths(paths: DataFrame) -> DataFrame:
        contributions = paths.drop("node").selectExpr(
            "*", "posexplode(trail) AS (pos, node)"
        )
        return contributions.groupBy("node").agg(*map(F.expr, node_exprs + agg_exprs))

    def propagate_to_ancestors(state: DataFrame, n_open: int) -> DataFrame:
        return aggregate_along_paths(
            _chain_jumps(state.selectExpr("*", _INITIAL_TRAIL_EXPR), n_open)
        )

    def aggregate_via_checkpoints(state: DataFrame, n_open: int) -> DataFrame:
        # Each checkpoint node aggregates all nodes that jump to it or to a checkpoint below it,
        # then contributes the result to every node on its own trail.
        segments = _jump_to_checkpoints(state, n_open)
        by_checkpoint = segments.filter("jump IS NOT NULL").groupBy(
            F.col("jump").alias("node")
        )
        partial_aggs = by_checkpoint.agg(*map(F.expr, agg_exprs))
        checkpoints = materialize(segments.drop(*aggregates).join(partial_aggs, "node"))
        checkpoint_aggs = _jump_to_roots(
            checkpoints.drop("trail"), propagate_to_ancestors
        )
        descendant_aggs = checkpoints.select("node", "trail").join(
            checkpoint_aggs, "node"
        )
        result = materialize(
            aggregate_along_paths(segments.unionByName(descendant_aggs))
        )
        release(segments, checkpoints, checkpoint_aggs)
        return result

    initial_state = forest.selectExpr(
        "node", "via", "hops", _INITIAL_JUMP_EXPR, *aggregates
    )
    return _jump_to_roots(
        initial_state, propagate_to_ancestors, aggregate_via_checkpoints
    ).drop("jump")


def subtree_intervals(tree: DataFrame) -> DataFrame:
    """Return ``(node, first, last)``: each node's preorder index and the largest in its subtree."""
    sizes = aggregate_subtrees(tree.withColumn("size", F.expr("1L")), size="sum")
    bucketed = sizes.filter("hops > 0").withColumn(
        "lot", F.pmod(F.hash("node"), _SIBLING_GROUPS)
    )
    bucket_offsets = (
        bucketed.groupBy("via", "lot")
        .agg(F.sum("size").alias("n"))
        .selectExpr(
            "via", "lot", "sum(n) OVER (PARTITION BY via ORDER BY lot) - n AS before"
        )
    )
    # A child's index is its parent's index, plus one, plus the subtree sizes of preceding siblings.
    offset_expr = "1 + before + sum(size) OVER (PARTITION BY via, lot ORDER BY node) - size AS trail"
    children = bucketed.join(bucket_offsets, ["via", "lot"]).selectExpr(
        "node", "size", offset_expr, "via jump"
    )
    root = sizes.filter("hops = 0").selectExpr("node", "size", "0L", "bigint(NULL)")
    indexed = fold_to_roots(children.union(root), "trail + rest")
    return indexed.selectExpr("node", "trail AS first", "trail + size - 1 AS last")


def fold_to_roots(pointers: DataFrame, joined: str) -> DataFrame:
    """Fold the ``trail`` values along each node's chain of ``jump`` pointers, in order.

    ``joined`` is an associative SQL expression that combines a ``trail`` with the next, ``rest``.
    """
    return _jump_to_roots(pointers, partial(_chain_jumps, joined=joined))


def _chain_jumps(
    state: DataFrame,
    n_open: int,
    by: Sequence[str] = (),
    joined: str = "concat(trail, rest)",
) -> DataFrame:
    """Run one pointer-jumping pass, appending the ``trail`` of each visited ancestor."""
    lookup = state.selectExpr(*by, "node AS at", "trail AS rest", "jump AS landing")
    passthrough_cols = [name for name in state.columns if name not in ("trail", "jump")]
    active = state.filter("jump IS NOT NULL").selectExpr("*", "jump AS at")
    # Detect hot ancestors from a bounded sample, which is advanced by broadcast to avoid a shuffle.
    spark, join_keys = state.sparkSession, [*by, "at"]
    stride = max(get_sampling_stride(spark), n_open // BLOCK_EDGES.get(spark))
    sample = active.filter(f"pmod(xxhash64(node), {stride}) = 0").select(join_keys)
    for _ in range(_JUMPS_PER_PASS - 1):
        hot_keys = HotKeys.find(sample, join_keys, count=f"{stride}L", at_most=n_open)
        sampled_ancestors = lookup.filter("landing IS NOT NULL").join(
            F.broadcast(sample), join_keys
        )
        sample = sampled_ancestors.selectExpr(*by, "landing AS at")
        # A node that has passed its root joins to itself, which avoids null join keys.
        active = hot_keys.join(active, lookup).selectExpr(
            *passthrough_cols,
            f"if(jump IS NULL, trail, {joined}) AS trail",
            "if(jump IS NULL, NULL, landing) AS jump",
            "if(jump IS NULL, node, coalesce(landing, node)) AS at",
        )
    return state.filter("jump IS NULL").unionByName(active.drop("at"))


def _jump_to_checkpoints(
    state: DataFrame, n_open: int, by: Sequence[str] = ()
) -> DataFrame:
    """Advance each initial ``jump`` to its checkpoint node, recording the path in ``trail``.

    Regardless of ``hops``, a trail has at most four nodes and its ``jump`` is the next ancestor.
    """
    # A complete trail ends with its checkpoint node, or with null if it reaches a root.
    is_complete = f"jump IS NULL OR hops % {_JUMPS_PER_PASS} = 1"
    initial_cols = {
        "trail": F.expr(f"if({is_complete}, array(node, jump), array(node))"),
        "jump": F.expr(f"if({is_complete}, NULL, jump)"),
    }
    final_cols = {
        "trail": F.expr("if(jump IS NULL, slice(trail, 1, size(trail) - 1), trail)"),
        "jump": F.expr("coalesce(jump, element_at(trail, -1))"),
    }
    segments = materialize(
        _chain_jumps(state.withColumns(initial_cols), n_open, by).withColumns(
            final_cols
        )
    )
    release(state)
    return segments


def _jump_to_roots(
    state: DataFrame, run_pass: _PassFn, large_forest_fn: _PassFn | None = None
) -> DataFrame:
    """Repeat ``run_pass`` until every ``jump`` is null.

    If ``large_forest_fn`` is given, it computes the entire result for a large forest instead.
    """
    state, n_open = counted(state, "jump IS NOT NULL")
    if large_forest_fn and n_open > BLOCK_EDGES.get(state.sparkSession):
        return large_forest_fn(state, n_open)
    jump_length, max_depth = 1, n_open
    while n_open:
        if jump_length > max_depth:
            raise NegativeCycleError("the routes run in a circle")
        prev_state = state
        state, n_open = counted(run_pass(state, n_open), "jump IS NOT NULL")
        release(prev_state)
        jump_length *= _JUMPS_PER_PASS
    return state
