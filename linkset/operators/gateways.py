"""Find the single points of failure in a directed graph by building its dominator tree with joins.

All dominators (gateways) of a node are its ancestors in a BFS tree, so the immediate dominator is
identified by its depth, the node's ``low``. Starting from the parent's depth, two rules lower it:

1. An edge from another branch bypasses all ancestors below the lowest common ancestor of the two
   branches, as well as anything that a node on that branch can bypass.
2. A node that bypasses an ancestor also bypasses anything that ancestor can.

Rule 1 propagates a minimum in a single search. Rule 2 uses pointer jumping and never feeds back
into rule 1, as in the semi-dominator method (Georgiadis, Tarjan and Werneck, *Finding Dominators
in Practice*, JGAA 2006). Binary lifting avoids enumerating branches: each node has a jump table
(``rungs``) whose k-th entry is its ancestor 2^k levels up, so an edge costs O(log depth) rows.

In a well-connected graph, most nodes are reachable through two branches of the source and so have
no other dominator. For large graphs, the incoming edges of these nodes are pruned first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.operators.graph import graph_links, create_single_node_df
from linkset.operators.search import RouteGraph
from linkset.operators.skew import skew_join
from linkset.operators.trees import subtree_intervals, aggregate_subtrees
from linkset.scratch import counted, materialize, release
from linkset.session import BLOCK_EDGES

#: A *segment* is the 2^k nodes covered by a node's k-th ancestor jump. Its id is
#: ``first * _MAX_ANCESTOR_JUMPS + k``.
_MAX_ANCESTOR_JUMPS = 64


def gateway_nodes(edges: DataFrame, source: int | None) -> DataFrame:
    """Return ``(node, gateway, n_cut_off)`` for the source and every node reachable from it.

    A node's dominators are the other nodes on every path from the source to it. ``gateway`` is the
    immediate dominator, or null for the source. ``n_cut_off`` counts the nodes that would become
    unreachable from the source if this node were removed.

    Weights, duplicate rows, parallel edges and self-loops do not affect the result, and rows with a
    null endpoint are ignored. The result is empty if the source is not on any edge.
    """
    links = graph_links(edges).selectExpr("bigint(src) AS src", "bigint(dst) AS dst")
    root = F.lit(source).cast("long")
    is_source_edge = (F.col("src") == root) & (F.col("dst") != root)
    n_links, n_source_edges = links.agg(
        F.count("*"), F.count_if(is_source_edge)
    ).first()
    if n_links <= BLOCK_EDGES.get(edges.sparkSession) or n_source_edges < 2:
        return _build_dominator_tree(links, source)

    direct_nodes, remaining_edges = _split_direct_nodes(links, source)
    # Replace all paths to a direct node with one edge from the source. A self-loop keeps the source
    # in the graph.
    entry_nodes = direct_nodes.join(
        remaining_edges.selectExpr("src AS node").distinct(), "node"
    )
    entry_edges = entry_nodes.union(
        create_single_node_df(edges.sparkSession, source)
    ).select(root, "node")
    dominators = _build_dominator_tree(remaining_edges.union(entry_edges), source)
    leaves, n_leaves = counted(direct_nodes.join(dominators, "node", "left_anti"))
    release(direct_nodes, remaining_edges)
    n_cut_off = F.expr(f"n_cut_off + if(gateway IS NULL, {n_leaves}, 0)")
    return dominators.withColumn("n_cut_off", n_cut_off).union(
        leaves.select("node", root, F.lit(0))
    )


def _split_direct_nodes(links: DataFrame, source: int) -> tuple[DataFrame, DataFrame]:
    """Return the direct nodes and the edges into all other nodes.

    A direct node has an incoming edge from the source, or incoming edges from two branches. A
    node's branch is the nearest successor of the source. Paths in different branches are
    node-disjoint, so the source is the only dominator of a direct node.
    """
    candidate_edges = links.filter(F.col("dst") != source)
    successors = (
        candidate_edges.filter(F.col("src") == source)
        .selectExpr("dst AS node")
        .distinct()
    )
    seeds = successors.union(
        create_single_node_df(links.sparkSession, source)
    ).selectExpr("node", "node origin")
    with RouteGraph(
        candidate_edges.selectExpr("dst src", "src dst", "1D weight")
    ) as graph:
        branches = graph.search(seeds).selectExpr("node AS src", "origin")
        distinct_edges = graph.edges.selectExpr("dst AS src", "src AS node")
        in_edges, n_in_edges = counted(
            skew_join(distinct_edges, branches, ["src"], at_most=graph.n_edges)
        )
    is_direct = F.expr("min(origin) < max(origin)") | F.bool_or(F.col("src") == source)
    flagged_nodes = in_edges.groupBy("node").agg(is_direct.alias("is_direct"))
    direct_nodes = materialize(flagged_nodes.filter("is_direct").select("node"))
    remaining_edges = skew_join(
        in_edges, direct_nodes, ["node"], "left_anti", at_most=n_in_edges
    )
    remaining_edges = materialize(remaining_edges.selectExpr("src", "node AS dst"))
    release(in_edges)
    return direct_nodes, remaining_edges


def _build_dominator_tree(edges: DataFrame, source: int | None) -> DataFrame:
    with RouteGraph(edges.selectExpr("dst src", "src dst", "1D weight")) as graph:
        tree = graph.search(graph.node(source), routes=True).select(
            "node", "via", "hops"
        )
        tree = materialize(tree.join(subtree_intervals(tree), "node"))
        links = graph.edges.selectExpr("dst AS node", "src AS head")
        lows = _lows_by_side_edges(tree, links, graph.n_edges)
    jump_table = _with_ancestor_jumps(tree.join(lows, "first"))
    dominators = _climb_to_dominators(jump_table).withColumn("size", F.expr("1L"))
    release(tree, jump_table)
    subtree_sizes = aggregate_subtrees(dominators, size="sum")
    return subtree_sizes.selectExpr("node", "via AS gateway", "size - 1 AS n_cut_off")


def _with_ancestor_jumps(tree: DataFrame) -> DataFrame:
    """Add ``rungs``: each jump's target ``(node, first, last)`` and the minimum ``low`` below it."""
    tree, n_nodes = counted(tree)
    parents = tree.selectExpr("node via", "first via_first", "last via_last")
    jump = "struct(via AS node, via_first AS first, via_last AS last, low)"
    jump_table = skew_join(tree, parents, ["via"], at_most=n_nodes).selectExpr(
        "node",
        "hops",
        "first",
        "last",
        f"if(hops > 0, array({jump}), array()) AS rungs",
    )
    previous = tree
    for k in range(_MAX_ANCESTOR_JUMPS):
        needs_jump = f"hops >= {2 << k}"
        jump_table, n_pending = counted(jump_table, needs_jump)
        release(previous)
        if not n_pending:
            break
        pending = jump_table.filter(needs_jump).withColumn(
            "top", F.expr(f"rungs[{k}].node")
        )
        ancestor_jumps = jump_table.selectExpr(
            "node AS top", f"get(rungs, {k}) AS above"
        )
        jump = F.col("above").withField(
            "low", F.expr(f"least(above.low, rungs[{k}].low)")
        )
        extended = skew_join(pending, ancestor_jumps, ["top"], at_most=n_pending)
        extended = extended.withColumn("rungs", F.array_append("rungs", jump)).drop(
            "top", "above"
        )
        previous = jump_table
        jump_table = jump_table.filter(f"NOT {needs_jump}").unionByName(extended)
    return jump_table


def _lows_by_side_edges(tree: DataFrame, links: DataFrame, n_links: int) -> DataFrame:
    """Return ``(first, low)`` per node under rule 1, given edges from ``node`` to ``head``."""
    jump_table = _with_ancestor_jumps(tree.withColumn("low", F.col("hops") - 1))
    heads = skew_join(
        links, tree.selectExpr("node AS head", "first"), ["head"], at_most=n_links
    )
    steps = _find_segments_to_common_ancestors(
        heads.selectExpr("node", "first AS head"), jump_table, n_links
    )
    segments = reduce(DataFrame.union, steps)
    halves = _bisect_segments(segments, jump_table, n_links)
    seeds = materialize(
        segments.filter("is_at_fork")
        .select("head", "hops")
        .union(tree.select("first", "hops"))
        .groupBy(F.expr(f"head * {_MAX_ANCESTOR_JUMPS} AS node"))
        .agg(F.expr("double(min(hops) - 1) AS distance"))
    )
    dependencies = segments.selectExpr(
        f"head * {_MAX_ANCESTOR_JUMPS} AS src",
        f"first * {_MAX_ANCESTOR_JUMPS} + k AS dst",
    )
    dependencies = reduce(
        DataFrame.union, (half.select("src", "dst") for half in halves), dependencies
    )
    with RouteGraph(dependencies.withColumn("weight", F.lit(0))) as graph:
        release(jump_table, *steps, *halves)
        propagated = (
            graph.search(seeds)
            .unionByName(seeds)
            .filter(F.col("node") % _MAX_ANCESTOR_JUMPS == 0)
        )
    by_node = propagated.groupBy(F.expr(f"node div {_MAX_ANCESTOR_JUMPS} AS first"))
    return by_node.agg(F.expr("bigint(min(distance)) AS low"))


def _find_segments_to_common_ancestors(
    frontier: DataFrame, jump_table: DataFrame, n_links: int
) -> list[DataFrame]:
    """Return the segments ``(node, first, k)`` from each edge's tail to an ancestor of its head."""
    n_jumps_below_lca = (
        "size(filter(rungs, rung -> head NOT BETWEEN rung.first AND rung.last))"
    )
    target_exprs = (
        "rungs[k].node landing",
        "head BETWEEN rungs[k].first AND rungs[k].last is_at_fork",
    )
    steps, n_open = [], n_links
    while n_open or not steps:
        step, n_open = counted(
            skew_join(frontier, jump_table, ["node"], at_most=n_open)
            .filter("head NOT BETWEEN first AND last")
            .withColumn("k", F.expr(f"greatest({n_jumps_below_lca} - 1, 0)"))
            .selectExpr("head", "node", "first", "k", "hops", *target_exprs),
            "NOT is_at_fork",
        )
        steps.append(step)
        frontier = (
            step.filter("NOT is_at_fork")
            .selectExpr("landing AS node", "head")
            .distinct()
        )
    return steps


def _bisect_segments(
    segments: DataFrame, jump_table: DataFrame, n_open: int
) -> list[DataFrame]:
    """Return edges ``(src, dst)`` from each used segment to its halves, down to single nodes."""
    halves_expr = (
        "stack(2, node, first, rungs[k - 1].node, rungs[k - 1].first) AS (node, half)"
    )
    halves = []
    while n_open:
        segments, n_open = counted(
            segments.filter("k > 0")
            .select("node", "k")
            .distinct()
            .join(jump_table, "node")
            .selectExpr(
                f"first * {_MAX_ANCESTOR_JUMPS} + k AS src",
                "k - 1 AS k_half",
                halves_expr,
            )
            .selectExpr(
                "src",
                f"half * {_MAX_ANCESTOR_JUMPS} + k_half AS dst",
                "node",
                "k_half AS k",
            ),
            "k > 0",
        )
        halves.append(segments)
    return halves


def _climb_to_dominators(jump_table: DataFrame) -> DataFrame:
    """Apply rule 2 and return ``(node, hops, via)``, where ``via`` is the immediate dominator.

    ``via`` moves up the tree until no node below bypasses it. Each iteration takes the longest
    valid jump, or reuses the current ancestor's own position if that is further up.
    """
    is_active = "at.low < at.depth"
    initial_expr = "struct(hops - 1 AS depth, get(rungs, 0).node AS via, get(rungs, 0).low AS low) AS at"
    state, n_open = counted(
        jump_table.selectExpr("node", "hops", "rungs", initial_expr), is_active
    )
    jump_expr = (
        "struct(at.depth - shiftleft(1L, k) depth, next[k].node via, next[k].low low)"
    )
    while n_open:
        active = state.filter(is_active).selectExpr(
            "*", "at.via", "int(log2(at.depth - at.low)) k"
        )
        ancestors = state.selectExpr("node AS via", "rungs AS next", "at AS ahead")
        updated = (
            skew_join(active, ancestors, ["via"], at_most=n_open)
            .withColumn("ahead", F.expr(f"least(ahead, {jump_expr})"))
            .withColumn(
                "at", F.col("ahead").withField("low", F.least("at.low", "ahead.low"))
            )
        )
        previous = state
        converged = state.filter(f"({is_active}) IS NOT TRUE")
        state, n_open = counted(
            converged.union(updated.select(state.columns)), is_active
        )
        release(previous)
    return state.select("node", "hops", "at.via")
