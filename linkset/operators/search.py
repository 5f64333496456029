"""Shortest-path searches using iterative frontier joins in plain Spark SQL.

A *hop* is one Bellman-Ford relaxation: it joins the frontier (the labels that just improved) to the
edges, keeps the best candidate per node and drops candidates that do not improve on the saved label.
A *step* runs several hops in one query and then checkpoints. Only labels that improved within the
step are passed between hops; the edges are prepared for joining once. Independent searches over a
graph small enough to broadcast are partitioned by search instead, and need one shuffle per step.

A graph whose node count exceeds the per-task edge limit is searched *in place*. Its labels are
materialized after every hop and co-partitioned with the edges, so only candidates are shuffled.

Performance does not depend on node numbering. Sparse graphs, which tend to have long paths, are
traversed two edges per hop, or with twice as many hops when searched in place. Searches that still
need many steps get shortcuts (:mod:`.shortcuts`), which make the number of steps needed to traverse
a chain logarithmic in its length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkset.operators.graph import filter_weighted_edges
from linkset.operators.labels import SIGNIFICANT_BITS, LabelRule
from linkset.operators.shortcuts import ArcBuilder
from linkset.operators.skew import (
    RepeatedJoin,
    join_group_aggregates,
    split_by_bitmap_filter,
    skew_join,
)
from linkset.scratch import (
    counted,
    materialize,
    materialize_with_partitioning,
    measure,
    release,
)
from linkset.session import (
    BLOCK_EDGES,
    SMALL_TASK_SETTINGS,
    default_settings,
    get_shuffle_partitions,
)

HOPS_PER_STEP = 8
#: Building shortcuts costs about this many steps, so they are only added for longer searches.
PLAIN_STEPS = 8
_CONTRACTIONS_PER_STEP = 4
#: Maximum average degree at which a graph counts as sparse and gets two-edge arcs.
_SPARSE_DEGREE = 4.5
_STEP_SETTINGS = {
    **SMALL_TASK_SETTINGS,
    # Arcs have no null keys, so there are no filters to infer, and inference is slow on many joins.
    "spark.sql.constraintPropagation.enabled": "false",
    # Otherwise every aggregate in a task reserves a memory page for this map before any has run.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


class NegativeCycleError(ValueError):
    """Raised when a negative-weight cycle leaves shortest paths undefined."""


@dataclass(frozen=True)
class StepResult:
    """The result of one search step."""

    #: The best label so far for each search and reached node.
    labels: DataFrame
    #: The labels with all internal columns. Pass this as seeds to resume the search.
    state: DataFrame
    done: bool


class RouteGraph:
    """A weighted graph prepared for repeated searches. Use it as a context manager.

    Rows with a missing endpoint or without a finite weight are ignored, and parallel edges are
    deduplicated by minimum weight. Each group of the ``by`` columns is a separate graph. With
    ``bottleneck``, path length is the maximum edge weight instead of the sum. Set ``collapsed``
    if the edges have already been processed by :func:`_deduplicate_edges`.
    """

    def __init__(
        self,
        edges: DataFrame,
        by: Sequence[str] = (),
        *,
        bottleneck: bool = False,
        collapsed: bool = False,
    ):
        self.by = list(by)
        self._make = ArcBuilder(tuple(by), bottleneck)
        self.edges, stats = measure(
            edges if collapsed else _deduplicate_edges(edges, by),
            n_edges="count(*)",
            n_nodes=f"approx_count_distinct(xxhash64({', '.join([*by, 'src'])}), 0.1)",
            n_negative="count_if(weight < 0)",
            n_inexact="count_if(weight <> rint(weight) OR abs(weight) > 1e6)",
            finest="min(nullif(abs(weight), 0))",
            fingerprint="bit_xor(xxhash64(src, dst, weight))",
        )
        self.n_edges: int = stats["n_edges"]
        self.fingerprint: int | None = stats["fingerprint"]
        self._may_cycle: bool = stats["n_negative"] > 0 and not bottleneck
        self._rounds_sums: bool = stats["n_inexact"] > 0 and not bottleneck
        self._finest: float = stats["finest"] or 1.0
        self._added: list[DataFrame] = []
        self._n_arcs = 0
        self._partitioned: RepeatedJoin | None = None
        self._contracted: list[DataFrame] = []
        self._can_contract = True
        is_sparse = self.n_edges <= _SPARSE_DEGREE * stats["n_nodes"]
        self._plain_depth = (PLAIN_STEPS * HOPS_PER_STEP - 1) * (2 if is_sparse else 1)
        self._in_place: bool = stats["n_nodes"] > BLOCK_EDGES.get(edges.sparkSession)
        self._n_hops = HOPS_PER_STEP * (2 if is_sparse and self._in_place else 1)
        if self._in_place:
            self._n_arcs = self.n_edges
            self._lay_out(self.edges)
        else:
            extra_arcs = (
                self._make.stays_and_leaps if is_sparse else self._make.stays
            )(self.edges)
            self._add(self._make.of_edges(self.edges).unionByName(extra_arcs))

    @classmethod
    def both_ways(cls, edges: DataFrame) -> Self:
        """Build one graph per direction, keyed by ``outward`` (true: distances from the seeds)."""
        stack_expr = "stack(2, false, src, dst, true, dst, src) AS (outward, src, dst)"
        return cls(
            _deduplicate_edges(edges).selectExpr(stack_expr, "weight"),
            ["outward"],
            collapsed=True,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._partitioned:
            self._partitioned.close()
        release(self.edges, *self._added, *self._contracted)

    def node(self, node: int | None) -> DataFrame:
        """Return a ``(*by, node)`` seed row for each graph that contains ``node``."""
        if self._in_place:
            return self._ends().filter(F.col("node") == node).distinct()
        nodes = self._added[0].filter("span = 0").selectExpr(*self.by, "src AS node")
        return nodes.filter(F.col("node") == node)

    def search(self, seeds: DataFrame, **options) -> DataFrame:
        """Run :meth:`steps` to convergence and return one label per search and reached node."""
        return deque(self.steps(seeds, **options), maxlen=1).pop().labels

    def steps(
        self,
        seeds: DataFrame,
        *,
        search_by: Sequence[str] = (),
        routes: bool = False,
        decimals: int | None = None,
        radius: str | None = None,
        inside: tuple[str, str] | None = None,
    ) -> Iterator[StepResult]:
        """Compute each node's shortest ``distance`` to a seed, yielding after each step.

        ``seeds`` has the graph's ``by`` columns, ``node`` and an optional initial ``distance``.
        Seeds without incident edges are ignored. A numeric ``origin`` column is propagated to
        reached nodes, with ties broken by the smallest origin. Seeds whose ``fresh`` column is
        false are kept until a better label replaces them, but are not expanded.

        Each group of the ``search_by`` columns is an independent search, and some of those columns
        can bound it. ``radius`` names the column holding the maximum distance (weights must then
        be non-negative). ``inside`` names the bounds of an id range with an exclusive start: a
        search never passes through a node below it, and stops soon after reaching one above it.

        ``routes`` adds ``hops`` and ``via``, the next node on the path to the seed. Ties are broken
        by fewer hops, then by smaller ``via``. Distances tie when they agree to about eleven
        significant digits, or to ``decimals`` places if given. With negative weights, labels also
        carry a distance rounded up at every edge and are compared on that upper bound, so only a
        cycle whose own weights sum to less than zero raises :class:`NegativeCycleError`.

        A step's DataFrames remain valid only until the next step is requested.
        """
        output_cols = (
            ["distance", "origin"] if "origin" in seeds.columns else ["distance"]
        )
        output_cols += ["hops", "via"] if routes else []
        value_cols = dict.fromkeys(
            output_cols + (["hops", "mark", "bound"] if self._may_cycle else [])
        )
        keys = (*search_by, *self.by)
        rule = LabelRule(
            keys, tuple(value_cols), decimals, self._finest, self._make.bottleneck
        )
        conditions = ["label.fresh"]
        conditions += [f"label.distance + weight + lead <= {radius}"] if radius else []
        conditions += [f"low > {inside[0]} AND node <= {inside[1]}"] if inside else []
        if (
            self._in_place
            and routes
            and not self._may_cycle
            and "via" not in seeds.columns
        ):
            # A label can never improve the node it came from, so filter before the shuffle.
            conditions.append("src <> label.via")
        arc_filter = F.expr(f"span = 0L OR {' AND '.join(conditions)}")

        search_hash = f"xxhash64({', '.join(['0', *keys])})"
        active_search_hash = f"if(label.fresh, {search_hash}, NULL)"
        stat_exprs = {
            "n_fresh": "count_if(label.fresh)",
            "n_searches": f"approx_count_distinct({search_hash}, 0.1)" if keys else "1",
            "n_open": (
                f"approx_count_distinct({active_search_hash}, 0.1)" if keys else "1"
            ),
            "n_lapped": "count_if(label.mark IS NULL)" if self._may_cycle else "0",
            "depth": (
                "coalesce(max(label.hops), 0)" if routes and self._rounds_sums else "-1"
            ),
        }
        frontier = rule.packed(seeds)
        saved_labels = None
        to_release = []
        finished = []
        for step in count(1):
            with default_settings(seeds.sparkSession, _STEP_SETTINGS):
                if self._in_place:
                    state, stats = self._step_in_place(
                        frontier, saved_labels, rule, arc_filter, stat_exprs
                    )
                else:
                    state, stats = measure(
                        self._advance(frontier, saved_labels, rule, arc_filter),
                        **stat_exprs,
                    )
            release(*to_release)
            done = not stats["n_fresh"]
            if (
                stats["n_lapped"]
                or not done
                and step * HOPS_PER_STEP > 2 * self._n_arcs
            ):
                release(state)
                raise NegativeCycleError(
                    "a cycle of negative length has a route to the target"
                )
            full_state = rule.unpacked(reduce(DataFrame.unionByName, finished, state))
            if done and stats["depth"] > self._plain_depth:
                full_state = self._retraced(full_state, rule)
            yield StepResult(
                full_state.select(*rule.cell, *output_cols), full_state, done
            )
            if done:
                return

            frontier = state.filter("label.fresh")
            saved_labels = state
            to_release = [state]
            can_broadcast = stats["n_fresh"] <= BLOCK_EDGES.get(state.sparkSession)
            # Once half of the searches have converged, exclude their labels from later steps.
            if can_broadcast and 2 * stats["n_open"] <= stats["n_searches"]:
                active_keys = F.broadcast(frontier.select(*keys))
                finished.append(
                    join_group_aggregates(state, active_keys, keys, "left_anti")
                )
                saved_labels = join_group_aggregates(
                    state, active_keys, keys, "left_semi"
                )
                to_release = []
            if step >= PLAIN_STEPS and self._can_contract:
                self._contract()

    def _advance(
        self,
        frontier: DataFrame,
        saved_labels: DataFrame | None,
        rule: LabelRule,
        arc_filter: Column,
    ) -> DataFrame:
        """Return the packed labels after one step. ``saved_labels`` is the prior state, if any."""
        same_graph = (f"{name} = arc_{name}" for name in self.by)
        join_condition = F.expr(" AND ".join([*same_graph, "node = dst"])) & arc_filter

        def join_arcs(labels: DataFrame) -> DataFrame:
            if self._partitioned:
                return self._partitioned.join(labels).filter(arc_filter)
            return labels.join(self._arcs, join_condition)

        def run_hops(labels: DataFrame) -> DataFrame:
            for _ in range(HOPS_PER_STEP):
                labels = rule.best_offers(join_arcs(labels))
            return labels

        if len(rule.keys) > len(self.by) and not self._partitioned:
            # A search has at most as many labels as there are broadcast arcs, so it is safe to
            # partition by search. The aggregations of all hops then reuse this single shuffle.
            labels = frontier if saved_labels is None else saved_labels
            return run_hops(
                labels.repartition(
                    get_shuffle_partitions(labels.sparkSession), *rule.keys
                )
            )
        if saved_labels is None:
            return run_hops(frontier)

        baseline = rule.rivals(saved_labels)
        for _ in range(HOPS_PER_STEP - 1):
            frontier = rule.winners(rule.best_offers(join_arcs(frontier)), baseline)
        candidates = join_arcs(frontier).unionByName(
            self._make.staying(saved_labels), allowMissingColumns=True
        )
        return rule.best_offers(candidates)

    def _step_in_place(
        self,
        frontier: DataFrame,
        saved_labels: DataFrame | None,
        rule: LabelRule,
        arc_filter: Column,
        stat_exprs: dict[str, str],
    ) -> tuple[DataFrame, dict]:
        """Run one step in place and return the packed labels and their ``stat_exprs`` aggregates.

        Hops treat ``saved_labels`` as read-only and materialize the labels improved in this step.
        """
        to_release = []
        if saved_labels is None:
            nodes = (
                split_by_bitmap_filter(self._ends(), frontier, "node")[0]
                .distinct()
                .hint("merge")
            )
            valid_seeds = materialize(
                frontier.join(nodes, ["node", *self.by], "left_semi")
            )
            saved_labels = materialize_with_partitioning(
                rule.best_of(valid_seeds).sortWithinPartitions(*rule.order)
            )
            frontier = saved_labels.filter("label.fresh")
            to_release = [valid_seeds, saved_labels]
        # Materialize the frontier separately to reset its size estimate, which each hop multiplies.
        frontier, updates = materialize(frontier), None
        to_release.append(frontier)
        baseline = rule.rivals(saved_labels).hint("merge")
        for _ in range(self._n_hops):
            joined = self._partitioned.join(frontier).withColumn("dst", F.col("node"))
            joined = joined if self._added else self._make.of_edges(joined)
            labels = rule.winners(rule.best_offers(joined.filter(arc_filter)), baseline)
            labels, superseded = (
                (rule.merged(updates, labels), [updates]) if updates else (labels, [])
            )
            updates, n_fresh = counted(
                labels, "label.fresh", save=materialize_with_partitioning
            )
            release(*superseded)
            frontier = updates.filter("label.fresh")
            if not n_fresh:
                break
        labels = rule.merged(saved_labels, updates).sortWithinPartitions(*rule.order)
        result = measure(labels, materialize_with_partitioning, **stat_exprs)
        release(updates, *to_release)
        return result

    def _ends(self) -> DataFrame:
        return self.edges.selectExpr(*self.by, "explode(array(src, dst)) AS node")

    def _add(self, arcs: DataFrame) -> int:
        """Add arcs for use in all subsequent hops and return the number added.

        Arcs are broadcast if they all fit in one task, and otherwise salted, partitioned and cached.
        """
        with default_settings(arcs.sparkSession, _STEP_SETTINGS):
            added, n_added = counted(arcs)
        self._added.append(added)
        self._n_arcs += n_added
        arcs = reduce(DataFrame.unionByName, self._added)
        if self._partitioned:
            self._partitioned.close()
        if self._in_place:
            self._lay_out(self._make.of_edges(self.edges).unionByName(arcs))
        elif self._n_arcs <= BLOCK_EDGES.get(arcs.sparkSession):
            column_renames = {name: f"arc_{name}" for name in self.by}
            self._arcs = F.broadcast(arcs.withColumnsRenamed(column_renames))
        else:
            self._lay_out(arcs)
        return n_added

    def _lay_out(self, arcs: DataFrame) -> None:
        arcs = arcs.withColumnRenamed("dst", "node")
        self._partitioned = RepeatedJoin(arcs, ["node", *self.by], n_saved=self._n_arcs)

    def _contract(self) -> None:
        """Run further node contraction passes and add the resulting shortcuts."""
        passes = self._contracted
        for pass_index in range(_CONTRACTIONS_PER_STEP):
            arcs = passes[-1] if passes else self._make.of_edges(self.edges)
            seed = len(self._added) * _CONTRACTIONS_PER_STEP + pass_index
            passes.append(materialize(self._make.contracted(arcs, seed)))
        shortcuts = reduce(DataFrame.union, passes[-_CONTRACTIONS_PER_STEP:]).filter(
            "is_new"
        )
        self._can_contract = self._add(shortcuts.drop("is_new")) > 0
        self._contracted = [passes.pop()]
        release(*passes)

    def _retraced(self, state: DataFrame, rule: LabelRule) -> DataFrame:
        """Recompute ``hops`` and ``via`` using only edges that lie on shortest paths.

        A shortcut sums its weights in a different order than single hops do. The resulting
        rounding error can make a node on a zero-weight cycle prefer a path through itself.
        """
        edges = self.edges
        for endpoint in ("dst", "src"):
            distances = state.selectExpr(
                *rule.keys, f"node AS {endpoint}", f"distance AS at_{endpoint}"
            )
            join_keys = [name for name in distances.columns if name in edges.columns]
            edges = skew_join(edges, distances, join_keys, at_most=self.n_edges)
        tolerance = f"(abs(at_dst) + abs(weight)) * {2.0 ** (1 - SIGNIFICANT_BITS)!r}D"
        tolerance = (
            tolerance
            if rule.decimals is None
            else f"greatest({tolerance}, 0.5e-{rule.decimals}D)"
        )
        tight_edges = edges.filter(
            f"at_dst + weight <= at_src + {tolerance}"
        ).withColumn("weight", F.lit(0))
        route_cols = [name for name in rule.values if name in ("origin", "hops", "via")]
        with RouteGraph(tight_edges, rule.keys) as graph:
            recomputed = graph.search(
                state.select(*rule.cell, *route_cols), routes=True
            )
        updates = recomputed.selectExpr(
            *rule.cell, *(f"{name} AS new_{name}" for name in route_cols)
        )
        updated_cols = {name: F.coalesce(f"new_{name}", name) for name in route_cols}
        updated_state = state.join(updates, rule.cell, "left").withColumns(updated_cols)
        return materialize(updated_state.select(state.columns))


def _deduplicate_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the minimum-weight valid edge for each node pair as ``(*by, src, dst, weight)``."""
    return (
        filter_weighted_edges(edges)
        .groupBy(*by, F.expr("bigint(src) AS src"), F.expr("bigint(dst) AS dst"))
        .agg(F.expr("double(min(weight)) AS weight"))
    )
