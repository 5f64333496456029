"""Arcs used to propagate labels: the original edges, plus shortcuts that reduce the join count.

An arc ``(*by, src, dst, weight, lead, span, turn, low, padded)`` represents a path of ``span``
edges. ``turn`` is its second node and ``low`` is the smallest node id after ``src``. Its length is
``weight + lead``, and ``padded`` is that length rounded up.

- An *identity arc* has no edges. It carries a label through a join unchanged.
- A *two-hop shortcut* has two edges and halves the number of joins in a search. Its first weight is
  stored separately as ``lead``, so that it rounds exactly as two single hops do.
- A *contraction shortcut* replaces a low-degree node (Geisberger et al., *Contraction Hierarchies*,
  WEA 2008). One pass removes a third of the nodes in a chain, regardless of their ids, and also
  shrinks trees and narrow strips. Each node is contracted at most once, so all passes together add
  a bounded number of arcs per node.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.operators.labels import round_to_significant_bits
from linkset.operators.ranking import top_k_per_group

#: Maximum degree (incoming plus outgoing arcs) of a node that a shortcut may pass through.
_MAX_ARCS = 12

_COLUMNS = ["src", "dst", "weight", "lead", "span", "turn", "low", "padded"]


@dataclass(frozen=True)
class ArcBuilder:
    """Builds arcs for graphs keyed by the ``by`` columns.

    With ``bottleneck``, a path's length is its maximum edge weight rather than the sum.
    """

    by: tuple[str, ...]
    bottleneck: bool

    def of_edges(self, edges: DataFrame) -> DataFrame:
        """Convert each ``(*by, src, dst, weight)`` row to an arc."""
        arc_cols = f"{self._nothing} lead", "1L span", "dst turn", "dst low"
        return edges.selectExpr(
            "*", *arc_cols, f"{_upper_bound_sum_expr('weight')} padded"
        )

    def staying(self, df: DataFrame) -> DataFrame:
        """Add the identity arc columns for each row's ``node``."""
        length_cols = f"{self._nothing} weight", f"{self._nothing} lead"
        arc_cols = "0L span", "bigint(NULL) turn", "node low", "0D padded"
        return df.selectExpr("*", "node src", "node dst", *length_cols, *arc_cols)

    def stays(self, edges: DataFrame) -> DataFrame:
        """Return an identity arc for every node."""
        nodes = edges.selectExpr(
            *self.by, "explode(array(src, dst)) AS node"
        ).distinct()
        return self.staying(nodes).drop("node")

    def stays_and_leaps(self, edges: DataFrame) -> DataFrame:
        """Return an identity arc per node, plus two-hop shortcuts through low-degree nodes."""
        two_hop_expr = f"filter({_shortcut_arcs_expr('b.weight', 'a.weight')}, arc -> arc.src <> arc.dst)"
        arcs_expr = f"array(struct({', '.join(_COLUMNS)})) || if(is_small, {two_hop_expr}, array())"
        # Edge rows are much narrower than arc rows, so build the arcs after the shuffle.
        adjacency = self.staying(
            self._junctions(self.of_edges(self._first_ends(edges)))
        )
        return adjacency.selectExpr(*self.by, f"inline({arcs_expr})")

    def contracted(self, arcs: DataFrame, seed: int) -> DataFrame:
        """Run one contraction pass, preserving the distances between the remaining nodes.

        A low-degree node is contracted if its seeded hash is lower than those of all its
        neighbours. The shortcuts that replace it are flagged with ``is_new``.
        """
        neighbour_hashes = f"transform(others, other -> xxhash64(other, {seed}))"
        is_local_min = f"xxhash64(node, {seed}) < array_min({neighbour_hashes})"
        nodes_to_contract = self._junctions(self._first_ends(arcs)).filter(
            f"is_small AND {is_local_min}"
        )
        weight_expr = (
            "greatest(a.weight, b.weight)" if self.bottleneck else "a.weight + b.weight"
        )
        added_expr = (
            f"{_shortcut_arcs_expr(weight_expr, self._nothing)} arcs, 'new' fate"
        )
        removed_expr = "arcs, 'gone' fate"
        value_cols = [name for name in _COLUMNS[2:] if name != "span"]
        best_arc_expr = f"min(struct({round_to_significant_bits('weight')}, span, fate, {', '.join(value_cols)})) AS best"
        return (
            nodes_to_contract.selectExpr(
                *self.by, f"inline(array(struct({added_expr}), struct({removed_expr})))"
            )
            .selectExpr(*self.by, "inline(arcs)", "fate")
            .union(arcs.selectExpr(*self.by, *_COLUMNS, "'kept'"))
            .filter("src <> dst" if self.bottleneck else "src <> dst OR padded < 0")
            .groupBy(*self.by, "src", "dst")
            .agg(F.expr(best_arc_expr), F.expr("any(fate = 'gone') AS is_gone"))
            .filter("NOT is_gone")
            .selectExpr(*self.by, "src", "dst", "best.*")
            .selectExpr(*self.by, *_COLUMNS, "fate = 'new' AS is_new")
        )

    @property
    def _nothing(self) -> str:
        return "double('-infinity')" if self.bottleneck else "0D"

    def _first_ends(self, edges: DataFrame) -> DataFrame:
        """Emit each edge or arc once per endpoint as ``(node, other)``, capping rows per node."""
        endpoints_expr = (
            "stack(2, src, dst, true, dst, src, false) AS (node, other, leaves)"
        )
        endpoints = edges.selectExpr("* EXCEPT (src, dst)", endpoints_expr)
        # One arc over the limit identifies a high-degree node, so the rest need not be shuffled.
        capped = top_k_per_group(
            endpoints, [*self.by, "node"], ["other"], _MAX_ARCS + 1
        )
        return capped.selectExpr(
            "*", "if(leaves, node, other) src", "if(leaves, other, node) dst"
        )

    def _junctions(self, endpoints: DataFrame) -> DataFrame:
        """Build adjacency lists: ``(*by, node, arcs, others, is_small)``.

        ``arcs`` and their opposite endpoints, ``others``, are only complete if ``is_small``.
        """
        return endpoints.groupBy(*self.by, "node").agg(
            F.expr(f"collect_list(struct({', '.join(_COLUMNS)})) AS arcs"),
            F.expr("collect_list(other) AS others"),
            F.expr(f"count(*) <= {_MAX_ARCS} AS is_small"),
        )


def _shortcut_arcs_expr(weight_expr: str, lead_expr: str) -> str:
    """Return SQL for the shortcuts that enter a node via arc ``a`` and leave it via arc ``b``."""
    return f"""flatten(transform(filter(arcs, a -> a.dst = node), a ->
        transform(filter(arcs, b -> b.src = node), b -> struct(
            a.src src, b.dst dst, {weight_expr} weight, {lead_expr} lead, a.span + b.span span, a.turn turn,
            least(a.low, b.low) low, {_upper_bound_sum_expr("a.padded", "b.padded")} padded
        ))
    ))"""


def _upper_bound_sum_expr(*terms: str) -> str:
    """Return SQL for an upper bound on the exact sum, even if the terms were rounded down."""
    return f"{' + '.join(terms)} + ({' + '.join(f'abs({t})' for t in terms)}) * {2.0**-51!r}D"
