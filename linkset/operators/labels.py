"""Per-node search state (labels) and the SQL expressions that propagate and compare it.

See :mod:`.shortcuts` for the schema of the arcs that labels propagate along.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distances are considered equal if they agree in this many leading bits.
SIGNIFICANT_BITS = 38

#: Defaults for columns missing from a seed.
_DEFAULT_EXPRS = {
    "distance": "0D",
    "hops": "0L",
    "via": "node",
    "mark": "node",
    "bound": "distance",
    "fresh": "true",
}
#: How each label field is updated when the label propagates along an arc.
_PROPAGATION_EXPRS = {
    "distance": "label.distance + weight + lead",
    "origin": "label.origin",
    "hops": "label.hops + span",
    "via": "coalesce(turn, label.via)",
    "fresh": "span > 0L",
    # Round up so that a cycle whose weights sum to zero never counts as an improvement.
    "bound": f"label.bound + padded + abs(label.bound) * double(span) * {2.0**-51!r}D",
    # Brent's cycle detection: a path marks its current node whenever its hop count passes a power
    # of two. If it returns to that node and is still the best path, it has traversed a negative
    # cycle, and its mark stays null from then on.
    "mark": """CASE WHEN span = 0L THEN label.mark WHEN label.mark <> src
                    THEN if((label.hops + span) ^ label.hops > label.hops, src, label.mark) END""",
}


def round_to_significant_bits(value: str) -> str:
    """Return SQL that rounds a double to :data:`SIGNIFICANT_BITS` using Veltkamp splitting."""
    scaled = f"({value}) * {2 ** (53 - SIGNIFICANT_BITS) + 1}D"
    return f"nanvl({scaled} - ({scaled} - ({value})), {value})"


@dataclass(frozen=True)
class LabelRule:
    """Defines how label rows ``(*keys, node, *values, fresh)`` are propagated and compared.

    A fresh label has not been propagated yet. During a search, all columns except the label key
    (:attr:`cell`) are packed into the ``label`` struct. A hop then needs no projection between its
    join and its aggregation, which keeps multi-hop query plans small.
    """

    keys: tuple[str, ...]
    values: tuple[str, ...]
    decimals: int | None
    #: The smallest non-zero absolute weight. Smaller distances are compared at the same precision.
    finest: float
    bottleneck: bool

    @property
    def cell(self) -> list[str]:
        """The label key: the columns that identify one node in one search."""
        return [*self.keys, "node"]

    @property
    def order(self) -> list[str]:
        """The label key columns in the order used for partitioning and sorting."""
        return ["node", *self.keys]

    def packed(self, labels: DataFrame) -> DataFrame:
        """Pack labels or seeds into ``(*keys, node, label)``."""
        missing = [
            name for name in (*self.values, "fresh") if name not in labels.columns
        ]
        labels = labels.withColumn("node", F.col("node").cast("long"))
        labels = labels.selectExpr(
            "*", *(f"{_DEFAULT_EXPRS[name]} AS {name}" for name in missing)
        )
        fields = {name: name for name in (*self.values, "fresh")}
        return labels.selectExpr(*self.cell, f"{self._struct(fields)} AS label")

    def unpacked(self, packed: DataFrame) -> DataFrame:
        """Flatten the ``label`` struct into top-level columns."""
        return packed.select(
            *self.cell, *(f"label.{name}" for name in (*self.values, "fresh"))
        )

    def best_offers(self, joined: DataFrame) -> DataFrame:
        """Propagate packed labels along their joined arcs and keep the best per label key."""
        return joined.groupBy(*self._destination).agg(self._best)

    def best_of(self, labels: DataFrame) -> DataFrame:
        """Return the best packed label for each label key."""
        best = "min(label)"
        if self._is_plain:
            new_min, old_min = (
                f"min(if({negation}label.fresh, label.distance, NULL))"
                for negation in ("", "NOT ")
            )
            is_fresh = (
                f"coalesce({_with_tolerance(new_min)} < {old_min}, {old_min} IS NULL)"
            )
            best = (
                f"struct(least({new_min}, {old_min}) AS distance, {is_fresh} AS fresh)"
            )
        return labels.groupBy(*self.order).agg(F.expr(f"{best} AS label"))

    def merged(self, propagated: DataFrame, new: DataFrame) -> DataFrame:
        """Merge already propagated packed labels with new ones, keeping the best per label key."""
        stale_label = F.col("label").withField("fresh", F.lit(False))
        return self.best_of(
            new.unionByName(propagated.withColumn("label", stale_label))
        )

    def rivals(self, current: DataFrame) -> DataFrame:
        """Project packed labels to the key and rank columns that :meth:`winners` needs."""
        key_exprs = (f"{name} AS held_{name}" for name in self.cell)
        return current.selectExpr(*key_exprs, f"{self._rank} AS held_rank")

    def winners(self, candidates: DataFrame, current_ranks: DataFrame) -> DataFrame:
        """Return the packed candidates whose key is new or that improve on its current label.

        The join keys match the grouping keys of :meth:`best_offers`, so its shuffle is reused.
        """
        return candidates.join(current_ranks, self._loses, "left_anti")

    @property
    def _is_plain(self) -> bool:
        return self.values == ("distance",)

    @property
    def _ties(self) -> list[str]:
        return [name for name in ("origin", "hops", "via") if name in self.values]

    @property
    def _rank(self) -> str:
        """SQL for the label fields used to compare two paths."""
        if self._is_plain:
            return "label.distance"
        return (
            f"struct({', '.join(f'label.{name}' for name in ('score', *self._ties))})"
        )

    @cached_property
    def _loses(self) -> Column:
        rank = _with_tolerance(self._rank) if self._is_plain else self._rank
        key_conditions = (f"{name} = held_{name}" for name in ("node", *self.keys))
        return F.expr(" AND ".join([*key_conditions, f"{rank} >= held_rank"]))

    @cached_property
    def _destination(self) -> list[Column]:
        """Grouping keys, with the node first because a high-cardinality first key sorts faster."""
        return [F.col("src").alias("node"), *map(F.col, self.keys)]

    @cached_property
    def _best(self) -> Column:
        exprs = dict(_PROPAGATION_EXPRS)
        if self.bottleneck:
            exprs["distance"] = "greatest(label.distance, weight, lead)"
        if not self._is_plain:
            return F.expr(f"min({self._struct(exprs)}) AS label")
        # Two scalar minimums allow a hash aggregate, whereas the minimum of a struct needs a sort.
        new_min = f"min({exprs['distance']})"
        old_min = "min(if(span = 0L, label.distance, NULL))"
        is_fresh = f"coalesce({_with_tolerance(new_min)} < {old_min}, true)"
        return F.expr(f"struct({new_min} AS distance, {is_fresh} AS fresh) AS label")

    def _struct(self, exprs: dict[str, str]) -> str:
        """Return SQL for a label struct that sorts best first, with propagated labels winning ties."""
        if self._is_plain:
            return f"struct({exprs['distance']} AS distance, {exprs['fresh']} AS fresh)"
        names = dict.fromkeys([*self._ties, "fresh", *self.values])
        score = self._score(exprs["bound" if "bound" in self.values else "distance"])
        return f"struct({score} AS score, {', '.join(f'{exprs[name]} AS {name}' for name in names)})"

    def _score(self, length: str) -> str:
        """Return SQL that rounds a path length so floating-point noise does not affect ranking."""
        if self.decimals is not None:
            return f"rint(({length}) * 1e{self.decimals}D)"
        if "bound" not in self.values:
            return round_to_significant_bits(length)
        resolution = math.ldexp(
            1.0, max(math.frexp(self.finest)[1] - SIGNIFICANT_BITS, -1074)
        )
        near_zero = f"rint(({length}) / {resolution!r}D) * {resolution!r}D"
        return f"if(abs({length}) < {self.finest!r}D, {near_zero}, {round_to_significant_bits(length)})"


def _with_tolerance(distance: str) -> str:
    return f"{distance} + abs({distance}) * {2.0**-SIGNIFICANT_BITS!r}D"
