"""Predict the length of an edge from its endpoints, to impute missing lengths."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.operators.graph import filter_weighted_edges
from linkset.operators.skew import HotKeys, skew_join
from linkset.scratch import materialize
from linkset.sources.store import Store

_ENDPOINT_COLUMNS = ("src", "dst")
# Quantize weights to within 2%. With few distinct values, exact quantiles need little memory
# and, unlike sketch-based quantiles, do not depend on row order.
_QUANTIZED_WEIGHT_EXPR = (
    "coalesce(sign(weight) * pow(2, floor(log2(abs(weight)) * 32) / 32), 0)"
)


@dataclass(frozen=True)
class EdgeLengthModel:
    """``length = unit * sinh(base + effect of src + effect of dst)``.

    asinh behaves like a logarithm, so each node scales its edge lengths by a factor, but it is also
    defined for zero and negative lengths. ``effects`` has one DataFrame per endpoint, with a row
    per node, and stays distributed. ``base`` is None if there was no training data.
    """

    unit: float
    base: float | None
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, edges: DataFrame, shrinkage: float = 1.0, n_iterations: int = 2
    ) -> Self:
        """Fit by backfitting: alternately fit each endpoint's effects to the other's residuals.

        The top and bottom 2% of lengths are clipped to limit the influence of data errors. A node's
        effect is regularized as if it had ``shrinkage`` additional edges of median length.
        """
        weighted_edges = filter_weighted_edges(edges).select("src", "dst", "weight")
        quantiles = weighted_edges.selectExpr(
            f"percentile({_QUANTIZED_WEIGHT_EXPR}, array(0.02, 0.5, 0.98))"
        ).first()[0]
        low, median, high = quantiles or (0.0, 0.0, 0.0)
        unit = (abs(median) or high - low or 1.0) / 8
        base = math.asinh(median / unit)
        clipped = F.greatest(F.least("weight", F.lit(high)), F.lit(low))
        train_df = weighted_edges.select(
            "src", "dst", (F.asinh(clipped / unit) - base).alias("excess")
        )

        hot_keys = {
            endpoint: HotKeys.find(train_df, [endpoint])
            for endpoint in _ENDPOINT_COLUMNS
        }
        effects: dict[str, DataFrame] = {}
        for endpoint, other in [
            _ENDPOINT_COLUMNS,
            _ENDPOINT_COLUMNS[::-1],
        ] * n_iterations:
            residuals = train_df
            if other in effects:
                joined = hot_keys[other].join(train_df, effects[other])
                residuals = joined.withColumn(
                    "excess", F.expr(f"excess - {other}_effect")
                )
            effect = F.expr(
                f"sum(excess) / (count(*) + {shrinkage}D) AS {endpoint}_effect"
            )
            effects[endpoint] = materialize(residuals.groupBy(endpoint).agg(effect))
        return cls(unit, base if quantiles else None, effects)

    def save(self, path: str) -> None:
        """Save the model to a directory."""
        store = Store(self.effects["src"].sparkSession, path)
        store.commit(replace=self.effects, notes={"unit": self.unit, "base": self.base})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        store = Store(spark, path)
        return cls(
            **store.notes,
            effects={endpoint: store.read(endpoint) for endpoint in _ENDPOINT_COLUMNS},
        )

    def predict(self, edges: DataFrame) -> DataFrame:
        """Add ``predicted_weight``. Unseen nodes have zero effect; an empty model returns no rows."""
        joined = edges
        for endpoint in _ENDPOINT_COLUMNS:
            joined = skew_join(joined, self.effects[endpoint], [endpoint], "left")
        linear_predictor = F.expr(
            "coalesce(src_effect, 0) + coalesce(dst_effect, 0)"
        ) + (self.base or 0.0)
        predicted = (F.sinh(linear_predictor) * self.unit).alias("predicted_weight")
        return joined.filter(F.lit(self.base is not None)).select(
            *edges.columns, predicted
        )
