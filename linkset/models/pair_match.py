"""Learn from labelled pairs whether two sets have the same subject, instead of using a fixed threshold."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset import filesystem
from linkset.models.convergence import MAX_ITERATIONS, warn_if_unfinished
from linkset.operators.collection import (
    SetCollection,
    with_overlap_counts,
    with_set_sizes,
)
from linkset.operators.skew import skew_join
from linkset.scratch import measure

#: All features are symmetric in the two sets, and are 0 if either set is empty.
FEATURES = {
    "comparable": "1D",
    "jaccard": "n_shared / (n1 + n2 - n_shared)",
    "containment": "n_shared / least(n1, n2)",
    "cosine": "n_shared / sqrt(n1) / sqrt(n2)",
    "log_shared": "log1p(n_shared)",
}


def pair_features(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the :data:`FEATURES` to rows with ``rid1`` and ``rid2``. Unknown ids count as empty sets."""
    collection = SetCollection.of(sets)
    with_sizes = with_set_sizes(
        pairs.select("rid1", "rid2").dropna().distinct(), collection
    )
    features = with_overlap_counts(with_sizes, collection, collection).selectExpr(
        "rid1", "rid2", *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )
    return skew_join(pairs, features, ["rid1", "rid2"], "left").fillna(
        0.0, list(FEATURES)
    )


@dataclass(frozen=True)
class PairMatchModel:
    """A logistic regression on the :data:`FEATURES` of a pair."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        label_col: str = "same_subject",
        reg_param: float = 1e-3,
    ) -> Self:
        """Train on the labelled rows. Return a constant model unless both classes are present."""
        labelled = features.select(
            *FEATURES, F.col(label_col).cast("double").alias("label")
        ).dropna()
        # Many pairs have identical features, so train on distinct rows weighted by their count.
        weighted_rows, class_counts = measure(
            labelled.groupBy(*labelled.columns).count(),
            yes="coalesce(sum(count * label), 0)",
            no="coalesce(sum(count * (1 - label)), 0)",
        )
        if not all(class_counts.values()):
            return cls(
                math.log((class_counts["yes"] + 1) / (class_counts["no"] + 1)), {}
            )
        train_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(weighted_rows)
        estimator = LogisticRegression(regParam=reg_param, tol=1e-4, weightCol="count")
        model = estimator.setMaxIter(MAX_ITERATIONS).fit(train_df)
        warn_if_unfinished("the pair model", model.summary.totalIterations)
        return cls(
            model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file."""
        filesystem.write_text(spark, path, json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(**json.loads(filesystem.read_text(spark, path)))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add the ``probability`` that the two sets in each row have the same subject."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        logit = sum(terms, F.lit(self.intercept))
        return features.withColumn("probability", 1 / (1 + F.exp(-logit)))
