"""Mean edge weights per node.

Every row with a finite weight is included, even duplicates and self-loops. All means use partial
aggregation, so a high-degree node contributes only one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkset.functions.values import is_finite, utc_date
from linkset.operators.graph import filter_weighted_edges
from linkset.operators.skew import HotKeys
from linkset.scratch import measure

#: Ascending sort keys for the ranking. Rounding stops floating-point error from breaking ties.
RANKING_ORDER = ("-round(avg_weight, 9)", "node")


def filter_measured_edges(edges: DataFrame, node_col: str = "dst") -> DataFrame:
    """Keep rows with a finite weight and non-null ``node_col``; the other endpoint may be null."""
    return edges.filter(F.col(node_col).isNotNull() & is_finite("weight"))


def partial_means(
    edges: DataFrame, node_col: str = "dst", by: Sequence[str] = ()
) -> DataFrame:
    """Return partial aggregates that can be stored and merged: ``(*by, node, avg_weight, n_edges)``.

    ``node_col`` is ``dst`` for incoming and ``src`` for outgoing edges; ``by`` names batch columns.
    """
    return (
        filter_measured_edges(edges, node_col)
        .groupBy(*by, F.col(node_col).alias("node"))
        .agg(F.avg("weight").alias("avg_weight"), F.count("*").alias("n_edges"))
    )


def merge_means(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial aggregates into count-weighted means. The result can be merged again."""
    return partials.groupBy(*by, "node").agg(
        F.expr("sum(avg_weight * n_edges) / sum(n_edges) AS avg_weight"),
        F.sum("n_edges").alias("n_edges"),
    )


def avg_in_weight(edges: DataFrame) -> DataFrame:
    """Return ``(node, avg_weight)`` over incoming edges, omitting nodes that have none."""
    return partial_means(edges, "dst").drop("n_edges")


def avg_out_weight(edges: DataFrame) -> DataFrame:
    """Return ``(node, avg_weight)`` over outgoing edges, omitting nodes that have none."""
    return partial_means(edges, "src").drop("n_edges")


def rank_by_avg_out(edges: DataFrame) -> DataFrame:
    """Sort nodes by mean outgoing weight in descending order, breaking ties by node id."""
    return avg_out_weight(edges).orderBy(*map(F.expr, RANKING_ORDER))


def node_length_profile(edges: DataFrame) -> DataFrame:
    """Compute ``(node, n_in, n_out, avg_in_weight, avg_out_weight)`` in one scan and shuffle."""
    endpoints = filter_weighted_edges(edges).selectExpr(
        "stack(2, dst, weight, NULL, src, NULL, weight) AS (node, incoming, outgoing)"
    )
    return endpoints.groupBy("node").agg(
        F.count("incoming").alias("n_in"),
        F.count("outgoing").alias("n_out"),
        F.avg("incoming").alias("avg_in_weight"),
        F.avg("outgoing").alias("avg_out_weight"),
    )


def unusually_long_edges(edges: DataFrame, factor: float = 5.0) -> DataFrame:
    """Return edges whose weight exceeds ``factor`` times the mean incoming weight of their ``dst``.

    The mean is added as ``avg_weight``. The excess must still be positive when rounded to six
    decimals, so floating-point error does not cause false positives.
    """
    means, stats = measure(
        partial_means(edges).withColumnRenamed("node", "dst"),
        n="coalesce(max(n_edges), 0)",
    )
    hot_keys = HotKeys.find(means, ["dst"], count="n_edges", at_most=stats["n"])
    excess = F.col("weight") - factor * F.col("avg_weight")
    return (
        hot_keys.join(filter_measured_edges(edges), means.drop("n_edges"))
        .filter((excess > 0) & (F.round(excess, 6) > 0))
        .select(*edges.columns, "avg_weight")
    )


def with_observed_on(edges: DataFrame) -> DataFrame:
    """Drop rows with a null ``observed_at`` and add its UTC date as ``observed_on``."""
    timestamped = edges.filter("observed_at IS NOT NULL")
    return timestamped.withColumn("observed_on", utc_date(edges, "observed_at"))


def rolling_incoming_means(edges: DataFrame, days: int = 7) -> DataFrame:
    """Return ``(node, observed_on, avg_weight, n_edges)`` over the trailing ``days`` calendar days.

    There is one row per day on which the node has an edge, and all edges contribute equally.
    The window runs over daily aggregates, so even a high-degree node has at most one row per day.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    daily_means = partial_means(with_observed_on(edges), by=["observed_on"])
    window = Window.partitionBy("node").orderBy(F.unix_date("observed_on"))
    window = window.rangeBetween(1 - days, 0)
    count = F.sum("n_edges").over(window)
    total = F.sum(F.col("avg_weight") * F.col("n_edges")).over(window)
    return daily_means.select(
        "node",
        "observed_on",
        (total / count).alias("avg_weight"),
        count.alias("n_edges"),
    )
