"""Streaming jobs for edges and edge change events."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.functions.fields import PACKED_EDGES_FORMAT
from linkset.functions.values import is_finite
from linkset.operators.changes import latest_changes
from linkset.operators.graph import create_single_node_df
from linkset.operators.means import (
    filter_measured_edges,
    merge_means,
    partial_means,
    with_observed_on,
)
from linkset.operators.reach import earliest_reach_dates
from linkset.operators.skew import skew_join
from linkset.scratch import counted
from linkset.sources.text import malformed_lines, parse_packed_edges
from linkset.streaming.job import StreamJob, BatchUpdate, deduplicate_stream


class IncomingMeans(StreamJob):
    """Aggregate edge-list lines into ``(node, avg_weight, n_edges)``.

    Invalid lines go to the ``malformed`` table.
    """

    merge = staticmethod(merge_means)

    def update(self, batch: DataFrame) -> BatchUpdate:
        means = partial_means(parse_packed_edges(batch))
        return BatchUpdate(
            append={
                "result": means,
                "malformed": malformed_lines(batch, PACKED_EDGES_FORMAT),
            }
        )


class DailyLengths(StreamJob):
    """Aggregate edges into ``(observed_on, node, avg_weight, n_edges)`` by UTC observation date.

    Rows loaded more than ``grace_days`` after that date go to the ``late`` table.
    """

    merge = staticmethod(partial(merge_means, by=["observed_on"]))

    def __init__(self, spark: SparkSession, path: str, grace_days: int = 2):
        super().__init__(spark, path)
        self.grace_days = grace_days

    def update(self, batch: DataFrame) -> BatchUpdate:
        edges = with_observed_on(filter_measured_edges(batch))
        is_late = F.datediff("loaded_on", "observed_on") > self.grace_days
        means = partial_means(edges.filter(~is_late), by=["observed_on"])
        return BatchUpdate(append={"result": means, "late": edges.filter(is_late)})


class DistinctEdges(StreamJob):
    """Deduplicate edges on ``(edge_id, src, dst, weight)``, however late duplicates arrive.

    Rows with a null endpoint or without a finite weight go to the ``invalid`` table. Previously
    seen edges are kept in Spark's state store; use the RocksDB provider for large streams.
    """

    _EDGE = ("edge_id", "src", "dst", "weight")

    def prepare(self, stream: DataFrame) -> DataFrame:
        has_endpoints = F.expr("src IS NOT NULL AND dst IS NOT NULL")
        flagged = stream.withColumn(
            "valid", (has_endpoints & is_finite("weight")).eqNullSafe(True)
        )
        # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
        valid_edges = flagged.filter("valid").withColumn(
            "weight", F.col("weight") + 0.0
        )
        return deduplicate_stream(valid_edges, self._EDGE).unionByName(
            flagged.filter("NOT valid")
        )

    def update(self, batch: DataFrame) -> BatchUpdate:
        edges = batch.filter("valid").select(*self._EDGE)
        return BatchUpdate(
            append={"result": edges, "invalid": batch.filter("NOT valid").drop("valid")}
        )


class RoadState(StreamJob):
    """Track the latest change for each road, including deletes. Changes may arrive out of order."""

    merge = staticmethod(latest_changes)

    def update(self, batch: DataFrame) -> BatchUpdate:
        return BatchUpdate(append={"result": latest_changes(batch)})


def _get_earliest_reach_dates(reached: DataFrame) -> DataFrame:
    return reached.groupBy("node").agg(F.min("reached_on").alias("reached_on"))


class ReachableNodes(StreamJob):
    """Maintain ``(node, reached_on)`` for nodes reachable from the source, excluding the source.

    ``reached_on`` is the earliest date by which a complete path had been loaded. An edge that
    cannot improve that date for its destination now never will, so it is pruned. The remaining
    edges are stored in the ``pending`` table. The graph search starts only from nodes improved by
    an edge in the batch, and is skipped if there are none. Each batch appends only its own edges
    and the dates that changed; ``pending`` is compacted once more than half of it is obsolete.
    """

    merge = staticmethod(_get_earliest_reach_dates)

    def __init__(self, spark: SparkSession, path: str, source: int | None):
        super().__init__(spark, path)
        self.source = source

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("src", "dst", "loaded_on")

    def update(self, batch: DataFrame) -> BatchUpdate:
        reached = create_single_node_df(self.spark, self.source).selectExpr(
            "node", "DATE'0001-01-01' reached_on"
        )
        if self.store.version:
            reached = reached.unionByName(self.result())
        batch_edges = batch.select("src", "dst", "loaded_on").filter("src <> dst")
        edges, n_edges = counted(_filter_improving_edges(batch_edges, reached))
        frontier_edges = skew_join(
            edges, reached.toDF("src", "start"), ["src"], at_most=n_edges
        )
        candidates = frontier_edges.groupBy("dst").agg(
            F.expr("min(greatest(start, loaded_on)) AS loaded_on")
        )
        seeds, n_seeds = counted(_filter_improving_edges(candidates, reached, 1))
        if not n_seeds:
            return BatchUpdate(
                append={"result": seeds.toDF(*reached.columns), "pending": edges}
            )

        pending = (
            edges.unionByName(self.store.read("pending"))
            if self.store.version
            else edges
        )
        n_pending = pending.count()
        active_edges, n_active = counted(
            _filter_improving_edges(pending, reached, n_pending)
        )
        reach_dates = earliest_reach_dates(active_edges, seeds.toDF(*reached.columns))
        improved = _filter_improving_edges(
            reach_dates.toDF("dst", "loaded_on"), reached, 1
        ).toDF(*reached.columns)
        if 2 * n_active < n_pending:
            return BatchUpdate(
                append={"result": improved}, replace={"pending": active_edges}
            )
        return BatchUpdate(append={"result": improved, "pending": edges})


def _filter_improving_edges(
    edges: DataFrame, reached: DataFrame, at_most: float = math.inf
) -> DataFrame:
    """Return the edges whose ``dst`` is unreached or was reached after their ``loaded_on``."""
    joined = skew_join(
        edges, reached.toDF("dst", "reached_on"), ["dst"], "left", at_most=at_most
    )
    return joined.filter("reached_on IS NULL OR loaded_on < reached_on").select(
        *edges.columns
    )
