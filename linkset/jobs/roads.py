"""Incrementally maintain a stored road network and its distances to a target from a change feed."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.operators.changes import apply_changes, latest_changes, latest_versions
from linkset.operators.routes import repair_routes, routes_to
from linkset.operators.skew import skew_join
from linkset.scratch import counted, scratch_scope, stage
from linkset.sources.store import Store


class RoadNetworkStore:
    """A road network stored under ``path``. Merges write only the changes and affected routes.

    The ``roads`` table holds the initial snapshot, and ``changes`` logs the changes applied since.
    ``routes`` holds versioned rows of each node's distance and next hop; the latest version wins.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    @classmethod
    def create(cls, path: str, edges: DataFrame) -> Self:
        """Create a store at an unused path from ``(edge_id, src, dst, weight)`` rows."""
        road_store = cls(edges.sparkSession, path)
        if road_store.store.version:
            raise FileExistsError(f"{path} is in use already")
        road_store.store.commit(replace={"roads": edges})
        return road_store

    def roads(self) -> DataFrame:
        """Return the current roads, with all merged changes applied."""
        initial_roads = self.store.read("roads")
        if "changes" not in self.store:
            return initial_roads
        return apply_changes(initial_roads, self.store.read("changes"))

    def distances(self) -> DataFrame:
        """Return ``(node, distance)`` to the target set by :meth:`keep_distances`."""
        return self._routes().select("node", "distance")

    def keep_distances(self, target: int | None) -> DataFrame:
        """Compute, store and return the distances to a target. Later merges keep them current."""
        with scratch_scope(self.store.spark):
            routes = self._versioned(routes_to(self.roads(), target))
            self.store.commit(replace={"routes": routes}, notes={"target": target})
        return self.distances()

    def merge(self, changes: DataFrame) -> None:
        """Apply changes to the roads and update any stored distances in the same commit.

        Duplicate changes, and changes older than the latest one applied to a road, are ignored.
        """
        with scratch_scope(self.store.spark):
            new_changes, n_new_changes = counted(
                self._newer(latest_changes(changes)), save=stage
            )
            if not n_new_changes:
                return
            tables = {"changes": new_changes}
            if "routes" in self.store:
                old_roads = self.roads()
                replaced_edges = skew_join(
                    old_roads, new_changes.select("edge_id"), ["edge_id"], "left_semi"
                )
                affected_edges = replaced_edges.select("src", "dst").union(
                    new_changes.select("src", "dst")
                )
                new_roads = apply_changes(old_roads, new_changes)
                route_updates = repair_routes(
                    stage(self._routes()), stage(new_roads), stage(affected_edges)
                )
                tables["routes"] = self._versioned(route_updates)
            self.store.commit(append=tables)

    def compact(self) -> None:
        """Rewrite the ``changes`` and ``routes`` tables, dropping superseded rows."""
        tables = {"changes": self._changes()} if "changes" in self.store else {}
        if "routes" in self.store:
            tables["routes"] = self._versioned(self._routes())
        self.store.commit(replace=tables)

    def _newer(self, changes: DataFrame) -> DataFrame:
        if "changes" not in self.store:
            return changes
        sequence_key = F.struct("changed_at", "change_id")
        last_applied = self._changes().select("edge_id", sequence_key.alias("applied"))
        is_newer = F.isnull("applied") | (sequence_key > F.col("applied"))
        return (
            changes.join(last_applied, "edge_id", "left")
            .filter(is_newer)
            .select(changes.columns)
        )

    def _changes(self) -> DataFrame:
        return latest_changes(self.store.read("changes"))

    def _routes(self) -> DataFrame:
        latest_routes = latest_versions(self.store.read("routes"), ["node"])
        return latest_routes.filter("distance IS NOT NULL").drop("version")

    def _versioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn("version", F.lit(self.store.version))
