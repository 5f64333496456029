"""Checkpointed shortest-path search that can resume after the Spark application fails."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkset.operators.search import RouteGraph
from linkset.operators.trees import route_paths
from linkset.scratch import scratch_scope
from linkset.sources.store import Store


def resumable_shortest_paths(
    store: Store, edges: DataFrame, target: int | None, *, stop_after: int | None = None
) -> DataFrame | None:
    """Compute ``(node, distance, path)`` to the target, resuming from any checkpoint in ``store``.

    After each step, the ``routes`` table is overwritten with all distances and next hops. Partial
    checkpoints are never read, and each checkpoint written by this run is deleted once superseded.
    When the search completes, the result is committed as the ``paths`` table and returned.
    A run that stops after ``stop_after`` steps does not commit ``paths`` and returns None.
    """
    with scratch_scope(store.spark), RouteGraph(edges) as graph:
        search_metadata = {
            "target": target,
            "n_edges": graph.n_edges,
            "fingerprint": graph.fingerprint,
        }
        if store.notes.get("search", search_metadata) != search_metadata:
            raise ValueError(
                f"{store.path} holds a search of other edges or for another target"
            )
        if "paths" not in store:
            seeds = store.read("routes") if "routes" in store else graph.node(target)
            for step_number, step in enumerate(
                graph.steps(seeds, routes=True), start=1
            ):
                store.commit(
                    replace={"routes": step.state}, notes={"search": search_metadata}
                )
                if step_number == stop_after:
                    return None
            store.commit(replace={"paths": route_paths(step.labels)}, drop=["routes"])
    return store.read("paths")
