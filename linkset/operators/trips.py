"""Exact shortest-path distances for many trips, without a full graph search per trip.

A shortest path stays within a cell (:mod:`.cells`), passes through a hub, or does neither. Paths
through hubs come from a few searches shared by all trips. Any other path matters only if it is
shorter, so its search is bounded by the best known distance and never expands through a hub.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.operators.cells import Overlay, continued
from linkset.operators.graph import node_degrees
from linkset.operators.search import RouteGraph
from linkset.operators.skew import skew_join, tiled_join, with_group_aggregates
from linkset.scratch import counted, materialize, measure

_TRIP_COLUMNS = ["from_node", "to_node"]
_ENDPOINT_COLUMNS = ["start", "outward"]
#: Number of highest-degree overlay nodes to use as hubs.
_NUM_HUBS = 16
#: An endpoint with at least this many trips gets a full-radius search that covers all of them.
#: Other trips use bidirectional search.
_POPULAR_TRIP_THRESHOLD = 16


def trip_distances(edges: DataFrame, trips: DataFrame) -> DataFrame:
    """Return ``(from_node, to_node, distance)`` for distinct trips, exact within their ``radius``.

    A trip that exceeds its radius has either no row or the length of a path that may not be the
    shortest. ``edges`` must be valid input for an ``Overlay``.
    """
    overlay, (trips, n_trips) = Overlay(edges), counted(trips)
    trips, stats = measure(
        trips.join(overlay.direct(trips, n_trips), _TRIP_COLUMNS, "left")
        .withColumn("radius", F.least("radius", "distance"))
        .fillna(False, ["is_exact"]),
        radius="max(if(is_exact, NULL, radius))",
    )
    candidates = [trips]
    if stats["radius"] is not None and overlay.n_edges:
        trips = trips.filter("NOT is_exact").select(*_TRIP_COLUMNS, "radius")
        endpoints = trips.selectExpr(
            "stack(2, from_node, true, to_node, false) AS (start, outward)"
        )
        access = overlay.access(endpoints.distinct())
        by_degree = node_degrees(overlay.edges).orderBy(
            F.expr("n_in + n_out").desc(), "node"
        )
        hubs = [row.node for row in by_degree.take(_NUM_HUBS)]

        hub_distances = _compute_hub_distances(
            overlay.edges, hubs, access, stats["radius"]
        )
        trips = materialize(_with_distance_via_hubs(trips, n_trips, hub_distances))
        non_hub_trips = trips.filter(
            ~F.col("from_node").isin(hubs) & ~F.col("to_node").isin(hubs)
        )
        non_hub_trips = non_hub_trips.select(
            *_TRIP_COLUMNS, F.least("radius", "distance").alias("radius")
        )
        non_hub_edges = overlay.edges.filter(
            ~F.col("src").isin(hubs) & ~F.col("dst").isin(hubs)
        )
        candidates += [
            trips,
            _search_trip_distances(non_hub_edges, non_hub_trips, n_trips, access),
        ]
    routes = reduce(
        DataFrame.union, (df.select(*_TRIP_COLUMNS, "distance") for df in candidates)
    )
    routes = routes.filter("distance < double('infinity')")
    return routes.groupBy(*_TRIP_COLUMNS).agg(F.min("distance").alias("distance"))


def _compute_hub_distances(
    edges: DataFrame, hubs: list[int], access: DataFrame, radius: float
) -> DataFrame:
    """Return ``(node, outward, legs)``, mapping each hub to its distance to or from an endpoint."""
    seeds = (
        edges.sparkSession.range(0, 2, numPartitions=1)
        .select(F.expr("id = 1 AS outward"), F.explode(F.lit(hubs)).alias("node"))
        .withColumns({"start": F.col("node"), "radius": F.lit(radius)})
    )
    with RouteGraph.both_ways(edges) as graph:
        labels = graph.search(seeds, search_by=["start", "radius"], radius="radius")
    return materialize(
        continued(labels, access)
        .repartition("node", "outward")
        .groupBy("node", *_ENDPOINT_COLUMNS)
        .agg(F.min("distance").alias("distance"))
        .groupBy("node", "outward")
        .agg(F.expr("map_from_entries(collect_list(struct(start, distance))) AS legs"))
    )


def _with_distance_via_hubs(
    trips: DataFrame, n_trips: int, hub_distances: DataFrame
) -> DataFrame:
    """Add the ``distance`` of each trip's shortest path through a hub, or null if none is found."""
    for endpoint_col, direction_filter in zip(
        _TRIP_COLUMNS, ("NOT outward", "outward")
    ):
        lookup = hub_distances.filter(direction_filter).selectExpr(
            f"node AS {endpoint_col}", f"legs AS {endpoint_col}_legs"
        )
        trips = skew_join(trips, lookup, [endpoint_col], "left", at_most=n_trips)
    distances_expr = "map_zip_with(from_node_legs, to_node_legs, (hub, there, onward) -> there + onward)"
    return trips.selectExpr(
        *_TRIP_COLUMNS, "radius", f"array_min(map_values({distances_expr})) AS distance"
    )


def _search_trip_distances(
    edges: DataFrame, trips: DataFrame, n_trips: int, access: DataFrame
) -> DataFrame:
    """Return candidate ``(from_node, to_node, distance)`` rows, including the shortest in range.

    Each trip is looked up in the search from its primary endpoint, the one with more trips. If
    that search covers only half the ``radius``, the secondary endpoint searches the other half
    plus one edge, so the two searches share a node on the path.
    """
    for endpoint_col in _TRIP_COLUMNS:
        trips = with_group_aggregates(
            trips,
            [endpoint_col],
            at_most=n_trips,
            **{f"n_{endpoint_col}": F.count("*")},
        )
    endpoints = materialize(
        trips.selectExpr(
            "*", "stack(2, from_node, true, to_node, false) AS (start, outward)"
        )
        .withColumn("leads", F.expr("outward = (n_from_node > n_to_node)"))
        .withColumn(
            "meets", F.greatest("n_from_node", "n_to_node") < _POPULAR_TRIP_THRESHOLD
        )
        .selectExpr(
            *_TRIP_COLUMNS,
            *_ENDPOINT_COLUMNS,
            "leads",
            "meets",
            "if(meets, radius / 2, radius) AS radius",
        )
    )
    searches = (
        endpoints.filter("leads OR meets")
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(F.max("radius").alias("radius"))
    )
    secondary_endpoints = endpoints.filter("NOT leads")
    with RouteGraph.both_ways(edges) as graph:
        seeds = access.join(searches, _ENDPOINT_COLUMNS)
        labels = graph.search(seeds, search_by=["start", "radius"], radius="radius")
        secondary_labels = labels.join(
            secondary_endpoints.filter("meets"), _ENDPOINT_COLUMNS, "left_semi"
        )
        frontier = tiled_join(
            secondary_labels,
            graph.edges.withColumnRenamed("dst", "node"),
            ["outward", "node"],
        )
        frontier = frontier.groupBy(*_ENDPOINT_COLUMNS, F.col("src").alias("node"))
        frontier = materialize(
            frontier.agg(F.expr("min(distance + weight) AS distance"))
        )
    secondary_access = skew_join(
        secondary_endpoints, access, _ENDPOINT_COLUMNS, at_most=n_trips
    )
    primary_exprs = "if(outward, to_node, from_node) AS start", "NOT outward AS outward"
    return (
        secondary_access.unionByName(
            secondary_endpoints.filter("meets").join(frontier, _ENDPOINT_COLUMNS)
        )
        .selectExpr(*_TRIP_COLUMNS, *primary_exprs, "node", "distance AS rest")
        .join(labels, [*_ENDPOINT_COLUMNS, "node"])
        .selectExpr(*_TRIP_COLUMNS, "distance + rest AS distance")
    )
