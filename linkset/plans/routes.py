"""Shortest-path queries, most of them over the road network ``road_edges``.

Unless specified, the target is the smallest node id, which by convention is the main hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkset.functions.values import join_array
from linkset.jobs.restart import resumable_shortest_paths
from linkset.jobs.roads import RoadNetworkStore
from linkset.operators import detours, paths, routes, stretches
from linkset.operators.graph import get_min_node_id, filter_weighted_edges
from linkset.plans import sql
from linkset.scratch import materialize, scratch_path
from linkset.sources.store import Store
from linkset.sources.tables import load_table, write_table

_ROADS_SQL = sql.weighted("road_edges", "weight >= 0")


def _load_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "road_edges")


def _routes_to_hub_sql(edges: str) -> str:
    return sql.routes(
        f"(SELECT 0 AS graph, * FROM {edges})", f"(SELECT 0, {sql.min_node_id(edges)})"
    )


def shortest_paths_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's shortest distance and path to the hub, allowing negative weights."""
    edges = filter_weighted_edges(_load_roads(spark, data_dir))
    shortest_paths = paths.shortest_paths_to(edges, get_min_node_id(edges))
    return shortest_paths.withColumn("path", join_array("path", "->"))


SHORTEST_PATHS_TO_SQL = f"""
    SELECT node, distance, array_to_string(path, '->') AS path
    FROM {_routes_to_hub_sql(sql.weighted("road_edges"))}"""


def shortest_paths_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths to the hub, stopping after one iteration and then resuming."""
    edges = filter_weighted_edges(_load_roads(spark, data_dir))
    hub = get_min_node_id(edges)
    store_path = scratch_path(spark, "search")
    resumable_shortest_paths(Store(spark, store_path), edges, hub, stop_after=1)
    shortest_paths = resumable_shortest_paths(Store(spark, store_path), edges, hub)
    return shortest_paths.withColumn("path", join_array("path", "->"))


SHORTEST_PATHS_RESTART_SQL = SHORTEST_PATHS_TO_SQL


def relax_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest paths of at most two edges to the hub of ``graph_edges``."""
    edges = filter_weighted_edges(load_table(spark, data_dir, "graph_edges"))
    one_hop_paths = materialize(
        paths.relax_paths(edges, paths.empty_route(spark, get_min_node_id(edges)))
    )
    return paths.relax_paths(edges, one_hop_paths).withColumn(
        "path", join_array("path", "->")
    )


RELAX_PATHS_SQL = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT src, dst, min(weight) AS weight FROM {sql.weighted("graph_edges")} GROUP BY ALL),
    walk(node, distance, path) AS (
        SELECT hub, 0::DOUBLE, [hub] FROM {sql.min_node_id("edges")} t(hub) WHERE hub IS NOT NULL
        UNION ALL
        SELECT src, distance + weight, list_prepend(src, path)
        FROM walk JOIN edges ON dst = node WHERE len(path) < 3)
    SELECT node, distance, array_to_string(walk.path, '->') AS path, len(walk.path) = 3 AS improved
    FROM walk WINDOW best_first AS (PARTITION BY node ORDER BY distance, len(walk.path), walk.path)
    QUALIFY row_number() OVER best_first = 1"""


def round_trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's distances to and from the hub of ``graph_edges``, and their sum."""
    edges = routes.roads(load_table(spark, data_dir, "graph_edges"))
    return routes.round_trip_distances(edges, get_min_node_id(edges))


ROUND_TRIP_DISTANCES_SQL = f"""
    WITH edges AS {sql.weighted("graph_edges", "weight >= 0")},
    reversed AS (SELECT dst AS src, src AS dst, weight FROM edges),
    hub AS (SELECT 0, {sql.min_node_id("edges")})
    SELECT node, a.distance AS distance_to, b.distance AS distance_from,
           a.distance + b.distance AS round_trip
    FROM {sql.distances("edges", "hub")} a
    FULL JOIN {sql.distances("reversed", "hub")} b USING (node)"""


def anchor_distance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of the distances from every node to each anchor."""
    anchors = load_table(spark, data_dir, "anchor_nodes")
    distances = routes.distance_table(_load_roads(spark, data_dir), anchors)
    return write_table(distances, scratch_path(spark, "distances"))


ANCHOR_DISTANCE_TABLE_SQL = f"""
    SELECT search AS anchor, node, distance
    FROM {sql.distances(_ROADS_SQL, "(SELECT node, node FROM anchor_nodes)")}"""


def nearest_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's nearest anchor, such as the depot that should serve it."""
    anchors = load_table(spark, data_dir, "anchor_nodes")
    return routes.nearest_anchor(_load_roads(spark, data_dir), anchors)


NEAREST_ANCHOR_SQL = f"""
    SELECT node, anchor, distance FROM ({ANCHOR_DISTANCE_TABLE_SQL})
    QUALIFY row_number() OVER (PARTITION BY node ORDER BY round(distance, 6), anchor) = 1"""


def route_request_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's shortest distance, or null if no route is within ``max_length``."""
    requests = load_table(spark, data_dir, "route_requests")
    return routes.request_distances(_load_roads(spark, data_dir), requests)


_DISTANCES_WITHIN_LIMITS_SQL = sql.distances(
    _ROADS_SQL,
    """(SELECT {'target': to_node, 'radius': max(max_length)}, to_node FROM route_requests
        WHERE NOT isnan(max_length) GROUP BY to_node)""",
    on="distance <= search.radius + 1",
)

ROUTE_REQUEST_DISTANCES_SQL = f"""
    SELECT request_id, distance FROM route_requests LEFT JOIN {_DISTANCES_WITHIN_LIMITS_SQL}
    ON search.target = to_node AND node = from_node
       AND round(distance, 6) <= max_length AND NOT isnan(max_length)"""


def route_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shortest paths to the hub that use each road, to identify bottlenecks."""
    edges = routes.roads(_load_roads(spark, data_dir))
    return routes.route_load(edges, get_min_node_id(edges))


ROUTE_LOAD_SQL = f"""
    WITH found AS MATERIALIZED {_routes_to_hub_sql(_ROADS_SQL)}
    SELECT node, path[2] AS next_node, len(path) - 1 AS hops, count(*) AS n_routes
    FROM found JOIN (SELECT unnest(path) AS node FROM found) USING (node)
    WHERE len(path) > 1 GROUP BY ALL"""


def closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's distance to the hub if the first road on its shortest path is closed."""
    edges = routes.roads(_load_roads(spark, data_dir))
    return detours.closure_detours(edges, get_min_node_id(edges))


def simplify_roads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract chains of degree-2 nodes into single edges, keeping anchors; write the result."""
    anchors = load_table(spark, data_dir, "anchor_nodes")
    network = stretches.simplify_roads(_load_roads(spark, data_dir), anchors)
    formatted = network.withColumn("path", join_array("path", "->"))
    return write_table(formatted, scratch_path(spark, "stretches"))


SIMPLIFY_ROADS_JOB_SQL = f"""
    WITH RECURSIVE roads AS MATERIALIZED (
        SELECT src, dst, min(weight) AS weight
        FROM {sql.weighted("road_edges", "src <> dst")} GROUP BY ALL),
    passed AS MATERIALIZED (
        SELECT src FROM (SELECT src, dst FROM roads UNION SELECT dst, src FROM roads)
        ANTI JOIN anchor_nodes ON node = src GROUP BY src HAVING count(*) = 2),
    walk(src, dst, weight, nodes) AS (
        SELECT *, [src, dst] FROM roads WHERE src NOT IN (FROM passed)
        UNION ALL
        SELECT walk.src, roads.dst, walk.weight + roads.weight, list_append(nodes, roads.dst)
        FROM walk JOIN roads ON roads.src = walk.dst AND roads.dst <> nodes[-2]
        WHERE walk.dst IN (FROM passed))
    SELECT src, dst, weight, len(nodes) - 1 AS hops, array_to_string(nodes, '->') AS path
    FROM walk WHERE src <> dst AND dst NOT IN (FROM passed)"""


def apply_road_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the roads, merge the change feed into them and return the stored rows."""
    store = RoadNetworkStore.create(
        scratch_path(spark, "roads"), _load_roads(spark, data_dir)
    )
    store.merge(load_table(spark, data_dir, "road_changes"))
    return store.roads()


APPLY_ROAD_CHANGES_SQL = f"SELECT edge_id, src, dst, weight FROM {sql.UPDATED_ROADS}"


def refresh_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored distances to the hub from the change feed; return the affected nodes."""
    edges = _load_roads(spark, data_dir)
    store = RoadNetworkStore.create(scratch_path(spark, "roads"), edges)
    old_distances = store.keep_distances(get_min_node_id(routes.roads(edges)))
    store.merge(load_table(spark, data_dir, "road_changes"))
    return routes.distance_changes(old_distances, store.distances())


REFRESH_DISTANCES_SQL = f"""
    WITH hub AS (SELECT 0, {sql.min_node_id(_ROADS_SQL)} AS node),
    changed AS (
        SELECT src, dst, weight FROM {sql.weighted(sql.UPDATED_ROADS, "weight >= 0")}
        UNION ALL SELECT node, node, 0 FROM hub)
    SELECT node, a.distance AS old_distance, b.distance AS new_distance,
           CASE WHEN a.distance IS NULL THEN 'gained' WHEN b.distance IS NULL THEN 'lost'
                WHEN b.distance < a.distance THEN 'shorter' ELSE 'longer' END AS effect
    FROM {sql.distances(_ROADS_SQL, "hub")} a
    FULL JOIN {sql.distances("changed", "hub")} b USING (node)
    WHERE round(a.distance, 6) IS DISTINCT FROM round(b.distance, 6)"""
