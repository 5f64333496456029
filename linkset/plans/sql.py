"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

LINKS = "(SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"
NODES = f"(SELECT DISTINCT unnest([src, dst]) AS node FROM {LINKS})"
INCOMING_EDGES = "(FROM graph_edges WHERE dst IS NOT NULL AND isfinite(weight))"

LATEST_CHANGES = """(
    FROM road_changes
    QUALIFY row_number() OVER (PARTITION BY edge_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

UPDATED_ROADS = f"""(
    FROM road_edges ANTI JOIN road_changes USING (edge_id)
    UNION ALL SELECT edge_id, src, dst, weight FROM {LATEST_CHANGES} WHERE NOT removed)"""


def weighted(table: str, condition: str = "true") -> str:
    """Build SQL for edges with non-null endpoints and a finite weight that match ``condition``."""
    return f"""(
        FROM {table}
        WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight) AND {condition})"""


def min_node_id(edges: str) -> str:
    """Build SQL for the smallest node id in ``edges``."""
    return f"(SELECT min(least(src, dst)) FROM {edges})"


def distances(
    edges: str, seeds: str, extended: str = "distance + weight", on: str = "true"
) -> str:
    """Build Bellman-Ford SQL for ``(search, node, distance)`` to the seeds ``(search, node)``."""
    return f"""(
        WITH RECURSIVE arcs AS MATERIALIZED (FROM {edges}),
        best(search, node, distance) USING KEY (search, node) AS (
            SELECT DISTINCT search, node::BIGINT, 0::DOUBLE FROM {seeds} AS seeds(search, node)
            WHERE node IN (SELECT unnest([src, dst]) FROM arcs)
            UNION ALL
            SELECT offer.* FROM (
                SELECT search, src AS node, min({extended}) AS distance
                FROM best JOIN arcs ON dst = node AND {on} GROUP BY search, src) AS offer
            LEFT JOIN recurring.best AS old USING (search, node)
            WHERE old.distance IS NULL OR offer.distance < old.distance)
        FROM best)"""


def routes(edges: str, seeds: str) -> str:
    """Build SQL for shortest paths ``(search, node, distance, path)`` to the seeds.

    Each search uses only the edges whose ``graph`` column equals its ``search`` key.
    """
    same_graph = "graph = search"
    return f"""(
        WITH RECURSIVE roads AS MATERIALIZED (FROM {edges}),
        least_weight AS MATERIALIZED {distances("roads", seeds, on=same_graph)},
        tight AS MATERIALIZED (
            SELECT graph, src, dst, 1 AS weight FROM roads
            JOIN least_weight a ON a.search = graph AND a.node = src
            JOIN least_weight b ON b.search = graph AND b.node = dst
            WHERE b.distance + weight - a.distance < 1e-9),
        fewest_hops AS MATERIALIZED {distances("tight", seeds, on=same_graph)},
        next_node AS MATERIALIZED (
            SELECT graph, src, min(dst) AS dst FROM tight
            JOIN fewest_hops a ON a.search = graph AND a.node = src
            JOIN fewest_hops b ON b.search = graph AND b.node = dst
            WHERE a.distance = b.distance + 1 GROUP BY ALL),
        walk(search, node, path) AS (
            SELECT DISTINCT search, node::BIGINT, [node::BIGINT] FROM {seeds} AS seeds(search, node)
            UNION ALL
            SELECT search, src, list_prepend(src, path)
            FROM walk JOIN next_node ON {same_graph} AND dst = node)
        FROM least_weight JOIN walk USING (search, node))"""


def components(edges: str, nodes: str) -> str:
    """Build SQL for weakly connected components ``(node, component, n_nodes)``.

    Uses label propagation, so each component is labelled with its smallest node id.
    """
    return f"""(
        WITH RECURSIVE arcs AS MATERIALIZED (
            SELECT unnest([src, dst]) AS tail, unnest([dst, src]) AS head FROM {edges}),
        label(node, component) USING KEY (node) AS (
            SELECT node, node FROM {nodes}
            UNION ALL
            SELECT head, min(sent.component) FROM label sent JOIN arcs ON tail = sent.node
            JOIN recurring.label old ON old.node = head
            WHERE sent.component < old.component GROUP BY head)
        SELECT *, count(*) OVER (PARTITION BY component) AS n_nodes FROM label)"""


def members(table: str, rid_expr: str = "rid") -> str:
    """Build SQL that explodes ``tokens`` into distinct ``(rid, token)`` rows, skipping nulls."""
    return f"""(
        SELECT DISTINCT * FROM (SELECT {rid_expr} AS rid, unnest(tokens) AS token FROM {table})
        WHERE token IS NOT NULL)"""


def overlapping_pairs(
    left: str, right: str, threshold_pct: int, condition: str = "true"
) -> str:
    """Build SQL for a Jaccard join of two ``(rid, token)`` tables, without candidate pruning.

    The output columns are ``(rid1, rid2, n1, n2, n_shared, similarity)``.
    """
    select_with_size = "SELECT *, count(*) OVER (PARTITION BY rid) AS n FROM"
    return f"""(
        SELECT a.rid AS rid1, b.rid AS rid2, a.n AS n1, b.n AS n2, count(*) AS n_shared,
               count(*) / (a.n + b.n - count(*)) AS similarity
        FROM ({select_with_size} {left}) a JOIN ({select_with_size} {right}) b ON a.token = b.token AND {condition}
        GROUP BY 1, 2, 3, 4 HAVING 100 * count(*) >= {threshold_pct} * (a.n + b.n - count(*)))"""


def similar_pairs(sets: str, threshold_pct: int) -> str:
    """Build SQL for ``(rid1, rid2, similarity)`` from a self-join of a ``(rid, token)`` table."""
    return f"SELECT rid1, rid2, similarity FROM {overlapping_pairs(sets, sets, threshold_pct, 'a.rid < b.rid')}"
