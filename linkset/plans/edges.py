"""Queries that aggregate and transform the ``graph_edges`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.jobs import export, summaries
from linkset.operators import graph, means
from linkset.plans import sql
from linkset.scratch import scratch_path
from linkset.sources import reports
from linkset.sources.store import Store
from linkset.sources.tables import load_table, write_table


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "graph_edges")


def avg_in_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's mean incoming edge weight."""
    return means.avg_in_weight(_load_edges(spark, data_dir))


AVG_IN_WEIGHT_SQL = f"SELECT dst AS node, avg(weight) AS avg_weight FROM {sql.INCOMING_EDGES} GROUP BY 1"


def avg_out_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's mean outgoing edge weight."""
    return means.avg_out_weight(_load_edges(spark, data_dir))


AVG_OUT_WEIGHT_SQL = """
    SELECT src AS node, avg(weight) AS avg_weight FROM graph_edges
    WHERE src IS NOT NULL AND isfinite(weight) GROUP BY src"""


def rank_by_avg_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes sorted by mean outgoing edge weight, descending."""
    return means.rank_by_avg_out(_load_edges(spark, data_dir))


RANK_BY_AVG_OUT_SQL = f"{AVG_OUT_WEIGHT_SQL} ORDER BY round(avg_weight, 9) DESC, node"


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mean incoming edge weights as sorted text, and read the export back."""
    output_path = scratch_path(spark, "report")
    reports.write_results(avg_in_weight(spark, data_dir), output_path, "means")
    return reports.read_results(spark, output_path, "means")


WRITE_RESULTS_SQL = AVG_IN_WEIGHT_SQL


def partial_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mean and count of each node's incoming edge weights per daily batch."""
    return summaries.store_batch_means(
        scratch_path(spark, "summaries"), _load_edges(spark, data_dir)
    )


PARTIAL_MEANS_SQL = f"""
    SELECT loaded_on, dst AS node, avg(weight) AS avg_weight, count(*) AS n_edges
    FROM {sql.INCOMING_EDGES} GROUP BY ALL"""


def merge_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary of all days but the last, then merge the last day's summary into it."""
    edges = _load_edges(spark, data_dir)
    last_day = edges.agg(F.max("loaded_on")).first()[0]
    is_last_day = F.col("loaded_on") == last_day
    store = Store(spark, scratch_path(spark, "summaries"))
    summaries.merge_summary(
        store, means.partial_means(edges.filter(~is_last_day)), f"before {last_day}"
    )
    return summaries.merge_summary(
        store, means.partial_means(edges.filter(is_last_day)), str(last_day)
    )


MERGE_MEANS_SQL = f"""
    SELECT dst AS node, avg(weight) AS avg_weight, count(*) AS n_edges
    FROM {sql.INCOMING_EDGES} GROUP BY dst"""


def node_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean weight of each node's incoming and outgoing edges."""
    return means.node_length_profile(_load_edges(spark, data_dir))


NODE_LENGTH_PROFILE_SQL = f"""
    WITH edges AS {sql.weighted("graph_edges")}
    SELECT node, ifnull(i.n, 0) AS n_in, ifnull(o.n, 0) AS n_out,
           i.mean AS avg_in_weight, o.mean AS avg_out_weight
    FROM (SELECT dst AS node, count(*) AS n, avg(weight) AS mean FROM edges GROUP BY 1) i
    FULL JOIN (SELECT src AS node, count(*) AS n, avg(weight) AS mean FROM edges GROUP BY 1) o
    USING (node)"""


def unusually_long_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely data errors: edges over five times their destination's mean incoming weight."""
    edges = _load_edges(spark, data_dir).select("edge_id", "src", "dst", "weight")
    return means.unusually_long_edges(edges, factor=5)


UNUSUALLY_LONG_EDGES_SQL = f"""
    SELECT edge_id, src, dst, weight, avg(weight) OVER (PARTITION BY dst) AS avg_weight
    FROM {sql.INCOMING_EDGES} QUALIFY round(weight - 5 * avg_weight, 6) > 0"""


def rolling_incoming_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's mean incoming edge weight over a trailing seven-day window."""
    return means.rolling_incoming_means(_load_edges(spark, data_dir), days=7)


ROLLING_INCOMING_MEANS_SQL = f"""
    WITH edges AS (SELECT dst AS node, observed_at::DATE AS day, weight FROM {sql.INCOMING_EDGES})
    SELECT node, d.day AS observed_on, avg(weight) AS avg_weight, count(*) AS n_edges
    FROM (SELECT DISTINCT node, day FROM edges) d JOIN edges e USING (node)
    WHERE e.day BETWEEN d.day - 6 AND d.day GROUP BY ALL"""


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct nodes."""
    return graph.graph_vertices(_load_edges(spark, data_dir))


GRAPH_VERTICES_SQL = f"SELECT node FROM {sql.NODES}"


def reverse_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each node's ordered list of predecessors and weights."""
    adjacency_lists = graph.reverse_adjacency(_load_edges(spark, data_dir))
    return write_table(adjacency_lists, scratch_path(spark, "adjacency"))


REVERSE_ADJACENCY_SQL = f"""
    SELECT dst AS node, row_number() OVER (PARTITION BY dst ORDER BY src, weight) - 1 AS pos,
           src, weight, count(*) OVER (PARTITION BY dst) AS n_edges
    FROM {sql.weighted("graph_edges")}"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes with each in-degree and out-degree, based on distinct neighbours."""
    return graph.degree_distribution(_load_edges(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
    SELECT direction, degree, count(*) AS n_nodes FROM (
        SELECT 'in' AS direction, count(DISTINCT src) AS degree
        FROM {sql.NODES} LEFT JOIN {sql.LINKS} ON dst = node GROUP BY node
        UNION ALL SELECT 'out', count(DISTINCT dst)
        FROM {sql.NODES} LEFT JOIN {sql.LINKS} ON src = node GROUP BY node)
    GROUP BY ALL"""


def collapse_parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one minimum-weight edge per ``(src, dst)`` pair, ready for shortest-path searches."""
    deduped_edges = graph.collapse_parallel_edges(_load_edges(spark, data_dir))
    return write_table(deduped_edges, scratch_path(spark, "reduced"))


COLLAPSE_PARALLEL_EDGES_SQL = f"""
    WITH pairs AS (
        SELECT src, dst, min(weight) AS weight, count(*) AS n_edges
        FROM {sql.weighted("graph_edges", "weight >= 0 AND src <> dst")} GROUP BY ALL)
    SELECT *, EXISTS (FROM pairs back WHERE back.src = p.dst AND back.dst = p.src) AS two_way
    FROM pairs p"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's triangle count and local clustering coefficient."""
    return graph.triangle_counts(_load_edges(spark, data_dir))


TRIANGLE_COUNTS_SQL = """
    WITH links AS (
        SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high
        FROM graph_edges WHERE src <> dst),
    corners AS (
        SELECT unnest([a.low, a.high, b.high]) AS node
        FROM links a JOIN links b ON a.high = b.low
        SEMI JOIN links c ON c.low = a.low AND c.high = b.high)
    SELECT node, degree, ifnull(n, 0) AS n_triangles,
           if(degree > 1, n_triangles / (degree * (degree - 1) / 2), 0) AS clustering
    FROM (SELECT node, count(*) AS degree FROM links, unnest([low, high]) t(node) GROUP BY node)
    LEFT JOIN (SELECT node, count(*) AS n FROM corners GROUP BY node) USING (node)"""


def export_edge_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graph as edge lists with zero-based node indices, and read the export back."""
    return export.export_edge_lists(
        _load_edges(spark, data_dir), scratch_path(spark, "export")
    )


EXPORT_EDGE_LISTS_JOB_SQL = f"""
    WITH edges AS {sql.weighted("graph_edges")},
    nodes AS (
        SELECT src AS node, row_number() OVER (ORDER BY src) - 1 AS number
        FROM (SELECT src FROM edges UNION SELECT dst FROM edges))
    SELECT row_number() OVER (ORDER BY src, dst, weight) - 1 AS edge_no,
           a.number AS src_no, b.number AS dst_no, weight, src, dst
    FROM edges JOIN nodes a ON a.node = src JOIN nodes b ON b.node = dst"""
