"""Backfill queries that replay a table through a streaming job and return its stored result.

The table's files arrive in two batches. The job processes the first, stops, and resumes from its
checkpoint for the second, as it would under a daily schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.plans import sql
from linkset.plans.sets import NEAR_DUPLICATE_THRESHOLD
from linkset.plans.text import READ_PACKED_EDGES_SQL
from linkset.scratch import scratch_path
from linkset.sources.replay import deliver_parquet_files, deliver_text_files
from linkset.sources.tables import load_table
from linkset.sources.text import stream_lines
from linkset.streaming import edges, sets
from linkset.streaming.job import StreamJob

_UPLOADS_SQL = sql.members("set_arrivals", "{'id': arrival_id, 'record': rid}")


def _run_backfill(
    job: StreamJob, data_dir: str, table: str, order_by: str
) -> DataFrame:
    source_df = load_table(job.spark, data_dir, table)
    for input_dir in deliver_parquet_files(source_df, order_by):
        job.drain(job.spark.readStream.schema(source_df.schema).parquet(input_dir))
    return job.result()


def stream_incoming_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each node's mean incoming edge weight incrementally as edge-list files arrive."""
    job = edges.IncomingMeans(spark, scratch_path(spark, "means"))
    for input_dir in deliver_text_files(load_table(spark, data_dir, "edge_lines")):
        job.drain(stream_lines(spark, input_dir))
    return job.result()


STREAM_INCOMING_MEANS_SQL = f"""
    SELECT dst AS node, avg(weight) AS avg_weight, count(*) AS n_edges
    FROM ({READ_PACKED_EDGES_SQL}) GROUP BY dst"""


def stream_daily_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean incoming edge weights, dropping rows loaded more than two days late."""
    job = edges.DailyLengths(spark, scratch_path(spark, "daily"), grace_days=2)
    daily_means = _run_backfill(job, data_dir, "graph_edges", "loaded_on")
    return daily_means.select("node", "observed_on", "avg_weight", "n_edges")


STREAM_DAILY_LENGTHS_SQL = f"""
    SELECT dst AS node, observed_at::DATE AS observed_on, avg(weight) AS avg_weight,
           count(*) AS n_edges
    FROM {sql.INCOMING_EDGES} WHERE loaded_on - observed_on <= 2 GROUP BY ALL"""


def stream_distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of edges and drop invalid rows."""
    job = edges.DistinctEdges(spark, scratch_path(spark, "edges"))
    return _run_backfill(job, data_dir, "graph_edges", "loaded_on")


STREAM_DISTINCT_EDGES_SQL = f"""
    SELECT DISTINCT edge_id, src, dst, weight FROM {sql.weighted("graph_edges")}"""


def stream_road_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each changed road from an out-of-order change feed."""
    job = edges.RoadState(spark, scratch_path(spark, "roads"))
    latest_changes = _run_backfill(job, data_dir, "road_changes", "change_id")
    return latest_changes.select(
        "edge_id", "change_id", "removed", "src", "dst", "weight"
    )


STREAM_ROAD_STATE_SQL = f"""
    SELECT edge_id, change_id, removed, src, dst, weight FROM {sql.LATEST_CHANGES}"""


def stream_reachable_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes reachable from the smallest anchor id and the date each became reachable."""
    source = load_table(spark, data_dir, "anchor_nodes").agg(F.min("node")).first()[0]
    job = edges.ReachableNodes(spark, scratch_path(spark, "reached"), source)
    return _run_backfill(job, data_dir, "graph_edges", "loaded_on")


_DAYS_REACHED_SQL = sql.distances(
    """(SELECT dst AS src, src AS dst, loaded_on - DATE '0001-01-01' AS weight
        FROM graph_edges WHERE src <> dst)""",
    "(SELECT min(node), min(node) FROM anchor_nodes)",
    extended="greatest(distance, weight)",
)

STREAM_REACHABLE_NODES_SQL = f"""
    SELECT node, DATE '0001-01-01' + distance::INT AS reached_on
    FROM {_DAYS_REACHED_SQL} WHERE node <> search"""


def stream_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each day's ten most frequent tags incrementally as uploads arrive."""
    job = sets.TopTokens(spark, scratch_path(spark, "tokens"), k=10)
    return _run_backfill(job, data_dir, "set_arrivals", "arrival_id")


STREAM_TOP_TOKENS_SQL = f"""
    SELECT rid.day AS tagged_on,
           row_number() OVER (PARTITION BY rid.day ORDER BY count(*) DESC, token) AS place,
           token, count(*) AS n_arrivals
    FROM {sql.members("set_arrivals", "{'id': arrival_id, 'day': tagged_at::DATE}")}
    WHERE rid.day IS NOT NULL GROUP BY rid.day, token QUALIFY place <= 10"""


def stream_similar_to_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each upload to its near-duplicates among the stored records."""
    stored_sets = load_table(spark, data_dir, "tag_sets")
    job = sets.SimilarToStored(
        spark, scratch_path(spark, "matches"), stored_sets, NEAR_DUPLICATE_THRESHOLD
    )
    return _run_backfill(job, data_dir, "set_arrivals", "arrival_id")


STREAM_SIMILAR_TO_STORED_SQL = f"""
    SELECT rid1.id AS arrival_id, rid2 AS match_rid, similarity
    FROM {sql.overlapping_pairs(_UPLOADS_SQL, sql.members("tag_sets"), 85, "a.rid.record <> b.rid")}"""


def stream_similar_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate uploads of different records, tagged within an hour of each other."""
    job = sets.SimilarArrivals(
        spark, scratch_path(spark, "bursts"), NEAR_DUPLICATE_THRESHOLD, seconds=3600
    )
    return _run_backfill(job, data_dir, "set_arrivals", "arrival_id")


STREAM_SIMILAR_ARRIVALS_SQL = f"""
    WITH uploads AS (SELECT DISTINCT arrival_id, rid, tagged_at FROM set_arrivals)
    SELECT rid1 AS arrival_id1, rid2 AS arrival_id2, similarity
    FROM ({sql.similar_pairs(sql.members("set_arrivals", "arrival_id"), 85)})
    JOIN uploads a ON a.arrival_id = rid1 JOIN uploads b ON b.arrival_id = rid2
    WHERE a.rid <> b.rid AND abs(epoch_us(a.tagged_at) - epoch_us(b.tagged_at)) <= 3600e6"""
