"""Queries over raw text. Tables of lines are first restored to their original text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.functions.fields import (
    EXACT_EDGE_FORMAT,
    FIELD_PATTERN,
    ID_PATTERN,
    LENGTH_PATTERN,
    PACKED_EDGES_FORMAT,
    TOKEN_SET_FORMAT,
)
from linkset.functions.values import join_array
from linkset.jobs import reports
from linkset.operators import graph
from linkset.plans import sql
from linkset.scratch import scratch_path
from linkset.sources import text
from linkset.sources.replay import restore_text_files, with_archived_names
from linkset.sources.tables import load_table, write_table

HUB_NODE_ID = 0
LINE_FORMATS = {
    "edge_lines": PACKED_EDGES_FORMAT,
    "road_lines": EXACT_EDGE_FORMAT,
    "set_lines": TOKEN_SET_FORMAT,
}


def _restore_table_files(spark: SparkSession, data_dir: str, table: str) -> str:
    return restore_text_files(load_table(spark, data_dir, table))


def _validated_lines_sql(table: str, is_length_field: str = "i % 4 = 0") -> str:
    """Build SQL for non-blank lines with their fields ``f`` and first invalid position ``bad``."""
    return f"""(
        SELECT *, list_position(list_transform(f, lambda x, i: CASE WHEN {is_length_field}
            THEN regexp_full_match(x, '{LENGTH_PATTERN}') AND ifnull(isfinite(try_cast(x AS DOUBLE)), false)
            ELSE regexp_full_match(x, '{ID_PATTERN}') AND try_cast(x AS BIGINT) IS NOT NULL
            END), false) AS bad
        FROM (SELECT *, regexp_extract_all(line, '{FIELD_PATTERN}') AS f FROM {table}) WHERE len(f) > 0)"""


def _edge_columns_sql(start: str) -> str:
    return f"""f[{start}]::BIGINT AS edge_id, f[{start} + 1]::BIGINT AS src,
               f[{start} + 2]::BIGINT AS dst, f[{start} + 3]::DOUBLE AS weight"""


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse edge-list files with one weighted edge per line into typed rows."""
    input_dir = _restore_table_files(spark, data_dir, "edge_lines")
    return text.read_edges(
        spark, input_dir, quarantine=scratch_path(spark, "malformed")
    )


READ_EDGES_SQL = f"""
    SELECT {_edge_columns_sql("1")} FROM {_validated_lines_sql("edge_lines")}
    WHERE len(f) >= 4 AND ifnull(bad > 4, true)"""


def read_packed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse edge-list files with any number of edges per line into typed rows."""
    input_dir = _restore_table_files(spark, data_dir, "edge_lines")
    return text.read_packed_edges(
        spark, input_dir, quarantine=scratch_path(spark, "malformed")
    )


READ_PACKED_EDGES_SQL = f"""
    SELECT {_edge_columns_sql("start")} FROM (
        SELECT f, unnest(range(1, len(f), 4)) AS start FROM {_validated_lines_sql("edge_lines")}
        WHERE len(f) % 4 = 0 AND bad IS NULL)"""


def graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse edge-list files as an unweighted graph, tolerating missing or invalid weights."""
    input_dir = _restore_table_files(spark, data_dir, "edge_lines")
    quarantine_dir = scratch_path(spark, "malformed")
    return graph.graph_links(
        text.read_edges(spark, input_dir, weighted=False, quarantine=quarantine_dir)
    )


GRAPH_LINKS_SQL = f"""
    SELECT try_cast(f[2] AS BIGINT) AS src, try_cast(f[3] AS BIGINT) AS dst
    FROM {_validated_lines_sql("edge_lines")} WHERE len(f) >= 3 AND ifnull(bad > 3, true)"""


def read_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse token-set files into typed rows with a token count and space-separated tokens."""
    input_dir = _restore_table_files(spark, data_dir, "set_lines")
    sets = text.read_sets(spark, input_dir, quarantine=scratch_path(spark, "malformed"))
    n_tokens = F.size("tokens").cast("long").alias("n_tokens")
    return sets.select("rid", n_tokens, join_array("tokens", " ").alias("tokens"))


_SET_RECORDS_SQL = f"""(
    SELECT f[1]::BIGINT AS rid, f[2:]::BIGINT[] AS tokens
    FROM {_validated_lines_sql("set_lines", "false")} WHERE bad IS NULL)"""

READ_SETS_SQL = f"""
    SELECT rid, len(tokens) AS n_tokens, ifnull(array_to_string(tokens, ' '), '') AS tokens
    FROM {_SET_RECORDS_SQL}"""


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all raw input before a run and quarantine each malformed line with its reason."""
    malformed_dfs = [
        text.malformed_lines(
            load_table(spark, data_dir, table), line_format
        ).withColumn("table_name", F.lit(table))
        for table, line_format in LINE_FORMATS.items()
    ]
    quarantined_df = write_table(
        reduce(DataFrame.union, malformed_dfs), scratch_path(spark, "malformed")
    )
    return quarantined_df.select(
        "table_name", "line_id", "file_name", "reason", "field_no"
    )


MALFORMED_LINES_SQL = f"""
    SELECT table_name, line_id, file_name,
           CASE WHEN miscounted THEN 'field_count'
                WHEN bad % 4 = 0 AND table_name <> 'set_lines' THEN 'bad_length'
                ELSE 'bad_id' END AS reason,
           CASE WHEN NOT miscounted THEN bad::BIGINT END AS field_no
    FROM (
        SELECT 'edge_lines' AS table_name, len(f) % 4 <> 0 AS miscounted, *
        FROM {_validated_lines_sql("edge_lines")}
        UNION ALL SELECT 'road_lines', len(f) <> 4, * FROM {_validated_lines_sql("road_lines")}
        UNION ALL SELECT 'set_lines', false, * FROM {_validated_lines_sql("set_lines", "false")})
    WHERE miscounted OR bad IS NOT NULL"""


def incoming_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read edge-list files and write a text report of each node's mean incoming edge weight."""
    input_dir = _restore_table_files(spark, data_dir, "edge_lines")
    return reports.report_incoming_means(
        spark, input_dir, scratch_path(spark, "report")
    )


INCOMING_MEAN_JOB_SQL = f"""
    SELECT dst AS node, avg(weight) AS avg_weight FROM ({READ_PACKED_EDGES_SQL}) GROUP BY dst"""


def outgoing_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read edge-list files and write a text report ranking nodes by mean outgoing edge weight."""
    input_dir = _restore_table_files(spark, data_dir, "edge_lines")
    return reports.report_outgoing_ranking(
        spark, input_dir, scratch_path(spark, "report")
    )


OUTGOING_RANKING_JOB_SQL = f"""
    SELECT src AS node, avg(weight) AS avg_weight,
           row_number() OVER (ORDER BY round(avg(weight), 9) DESC, src) AS line_no
    FROM ({READ_EDGES_SQL}) GROUP BY src"""


def reachable_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read edge-list files and write the number of nodes reachable from node 0 to a text file."""
    input_dir = _restore_table_files(spark, data_dir, "edge_lines")
    return reports.report_reachable_count(
        spark, input_dir, scratch_path(spark, "report"), HUB_NODE_ID
    )


REACHABLE_COUNT_JOB_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED ({GRAPH_LINKS_SQL}),
    reached(node) AS (SELECT {HUB_NODE_ID}::BIGINT UNION SELECT dst FROM reached JOIN links ON src = node)
    SELECT count(*) - 1 AS n_reachable FROM reached"""


def shortest_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read road files and write a text report of each node's shortest path to node 0."""
    input_dir = _restore_table_files(spark, data_dir, "road_lines")
    paths = reports.report_shortest_paths(
        spark, input_dir, scratch_path(spark, "report"), HUB_NODE_ID
    )
    return paths.withColumn("path", join_array("path", "->"))


def _routes_in_files_sql(graph_key: str) -> str:
    roads = f"""(
        SELECT {graph_key} AS graph, {_edge_columns_sql("1")} FROM {_validated_lines_sql("road_lines")}
        WHERE len(f) = 4 AND bad IS NULL)"""
    return sql.routes(roads, f"(SELECT {graph_key}, {HUB_NODE_ID} FROM road_lines)")


SHORTEST_PATHS_JOB_SQL = f"""
    SELECT node, distance, array_to_string(path, '->') AS path FROM {_routes_in_files_sql("0")}"""


def shortest_paths_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths to node 0 within each road file and write one report per file."""
    input_dir = _restore_table_files(spark, data_dir, "road_lines")
    output_dir = scratch_path(spark, "report")
    paths = reports.report_shortest_paths(
        spark, input_dir, output_dir, HUB_NODE_ID, per_file=True
    )
    paths_with_file_names = with_archived_names(
        paths, load_table(spark, data_dir, "road_lines")
    )
    return paths_with_file_names.withColumn("path", join_array("path", "->"))


SHORTEST_PATHS_PER_FILE_SQL = f"""
    SELECT search AS file_name, node, distance, array_to_string(path, '->') AS path
    FROM {_routes_in_files_sql("file_name")}"""


def similar_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read token-set files and write a text report of all pairs with similarity of at least 0.85."""
    input_dir = _restore_table_files(spark, data_dir, "set_lines")
    return reports.report_similar_sets(
        spark, input_dir, scratch_path(spark, "report"), 0.85
    )


SIMILAR_SETS_JOB_SQL = sql.similar_pairs(sql.members(_SET_RECORDS_SQL), 85)
