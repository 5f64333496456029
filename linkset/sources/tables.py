"""Schemas and I/O for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id long, file_name string, line string"
_EDGES_SCHEMA = "edge_id long, src long, dst long, weight double"

SCHEMAS = {
    "edge_lines": _LINES_SCHEMA,
    "road_lines": _LINES_SCHEMA,
    "set_lines": _LINES_SCHEMA,
    "graph_edges": f"{_EDGES_SCHEMA}, observed_at timestamp_ntz, loaded_on date",
    "road_edges": _EDGES_SCHEMA,
    "road_changes": f"change_id long, removed boolean, {_EDGES_SCHEMA}, changed_at timestamp_ntz",
    "route_requests": "request_id long, from_node long, to_node long, max_length double",
    "anchor_nodes": "anchor_id long, node long",
    "tag_sets": "rid long, tokens array<long>",
    "set_arrivals": "arrival_id long, rid long, tokens array<long>, tagged_at timestamp_ntz",
    "pair_reviews": (
        "review_id long, rid1 long, rid2 long, same_subject boolean, queued_at timestamp_ntz"
    ),
    "documents": "doc_id long, text string",
    "lineitem": "l_orderkey long, l_partkey long",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back. Fails if the path exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
