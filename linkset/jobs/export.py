"""Export a graph as validated edge-list files, for tools that require contiguous node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset import filesystem
from linkset.functions.values import is_finite
from linkset.operators.graph import graph_vertices, filter_weighted_edges
from linkset.operators.ranking import with_row_positions
from linkset.operators.skew import skew_join
from linkset.scratch import materialize, scratch_scope
from linkset.sources.tables import write_table
from linkset.sources.text import read_edges


def export_edge_lists(
    edges: DataFrame, path: str, *, single_file: bool = False
) -> DataFrame:
    """Export edges to ``path``, which must not exist, and read them back with :func:`read_export`.

    - ``edges`` has one line ``edge_no src_no dst_no weight`` for each row with non-null endpoints
      and a finite weight, including duplicates. Lines are sorted by src, dst and weight, and
      numbered from 0 in that order. ``single_file`` writes them to a single part file.
    - ``nodes`` is a Parquet table ``(node, node_no)`` that maps the sorted ids to 0-based indices.
    - ``invalid`` is a Parquet table of all rejected rows, unmodified.
    """
    spark = edges.sparkSession
    is_valid = F.isnotnull("src") & F.isnotnull("dst") & is_finite("weight")
    valid_edges = filter_weighted_edges(edges).selectExpr(
        "bigint(src)", "bigint(dst)", "double(weight)"
    )
    with filesystem.atomic_output_directory(spark, path) as staging_dir, scratch_scope(
        spark
    ):
        edges.filter(~is_valid.eqNullSafe(True)).write.parquet(f"{staging_dir}/invalid")
        node_mapping = with_row_positions(
            graph_vertices(valid_edges), [], ["node"]
        ).selectExpr("node", "pos node_no")
        nodes = write_table(node_mapping, f"{staging_dir}/nodes")
        for endpoint in ("dst", "src"):
            valid_edges = materialize(
                skew_join(
                    valid_edges, nodes.toDF(endpoint, f"{endpoint}_no"), [endpoint]
                ).drop(endpoint)
            )
        edge_cols = ["src_no", "dst_no", "weight"]
        numbered_edges = with_row_positions(valid_edges, [], edge_cols)
        repartitioned = (
            numbered_edges.repartition(1)
            if single_file
            else numbered_edges.repartitionByRange("pos")
        )
        lines = repartitioned.sortWithinPartitions("pos").select(
            F.concat_ws(" ", "pos", *edge_cols)
        )
        lines.write.text(f"{staging_dir}/edges")
    return read_export(spark, path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported edges and original ids as ``(edge_no, src_no, dst_no, weight, src, dst)``."""
    edges = read_edges(spark, f"{path}/edges").selectExpr(
        "edge_id AS edge_no", "src AS src_no", "dst AS dst_no", "weight"
    )
    nodes = spark.read.schema("node long, node_no long").parquet(f"{path}/nodes")
    output_cols = [*edges.columns, "src", "dst"]
    edges = materialize(edges)
    for endpoint in ("dst", "src"):
        edges = skew_join(
            edges, nodes.toDF(endpoint, f"{endpoint}_no"), [f"{endpoint}_no"]
        )
    return edges.select(output_cols)
