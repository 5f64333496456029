"""Batch jobs that read a directory of text files and write a sorted text report.

Each job fails if its output directory already exists, and returns its results by reading the report
back. Malformed lines are quarantined in the ``_malformed`` Parquet table inside the output
directory; with ``strict=True`` the job fails on the first one instead. ``single_file=True`` writes
a single part file. Temporary files are cleaned up when the job ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkset import filesystem
from linkset.functions.fields import (
    EDGE_FORMAT,
    EXACT_EDGE_FORMAT,
    LINK_FORMAT,
    PACKED_EDGES_FORMAT,
    TOKEN_SET_FORMAT,
    LineFormat,
)
from linkset.functions.jaccard import Threshold, ThresholdLike
from linkset.operators.means import avg_in_weight, avg_out_weight
from linkset.operators.paths import shortest_paths_to
from linkset.operators.reach import reachable_count
from linkset.operators.similarity import similarity_join
from linkset.scratch import materialize, scratch_scope
from linkset.sources.reports import read_results, write_results
from linkset.sources.text import (
    malformed_lines,
    parse_edges,
    parse_packed_edges,
    parse_sets,
    read_lines,
)

MALFORMED_TABLE = "_malformed"


def report_incoming_means(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Report mean incoming edge length per node, sorted by node. Lines may hold multiple edges."""

    def compute_means(lines: DataFrame) -> DataFrame:
        return avg_in_weight(parse_packed_edges(lines, strict=strict))

    _run_report(
        spark,
        input_path,
        output_path,
        PACKED_EDGES_FORMAT,
        compute_means,
        "means",
        single_file,
    )
    return read_results(spark, output_path, "means")


def report_outgoing_ranking(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Rank all nodes by mean outgoing edge length, descending. The result includes ``line_no``."""

    def compute_means(lines: DataFrame) -> DataFrame:
        return avg_out_weight(parse_edges(lines, strict=strict))

    _run_report(
        spark,
        input_path,
        output_path,
        EDGE_FORMAT,
        compute_means,
        "ranking",
        single_file,
    )
    return read_results(spark, output_path, "ranking", numbered=True)


def report_shortest_paths(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    target: int,
    *,
    per_file: bool = False,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Report each node's shortest distance and path to the target. Expects one edge per line.

    With ``per_file``, each input file is treated as a separate graph and its report is written to
    the partition directory ``file_name=<name>``. All files are still processed in a single run.
    """
    graph_keys = ["file_name"] if per_file else []
    partition_col = "file_name" if per_file else None

    def compute_paths(lines: DataFrame) -> DataFrame:
        edges = parse_edges(lines, EXACT_EDGE_FORMAT, strict=strict, keep=graph_keys)
        return shortest_paths_to(edges, target, by=graph_keys)

    _run_report(
        spark,
        input_path,
        output_path,
        EXACT_EDGE_FORMAT,
        compute_paths,
        "paths",
        single_file,
        partition_col,
    )
    return read_results(spark, output_path, "paths", by=partition_col)


def report_reachable_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    source: int,
    *,
    strict: bool = False,
) -> DataFrame:
    """Report the number of other nodes reachable from the source. The length field is optional."""

    def count_reachable(lines: DataFrame) -> DataFrame:
        return reachable_count(parse_edges(lines, LINK_FORMAT, strict=strict), source)

    _run_report(
        spark,
        input_path,
        output_path,
        LINK_FORMAT,
        count_reachable,
        "count",
        single_file=True,
    )
    return read_results(spark, output_path, "count")


def report_similar_sets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: ThresholdLike,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Report all record pairs with Jaccard similarity at or above the threshold, sorted by id."""
    Threshold.of(threshold)

    def compute_pairs(lines: DataFrame) -> DataFrame:
        return similarity_join(materialize(parse_sets(lines, strict=strict)), threshold)

    _run_report(
        spark,
        input_path,
        output_path,
        TOKEN_SET_FORMAT,
        compute_pairs,
        "pairs",
        single_file,
    )
    return read_results(spark, output_path, "pairs")


def _run_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    line_format: LineFormat,
    compute: Callable[[DataFrame], DataFrame],
    layout: str,
    single_file: bool,
    by: str | None = None,
) -> None:
    with filesystem.atomic_output_directory(spark, output_path) as staging_dir:
        lines = read_lines(spark, input_path)
        with scratch_scope(spark):
            write_results(
                materialize(compute(lines)), staging_dir, layout, single_file, by=by
            )
        malformed_lines(lines, line_format).write.parquet(
            f"{staging_dir}/{MALFORMED_TABLE}"
        )
