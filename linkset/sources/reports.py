"""Write and read results as sorted, tab-separated text reports.

=========== ================================= ==============================
Layout      Line                              Order
=========== ================================= ==============================
``means``   node, mean                        node
``ranking`` node, mean                        mean descending, then node
``paths``   node, distance, ``a->b->target``  node
``count``   one integer                       none
``pairs``   ``(rid1,rid2)``, similarity       rid1, then rid2
=========== ================================= ==============================

Doubles are formatted by the JVM (``7.0``, ``0.1``, ``1.0E7``) and round-trip exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset import filesystem
from linkset.operators.means import RANKING_ORDER
from linkset.operators.ranking import with_row_positions_by_range


@dataclass(frozen=True)
class ReportLayout:
    """SQL expressions for a report's output fields, ascending sort keys and parsed columns."""

    cells: tuple[str, ...]
    order: tuple[str, ...]
    columns: tuple[str, ...]


_MEAN_CELLS = ("node", "avg_weight")
_MEAN_COLUMNS = ("bigint(cells[0]) AS node", "double(cells[1]) AS avg_weight")

LAYOUTS = {
    "means": ReportLayout(_MEAN_CELLS, ("node",), _MEAN_COLUMNS),
    "ranking": ReportLayout(_MEAN_CELLS, RANKING_ORDER, _MEAN_COLUMNS),
    "paths": ReportLayout(
        cells=("node", "distance", "array_join(cast(path AS array<string>), '->')"),
        order=("node",),
        columns=(
            "bigint(cells[0]) AS node",
            "double(cells[1]) AS distance",
            "cast(split(cells[2], '->') AS array<long>) AS path",
        ),
    ),
    "count": ReportLayout(
        ("n_reachable",), ("n_reachable",), ("bigint(cells[0]) AS n_reachable",)
    ),
    "pairs": ReportLayout(
        cells=("concat('(', rid1, ',', rid2, ')')", "similarity"),
        order=("rid1", "rid2"),
        columns=(
            "bigint(substring_index(btrim(cells[0], '()'), ',', 1)) AS rid1",
            "bigint(substring_index(btrim(cells[0], '()'), ',', -1)) AS rid2",
            "double(cells[1]) AS similarity",
        ),
    ),
}


def write_results(
    df: DataFrame,
    path: str,
    layout: str,
    single_file: bool = False,
    *,
    by: str | None = None,
) -> None:
    """Write a result as a text report in the given layout. Fails if the path exists.

    Lines are globally sorted when the part files are read in name order. ``single_file`` writes
    from a single task, so use it only for small results. ``by`` partitions the output by that
    column, with one report per ``<by>=<value>`` subdirectory.
    """
    spec = _get_layout(layout)
    partition_cols = [by] if by else []
    sort_keys = [*partition_cols, *map(F.expr, spec.order)]
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*sort_keys)
        if single_file
        else df.sort(*sort_keys)
    )
    line = F.concat_ws("\t", *[F.expr(cell).cast("string") for cell in spec.cells])
    sorted_df.select(*partition_cols, line.alias("value")).write.partitionBy(
        *partition_cols
    ).text(path)


def read_results(
    spark: SparkSession,
    path: str,
    layout: str,
    *,
    by: str | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Parse a text report into typed columns. ``numbered`` adds a 1-based ``line_no`` column."""
    partition_cols = [by] if by else []
    if by and any(
        name.startswith(f"{by}=") for name in filesystem.children(spark, path)
    ):
        lines = spark.read.schema(f"value string, {by} string").text(path)
    else:
        lines = spark.read.text(path).selectExpr(
            "*", *(f"string(NULL) AS {by}" for by in partition_cols)
        )
    columns = [*partition_cols, *_get_layout(layout).columns]
    if numbered:
        position_cols = {
            "file": F.expr("struct(length(_metadata.file_name), _metadata.file_name)"),
            "split": F.col("_metadata.file_block_start"),
            "row": F.monotonically_increasing_id(),
        }
        lines = with_row_positions_by_range(
            lines.withColumns(position_cols), partition_cols, ["file", "split"], ["row"]
        )
        columns.append("pos + 1 AS line_no")
    return lines.withColumn("cells", F.split("value", "\t")).selectExpr(*columns)


def _get_layout(name: str) -> ReportLayout:
    if name not in LAYOUTS:
        raise ValueError(f"unknown layout {name!r}; choose one of {', '.join(LAYOUTS)}")
    return LAYOUTS[name]
