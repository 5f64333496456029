"""Skew-safe row numbering and top-k selection that never send a large group to a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkset.operators.skew import HotKeys, join_group_aggregates
from linkset.scratch import materialize


def with_row_positions(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    size: str | None = None,
    at_most: float = math.inf,
) -> DataFrame:
    """Add ``pos``, each row's zero-based position in its group.

    If ``size`` is given, the group size is added under that column name. Regular groups are
    numbered with a window function. Hot keys, and the whole DataFrame when ``by`` is empty, use a
    distributed sort. ``at_most`` is a known upper bound on the size of any group.
    """
    if not by:
        numbered = _with_distributed_positions(df, by, order_by)
    elif hot_keys := HotKeys.find(df, by, at_most=at_most):
        numbered = _with_window_positions(
            df.filter(~hot_keys.is_hot()), by, order_by
        ).unionByName(
            _with_distributed_positions(df.filter(hot_keys.is_hot()), by, order_by)
        )
    else:
        numbered = _with_window_positions(df, by, order_by)
    return numbered.withColumnRenamed("_size", size) if size else numbered.drop("_size")


def with_row_positions_by_range(
    df: DataFrame,
    by: Sequence[str],
    range_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``pos`` and ``_size`` to groups that ``range_cols`` split into ordered ranges.

    Each range is numbered independently and then offset by the row count of the preceding ranges.
    The window over a whole group only processes one row per range.
    """
    range_keys = [*by, *range_cols]
    group_window = Window.partitionBy(*by)
    offsets = (
        df.groupBy(*range_keys)
        .agg(F.count("*").alias("_rows"))
        .select(
            *range_keys,
            (
                F.sum("_rows").over(group_window.orderBy(*range_cols)) - F.col("_rows")
            ).alias("_before"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )
    numbered = join_group_aggregates(
        _with_window_positions(df, range_keys, order_by).drop("_size"),
        offsets,
        range_keys,
    )
    return numbered.select(*df.columns, F.expr("pos + _before AS pos"), "_size")


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies this limit before the shuffle, so a task emits at most k rows per group.
    """
    numbered = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return numbered.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def _with_window_positions(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(window).cast("long") - 1
    return df.withColumns(
        {"pos": position, "_size": F.count("*").over(unbounded_window)}
    )


def _with_distributed_positions(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Use the source partition id as the last sort key, so even tied rows can span partitions.
    range_partitioned = materialize(
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*by, *order_by, "_range")
        .withColumn("_range", F.spark_partition_id())
    )
    return with_row_positions_by_range(
        range_partitioned, by, ["_range"], order_by
    ).drop("_range")
