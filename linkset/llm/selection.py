"""Find the k-th smallest key of a table without a global sort or shuffle.

Each partition reports the median and count of its remaining candidate keys. The count-weighted
median of those medians has at least a quarter of the keys on either side, regardless of skew. Each
pass therefore discards at least a quarter of the keys, or about half if partitions are similarly
distributed (Saukas and Song, *Efficient Selection Algorithms on Distributed Memory Computers*,
1998).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkset.operators.kernels import map_blocks
from linkset.scratch import scratch_scope, stage

Key = tuple[int, ...]
#: The median and key count of each partition, sorted by median.
Medians = list[tuple[Key, int]]

#: Partitions with more keys than this are split into batches, each with its own median.
_KEYS_PER_BATCH = 1 << 22
#: Once at most this many keys remain, they are collected and sorted on the driver.
_MAX_COLLECTED_KEYS = 64
#: Materialize the remaining keys once they are this many times fewer than the keys scanned.
_REDUCTION_FACTOR = 64


def kth_smallest(keys: DataFrame, k: int) -> Key:
    """Return the ``k``-th smallest row (1-based) in lexicographic order.

    Rows must be distinct and contain only non-null longs. The table is scanned once per pass, so
    it should be materialized.
    """
    key = F.struct(*keys.columns)
    _, medians = _compute_partition_medians(keys, F.lit(True))
    n_read = _total_key_count(medians)
    if not 1 <= k <= n_read:
        raise ValueError(f"k must lie between 1 and the {n_read} keys, not {k}")
    with scratch_scope(keys.sparkSession):
        while _total_key_count(medians) > _MAX_COLLECTED_KEYS:
            if _total_key_count(medians) * _REDUCTION_FACTOR <= n_read:
                keys, n_read = stage(keys), _total_key_count(medians)
            pivot = weighted_median(medians)
            pivot_col = key_to_struct(pivot, keys.columns)
            below, above = _compute_partition_medians(
                keys.filter(key != pivot_col), key > pivot_col
            )
            if k == _total_key_count(below) + 1:
                return pivot
            if k <= _total_key_count(below):
                keys, medians = keys.filter(key < pivot_col), below
            else:
                keys, medians, k = (
                    keys.filter(key > pivot_col),
                    above,
                    k - _total_key_count(below) - 1,
                )
        return tuple(sorted(keys.collect())[k - 1])


def weighted_median(medians: Medians) -> Key:
    """Return the first median at which the cumulative key count reaches half of the total."""
    half = _total_key_count(medians) / 2
    running_totals = accumulate(size for _, size in medians)
    return next(
        median for (median, _), total in zip(medians, running_totals) if total >= half
    )


def key_to_struct(key: Key, column_names: list[str]) -> Column:
    """Convert a key to a struct literal that can be compared with a struct of the key columns."""
    return F.struct(
        *(
            F.lit(value).cast("long").alias(name)
            for value, name in zip(key, column_names)
        )
    )


def _total_key_count(medians: Medians) -> int:
    return sum(size for _, size in medians)


def _compute_partition_medians(
    keys: DataFrame, is_above: Column
) -> tuple[Medians, Medians]:
    """Return the partition medians and key counts below and above a pivot.

    Computing both sides lets a single scan rank this pivot and supply the medians for the next.
    """
    flagged = keys.select(is_above.alias("_side"), "*")
    schema = flagged.withColumn("_size", F.lit(None).cast("long")).schema.toNullable()
    summaries = flagged.mapInArrow(
        lambda batches: map_blocks(_summarize_pivot_sides, _KEYS_PER_BATCH, batches),
        schema,
    )
    below, above = [], []
    for side, *median, size in sorted(summaries.collect()):
        (above if side else below).append((tuple(median), size))
    return below, above


def _summarize_pivot_sides(keys: pa.Table) -> Iterator[pa.RecordBatch]:
    sorted_keys = keys.sort_by([(name, "ascending") for name in keys.column_names])
    n_below = len(keys) - pc.sum(keys["_side"]).as_py()
    for side in filter(len, (sorted_keys[:n_below], sorted_keys[n_below:])):
        median = side.slice((len(side) - 1) // 2, 1)
        yield from median.append_column("_size", pa.array([len(side)])).to_batches()
