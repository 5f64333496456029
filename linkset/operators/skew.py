"""Salted joins for skewed data, where one key holds a large share of the rows.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
and it detects skew by input size. That misses joins to an aggregate, joins to a cached table and
joins whose output is far larger than their input. These helpers salt such joins explicitly. Each
inspects the key counts first, so calling it triggers a small Spark job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkset.operators.blocks import BlockPartitioner
from linkset.scratch import counted, estimated_bytes, release
from linkset.session import (
    BLOCK_EDGES,
    HOT_KEY_ROWS,
    TILE_ROWS,
    get_shuffle_partitions,
    get_max_partition_bytes,
)

#: Maximum number of keys to salt. No remaining key can hold more than 1/2048 of the rows.
MAX_HOT_KEYS = 2_048
#: Hot keys are detected from a sample, sized so that a hot key has at least this many rows in it.
_MIN_SAMPLE_ROWS = 1_000
#: Size of the bitmap filter, in 64-bit words.
_BITMAP_WORDS = 1 << 18


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of the key columns ``on``, identified by hash."""

    on: tuple[str, ...]
    types: tuple[str, ...]
    hashes: tuple[int, ...]

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        on: Sequence[str],
        *,
        count: str = "1",
        at_most: float = math.inf,
    ) -> Self:
        """Detect hot keys, weighting each row by the SQL expression ``count``.

        ``at_most`` is a known upper bound on the rows per key. Detection is skipped if it does not
        exceed the hot key threshold.
        """
        threshold = HOT_KEY_ROWS.get(rows.sparkSession)
        if at_most <= threshold:
            return cls(tuple(on), (), ())
        if count == "1" and (stride := get_sampling_stride(rows.sparkSession)) > 1:
            rows = rows.sample(1 / stride, seed=0)
            count = str(stride)
        key_counts = rows.groupBy(F.xxhash64(*on).alias("key")).agg(
            F.expr(f"sum({count}) AS n")
        )
        top_keys = (
            key_counts.filter(f"n > {threshold}")
            .orderBy(F.desc("n"))
            .take(MAX_HOT_KEYS)
        )
        types = dict(rows.dtypes)
        return cls(
            tuple(on),
            tuple(types[name] for name in on),
            tuple(row.key for row in top_keys),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        keys = ", ".join(
            f"try_cast({name} AS {dtype})" for name, dtype in zip(self.on, self.types)
        )
        return F.expr(
            f"xxhash64({keys}) IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )

    @property
    def join_keys(self) -> list[str]:
        """The join keys for a salted and a replicated table, including the salt if needed."""
        return [*self.on, "_salt"] if self else list(self.on)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign a salt to each hot-key row. Salts are deterministic across task retries."""
        if not self:
            return rows
        salt = F.pmod(F.hash(F.spark_partition_id(), "*"), _salt_count(rows))
        return rows.withColumn("_salt", F.when(self.is_hot(), salt).otherwise(0))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        if not self:
            return rows
        max_salt = F.when(self.is_hot(), _salt_count(rows) - 1).otherwise(0)
        return rows.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join rows to a lookup table with few rows per key, salting these hot keys."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a salted join cannot keep unmatched lookup rows: {how!r}"
            )
        joined = self.scatter(rows).join(self.replicate(lookup), self.join_keys, how)
        return joined.drop("_salt") if self else joined

    def aggregate(self, rows: DataFrame, *totals: Column) -> DataFrame:
        """Aggregate by key, shuffling raw rows. Use when rows are much narrower than aggregates.

        Only hot keys are partially aggregated before the shuffle, which keeps their work
        distributed across tasks.
        """
        cold_rows = rows.filter(~self.is_hot()) if self else rows
        grouped = cold_rows.repartition(*self.on).groupBy(*self.on).agg(*totals)
        if not self:
            return grouped
        return grouped.union(rows.filter(self.is_hot()).groupBy(*self.on).agg(*totals))


def get_sampling_stride(spark: SparkSession) -> int:
    """Return N such that a 1-in-N sample detects hot keys. Affects the plan, not the result."""
    return max(1, HOT_KEY_ROWS.get(spark) // _MIN_SAMPLE_ROWS)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    at_most: float = math.inf,
) -> DataFrame:
    """Join rows to a lookup table with few rows per key, detecting and salting hot keys."""
    return HotKeys.find(rows, on, at_most=at_most).join(rows, lookup, how)


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], *, at_most: float = math.inf, **totals: Column
) -> DataFrame:
    """Add per-group aggregates like a window function, without shuffling a hot key to one task."""
    window = Window.partitionBy(*by)
    window_cols = {name: agg.over(window) for name, agg in totals.items()}
    hot_keys = HotKeys.find(rows, by, at_most=at_most)
    if not hot_keys:
        return rows.withColumns(window_cols)
    hot_rows = rows.filter(hot_keys.is_hot())
    # There is one row per hot key, so MAX_HOT_KEYS bounds the broadcast size.
    hot_aggs = hot_rows.groupBy(*by).agg(
        *(agg.alias(name) for name, agg in totals.items())
    )
    cold_rows = rows.filter(~hot_keys.is_hot()).withColumns(window_cols)
    return cold_rows.unionByName(
        join_group_aggregates(hot_rows, F.broadcast(hot_aggs), by)
    )


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join aggregates back to their rows, using null-safe equality to match ``groupBy``."""
    aliases = {name: f"_group_{name}" for name in by}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return rows.join(aggregates.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_by_bitmap_filter(
    rows: DataFrame, filter_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``filter_keys`` and definite non-matches.

    Only a bitmap of bounded size is broadcast, which avoids shuffling wide rows that a join would
    not match. The key must have the same type in both tables.
    """
    word_index = f"pmod(shiftright(xxhash64({key}), 6), {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap = filter_keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    bitmap = F.broadcast(bitmap)
    is_set = F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) <> 0")
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    at_most: tuple[float, float] = (math.inf, math.inf),
) -> DataFrame:
    """Run a many-to-many inner join that distributes each large key's output over many tasks.

    Both sides of a large key are hashed into buckets, and each combination of a left and a right
    bucket (a tile) gets its own join key. ``at_most`` gives known upper bounds on the rows per key
    for each side.
    """
    spark = left.sparkSession
    tile_rows = TILE_ROWS.get(spark)
    if at_most[1] <= tile_rows:
        return skew_join(left, right, on, at_most=at_most[0])
    # Using more buckets than salts would replicate more rows without adding parallelism.
    max_buckets = _salt_count(left)
    tagged_keys = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    bucket_counts = tagged_keys.groupBy(*on).agg(
        F.expr("count(*) AS _rows"),
        F.expr(
            f"int(least(ceil(count_if(is_left) / {tile_rows}), {max_buckets})) AS _lefts"
        ),
        F.expr(
            f"int(least(ceil(count_if(NOT is_left) / {tile_rows}), {max_buckets})) AS _rights"
        ),
    )
    large_keys, n_large_keys = counted(
        bucket_counts.filter("greatest(_lefts, _rights) > 1")
    )
    if not n_large_keys:
        release(large_keys)
        return left.join(right, list(on))

    hot_keys = HotKeys.find(large_keys, on, count="_rows")
    join_keys = [*on, "_left", "_right"]

    def assign_tiles(
        rows: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        return (
            hot_keys.join(rows, large_keys.drop("_rows"), "left")
            .fillna(1, ["_lefts", "_rights"])
            .filter(f"{other_bucket_col}s > 0")
            .withColumn(
                bucket_col, F.pmod(F.hash(*rows.columns), F.col(f"{bucket_col}s"))
            )
            .withColumn(
                other_bucket_col,
                F.expr(f"explode(sequence(0, {other_bucket_col}s - 1))"),
            )
            .drop("_lefts", "_rights")
            .repartition(get_shuffle_partitions(spark), *join_keys)
        )

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left"), join_keys
    )
    return joined.drop("_left", "_right")


class RepeatedJoin:
    """A large table prepared once for joining to a new lookup table in each iteration of a loop.

    The table is salted, partitioned, sorted and cached, so each iteration shuffles only its lookup
    table. Exiting the ``with`` block unpersists the cache, so materialize results before then. The
    input is materialized first, unless the caller has already done so and passes its row count as
    ``n_saved``.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        *,
        at_most: float = math.inf,
        n_saved: int | None = None,
    ):
        self.rows, self.n_rows = counted(rows) if n_saved is None else (rows, n_saved)
        self._owned = [self.rows] if n_saved is None else []
        self._hot = HotKeys.find(self.rows, on, at_most=min(at_most, self.n_rows))
        join_keys = self._hot.join_keys
        spark = rows.sparkSession
        n_partitions = BlockPartitioner.for_edges(spark, self.n_rows).n_tasks
        # When both sides are partitioned, Spark reshuffles the one with fewer partitions. An
        # aggregated lookup table has the full shuffle partition count, so a large table must too.
        if self.n_rows > BLOCK_EDGES.get(spark):
            n_partitions = get_shuffle_partitions(spark)
        self._table = (
            self._hot.scatter(self.rows)
            .repartition(n_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join the cached table to a lookup table with few rows per key."""
        salted_lookup = self._hot.replicate(lookup)
        return self._table.join(salted_lookup.hint("merge"), self._hot.join_keys)

    def close(self) -> None:
        """Release the cached data. Called automatically on exiting the ``with`` block."""
        self._table.unpersist()
        release(*self._owned)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()


def repartition_to_cores(scan: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work."""
    spark = scan.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if estimated_bytes(scan) >= n_cores * get_max_partition_bytes(spark):
        return scan
    # Sort so that row order is deterministic across task retries, as it is for a scan.
    return scan.repartition(n_cores).sortWithinPartitions(F.xxhash64(*scan.columns))


def _salt_count(rows: DataFrame) -> int:
    """Return the number of salts: several per partition, as hashing distributes them unevenly."""
    return max(64, 4 * get_shuffle_partitions(rows.sparkSession))
