"""Partition an edge table into blocks that each fit in the memory of one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkset.operators import kernels
from linkset.session import BLOCK_EDGES, get_shuffle_partitions

# Below this many edges, processing a block takes less time than the shuffle that merges the blocks.
_MIN_BLOCK_SIZE = 32_768


@dataclass(frozen=True)
class BlockPartitioner:
    """Range-partitions a table across ``n_tasks`` and splits each partition into blocks of ``size`` rows."""

    n_tasks: int
    size: int
    is_single: bool

    @classmethod
    def for_edges(
        cls, spark: SparkSession, n_edges: int, *, use_all_cores: bool = True
    ) -> Self:
        """Plan enough blocks to respect the size limit and, with ``use_all_cores``, to fill the cluster.

        A contracted graph is best kept in as few blocks as the limit allows, because each
        additional block boundary costs another pass.
        """
        block_size = BLOCK_EDGES.get(spark)
        # Range boundaries are sampled, so leave headroom for uneven partitions.
        n_blocks = (
            1 if n_edges <= block_size else math.ceil(1.25 * n_edges / block_size)
        )
        if use_all_cores:
            max_useful_blocks = math.ceil(n_edges / _MIN_BLOCK_SIZE)
            n_blocks = max(
                n_blocks, min(max_useful_blocks, spark.sparkContext.defaultParallelism)
            )
        return cls(
            min(n_blocks, get_shuffle_partitions(spark)),
            block_size,
            is_single=n_blocks == 1,
        )

    def apply(
        self,
        edges: DataFrame,
        kernel: Callable[[pa.Table], Iterable[pa.RecordBatch]],
        schema: StructType | str,
        order_by: Sequence[Column | str] = ("src", "dst"),
    ) -> DataFrame:
        """Sort the edges by ``order_by`` and run a kernel on every block."""
        # A single partition needs no sampling pass to find range boundaries.
        n_tasks = self.n_tasks
        partitioned = (
            edges.repartition(1)
            if n_tasks == 1
            else edges.repartitionByRange(n_tasks, *order_by)
        )
        map_fn = partial(kernels.map_blocks, kernel, self.size)
        return partitioned.sortWithinPartitions(*order_by).mapInArrow(map_fn, schema)
