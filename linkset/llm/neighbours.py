"""Approximate nearest neighbours by cosine, over learned partitions.

A router (:mod:`.router`) is learnt from a bounded sample and files every vector under its likeliest
partition. A partition that is still large gets a router of its own, and so on, so the index is a
tree that grows with the table. Every router is fitted by a task and kept in a table.

A query descends into all partitions that are likely enough to hold a neighbour, and the vectors of
those are ranked exactly. Partitions are cut into shards and their queries into blocks, so a task's
work is bounded even if a third of all vectors are the same.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkset.functions.values import is_finite, unit_hash
from linkset.llm.arrays import mix64, cumulative_count
from linkset.llm.frames import bounded_sample
from linkset.llm.router import Router, train_router
from linkset.operators.ranking import top_k_per_group
from linkset.operators.skew import skew_join
from linkset.scratch import counted, measure, release, stage
from linkset.session import get_shuffle_partitions

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double, chance double"
_DISTINCT_COUNT_EXPR = "approx_count_distinct(xxhash64(embedding)) AS n_distinct"

# A shard or a block holds about this many vectors and components at most.
_ROWS_PER_CELL = 2_048
_CELL_VALUES = 1 << 22
_MAX_SAMPLE_VALUES = 1 << 23
_SAMPLE_ROWS_PER_PARTITION = 16
_MIN_SAMPLE_ROWS = 64
_SCORES_PER_BATCH = 1 << 17
# More than the rounding error of a matrix product of unit vectors.
_ROUNDING_TOLERANCE = 1e-11


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    recall: float = 0.96,
    sample_rows: int = 16_384,
    leaf_rows: int = 2_048,
    trial_queries: int = 200,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query.

    Both tables are ``(vec_id, embedding)``. Every vector is indexed (:meth:`PartitionIndex.build`).
    The neighbours of ``trial_queries`` random indexed vectors are first found by brute force, and
    the search visits partitions down to the chance at which those reach ``recall``.

    The score is the exact cosine in double precision, so a query meets the vectors of its length.
    Ties go to the smaller id, a query never finds its own id, and it gets all vectors if there are
    no more than ``k``. Rows take no part if the id is null, or the vector is null, zero, or has a
    null or non-finite component. Of several vectors under one id the greatest counts. Other columns
    are ignored, and an empty table gives an empty result.
    """
    index = PartitionIndex.build(vectors, sample_rows=sample_rows, leaf_rows=leaf_rows)
    # Another seed than the routers', or the trial would hold only vectors that they were fitted to.
    trial = bounded_sample(
        index.rows, "vec_id", trial_queries, seed=-1, n_rows=index.n_rows
    )
    return index.search(queries, k, index.chance_for(trial, k, recall))


@dataclass(frozen=True)
class PartitionIndex:
    """A tree of partitions for each length of vector."""

    #: ``(vec_id, embedding, partition)``, each under a leaf.
    rows: DataFrame
    n_rows: int
    #: ``(partition, n, n_blocks)`` of the leaves.
    leaves: DataFrame
    #: Per level ``(partition, router, sizes)``, with the vectors below each child.
    levels: tuple[DataFrame, ...]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        sample_rows: int = 16_384,
        leaf_rows: int = 2_048,
        seed: int = 0,
    ) -> Self:
        """Cut n vectors into about √n partitions, and again any with ``leaf_rows`` distinct ones.

        A router is fitted to about ``sample_rows`` vectors of its partition, or fewer if those have
        over 8 million components, and has no more children than that sample can support.
        """
        if leaf_rows < 1 or sample_rows < _MIN_SAMPLE_ROWS:
            raise ValueError(
                f"leaf_rows must be at least 1, and sample_rows {_MIN_SAMPLE_ROWS}"
            )
        rows, n_rows = counted(_assign_root_partitions(vectors), save=stage)
        leaves = stage(_sizes(rows))
        large = leaves.withColumn("wanted", F.sqrt("n"))
        n_large = n_rows
        levels = []
        while n_large:
            large = large.withColumn(
                "wanted", F.greatest("wanted", 2 * F.col("n") / leaf_rows)
            )
            routers = stage(
                _fit_routers(rows, large, n_rows, sample_rows, seed + len(levels))
            )
            spent = rows, leaves, routers
            rows = _route_one_level(
                rows, n_rows, large, routers, _assign_to_children, is_top=not levels
            )
            leaves = stage(_sizes(rows, F.expr(_DISTINCT_COUNT_EXPR)))
            children = _compute_child_sizes(routers, leaves)
            levels.append(stage(_with_child_sizes(routers, children)))
            # Vectors that a router cannot tell apart stay together.
            again = children.filter(f"n_distinct > {leaf_rows} AND n < 0.9 * n_parent")
            large, n_large = counted(again.withColumn("wanted", F.lit(2.0)), save=stage)
            release(*spent)
        return cls(
            rows, n_rows, leaves.select("partition", "n", "n_blocks"), tuple(levels)
        )

    def search(self, queries: DataFrame, k: int, chance: float) -> DataFrame:
        """The ``k`` nearest vectors in the partitions that :meth:`visits` names for each query."""
        found = self._nearest(self.visits(queries, k, chance), k)
        return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")

    def chance_for(self, queries: DataFrame, k: int, recall: float) -> float:
        """The ``chance`` at which a few queries find this share of what brute force finds."""
        truth = self._nearest(self.visits(queries, k, 0.0), k)
        chances = sorted(
            (row.chance for row in truth.select("chance").collect()), reverse=True
        )
        if not chances or recall >= 1:
            return 0.0
        return chances[max(math.ceil(recall * len(chances)) - 1, 0)] * (
            1 - _ROUNDING_TOLERANCE
        )

    def visits(self, queries: DataFrame, k: int, chance: float) -> DataFrame:
        """A row for each query and each leaf that has at least this ``chance`` to hold a neighbour.

        The chances of a query sum to 1, which bounds its visits however large the index is. It also
        visits its likeliest leaves, whatever their chance, until they hold more than ``k`` vectors.
        """
        if k < 1 or not 0 <= chance <= 1:
            raise ValueError(
                "k must be at least 1, and chance must lie between 0 and 1"
            )
        start = _assign_root_partitions(queries).selectExpr(
            "*", "1D AS chance", "true AS is_needed"
        )
        visits, n_queries = counted(start, save=stage)

        def descend(block: pa.Table, router: pa.Table) -> pa.Table:
            return _descend(block, router, k, chance)

        for depth, routers in enumerate(self.levels):
            spent, sizes = visits, _sizes(visits)
            visits = _route_one_level(
                visits, n_queries, sizes, routers, descend, is_top=not depth
            )
            release(spent)
        return visits

    def _nearest(self, visits: DataFrame, k: int) -> DataFrame:
        """Let each block of a partition's queries meet each of its shards, and merge the best."""
        shards = self.leaves.selectExpr(
            "partition", "n AS n_vectors", "n_blocks AS n_shards"
        )
        most = "coalesce(max(greatest(n, n_vectors)), 0)"
        grid, facts = measure(
            _sizes(visits).join(shards, "partition"), stage, most=most
        )
        grid, cell = grid.drop("n", "n_vectors"), ("partition", "shard", "block")
        shards, blocks = (
            skew_join(rows, grid, ["partition"], at_most=facts["most"])
            .withColumn(own, F.expr(f"pmod(hash(vec_id), n_{own}s)"))
            .withColumn(other, F.expr(f"explode(sequence(0, n_{other}s - 1))"))
            .drop("n_shards", "n_blocks")
            .repartition(get_shuffle_partitions(rows.sparkSession), *cell)
            .groupBy(*cell)
            for rows, own, other in (
                (self.rows, "shard", "block"),
                (visits, "block", "shard"),
            )
        )
        found = shards.cogroup(blocks).applyInArrow(
            lambda a, b: _rank(a, b, k), _NEIGHBOUR_SCHEMA
        )
        return top_k_per_group(
            found, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )


def _assign_root_partitions(vectors: DataFrame) -> DataFrame:
    """One usable vector per id, in the partition of all that have its length."""
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>)"
    )
    is_usable = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    return (
        rows.filter(F.isnotnull("vec_id") & is_usable)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("partition", F.size("embedding").cast("long"))
    )


def _sizes(rows: DataFrame, *more: Column) -> DataFrame:
    load = (
        f"greatest(count(*) / {_ROWS_PER_CELL}, sum(size(embedding)) / {_CELL_VALUES})"
    )
    n_blocks = F.expr(f"int(ceil({load})) AS n_blocks")
    return rows.groupBy("partition").agg(F.count("*").alias("n"), n_blocks, *more)


def _compute_child_sizes(routers: DataFrame, leaves: DataFrame) -> DataFrame:
    """The sizes of the leaves that the routers have just made, with ``parent`` and ``place``."""
    listed = (
        "partition AS parent",
        "n AS n_parent",
        "posexplode(children) AS (place, partition)",
    )
    return routers.selectExpr(*listed).join(leaves, "partition", "left").fillna(0)


def _with_child_sizes(routers: DataFrame, children: DataFrame) -> DataFrame:
    sizes = F.sort_array(F.collect_list(F.struct("place", "n")))["n"].alias("sizes")
    listed = children.groupBy(F.col("parent").alias("partition")).agg(sizes)
    return routers.select("partition", "router").join(listed, "partition")


def _fit_routers(
    rows: DataFrame, large: DataFrame, n_rows: int, sample_rows: int, seed: int
) -> DataFrame:
    """``(partition, n, router, children)`` for the partitions that have ``wanted`` children."""

    def fit(sample: pa.Table) -> pa.Table:
        (facts,) = sample.select(["partition", "n", "wanted"])[:1].to_pylist()
        units = np.unique(_to_unit_vectors(sample["embedding"]), axis=0)
        wanted = max(1, min(facts["wanted"], len(units) / _SAMPLE_ROWS_PER_PARTITION))
        router = train_router(units, int(math.log2(wanted)), seed)
        children = _child_partition_ids(
            facts["partition"], np.arange(router.n_partitions)
        )
        fields = {"router": [router.to_bytes()], "children": [children]}
        return pa.table(
            {"partition": [facts["partition"]], "n": [facts["n"]], **fields}
        )

    size = F.least(F.lit(sample_rows), _MAX_SAMPLE_VALUES / F.size("embedding"))
    return (
        skew_join(
            rows,
            large.select("partition", "n", "wanted"),
            ["partition"],
            at_most=n_rows,
        )
        .filter(unit_hash("vec_id", F.lit(seed)) * F.col("n") < size)
        .repartition(get_shuffle_partitions(rows.sparkSession), "partition")
        .groupBy("partition")
        .applyInArrow(
            fit, "partition long, n long, router binary, children array<long>"
        )
    )


def _route_one_level(
    rows: DataFrame,
    n_rows: int,
    sizes: DataFrame,
    routers: DataFrame,
    route: Callable[[pa.Table, pa.Table], pa.Table],
    *,
    is_top: bool,
) -> DataFrame:
    """Call ``route`` on every block of rows with the router of their partition, if it has one."""
    join = partial(skew_join, rows, on=["partition"], at_most=n_rows)
    grid = routers.join(sizes.select("partition", "n_blocks"), "partition")
    blocks = join(grid.select("partition", "n_blocks"))
    blocks = blocks.selectExpr(*rows.columns, "pmod(hash(vec_id), n_blocks) AS block")
    copies = grid.withColumn("block", F.expr("explode(sequence(0, n_blocks - 1))"))
    blocks, copies = (side.groupBy("partition", "block") for side in (blocks, copies))
    moved = blocks.cogroup(copies).applyInArrow(route, rows.schema)
    return stage(moved if is_top else moved.unionByName(join(routers, how="left_anti")))


def _child_partition_ids(parent: int, places: np.ndarray) -> np.ndarray:
    return mix64(
        mix64(np.array([parent]).view(np.uint64)) + places.astype(np.uint64)
    ).view(np.int64)


def _assign_to_children(block: pa.Table, routers: pa.Table) -> pa.Table:
    """Move each vector to the likeliest child of its partition."""
    router = Router.from_bytes(routers["router"][0].as_py())
    places = [np.empty(0, np.int64)]
    for some in filter(
        len, block.to_batches(max(1, _SCORES_PER_BATCH // router.n_partitions))
    ):
        places.append(
            router.chances(_to_unit_vectors(some["embedding"])).argmax(axis=1)
        )
    children = _child_partition_ids(
        routers["partition"][0].as_py(), np.concatenate(places)
    )
    return block.select(["vec_id", "embedding"]).append_column(
        "partition", pa.array(children)
    )


def _descend(
    block: pa.Table, routers: pa.Table, k: int, least_chance: float
) -> pa.Table:
    """Replace each visit of a partition by the visits of its children."""
    (parent,) = routers.to_pylist()
    router = Router.from_bytes(parent["router"])
    sizes = np.array(parent["sizes"])
    block = block.select(["vec_id", "embedding", "partition", "chance", "is_needed"])
    visits = []
    for some in filter(len, block.to_batches(max(1, _SCORES_PER_BATCH // len(sizes)))):
        chances = router.chances(_to_unit_vectors(some["embedding"]))
        order = np.argsort(-chances, kind="stable")
        chances = (
            np.take_along_axis(chances, order, 1) * np.asarray(some["chance"])[:, None]
        )
        is_short = np.cumsum(sizes[order], axis=1) - sizes[order] <= k
        is_needed = is_short & np.asarray(some["is_needed"])[:, None]
        taken = np.nonzero((is_needed | (chances >= least_chance)) & (sizes[order] > 0))
        found = (
            _child_partition_ids(parent["partition"], order[taken]),
            chances[taken],
            is_needed[taken],
        )
        visits.append(
            pa.record_batch([*some.take(taken[0]).columns[:2], *found], block.schema)
        )
    return pa.Table.from_batches(visits, block.schema)


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors, scaled by powers of two so that their squares neither overflow nor vanish."""
    matrix = pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rank(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest vectors of a shard for each query of a block."""
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        vectors = _to_scaled_matrix(shard["embedding"])
        queries = _to_scaled_matrix(block["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        query_norms = np.linalg.norm(queries, axis=1)
        step = max(1, _SCORES_PER_BATCH // len(ids))
        for first in range(0, len(queries), step):
            some = slice(first, first + step)
            rough = queries[some] @ vectors.T / np.outer(query_norms[some], norms)
            rough[query_ids[some, None] == ids] = -np.inf
            cutoff = np.partition(rough, -min(k, len(ids)))[:, [-min(k, len(ids))]]
            query, row = np.nonzero(
                (rough >= cutoff - _ROUNDING_TOLERANCE) & (rough > -np.inf)
            )
            query += first
            # A matrix product rounds by position. These sums give equal vectors equal scores.
            score = (queries[query] * vectors[row]).sum(axis=1) / (
                query_norms[query] * norms[row]
            )
            order = np.lexsort((ids[row], -score))
            best = order[cumulative_count(query[order]) < k]
            found.append((query[best], row[best], score[best]))
    query, row, score = map(np.concatenate, zip(*found))
    columns = query_ids[query], ids[row], score, block["chance"].take(query)
    return pa.table(list(columns), ["query_id", "vec_id", "score", "chance"])
