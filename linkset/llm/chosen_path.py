"""Find candidate similar sets by building chosen-path trees over their MinHash sketches.

Based on Christiani, Pagh and Sivertsen, *Scalable and Robust Set Similarity Join* (ICDE 2018). Each
tree node picks a few min-hashes at random and splits its sets by their value of each. Similar sets
tend to follow a common path, while dissimilar sets diverge. Small nodes are compared exhaustively.
So are dense nodes, groups of near-duplicates that splitting would only replicate; those are left to
:mod:`.confirmation`, which need not check all their pairs. All other nodes are split again.

A node is a key in a membership table. Once a node fits in one task, that task builds the rest of
its subtree. Larger nodes are never collected: a sample determines whether the node is dense, and
each set is then routed independently. This spreads a near-duplicate group that covers much of the
corpus across all tasks, and fetches each sketch once however many large nodes it belongs to.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.functions.values import unit_hash
from linkset.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    counts_to_offsets,
    mix64,
    cumulative_count,
    slice_by_weight,
    expand_counts,
)
from linkset.operators.kernels import find_min_connected_node
from linkset.operators.skew import HotKeys
from linkset.scratch import measure, union_staged, release, stage
from linkset.session import TILE_ROWS

#: Number of min-hashes per sketch. One byte of each is stored.
SKETCH_SIZE = 256

_MINHASH_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)) | 1
).astype(np.uint32)
# At this fraction of the threshold, a pair's expected number of common paths stays constant.
_SLACK_FACTOR = 0.9
# Standard deviations by which a pair's estimated similarity may fall below the threshold.
_SKETCH_MARGIN = 5
# Number of sets sampled to decide whether a large node is dense.
_NODE_SAMPLE_SIZE = 24
_PAIRS_PER_BATCH = 1 << 14

#: A non-null root assigns the set to that root's cluster in the node. Null routes it to the node.
_ASSIGNMENT_SCHEMA = "set_id long, node long, root long"


def compute_minhash_sketches(sets: RaggedArray) -> np.ndarray:
    """Return a row of :data:`SKETCH_SIZE` bytes for each set of uniformly hashed 64-bit tokens."""
    tokens = (sets.values >> 32).astype(np.uint32)
    min_hashes = np.column_stack(
        [sets.reduce(np.minimum, tokens * factor) for factor in _MINHASH_MULTIPLIERS]
    )
    return mix64(min_hashes.astype(np.uint64)).astype(np.uint8)


class _SketchedSets(NamedTuple):
    ids: np.ndarray
    sketches: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> _SketchedSets:
        return cls(
            rows.field("set_id").to_numpy(), _to_sketch_matrix(rows.field("sketch"))
        )

    def take(self, rows: np.ndarray) -> _SketchedSets:
        return _SketchedSets(self.ids[rows], self.sketches[rows])


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized so that a pair at ``threshold`` shares a path with probability ``recall``."""

    threshold: float
    recall: float
    leaf_size: int

    def __post_init__(self) -> None:
        if not 0 < self.recall < 1 or self.leaf_size < 2:
            raise ValueError(
                "recall must lie between 0 and 1, and leaf_size must be at least 2"
            )

    @property
    def branching(self) -> float:
        """The branching factor: the mean number of min-hashes on which a node is split."""
        return 1 / (_SLACK_FACTOR * self.threshold)

    @property
    def n_trees(self) -> int:
        """The number of trees, derived from the extinction probability of a pair's common paths."""
        fractional_part, integer_part = math.modf(self.branching)
        p_extinction = 0.0
        for _ in range(1_000):
            p_branch_lost = 1 - self.threshold * (1 - p_extinction)
            p_extinction = p_branch_lost**integer_part * (
                1 - fractional_part + fractional_part * p_branch_lost
            )
        return math.ceil(math.log(1 - self.recall, p_extinction)) if p_extinction else 1

    def plant(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map ``(set_id, sketch)`` to ``(set_id, node)``, a few levels below each tree's root."""
        for batch in batches:
            rows, tree_idx = expand_counts(np.full(len(batch), self.n_trees))
            roots = mix64((tree_idx + 1).view(np.uint64))
            rows, nodes = self._descend(rows, roots, _to_sketch_matrix(batch["sketch"]))
            yield pa.record_batch({"set_id": batch["set_id"].take(rows), "node": nodes})

    def finish(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build the full subtree of each collected node and yield its cluster assignments."""
        for batch in batches:
            sets = _SketchedSets.of(batch["members"].flatten())
            nodes = (
                batch["node"].take(batch["members"].value_parent_indices()).to_numpy()
            )
            rows = np.arange(len(nodes))
            while len(rows):
                order = np.argsort(nodes, kind="stable")
                rows, nodes = rows[order], nodes[order]
                _, sizes = np.unique(nodes, return_counts=True)
                in_leaf = np.repeat(sizes <= self.leaf_size, sizes)
                yield self._compare_leaves(sets.take(rows[in_leaf]), nodes[in_leaf])
                rows, nodes, sizes = (
                    rows[~in_leaf],
                    nodes[~in_leaf],
                    sizes[sizes > self.leaf_size],
                )
                samples = (
                    members[:_NODE_SAMPLE_SIZE]
                    for members in RaggedArray(rows, counts_to_offsets(sizes))
                )
                centres = np.repeat(self._centres(sets, samples), sizes)
                dense_idx = np.flatnonzero(centres >= 0)
                assignments, rows, nodes = self._move(
                    sets, rows, nodes, dense_idx, sets.take(centres[dense_idx])
                )
                yield assignments

    def find_centres(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the centre of each dense node as ``(node, set_id, sketch)``, given node samples."""
        for batch in batches:
            members = batch["members"].flatten()
            sizes = batch["members"].value_lengths()
            samples = RaggedArray(np.arange(len(members)), counts_to_offsets(sizes))
            centres = self._centres(_SketchedSets.of(members), samples)
            centre_batch = pa.RecordBatch.from_struct_array(
                members.take(centres[centres >= 0])
            )
            nodes = batch["node"].filter(centres >= 0)
            yield centre_batch.select(["set_id", "sketch"]).add_column(0, "node", nodes)

    def move_on(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each set a few levels down from its ``places`` (nodes, with centres if dense)."""
        for batch in batches:
            sets = _SketchedSets.of(batch.to_struct_array())
            rows = batch["places"].value_parent_indices()
            nodes, centres = batch["places"].flatten().flatten()
            dense_idx = np.flatnonzero(centres.is_valid())
            centres = _SketchedSets.of(centres.drop_null())
            assignments, rows, nodes = self._move(
                sets, rows.to_numpy(), nodes.to_numpy(), dense_idx, centres
            )
            yield assignments
            yield _build_assignment_batch(
                sets.ids[rows], nodes, pa.nulls(len(rows), pa.int64())
            )

    def _compare_leaves(
        self, sets: _SketchedSets, leaves: np.ndarray
    ) -> pa.RecordBatch:
        """Compare all sketch pairs in each leaf and group candidates into connected components."""
        rank_in_leaf = cumulative_count(leaves)
        candidate_pairs = [np.empty((2, 0), np.int64)]
        for chunk in slice_by_weight(rank_in_leaf, _PAIRS_PER_BATCH):
            row_idx, offset = expand_counts(rank_in_leaf[chunk])
            pairs = chunk.start + np.stack([row_idx, row_idx - offset - 1])
            candidate_pairs.append(
                pairs[
                    :,
                    _count_sketch_matches(*sets.sketches[pairs])
                    >= self._least_agreement,
                ]
            )
        roots = find_min_connected_node(*np.hstack(candidate_pairs), len(leaves))
        clustered_idx = np.flatnonzero(np.bincount(roots)[roots] > 1)
        return _build_assignment_batch(
            sets.ids[clustered_idx],
            leaves[clustered_idx],
            sets.ids[roots[clustered_idx]],
        )

    def _centres(
        self, sets: _SketchedSets, samples: Iterable[np.ndarray]
    ) -> np.ndarray:
        """For each sample, return a row similar to most of its rows, or -1 if there is none."""
        centres = []
        for rows in samples:
            sketches = sets.sketches[rows]
            n_neighbours = (
                _count_sketch_matches(sketches[:, None], sketches) >= self._near
            ).sum(axis=1)
            centres.append(
                rows[n_neighbours.argmax()]
                if 2 * n_neighbours.max() > len(rows)
                else -1
            )
        return np.array(centres, np.int64)

    def _move(
        self,
        sets: _SketchedSets,
        rows: np.ndarray,
        nodes: np.ndarray,
        dense_idx: np.ndarray,
        centres: _SketchedSets,
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        """Cluster the near-duplicates of each dense node's centre, and route the other sets down.

        Each cluster also includes every set that, by the triangle inequality, may be a candidate
        for one of those near-duplicates. These additional sets are routed down as well.
        """
        n_matches = _count_sketch_matches(
            sets.sketches[rows[dense_idx]], centres.sketches
        )
        in_cluster = n_matches >= self._near - (SKETCH_SIZE - self._least_agreement)
        pairs = np.stack([sets.ids[rows[dense_idx]], centres.ids])
        member_ids, centre_ids = np.unique(pairs[:, in_cluster], axis=1)
        remaining_idx = np.delete(
            np.arange(len(rows)), dense_idx[n_matches >= self._near]
        )
        descendants = self._descend(
            rows[remaining_idx], nodes[remaining_idx].view(np.uint64), sets.sketches
        )
        return _build_assignment_batch(member_ids, centre_ids, centre_ids), *descendants

    @property
    def _least_agreement(self) -> float:
        """The minimum number of matching min-hashes for two sets to be a candidate pair."""
        stddev = math.sqrt(SKETCH_SIZE * self.threshold * (1 - self.threshold))
        return SKETCH_SIZE * self.threshold - _SKETCH_MARGIN * stddev

    @property
    def _near(self) -> float:
        """The match count above which splitting increases a pair's number of common paths."""
        return SKETCH_SIZE / self.branching

    def _descend(
        self, rows: np.ndarray, nodes: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend enough levels at once to roughly quadruple the paths, which saves shuffles."""
        for _ in range(max(1, round(math.log(4, self.branching)))):
            parent, branch = expand_counts(
                (self.branching + nodes / 2.0**64).astype(np.int64)
            )
            rows = rows[parent]
            branch_hash = mix64(
                nodes[parent] + GOLDEN_GAMMA * (branch + 1).view(np.uint64)
            )
            nodes = mix64(branch_hash + sketches[rows, branch_hash % SKETCH_SIZE])
        return rows, nodes.view(np.int64)


def find_candidate_clusters(sketches: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Map ``(set_id, sketch)`` to ``(cluster, root, set_id)`` so similar sets share a cluster."""
    sketches = sketches.select("set_id", "sketch")
    members = sketches.mapInArrow(forest.plant, "set_id long, node long")
    round_results = []
    max_task_rows = max(forest.leaf_size, TILE_ROWS.get(sketches.sparkSession))
    while True:
        node_sizes, stats = measure(
            members.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1"),
            stage,
            largest="coalesce(max(n), 0)",
        )
        hot_keys = HotKeys.find(
            node_sizes, ["node"], count="n", at_most=stats["largest"]
        )
        sized_members = hot_keys.join(members, node_sizes)
        small_nodes = _deduplicate_nodes(
            sized_members.filter(F.col("n") <= max_task_rows), forest.leaf_size
        )
        assignments = _collect_node_members(small_nodes, sketches).mapInArrow(
            forest.finish, _ASSIGNMENT_SCHEMA
        )
        has_large_nodes = stats["largest"] > max_task_rows
        if has_large_nodes:
            large_nodes = stage(sized_members.filter(F.col("n") > max_task_rows))
            assignments = assignments.union(
                _route_from_large_nodes(large_nodes, sketches, hot_keys, forest)
            )
        round_results.append(stage(assignments))
        release(node_sizes)
        if not has_large_nodes:
            clustered = union_staged(round_results).filter("root IS NOT NULL")
            return clustered.selectExpr(
                "xxhash64(node, root) AS cluster", "root", "set_id"
            )
        members = round_results[-1].filter("root IS NULL").select("set_id", "node")
        release(large_nodes)


def _deduplicate_nodes(members: DataFrame, leaf_size: int) -> DataFrame:
    """Return ``(node, set_id)``, deduplicating the many leaves that have identical members."""
    grouped = members.groupBy("node").agg(
        F.expr("sort_array(collect_list(set_id)) AS ids")
    )
    node_key = F.when(F.size("ids") <= leaf_size, F.xxhash64("ids")).otherwise(
        F.col("node")
    )
    return (
        grouped.withColumn("node", node_key)
        .distinct()
        .selectExpr("node", "explode(ids) AS set_id")
    )


def _route_from_large_nodes(
    members: DataFrame, sketches: DataFrame, hot_keys: HotKeys, forest: ChosenPathForest
) -> DataFrame:
    # Every node samples the same sets, so nodes of one near-duplicate group mostly share a centre.
    samples = _collect_node_members(
        members.filter(unit_hash("set_id") * F.col("n") < _NODE_SAMPLE_SIZE), sketches
    )
    centres = samples.mapInArrow(
        forest.find_centres, "node long, set_id long, sketch binary"
    )
    return (
        hot_keys.join(
            members,
            centres.selectExpr("node", "struct(set_id, sketch) AS centre"),
            "left",
        )
        .groupBy("set_id")
        .agg(F.expr("collect_list(struct(node, centre)) AS places"))
        .join(sketches, "set_id")
        .mapInArrow(forest.move_on, _ASSIGNMENT_SCHEMA)
    )


def _collect_node_members(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return ``(node, members)`` for nodes of bounded size, with members sorted by hash."""
    member = F.struct(unit_hash("set_id").alias("draw"), "set_id", "sketch")
    sorted_members = F.sort_array(F.collect_list(member)).alias("members")
    return members.join(sketches, "set_id").groupBy("node").agg(sorted_members)


def _to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return RaggedArray.from_binary(sketches, np.uint8).values.reshape(-1, SKETCH_SIZE)


def _count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left == right).view(np.uint64)).sum(axis=-1)


def _build_assignment_batch(
    ids: np.ndarray, nodes: np.ndarray, roots: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({"set_id": ids, "node": nodes, "root": roots})
