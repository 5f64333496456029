"""Tests for nearest neighbour search over learned partitions, validated against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from linkset.llm import PartitionIndex, nearest_neighbours, neighbours
from linkset.llm.router import partition_graph, build_knn_graph
from tests.comparison import assert_rows_equal

VECTORS = "vec_id long, embedding array<double>"


def make_clustered_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(64, 16))[np.arange(n) % 64] + 0.3 * rng.normal(
        size=(n, 16)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_knn(points: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    results = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1).tolist()
        nearest = sorted(
            (i for i in range(len(unit_vectors)) if i != query_id),
            key=lambda i: -scores[i],
        )
        results += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(nearest[:k], 1)
        ]
    return results


def recall(results: list[tuple], ground_truth: list[tuple]) -> float:
    pairs = {(row[0], row[2]) for row in results}
    return sum((row[0], row[2]) in pairs for row in ground_truth) / len(ground_truth)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(make_clustered_vectors(2_000), 10)
    partition_ids = partition_graph(graph, 4, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [125] * 16
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.85


def scanned_fraction(index: PartitionIndex, queries, probe_threshold: float) -> float:
    scanned = (
        index.visits(queries, 5, probe_threshold)
        .join(index.leaves, "partition")
        .groupBy()
        .sum("n")
    )
    return scanned.first()[0] / (queries.count() * index.n_rows)


def test_clustered_vectors_reach_target_recall_scanning_few_partitions(table):
    points = make_clustered_vectors(3_000)
    vectors = table(enumerate(points.tolist()), VECTORS)
    index = PartitionIndex.build(vectors, sample_rows=1_000)
    sizes = [leaf.n for leaf in index.leaves.collect()]
    assert len(sizes) == 32 and sum(sizes) == 3_000
    queries = vectors.filter("vec_id % 25 = 0")
    ground_truth = brute_force_knn(points, range(0, 3_000, 25), 5)
    probe_threshold = index.chance_for(queries, 5, 0.95)
    assert (
        recall(index.search(queries, 5, probe_threshold).collect(), ground_truth)
        >= 0.95
    )
    assert scanned_fraction(index, queries, probe_threshold) <= 3 / 32


def test_scanned_fraction_decreases_as_index_grows_to_multiple_levels(table):
    fractions = []
    for n in (1_000, 8_000):
        points = np.random.default_rng(1).normal(size=(n, 5))
        vectors = table(enumerate(points.tolist()), VECTORS)
        index = PartitionIndex.build(vectors, sample_rows=200, leaf_rows=250)
        probe_threshold = index.chance_for(vectors.filter("vec_id < 150"), 5, 0.96)
        held_out_queries = vectors.filter("vec_id BETWEEN 500 AND 649")
        results = index.search(held_out_queries, 5, probe_threshold).collect()
        assert recall(results, brute_force_knn(points, range(500, 650), 5)) >= 0.9
        fractions.append(scanned_fraction(index, held_out_queries, probe_threshold))
    assert len(index.levels) > 1 and fractions[1] < fractions[0] / 2


def test_queries_only_match_vectors_of_same_dimension(table):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [3.0, 0.0]), (4, [1.0]), (5, [-2.0])]
    queries = table([rows[0], rows[3], (6, [1.0, 1.0, 1.0])], VECTORS)
    expected = [(1, 1, 3, 1.0), (1, 2, 2, 0.0), (4, 1, 5, -1.0)]
    assert_rows_equal(nearest_neighbours(table(rows, VECTORS), queries), expected)


def test_splits_large_duplicate_group_and_breaks_ties_by_smallest_id(
    table, monkeypatch
):
    monkeypatch.setattr(neighbours, "_CELL_VALUES", 16 * 20)
    points = make_clustered_vectors(300)
    points[::3] = points[0]
    vectors = table(enumerate(points.tolist()), VECTORS)
    actual = nearest_neighbours(vectors, vectors.filter("vec_id % 5 = 0"), recall=1.0)
    assert_rows_equal(actual, brute_force_knn(points, range(0, 300, 5), 5))


def test_ignores_invalid_vectors(table):
    rows = [
        (1, [1e200, 0.0]),
        (2, [1e-200, 1e-200]),
        (2, [1e-200, 1e-200]),
        (3, [-2.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (4, None), (5, []), (6, [0.0, -0.0]), (7, [1.0, None])]
    rows += [(8, [1.0, math.nan]), (9, [math.inf, 1.0]), (10, [1.0, 2.0, 3.0])]
    vectors = table([(*row, "x") for row in rows], f"{VECTORS}, partition string")
    cos_45 = math.sqrt(0.5)
    expected = [
        (1, 1, 2, cos_45),
        (1, 2, 3, -1.0),
        (2, 1, 1, cos_45),
        (2, 2, 3, -cos_45),
    ]
    assert_rows_equal(
        nearest_neighbours(vectors, vectors.filter("NOT vec_id <=> 3")), expected
    )
    assert nearest_neighbours(vectors, vectors.limit(0)).collect() == []
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []
