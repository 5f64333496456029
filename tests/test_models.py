"""Tests that models outperform their baselines on held-out data and handle small or empty inputs."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from linkset.models.edge_length import EdgeLengthModel
from linkset.models.pair_match import PairMatchModel, pair_features
from tests.comparison import assert_rows_equal
from tests.samples import EDGES, NULL_ENDPOINT_ROWS, SETS, INVALID_WEIGHT_ROWS


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives)) + 1) / 2)


def assert_complete_recommendations(
    rows: list[tuple], items_by_owner: dict, all_items: set, k: int = 5
) -> None:
    """Assert that each owner is recommended k distinct unowned items, or all of them if fewer exist."""
    recommendations = defaultdict(dict)
    for owner, rank, item, *_ in rows:
        recommendations[owner][rank] = item
    assert sum(map(len, recommendations.values())) == len(rows)
    assert recommendations.keys() <= items_by_owner.keys()
    for owner, items in items_by_owner.items():
        recommended_items = set(recommendations[owner].values())
        assert sorted(recommendations[owner]) == list(
            range(1, min(k, len(all_items) - len(items)) + 1)
        )
        assert len(recommended_items) == len(recommendations[owner])
        assert recommended_items <= all_items and not recommended_items & items


def count_popularity_baseline_hits(
    items_by_owner: dict, popularity: Counter, held_out: dict
) -> int:
    ranked = sorted(popularity, key=lambda item: (-popularity[item], item))
    return sum(
        item in held_out.get(owner, ())
        for owner, items in items_by_owner.items()
        for item in islice((item for item in ranked if item not in items), 5)
    )


def test_edge_length_model_handles_unseen_nodes_and_no_training_data(
    spark, table, tight_limits, tmp_path
):
    links = table([(1, 0), (55, 66)], "src long, dst long")
    equal_weight_edges = [(node, 0, -2.0) for node in range(20)]
    EdgeLengthModel.fit(
        table(equal_weight_edges + INVALID_WEIGHT_ROWS + NULL_ENDPOINT_ROWS, EDGES)
    ).save(str(tmp_path))
    predictions = EdgeLengthModel.load(spark, str(tmp_path)).predict(links)
    assert_rows_equal(predictions, [(1, 0, -2.0), (55, 66, -2.0)])
    assert_rows_equal(
        EdgeLengthModel.fit(table(INVALID_WEIGHT_ROWS, EDGES)).predict(links), []
    )


def test_pair_model_is_symmetric_and_requires_both_classes(table):
    sets = table([(1, [1, 2, 3]), (2, [2, 3]), (3, [9])], SETS)
    rows = [(1, 2, True), (2, 1, None), (1, 3, False), (None, 1, None), (1, 77, None)]
    features = pair_features(
        table(rows, "rid1 long, rid2 long, same_subject boolean"), sets
    )
    predictions = PairMatchModel.fit(features).predict(features).collect()
    probs = {(row.rid1, row.rid2): row.probability for row in predictions}
    assert (
        probs[1, 2] == probs[2, 1] > 0.5 > probs[1, 3] == probs[None, 1] == probs[1, 77]
    )
    assert PairMatchModel.fit(features.filter("same_subject")).weights == {}
