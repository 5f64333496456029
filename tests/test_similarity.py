"""Test similarity operators against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import permutations

import pytest

from linkset.functions.jaccard import Threshold
from linkset.operators import duplicates, prefixes, similarity
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import EDGES, NULL_ENDPOINT_ROWS, SETS, random_sets

ROWS = random_sets(11)
TOKEN_SETS = brute_force.collect_sets(ROWS)


@pytest.fixture
def sets(table, tight_limits):
    """Return skewed input with hot tokens, many duplicates and sets that require chunking."""
    return table(ROWS, SETS)


@pytest.mark.parametrize("threshold", [0.1, 1 / 3, Fraction(2, 3), "0.85", 1])
def test_similarity_join_matches_brute_force(table, threshold):
    actual = similarity.similarity_join(table(ROWS, SETS), threshold)
    assert_rows_equal(actual, brute_force.similar_pairs(ROWS, threshold))


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_similarity_join_matches_brute_force_under_skew(sets, threshold):
    actual = similarity.similarity_join(sets, threshold)
    assert_rows_equal(actual, brute_force.similar_pairs(ROWS, threshold))


@pytest.mark.parametrize(("size", "shared"), [(100, 55), (35, 28), (2_000, 1_700)])
def test_similarity_threshold_is_inclusive(table, size, shared):
    rows = [(10, range(size)), (9, range(shared)), (8, range(size - shared + 1, size))]
    actual = similarity.similarity_join(
        table([(a, list(b)) for a, b in rows], SETS), shared / size
    )
    assert_rows_equal(actual, [(9, 10, shared / size)])


def test_similarity_join_supports_string_ids_and_tokens(table):
    rows = [
        ("a", ["x,y", "z"]),
        ("b", ["x", "y,z"]),
        ("c", ["z", "x,y", None]),
        ("d", ["z"]),
    ]
    actual = similarity.similarity_join(
        table(rows, "rid string, tokens array<string>"), 0.5
    )
    assert_rows_equal(actual, [("a", "c", 1.0), ("a", "d", 0.5), ("c", "d", 0.5)])


@pytest.mark.parametrize("threshold", [0, -0.1, 1.5, math.nan, math.inf, "high", "1/0"])
def test_rejects_invalid_thresholds(threshold):
    with pytest.raises(ValueError, match="threshold"):
        Threshold.of(threshold)


def test_composed_join_stages_match_brute_force(sets):
    candidates = prefixes.candidate_pairs(prefixes.prefix_index(sets, 0.6))
    filtered = prefixes.positional_filter(prefixes.length_filter(candidates, 0.6), 0.6)
    actual = similarity.verify_jaccard(prefixes.dedupe_pairs(filtered), sets, 0.6)
    assert_rows_equal(actual, brute_force.similar_pairs(ROWS, 0.6))


def test_prefix_index_and_candidates_match_hand_computed_values(table):
    # The tokens in ascending frequency order are 9, 5, 4, 3, 1, 2. At threshold 0.6, the prefix
    # length is 3 for sets of size 5, 2 for sizes 4 and 3, and 1 for size 2.
    rows = [(1, [1, 2, 3, 4, 5]), (2, [1, 2, 3, 4]), (3, [1, 2, 3, 4, 5]), (4, [1, 2])]
    rows += [(5, [9, 3, 2]), (6, [1])]
    index = prefixes.prefix_index(table(rows, SETS), 0.6)
    prefix_tokens = {
        (1, 5): [5, 4, 3],
        (2, 4): [4, 3],
        (3, 5): [5, 4, 3],
        (4, 2): [1],
        (5, 3): [9, 3],
    }
    entries = [
        (token, *key, pos)
        for key in prefix_tokens
        for pos, token in enumerate(prefix_tokens[key])
    ]
    assert_rows_equal(index, [*entries, (1, 6, 1, 0)])

    candidates = prefixes.candidate_pairs(index)
    token_4_pairs = [
        (4, 1, 2, 5, 4, 1, 0),
        (4, 1, 3, 5, 5, 1, 1),
        (4, 2, 3, 4, 5, 0, 1),
    ]
    token_3_pairs = [
        (3, 1, 2, 5, 4, 2, 1),
        (3, 1, 3, 5, 5, 2, 2),
        (3, 2, 3, 4, 5, 1, 2),
    ]
    token_3_pairs += [
        (3, 1, 5, 5, 3, 2, 1),
        (3, 2, 5, 4, 3, 1, 1),
        (3, 3, 5, 5, 3, 2, 1),
    ]
    assert_rows_equal(
        candidates,
        [(5, 1, 3, 5, 5, 0, 0), (1, 4, 6, 2, 1, 0, 0), *token_4_pairs, *token_3_pairs],
    )
    pairs = [(1, 2), (1, 3), (2, 3), (1, 5), (2, 5), (3, 5), (4, 6)]
    assert_rows_equal(prefixes.dedupe_pairs(candidates), pairs)


def test_length_filter_boundary(table):
    accepted = [(100, 55), (55, 100), (20, 11), (1, 1)]
    rejected = [(100, 54), (54, 100), (101, 55), (2, 1)]
    assert_rows_equal(
        prefixes.length_filter(table(accepted + rejected, "n1 long, n2 long"), 0.55),
        accepted,
    )


def test_positional_filter_boundary(table):
    # At threshold 0.8, the required overlap is exactly 28 for sizes 28 and 35, and 9 for 10 and 10.
    accepted = [(28, 35, 0, 7), (35, 28, 7, 0), (10, 10, 1, 1)]
    rejected = [(28, 35, 0, 8), (28, 35, 1, 0), (35, 28, 8, 0), (10, 10, 0, 2)]
    candidates = table(accepted + rejected, "n1 long, n2 long, pos1 long, pos2 long")
    assert_rows_equal(prefixes.positional_filter(candidates, 0.8), accepted)


def test_similarity_join_avoids_nested_loop_joins_and_python_udfs(
    spark, sets, monkeypatch
):
    plans, df_class = [], type(sets)
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df, *args)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    similarity.similarity_join(sets, 0.8).checkpoint()
    assert sum("Join" in plan for plan in plans) > 3
    assert not re.findall(
        "Cartesian|NestedLoop|Python|InArrow|InPandas", "".join(plans)
    )


def test_unknown_tokens_are_ordered_first(table):
    freqs = prefixes.token_frequencies(
        table([(1, [1, 1, 1, 20, 3]), (2, [None])], SETS)
    )
    ordered = prefixes.order_tokens(
        table([(7, [1, 20, 99, 3, 3]), (8, [])], SETS), freqs
    )
    assert_rows_equal(ordered, [(7, [99, 3, 20, 1])])


def test_candidate_pairs_are_normalized_before_scoring(table):
    pairs = [
        (104, 103),
        (103, 104),
        (103, 103),
        (None, 103),
        (103, 12345),
        (100, 101),
        (0, 103),
    ]
    actual = similarity.verify_jaccard(
        table(pairs, "rid1 long, rid2 long"), table(ROWS, SETS), 0.5
    )
    assert_rows_equal(actual, [(103, 104, 1.0)])


def test_identical_sets(sets):
    groups = {
        rid: [other for other in TOKEN_SETS if TOKEN_SETS[other] == TOKEN_SETS[rid]]
        for rid in TOKEN_SETS
    }
    expected = [(rid, min(group), len(group)) for rid, group in groups.items()]
    assert_rows_equal(duplicates.identical_sets(sets), expected)


def test_similar_set_groups_match_connected_components(sets):
    edges = brute_force.similar_pairs(ROWS, 0.75) + [
        (rid, rid, 1.0) for rid in TOKEN_SETS
    ]
    assert_rows_equal(
        duplicates.similar_set_groups(sets, 0.75), brute_force.weak_components(edges)
    )


def test_top_similar_sets(sets):
    expected = [
        (rid, rank, *match)
        for rid, tokens in TOKEN_SETS.items()
        for rank, match in enumerate(
            brute_force.ranked_matches(tokens, TOKEN_SETS, 0.5, rid)[:3], 1
        )
    ]
    assert_rows_equal(duplicates.top_similar_sets(sets, 0.5, k=3), expected)


def test_threshold_sweep_counts_match_brute_force(sets):
    expected = []
    for percent in (40, 75, 100):
        pairs = brute_force.similar_pairs(ROWS, Fraction(percent, 100))
        expected.append((percent, len(pairs), len(brute_force.get_nodes(pairs))))
    assert_rows_equal(duplicates.threshold_sweep(sets, [40, 75, 100]), expected)


def test_near_duplicates_are_aggregated_without_materializing_pairs(spark):
    # Each set has one unique token, and there are 450 million similar pairs.
    near_duplicates = spark.range(30_000).selectExpr(
        "id AS rid", "array(-1, -2, -3, -4, id) AS tokens"
    )
    sweep = duplicates.threshold_sweep(near_duplicates, [60, 70])
    assert_rows_equal(sweep, [(60, 30_000 * 29_999 // 2, 30_000), (70, 0, 0)])
    match_counts = (
        duplicates.top_similar_sets(near_duplicates, 0.5, k=1)
        .groupBy("match_rid", "similarity")
        .count()
    )
    assert_rows_equal(match_counts, [(0, 2 / 3, 29_999), (1, 2 / 3, 1)])


def test_contained_sets(sets):
    expected = [
        (a, b, len(TOKEN_SETS[a]), len(TOKEN_SETS[b]))
        for a, b in permutations(TOKEN_SETS, 2)
        if len(TOKEN_SETS[a]) >= 2 and TOKEN_SETS[a] < TOKEN_SETS[b]
    ]
    assert_rows_equal(similarity.contained_sets(sets, min_size=2), expected)


def test_best_matches_excludes_self_matches(table, sets):
    arrivals = [
        (arrival_id, *row) for arrival_id, row in enumerate(random_sets(12, 40))
    ]
    arrival_sets = brute_force.collect_sets(
        (arrival_id, tokens) for arrival_id, _, tokens in arrivals
    )
    expected = []
    for arrival_id, rid, _ in arrivals:
        matches = brute_force.ranked_matches(
            arrival_sets.get(arrival_id, frozenset()), TOKEN_SETS, 0.5, rid
        )
        expected.append(
            (arrival_id, *(matches[0] if matches else (None, None)), len(matches))
        )
    arrivals_df = table(arrivals + arrivals[:3], f"arrival_id long, {SETS}")
    assert_rows_equal(duplicates.best_matches(arrivals_df, sets, 0.5), expected)


def test_related_tokens_and_similar_nodes_compare_transposed_sets(table, sets):
    rids_by_token = brute_force.collect_sets(
        (token, [rid]) for rid in TOKEN_SETS for token in TOKEN_SETS[rid]
    )
    frequent_tokens = [
        (token, rids) for token, rids in rids_by_token.items() if len(rids) >= 5
    ]
    expected = [
        (a, b, len(rids_by_token[a] & rids_by_token[b]), score)
        for a, b, score in brute_force.similar_pairs(frequent_tokens, 0.7)
    ]
    assert_rows_equal(similarity.related_tokens(sets, 0.7, min_records=5), expected)
    edge_rows = [
        (token, -1 - rid, None)
        for token in rids_by_token
        for rid in rids_by_token[token]
    ]
    edges = table(
        edge_rows
        + [(token, token, 1.0) for token in rids_by_token]
        + NULL_ENDPOINT_ROWS,
        EDGES,
    )
    assert_rows_equal(similarity.similar_nodes(edges, 0.7, min_links=5), expected)


def test_time_window_boundary_is_inclusive(table):
    rng = random.Random(13)
    offsets = [
        timedelta(minutes=30 * n, microseconds=rng.randrange(2)) for n in range(-6, 6)
    ]
    # Cover the Unix epoch and the spring DST gap in the session time zone.
    starts = datetime(1970, 1, 1), datetime(2025, 3, 9, 2)
    timestamps = [start + offset for start in starts for offset in offsets]
    df = table(
        [(n, [1, 2], ts) for n, ts in enumerate(timestamps)],
        f"{SETS}, at timestamp_ntz",
    )
    expected = [
        (a, b, 1.0)
        for a, left_ts in enumerate(timestamps)
        for b, right_ts in enumerate(timestamps)
        if abs(left_ts - right_ts) <= timedelta(hours=1)
    ]
    assert_rows_equal(similarity.similar_in_time(df, df, 1, "at", 3600), expected)


def test_recurring_set_is_indexed_once(table, monkeypatch):
    timestamps = [
        datetime(1969, 12, 31, 12) + timedelta(minutes=30 * n) for n in range(48)
    ]
    rows = [(n, list(range(9 + n % 2)), ts) for n, ts in enumerate(timestamps)]
    uploads = table(rows + rows[:3], f"{SETS}, seen timestamp_ntz")
    index_class = similarity.SimilarityIndex
    chunk_counts = []

    def index_spy(sets, threshold, **options):
        chunk_counts.append(sets.n_chunks)
        return index_class(sets, threshold, **options)

    monkeypatch.setattr(similarity, "SimilarityIndex", index_spy)
    pairs_in_window = [(a, b) for a in range(48) for b in range(48) if abs(a - b) <= 2]
    actual = similarity.similar_in_time(uploads, uploads, 0.85, "seen", 3600)
    assert_rows_equal(
        actual, [(a, b, 0.9 if (a - b) % 2 else 1.0) for a, b in pairs_in_window]
    )
    assert chunk_counts == [2]
