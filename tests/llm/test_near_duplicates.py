"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from linkset.llm import confirmation, drop_near_duplicates, near_duplicate_groups
from linkset.llm.arrays import RaggedArray
from linkset.llm.chosen_path import ChosenPathForest, compute_minhash_sketches
from linkset.session import TILE_ROWS
from tests.comparison import assert_rows_equal
from tests.conftest import TIGHT_LIMITS
from tests.llm.corpus import near_groups, generate_text, replace_words

DOCS = "doc_id long, text string"


def test_forest_meets_target_recall_for_pairs_at_threshold():
    n_pairs = 3_000
    tokens = np.random.default_rng(1).integers(
        2**64, size=(n_pairs, 100), dtype=np.uint64
    )
    pairs = np.stack([tokens[:, :90], tokens[:, 10:]], axis=1)
    sketches = compute_minhash_sketches(
        RaggedArray(pairs.ravel(), np.arange(0, pairs.size + 1, 90))
    )
    batch = pa.record_batch(
        {"set_id": range(2 * n_pairs), "sketch": [*map(bytes, sketches)]}
    )
    memberships = pa.Table.from_batches(
        ChosenPathForest(0.8, 0.999, 250).plant([batch])
    )
    ids_per_node = (
        memberships.group_by("node")
        .aggregate([("set_id", "list")])["set_id_list"]
        .to_pylist()
    )
    candidates = {tuple(sorted(ids)) for ids in ids_per_node if len(ids) > 1}
    assert (
        len(candidates & {(2 * i, 2 * i + 1) for i in range(n_pairs)})
        >= 0.999 * n_pairs
    )
    assert len(candidates) <= 1.01 * n_pairs


def test_threshold_is_inclusive_and_grouping_is_transitive(table):
    words = generate_text(1, 140).split()
    docs = [(9, words[:101]), (5, words[:81]), (7, words[:126]), (3, words[:64])]
    docs = [(doc_id, " ".join(prefix)) for doc_id, prefix in docs]
    docs += [
        (20, "Word"),
        (21, " wORD\n"),
        (22, "É"),
        (23, "é"),
        (24, ""),
        (25, " "),
        (26, None),
    ]
    expected = near_groups(docs, 2)
    assert [row[2] for row in expected] == [5, 5, 5, 3, 20, 20, 22, 23, 24, 25, 26]
    assert_rows_equal(near_duplicate_groups(table(docs, DOCS), width=2), expected)


@pytest.mark.parametrize(
    "limits", [{}, TIGHT_LIMITS], ids=["within a task", "across tasks"]
)
def test_dense_clusters_templates_and_chains_match_reference(table, configure, limits):
    configure(limits)
    rng = random.Random(3)
    chain_words = generate_text(4, 900).split()
    texts = [
        replace_words(generate_text(1, 120), rng.sample(range(120), i % 9), i)
        for i in range(70)
    ]
    # Pairs just outside the dense cluster, whose members match only each other.
    texts += [
        replace_words(generate_text(1, 120), range(i // 2, 120, 13), i // 2) + f" {i}"
        for i in range(16)
    ]
    texts += [
        f"{generate_text(2, 50)} {generate_text(100 + i // 2, 25)} {i}"
        for i in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 800, 8)]
    texts += [generate_text(3, 30)] * 40
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    groups_df = near_duplicate_groups(table(docs, DOCS), width=2, leaf_size=8)
    assert_rows_equal(groups_df, near_groups(docs, 2))


def test_shuffle_size_scales_linearly_on_templated_pages_without_missing_matches(
    table, configure, monkeypatch
):
    configure({TILE_ROWS.key: 16})
    original_links_within = confirmation._links_within
    shuffled_counts = []

    def spy_links_within(sets_df, *args, **kwargs):
        shuffled_counts[-1] += sets_df.count()
        return original_links_within(sets_df, *args, **kwargs)

    monkeypatch.setattr(confirmation, "_links_within", spy_links_within)
    for n_docs in (200, 800):
        # The template gives any two pages a similarity of 0.75. One page in ten shares just
        # enough of its suffix with another page to reach the threshold.
        suffixes = [generate_text(i, 30) for i in range(1, n_docs + 1)]
        suffixes[::10] = [
            replace_words(suffix, range(7, 30), i)
            for i, suffix in enumerate(suffixes[1::10])
        ]
        docs = [
            (i, f"{generate_text(0, 181)} {suffix}")
            for i, suffix in enumerate(suffixes)
        ]
        shuffled_counts.append(0)
        expected = near_groups(docs, 2)
        assert sum(not kept for *_, kept in expected) == n_docs // 10
        assert_rows_equal(
            near_duplicate_groups(table(docs, DOCS), width=2, leaf_size=16), expected
        )
    assert shuffled_counts[1] < 5 * shuffled_counts[0]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(table):
    text = generate_text(1, 80_000)
    retained_rows = [
        (1, text),
        (1, "another text"),
        (3, None),
        (4, None),
        (None, text),
        (None, text),
    ]
    rows = [
        (*row, "x", 0.5)
        for row in [*retained_rows, (1, text), (2, replace_words(text, [5])), (3, None)]
    ]
    docs_df = table(rows, f"{DOCS}, kept string, row double")
    assert_rows_equal(
        drop_near_duplicates(docs_df), [(*row, "x", 0.5) for row in retained_rows]
    )


def test_empty_input_produces_no_groups(table):
    assert near_duplicate_groups(table([], DOCS)).collect() == []


@pytest.mark.parametrize("options", [{"width": 0}, {"threshold": 0}, {"recall": 1}])
def test_invalid_options_raise(table, options):
    with pytest.raises(ValueError):
        near_duplicate_groups(table([], DOCS), **options)
