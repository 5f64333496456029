"""Tests for duplicate passage detection and removal, validated against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from linkset.llm import (
    PassageRule,
    remove_repeated_passages,
    repeated_passages,
    variants,
)
from linkset.llm.alignment import align_passages
from linkset.llm.arrays import RaggedArray
from linkset.llm.windows import CartesianForest
from tests.comparison import assert_rows_equal
from tests.conftest import TIGHT_LIMITS
from tests.llm.corpus import (
    jaccard,
    generate_text,
    replace_words,
    get_shingles,
    tokenize,
)

DOCS = "doc_id long, text string"


def find_exact_duplicate_spans(
    docs: list[tuple], n_words: int
) -> list[tuple[int, int, int]]:
    """Return ``(doc_id, start, end)`` for each word n-gram also in a document with a smaller id."""
    first_doc_by_ngram, duplicates = {}, []
    for doc_id, text in sorted(docs):
        words = tokenize(text)
        spans = [m.span() for m in re.finditer(r"\S+", text, re.ASCII)]
        for i in range(len(words) - n_words + 1):
            if (
                first_doc_by_ngram.setdefault(
                    hash(tuple(words[i : i + n_words])), doc_id
                )
                < doc_id
            ):
                duplicates.append((doc_id, spans[i][0], spans[i + n_words - 1][1]))
    return duplicates


def assert_covered(expected_spans: list[tuple], passages: list) -> None:
    assert expected_spans
    for doc_id, start, end in expected_spans:
        assert any(
            p.doc_id == doc_id and p.start <= start and end <= p.end for p in passages
        )


@given(st.lists(st.integers(0, 9), max_size=60), st.integers(0, 60), st.integers(1, 8))
@settings(deadline=None)
def test_compact_windows_yield_min_hash_of_every_passage(values, split, length):
    split = min(split, len(values))
    ranges = (0, split), (split, len(values))
    texts = RaggedArray(
        np.array(values, np.uint64) << 32, np.array([0, split, len(values)])
    )
    windows = CartesianForest(texts, np.ones(2, bool), length).windows(texts.values)
    actual = [
        (s, values[min_pos])
        for first, min_pos, last in windows.T
        for s in range(first, last + 1)
    ]
    starts = [s for left, right in ranges for s in range(left, right - length + 1)]
    assert actual == [(s, min(values[s : s + length])) for s in starts]


def test_detects_near_duplicates_and_ignores_dissimilar_or_short_passages(table):
    passage = generate_text(0, 160)
    injected = [
        passage,
        replace_words(passage, [40, 80, 120]),
        replace_words(passage, range(7, 160, 15)),
        " ".join(passage.split()[:49]),
        "\n".join(passage.upper().replace("É", "é").split()[:50]),
    ]
    docs = [
        (i, f"{generate_text(10 + i, 70)} {p} {generate_text(20 + i, 70)}")
        for i, p in enumerate(injected)
    ]
    passages = sorted(repeated_passages(table(docs, DOCS)).collect())
    assert [(p.doc_id, p.source_id) for p in passages] == [(1, 0), (4, 0)]
    for p in passages:
        duplicate = docs[p.doc_id][1][p.start : p.end]
        source = docs[0][1][p.source_start : p.source_end]
        assert duplicate == injected[p.doc_id]
        assert p.similarity == pytest.approx(
            jaccard(get_shingles(duplicate, 5), get_shingles(source, 5))
        )


def find_near_duplicate_spans(docs: list[tuple]) -> list[tuple[int, int, int]]:
    """Return ``(doc_id, start, end)`` for each full-text near-duplicate of an earlier document."""
    shingles = {doc_id: get_shingles(text, 5) for doc_id, text in docs}
    return [
        (doc_id, 0, len(text))
        for doc_id, text in docs
        if any(
            i < doc_id and 5 * jaccard(shingles[i], shingles[doc_id]) >= 4
            for i in shingles
        )
    ]


def test_detects_near_duplicates_among_many_template_variants(table, configure):
    rng = random.Random(1)
    template = generate_text(0, 60)
    docs = [
        (i, replace_words(template, [rng.randrange(15, 45)], i)) for i in range(200)
    ]
    passages = repeated_passages(table(docs, DOCS)).collect()
    assert_covered(find_near_duplicate_spans(docs), passages)
    for p in passages:
        duplicate = get_shingles(docs[p.doc_id][1][p.start : p.end], 5)
        source = get_shingles(docs[p.source_id][1][p.source_start : p.source_end], 5)
        assert p.source_id < p.doc_id and 0.8 <= p.similarity == pytest.approx(
            jaccard(duplicate, source)
        )
    configure(TIGHT_LIMITS)
    assert sorted(repeated_passages(table(docs, DOCS)).collect()) == sorted(passages)


def make_six_edit_variants(n: int, n_new_words: int) -> list[tuple[int, str]]:
    rng = random.Random(2)
    template = generate_text(0, 200)
    edits = [(rng.sample(range(200), 6), rng.randrange(n_new_words)) for _ in range(n)]
    return [(i, replace_words(template, *edit)) for i, edit in enumerate(edits)]


def find_near_duplicate_windows(docs: list[tuple]) -> set[tuple[int, int]]:
    """Return ``(doc_id, start)`` for each word in a near-duplicate 50-word window.

    Each window is compared with the window at the same position in every earlier document.
    """
    words = np.array([text.split() for _, text in docs])
    duplicate_words = set()
    for doc_id, text in docs:
        shingle_matches = sliding_window_view(
            words[:doc_id] == words[doc_id], 5, axis=1
        ).all(axis=2)
        windows = sliding_window_view(shingle_matches, 46, axis=1)
        is_similar = windows[..., 0] & windows[..., -1] & (windows.sum(axis=2) >= 41)
        starts = [word.start() for word in re.finditer(r"\S+", text)]
        for first in np.flatnonzero(is_similar.any(axis=0)):
            duplicate_words |= {(doc_id, start) for start in starts[first : first + 50]}
    return duplicate_words


def test_covers_near_duplicate_words_across_all_generations(table):
    docs = make_six_edit_variants(400, n_new_words=3)
    passages = repeated_passages(table(docs, DOCS)).collect()
    covered = {(p.doc_id, start) for p in passages for start in range(p.start, p.end)}
    expected = find_near_duplicate_windows(docs)
    assert len(expected & covered) >= 0.99 * len(expected) > 0
    for p in passages:
        duplicate = get_shingles(docs[p.doc_id][1][p.start : p.end], 5)
        source = get_shingles(docs[p.source_id][1][p.source_start : p.source_end], 5)
        assert p.source_id < p.doc_id and 5 * jaccard(duplicate, source) >= 4


def test_comparison_count_scales_near_linearly_with_variant_count(table, monkeypatch):
    make_tiles, pair_counts = variants._tiles, []

    def spy_on_tiles(*args):
        tiles = make_tiles(*args)
        pair_counts[-1] += (
            tiles.selectExpr("sum(size(owns) * size(sources))").first()[0] or 0
        )
        return tiles

    monkeypatch.setattr(variants, "_tiles", spy_on_tiles)
    for n in (500, 2_000):
        pair_counts.append(0)
        repeated_passages(table(make_six_edit_variants(n, n_new_words=10**9), DOCS))
    assert 0 < pair_counts[1] < 6 * pair_counts[0]


@given(st.lists(st.integers(-1, 14), max_size=14), st.integers(0, 14))
@settings(deadline=None, max_examples=300)
def test_aligned_passages_report_correct_jaccard_similarity(values, split):
    positions = np.array(
        [i if value > 4 else value for i, value in enumerate(values)], np.int64
    )
    pairs = RaggedArray(
        positions, np.array([0, min(split, len(positions)), len(positions)])
    )
    rule = PassageRule(min_words=4, width=1, threshold=0.6)
    alignments = align_passages(rule, pairs)
    for pair, start, stop, source_start, source_stop, similarity in zip(*alignments):
        shared = set(pairs[pair][start:stop]) & set(range(source_start, source_stop))
        union_size = stop - start + source_stop - source_start - len(shared)
        assert stop - start >= 4 and 0.6 <= similarity == len(shared) / union_size


@given(
    st.lists(st.integers(-1, 14), max_size=40), st.sampled_from([0.3, 0.6, 0.8, 1.0])
)
@settings(deadline=None, max_examples=500)
def test_aligned_passages_are_maximal_similar_intervals(values, threshold):
    positions = [i + i // 9 if value > 2 else value for i, value in enumerate(values)]
    similar = set()
    for start, stop in combinations(range(len(positions) + 1), 2):
        shared = [pos for pos in positions[start:stop] if pos >= 0]
        if stop - start >= 4 and min(positions[start], positions[stop - 1]) >= 0:
            union_size = stop - start + shared[-1] + 1 - shared[0] - len(shared)
            if shared == sorted(set(shared)) and len(shared) / union_size >= threshold:
                similar.add((start, stop))
    maximal = [
        (a, b) for a, b in similar if sum(c <= a and b <= d for c, d in similar) == 1
    ]
    rule = PassageRule(min_words=4, width=1, threshold=threshold)
    alignments = align_passages(
        rule,
        RaggedArray(np.array(positions * 2, np.int64), np.arange(3) * len(positions)),
    )
    assert list(zip(alignments.first, alignments.stop)) == sorted(maximal) * 2


def test_match_extends_across_heavily_edited_region(table):
    template = generate_text(0, 240)
    edits = [range(i, 240, 20) for i in range(20)] + [(7, 14, 21, 28)] * 3
    docs = [
        (i, replace_words(template, positions, i)) for i, positions in enumerate(edits)
    ]
    assert [doc_id for doc_id, _, _ in find_near_duplicate_spans(docs)] == [21, 22]
    # The first 50 words are far below the similarity threshold, so reliable detection needs more bands.
    passages = repeated_passages(table(docs, DOCS), PassageRule(bands=16)).collect()
    assert_covered(find_near_duplicate_spans(docs), passages)


def test_exhaustive_search_improves_coverage_of_heavily_edited_variants(table):
    docs = table(make_six_edit_variants(120, n_new_words=3), DOCS)

    def get_covered_offsets(rule: PassageRule) -> set[tuple[int, int]]:
        passages = repeated_passages(docs, rule).collect()
        return {
            (p.doc_id, offset) for p in passages for offset in range(p.start, p.end)
        }

    default = get_covered_offsets(PassageRule())
    exhaustive = get_covered_offsets(PassageRule(exhaustive=True))
    assert 0.9 * len(exhaustive) <= len(default) < len(exhaustive)


def test_detects_variant_similar_only_at_document_level(table):
    template = generate_text(0, 100)
    edits = [range(i, 100, 20) for i in range(20)] + [(47, 51)] * 3
    docs = [
        (i, replace_words(template, positions, i)) for i, positions in enumerate(edits)
    ]
    assert_covered(
        find_near_duplicate_spans(docs), repeated_passages(table(docs, DOCS)).collect()
    )


def test_detects_all_exact_duplicates_with_frequent_signatures(table, tight_limits):
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices("abcd", k=60))) for i in range(60)]
    docs += [
        (i, f"{generate_text(i, 9)} {generate_text(0, 12)}") for i in range(60, 100)
    ]
    rule = PassageRule(min_words=8, width=2, bands=2)
    passages = repeated_passages(table(docs, DOCS).repartition(5), rule).collect()
    assert_covered(find_exact_duplicate_spans(docs, 8), passages)
    assert all(p.source_id < p.doc_id and p.similarity >= 0.8 for p in passages)


def test_detects_all_exact_duplicates_in_sample_corpus(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet").select(
        "doc_id", "text"
    )
    assert_covered(
        find_exact_duplicate_spans(docs.collect(), 50),
        repeated_passages(docs).collect(),
    )


def test_removal_preserves_first_occurrences_and_edge_case_rows(table):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    repetitive_text = "la " * 5_000
    unchanged = [
        (1, passage),
        (1, passage),
        (2, None),
        (3, ""),
        (None, passage),
        (4, repetitive_text),
    ]
    rows = [
        *unchanged,
        (5, f"{long_text} {passage}!é {passage} é"),
        (6, passage),
        (6, "other"),
    ]
    docs = table(
        [(*row, 7, "x") for row in rows], f"{DOCS}, version int, passages string"
    )
    last_word = passage.split()[-1]
    expected = [(*row, 7, 0) for row in unchanged]
    expected += [
        (5, f"{long_text}  {last_word}!é  é", 7, 2),
        (6, "", 7, 1),
        (6, "other", 7, 0),
    ]
    result = remove_repeated_passages(docs)
    assert_rows_equal(
        result.selectExpr("doc_id", "text", "version", "size(passages)"), expected
    )


def test_removal_handles_empty_input(table):
    assert remove_repeated_passages(table([], DOCS)).collect() == []
