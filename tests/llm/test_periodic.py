"""Tests for periodic run detection, validated against a brute-force search over all periods."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkset.llm import RunRule, with_periodic_runs
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    collapsed,
    find_periodic_runs,
    get_executed_plan,
    generate_text,
)


class ReadCountingWords(list):
    """Word list that counts indexed reads and asserts that none looks ahead of the iterator."""

    n_reads = n_handed_out = 0

    def __getitem__(self, index):
        assert index < self.n_handed_out
        self.n_reads += 1
        return super().__getitem__(index)

    def __iter__(self):
        for self.n_handed_out, word in enumerate(super().__iter__(), 1):
            yield word


def make_nested_word(depth: int) -> str:
    previous, word = "b", "a"
    for _ in range(depth):
        previous, word = word, word * 4 + previous
    return word


@given(
    st.lists(
        st.tuples(st.text("ab", min_size=1, max_size=6), st.integers(1, 6)), max_size=8
    ),
    st.integers(1, 14),
    st.integers(3, 6),
)
@settings(deadline=None, max_examples=1_000)
def test_runs_match_brute_force(segments, min_words, min_repeats):
    words = "".join(pattern * n_repeats for pattern, n_repeats in segments)
    actual = RunRule(min_words, min_repeats).runs(words)
    assert sorted(actual) == sorted(find_periodic_runs(words, min_words, min_repeats))


def test_detects_shortest_run_of_each_period_at_any_offset():
    for period in range(1, 70):
        length = max(6, 4 * period)
        for start in range(300):
            words = [*range(-start, 0), *(pos % period for pos in range(length))]
            assert list(RunRule().runs(words)) == [(start, length, period)]


def test_detects_nested_runs():
    assert sorted(RunRule().runs(make_nested_word(5))) == sorted(
        find_periodic_runs(make_nested_word(5))
    )


@pytest.mark.parametrize(
    "text",
    [
        "a" * 30_000 + "b" + "a" * 30_000,
        make_nested_word(8),
        random.Random(1).choices("ab", k=60_000),
    ],
    ids=["drone", "nested", "noise"],
)
def test_detection_uses_logarithmic_reads_per_word_without_lookahead(text):
    words = ReadCountingWords(text)
    assert list(RunRule().runs(words))
    assert words.n_reads < 3 * len(words) * len(words).bit_length()


def test_preserves_edge_case_rows(table):
    texts = [
        None,
        "",
        " \n",
        "é é " * 6,
        "A a " * 3,
        "la\t" * 5,
        "x " + "a a a a a a b " * 4,
    ]
    rows = [(n, text, "x", 0) for n, text in enumerate(texts)] + [
        (None, "ha " * 9, "x", 0)
    ] * 2
    docs = table(rows, "doc_id long, text string, runs string, collapsed int")
    words = [
        [word.decode() for word in (row[1] or "").encode().split()] for row in rows
    ]
    expected = [
        (*row[:2], find_periodic_runs(w), collapsed(w)) for row, w in zip(rows, words)
    ]
    result = with_periodic_runs(docs)
    assert_rows_equal(
        [(*row[:2], [*map(tuple, row.runs)], row[3]) for row in result.collect()],
        expected,
    )
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    assert with_periodic_runs(docs.limit(0)).collect() == []


def test_detects_very_long_period(table):
    pattern = generate_text(1, 50_000)
    result = with_periodic_runs(
        table([("first " + f"{pattern} " * 4,)], "text string")
    ).first()
    assert (
        result.runs == [(1, 200_000, 50_000)] and result.collapsed == f"first {pattern}"
    )
