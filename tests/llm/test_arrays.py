"""Test array-based tokenization and n-grams against Python string operations."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkset.llm.arrays import WordHashes, to_code_points
from linkset.llm.spans import replace_spans
from tests.llm.corpus import get_shingles, tokenize

TEXTS = st.lists(st.text("aAbÉé\x00\xa0𝄞 \t\n\r", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_and_spans_match_reference_tokenizer(texts):
    word_hashes = WordHashes(pa.array(["not part of the slice", *texts])[1:])
    expected = [word for text in texts for word in tokenize(text)]
    pairs = set(zip(expected, word_hashes.values.tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(word_hashes.values.tolist()))
    for text, starts, ends in zip(texts, *word_hashes.spans):
        assert list(zip(starts, ends)) == [
            m.span() for m in re.finditer(r"[^ \t\n\r]+", text)
        ]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hash_sets = [
        set(row) for row in WordHashes(pa.array(texts)).grams(width).distinct()
    ]
    shingle_sets = [get_shingles(text, width) for text in texts]
    for hashes, shingles in zip(hash_sets, shingle_sets, strict=True):
        assert [len(hashes & other) for other in hash_sets] == [
            len(shingles & other) for other in shingle_sets
        ]


def test_converts_characters_to_code_points():
    assert [row.tolist() for row in to_code_points(pa.array(["é𝄞", ""]))] == [
        [233, 119070, 32],
        [32],
    ]


def test_adjacent_or_overlapping_spans_are_replaced_once():
    assert (
        replace_spans("0123456789", [(7, 9), (0, 2), (1, 3), (3, 4), (7, 8)], "*")
        == "*456*9"
    )
    assert replace_spans("kept", []) == "kept"
