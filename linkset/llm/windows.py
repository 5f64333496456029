"""Compact windows: the passages of a text, grouped by their MinHash signature.

A text of n shingles has about n passages of a given length, but few distinct min-hashes. In the
Cartesian tree over the shingle hashes, each node is the minimum hash of all passages that contain
it and lie within its subtree, so one *compact window* represents them all (Peng, Wang and Deng,
*Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation*, SIGMOD
2023). An interval join of the windows of several hash functions gives the passages that agree on
all of them. Similar passages are likely to share such a signature, and unrelated ones are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from linkset.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    WordHashes,
    mix64,
    cumulative_count,
)

#: Parallel arrays of each window's signature and the first and last word its passages cover.
Windows = tuple[np.ndarray, np.ndarray, np.ndarray]

_HIGH_BITS_MASK = np.uint64(2**64 - 2**32)
_PERMUTATION_MULTIPLIER = np.uint32(GOLDEN_GAMMA >> 32)
_INVERSE_MULTIPLIER = np.uint32(pow(int(_PERMUTATION_MULTIPLIER), -1, 2**32))


class ShingleHashes(NamedTuple):
    """The hashes of a text segment's shingles and of its minimum-length passages."""

    shingles: np.ndarray
    passages: np.ndarray


class Match(NamedTuple):
    """A passage and its source, each as a half-open range of word indices."""

    first: int
    stop: int
    source_first: int
    source_stop: int
    similarity: float


@dataclass(frozen=True)
class PassageRule:
    """Match criteria and search settings for duplicate passages.

    A passage has at least ``min_words`` words, and its multiset of ``width``-word shingles has a
    Jaccard similarity of at least ``threshold`` with that of its source. Two passages are compared
    if they agree on all ``band_hashes`` min-hashes in any of the ``bands`` LSH bands.

    When a passage has many variants, the search starts from lightly edited regions that have no
    source yet, then extends each match across any number of edits. With ``exhaustive``, heavily
    edited regions are searched too. Those searches mostly fail, so their cost is roughly quadratic
    in the number of variants.
    """

    min_words: int = 50
    width: int = 5
    threshold: float = 0.8
    bands: int = 4
    band_hashes: int = 2
    exhaustive: bool = False

    def __post_init__(self) -> None:
        if not (1 <= self.width <= self.min_words and 0 < self.threshold <= 1):
            raise ValueError("width must lie in [1, min_words] and threshold in (0, 1]")
        if min(self.bands, self.band_hashes) < 1:
            raise ValueError("bands and band_hashes must be at least 1")

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.width + 1

    @property
    def windows_per_word(self) -> float:
        """Estimated number of windows per word of a long text, summed over all bands."""
        return self.bands * min(1, 2 * self.band_hashes / (self.min_shingles + 1))

    def windows(self, words: RaggedArray) -> Iterator[Windows]:
        """Yield the windows of each band. Every minimum-length passage is in one window per band."""
        shingles = words.grams(self.width)
        forest = CartesianForest(
            shingles, words.lengths >= self.min_words, self.min_shingles
        )
        for band in range(self.bands):
            seeds = (
                np.arange(self.band_hashes, dtype=np.uint64)
                + band * self.band_hashes
                + 1
            )
            trees = [
                forest.windows(shingles.values * multiplier)
                for multiplier in mix64(seeds) | 1
            ]
            first, last = (
                _sorted_unique([tree[row] for tree in trees]) for row in (0, 2)
            )
            signature = np.full(len(first), band, np.uint64)
            for starts, centres, _ in trees:
                centre = centres[np.searchsorted(starts, first, "right") - 1]
                signature = mix64(signature + shingles.values[centre])
            shift = (words.bounds - shingles.bounds)[shingles.owners(first)]
            yield signature, first + shift, last + shift + self.min_words - 1

    def verify(
        self, query: ShingleHashes, source: ShingleHashes
    ) -> tuple[list[Match], np.ndarray | bool]:
        """Return a segment's duplicate passages and a mask of its verbatim minimum-length passages."""
        if np.array_equal(query.shingles, source.shingles):
            n_words = len(query.shingles) + self.width - 1
            return [Match(0, n_words, 0, n_words, 1.0)], True
        n_shared = np.count_nonzero(
            _find_first_indices(query.shingles, source.shingles) >= 0
        )
        if n_shared < self.threshold * self.min_shingles:
            return [], False
        source_indices = _find_first_indices(query.passages, source.passages)
        is_verbatim, matches = source_indices >= 0, []
        run_bounds = np.flatnonzero(np.diff(is_verbatim, prepend=False, append=False))
        for start, stop in run_bounds.reshape(-1, 2).tolist():
            source_range = (
                source_indices[start:stop].min(),
                source_indices[start:stop].max() + self.min_words,
            )
            matches.append(Match(start, stop - 1 + self.min_words, *source_range, 1.0))
        if not is_verbatim.all():
            matches += self._similar_passages(query.shingles, source.shingles)
        return matches, is_verbatim

    def _similar_passages(
        self, shingles: np.ndarray, source: np.ndarray
    ) -> Iterator[Match]:
        """Treat all shared shingles as one passage, splitting at the widest gap while below the threshold."""
        disambiguated = (
            hashes + GOLDEN_GAMMA * cumulative_count(hashes).view(np.uint64)
            for hashes in (shingles, source)
        )
        source_indices = _find_first_indices(*disambiguated)
        stack = [np.flatnonzero(source_indices >= 0)]
        while stack:
            query_pos = stack.pop()
            if (
                len(query_pos) < self.threshold * self.min_shingles
                or np.ptp(query_pos) + 1 < self.min_shingles
            ):
                continue
            source_pos = source_indices[query_pos]
            similarity = len(query_pos) / (
                np.ptp(query_pos) + np.ptp(source_pos) + 2 - len(query_pos)
            )
            if similarity >= self.threshold:
                bounds = (
                    query_pos[0],
                    query_pos[-1] + self.width,
                    source_pos.min(),
                    source_pos.max() + self.width,
                )
                yield Match(*bounds, similarity)
            else:
                # Break ties in favour of the most central gap to keep the recursion shallow.
                centre_distance = np.abs(np.linspace(-0.5, 0.5, len(query_pos) - 1))
                widest_gap = np.argmax(
                    np.diff(query_pos) + np.abs(np.diff(source_pos)) - centre_distance
                )
                stack += np.split(query_pos, [widest_gap + 1])


class Excerpts:
    """Shingle and minimum-length passage hashes for excerpts starting at ``offsets`` in their texts."""

    def __init__(self, excerpts: pa.Array, offsets: pa.Array, rule: PassageRule):
        self.words = WordHashes(excerpts)
        self._offsets = offsets.to_numpy()
        self._rule = rule
        self.shingles = self.words.grams(rule.width)

    @cached_property
    def passages(self) -> RaggedArray:
        return self.words.grams(self._rule.min_words)

    def grams(self, excerpt_idx: int) -> ShingleHashes:
        return ShingleHashes(self.shingles[excerpt_idx], self.passages[excerpt_idx])

    def span(
        self, excerpt_idx: ArrayLike, first: ArrayLike, stop: ArrayLike
    ) -> tuple[ArrayLike, ...]:
        """Convert an excerpt's word range to start and end code point offsets in the full text."""
        (starts, ends), word_offset = self.words.spans, self.words.bounds[excerpt_idx]
        char_offset = self._offsets[excerpt_idx]
        return (
            char_offset + starts.values[word_offset + first],
            char_offset + ends.values[word_offset + stop - 1],
        )


class CartesianForest:
    """Cartesian trees of the texts selected by ``mask``, down to subtrees of ``length`` shingles.

    All trees are built together, one level at a time. Only the high 32 bits of a hash are compared.
    Ties are broken by the permuted position in the text, so trees of repetitive texts stay shallow.
    """

    def __init__(self, texts: RaggedArray, mask: np.ndarray, length: int):
        self._length = length
        self._roots = np.column_stack([texts.bounds[:-1], texts.bounds[1:]])[mask]
        self._text_start = np.repeat(texts.bounds[:-1], texts.lengths)
        self._ties = _permute_low_bits(
            np.arange(len(self._text_start)) - self._text_start, _PERMUTATION_MULTIPLIER
        )

    def windows(self, hashes: np.ndarray) -> np.ndarray:
        """Return the sorted compact windows for one hash function as rows ``first, centre, last``.

        Every minimum-length passage starting in ``[first, last]`` has its minimum hash at ``centre``.
        """
        keys = np.zeros(len(hashes) + 1, np.uint64)
        np.bitwise_or(hashes & _HIGH_BITS_MASK, self._ties, out=keys[:-1])
        levels = [np.empty((0, 4), np.int64)]
        ranges = self._roots
        while len(
            ranges := ranges.compress(
                ranges[:, 1] - ranges[:, 0] >= self._length, axis=0
            )
        ):
            min_keys = np.minimum.reduceat(keys[: ranges[-1, 1] + 1], ranges.ravel())[
                ::2
            ]
            # A node is stored as the two ranges on either side of its centre.
            nodes = ranges.repeat(2, axis=1)
            nodes[:, 1] = self._text_start[ranges[:, 0]] + _permute_low_bits(
                min_keys, _INVERSE_MULTIPLIER
            )
            nodes[:, 2] = nodes[:, 1] + 1
            levels.append(nodes)
            ranges = nodes.reshape(-1, 2)
        left, centre, _, right = np.vstack(levels).T
        first = np.maximum(left, centre - self._length + 1)
        return np.sort([first, centre, np.minimum(centre, right - self._length)])


def _permute_low_bits(values: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    """Apply a bijective hash to each value's low 32 bits. The inverse multiplier reverses it."""
    values = values.astype(np.uint32) * multiplier
    return (values ^ (values >> 16)) * multiplier


def _sorted_unique(positions: list[np.ndarray]) -> np.ndarray:
    sorted_positions = np.sort(np.concatenate(positions))
    return sorted_positions[np.diff(sorted_positions, prepend=-1) > 0]


def _find_first_indices(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``reference``, or -1 if it is absent."""
    order = np.argsort(reference, kind="stable")
    indices = order[
        np.minimum(np.searchsorted(reference, values, sorter=order), len(order) - 1)
    ]
    return np.where(reference[indices] == values, indices, -1)
