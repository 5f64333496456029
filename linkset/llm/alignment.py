"""Vectorized alignment of a text with many others by counting matching shingles per interval."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from linkset.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    counts_to_offsets,
    cumulative_count,
    concat_ranges,
    expand_counts,
)
from linkset.llm.windows import PassageRule

#: Thresholds are converted to fractions with at most this denominator to keep scoring exact.
_MAX_THRESHOLD_DENOMINATOR = 10_000


class Alignments(NamedTuple):
    """Aligned passages and their source spans, as half-open ranges of word offsets."""

    sequence: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    source_first: np.ndarray
    source_stop: np.ndarray
    similarity: np.ndarray


def align_passages(
    rule: PassageRule, source_positions: RaggedArray, *, any_gaps: bool = True
) -> Alignments:
    """Find similar passages, given the source position of each shingle of a text (-1 if absent).

    A run is a series of shingles that are consecutive in both texts, and a passage is a chain of
    runs in the same order in both. By default, only maximal passages are returned. If ``any_gaps``
    is false, return every passage with no more unmatched shingles than a passage of twice the
    minimum length may have. Each sequence in ``source_positions`` represents one pair of texts.
    """
    positions = source_positions.values
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (positions[1:] != positions[:-1] + 1) | (positions[:-1] < 0)
    is_boundary[source_positions.bounds] = True
    run_starts = np.flatnonzero((positions >= 0) & is_boundary[:-1])
    run_stops = np.flatnonzero((positions >= 0) & is_boundary[1:]) + 1
    sequence_ids = source_positions.owners(run_starts)
    cum_matches = counts_to_offsets(run_stops - run_starts)

    text_gaps = run_starts[1:] - run_stops[:-1]
    source_gaps = positions[run_starts[1:]] - positions[run_stops[:-1] - 1] - 1
    is_chain_break = (sequence_ids[1:] != sequence_ids[:-1]) | (source_gaps < 0)
    if any_gaps:
        first_run, last_run = _find_maximal_chains(
            rule, cum_matches, text_gaps + source_gaps, is_chain_break
        )
    else:
        first_run, last_run = _find_small_gap_chains(
            rule, len(run_starts), text_gaps, is_chain_break
        )
    start = run_starts[first_run]
    stop = run_stops[last_run]
    source_start = positions[start]
    source_stop = positions[stop - 1] + 1

    n_matches = cum_matches[last_run + 1] - cum_matches[first_run]
    similarity = n_matches / (stop - start + source_stop - source_start - n_matches)
    is_valid = (stop - start >= rule.min_shingles) & (similarity >= rule.threshold)
    offset = source_positions.bounds[sequence_ids[first_run]]
    trailing_words = rule.width - 1
    word_spans = (
        start - offset,
        stop - offset + trailing_words,
        source_start,
        source_stop + trailing_words,
    )
    return Alignments(
        *(
            column[is_valid]
            for column in (sequence_ids[first_run], *word_spans, similarity)
        )
    )


def _find_maximal_chains(
    rule: PassageRule,
    cum_matches: np.ndarray,
    gaps: np.ndarray,
    is_chain_break: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last run index of each maximal chain that meets the threshold.

    For a threshold of p/q, a matching shingle scores q - p and a gap shingle scores -p, so a chain
    meets the threshold if its score is non-negative. The penalty for a chain break exceeds the
    total score of all runs, so no chain spans one.
    """
    p, q = _threshold_as_fraction(rule).as_integer_ratio()
    cum_score = (q - p) * cum_matches
    cum_penalty = counts_to_offsets(
        np.where(is_chain_break, cum_score[-1] + 1, p * gaps)
    )[: len(cum_score) - 1]
    start_scores = cum_score[:-1] - cum_penalty
    end_scores = cum_score[1:] - cum_penalty
    last_run = (
        len(end_scores)
        - 1
        - np.maximum.accumulate(end_scores[::-1]).searchsorted(start_scores)
    )
    first_run = np.flatnonzero(np.diff(np.maximum.accumulate(last_run), prepend=-1))
    return first_run, last_run[first_run]


def _find_small_gap_chains(
    rule: PassageRule, n_runs: int, gaps: np.ndarray, is_chain_break: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last run index of each chain whose total gap is within the limit."""
    threshold = _threshold_as_fraction(rule)
    max_gap = int(2 * rule.min_shingles * (1 - threshold) / (1 + threshold))
    cum_gaps = counts_to_offsets(np.where(is_chain_break, max_gap + 1, gaps))[:n_runs]
    first_run, n_extra_runs = expand_counts(
        cum_gaps.searchsorted(cum_gaps + max_gap, "right") - np.arange(n_runs)
    )
    return first_run, first_run + n_extra_runs


def _threshold_as_fraction(rule: PassageRule) -> Fraction:
    return Fraction(rule.threshold).limit_denominator(_MAX_THRESHOLD_DENOMINATOR)


def disambiguate_repeats(sequences: RaggedArray) -> RaggedArray:
    """Make values unique per sequence, so a k-th occurrence only matches another k-th one."""
    keys = sequences.values + np.arange(len(sequences), dtype=np.uint64).repeat(
        sequences.lengths
    )
    sorted_keys = np.sort(keys)
    values = sequences.values.copy()
    candidates = approx_member_indices(
        keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    )
    values[candidates] += GOLDEN_GAMMA * cumulative_count(keys[candidates]).view(
        np.uint64
    )
    return RaggedArray(values, sequences.bounds)


def approx_member_indices(hashes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Return the indices of all hashes found in ``members``, with possible false positives."""
    bitmap = np.zeros(16 << len(members).bit_length(), bool)
    bitmap[members.view(np.int64) & len(bitmap) - 1] = True
    return np.flatnonzero(bitmap[hashes.view(np.int64) & len(bitmap) - 1])


class PositionalIndex:
    """An inverted index for looking up ``query_hashes`` in sequences without duplicate hashes."""

    def __init__(self, sequences: RaggedArray, query_hashes: np.ndarray):
        candidates = approx_member_indices(sequences.values, query_hashes)
        sequence_ids = sequences.owners(candidates)
        order = np.argsort(sequences.values[candidates])
        self._values = sequences.values[candidates[order]]
        self._n_sequences = len(sequences)
        self._owners = sequence_ids[order]
        self._places = (candidates - sequences.bounds[sequence_ids])[order]

    def holders(self, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the sequences that contain any of the values."""
        start, stop = (
            self._values.searchsorted(values, side) for side in ("left", "right")
        )
        return (
            np.bincount(
                self._owners[concat_ranges(start, stop - start)],
                None,
                self._n_sequences,
            )
            > 0
        )

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the position of each value (column) in each sequence (row), or -1 if absent."""
        start, stop = (
            self._values.searchsorted(values, side) for side in ("left", "right")
        )
        matches = concat_ranges(start, stop - start)
        columns = np.repeat(np.arange(len(start)), stop - start)
        positions = np.full((self._n_sequences, len(values)), -1, np.int32)
        positions[self._owners[matches], columns] = self._places[matches]
        return positions
