"""NumPy helpers for work inside a task, and the characters, words and n-grams of many texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: 2**64 divided by the golden ratio, an odd number.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))

# Texts are worked on in slices of about this size, whose arrays stay in the processor's cache.
_SLICE_BYTES = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the output function of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of these lengths: its run and its place in the run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after the other."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def cumulative_count(values: np.ndarray) -> np.ndarray:
    """For each value, how often it has occurred before."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    before = np.empty(len(values), np.int64)
    before[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered)
    return before


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than ``limit`` without their last element."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(weights)]))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slices of whole texts, so that memory grows with the longest text and not with the batch."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)


class RaggedArray:
    """Many sequences of numbers in one array. Sequence ``i`` lies between two ``bounds``."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values, self.bounds = values, bounds
        self.lengths = np.diff(bounds)

    @staticmethod
    def from_binary(column: pa.Array, dtype: np.typing.DTypeLike) -> RaggedArray:
        """The numbers packed in each value of a binary or string column without nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]].view(dtype)
        return RaggedArray(values, (ends - ends[0]) // values.itemsize)

    @staticmethod
    def from_lists(column: pa.Array) -> RaggedArray:
        """The numbers in each value of a list column without nulls."""
        return RaggedArray(
            column.flatten().to_numpy(),
            counts_to_offsets(column.value_lengths().to_numpy()),
        )

    @staticmethod
    def from_rows(matrix: np.ndarray) -> RaggedArray:
        """The rows of a matrix."""
        return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The sequence that each position of ``values`` belongs to."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def grams(self, width: int) -> RaggedArray:
        """A hash of every ``width`` consecutive values.

        A shorter sequence has one gram, the whole of it, and an empty one has none.
        """
        counts = np.maximum(self.lengths - width + 1, self.lengths > 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        bounds = counts_to_offsets(counts)
        ends = np.minimum(starts + width, np.repeat(self.bounds[1:], counts))
        sums, inverse_powers = self._polynomial
        return RaggedArray(
            mix64((sums[ends] - sums[starts]) * inverse_powers[starts]), bounds
        )

    def distinct(self) -> RaggedArray:
        """Each sequence sorted and without repeats."""
        ordered = RaggedArray(self.values.copy(), self.bounds)
        for sequence in ordered:
            sequence.sort()
        is_new = np.ones(len(self.values) + 1, bool)
        is_new[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_new[self.bounds] = True
        kept = np.flatnonzero(is_new[:-1])
        return RaggedArray(ordered.values[kept], np.searchsorted(kept, self.bounds))

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce, per sequence, an array that is laid out like this one. Empty ones give 0."""
        result = np.zeros(len(self), values.dtype)
        filled = self.lengths > 0
        result[filled] = operation.reduceat(values, self.bounds[:-1][filled])
        return result

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of a polynomial hash, and the factors that shift a stretch to the start."""
        size = len(self.values)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.values * np.cumprod(np.full(size, GOLDEN_GAMMA)), out=sums[1:])
        return sums, np.cumprod(np.full(size, _GOLDEN_GAMMA_INVERSE))


class WordHashes(RaggedArray):
    """A 64-bit hash of every word of some texts. Words are separated by ASCII white space."""

    def __init__(self, texts: pa.Array, *, lower_case: bool = True):
        self._bytes = RaggedArray.from_binary(_append_space(texts), np.uint8)
        data = self._bytes.values
        if lower_case:
            data = data | (data - ord("A") < 26) * np.uint8(32)
        is_blank = (data == ord(" ")) | (data - ord("\t") < 5)
        self._starts, self._ends = (
            np.flatnonzero(np.diff(is_blank, prepend=True)).reshape(-1, 2).T
        )
        hashes = _hash_ranges(data, self._starts, self._ends)
        super().__init__(hashes, np.searchsorted(self._starts, self._bytes.bounds))

    def spelt(self, positions: np.ndarray) -> list[str]:
        """The words at these positions, as they stand in the texts."""
        data = self._bytes.values.tobytes()
        extents = zip(self._starts[positions].tolist(), self._ends[positions].tolist())
        return [data[start:end].decode() for start, end in extents]

    @cached_property
    def spans(self) -> tuple[RaggedArray, RaggedArray]:
        """Where each word starts and ends in its text, in code points."""
        continuations = np.flatnonzero(self._bytes.values >> 6 == 2)

        def code_points(offsets: np.ndarray) -> np.ndarray:
            return offsets - np.searchsorted(continuations, offsets)

        before = np.repeat(code_points(self._bytes.bounds[:-1]), self.lengths)
        starts = code_points(self._starts) - before
        ends = code_points(self._ends) - before
        return RaggedArray(starts, self.bounds), RaggedArray(ends, self.bounds)


def to_code_points(texts: pa.Array) -> RaggedArray:
    """The code points of each text, followed by a blank."""
    encoded = RaggedArray.from_binary(_append_space(texts), np.uint8).values.tobytes()
    points = np.frombuffer(encoded.decode().encode("utf-32-le"), "<u4")
    return RaggedArray(points, counts_to_offsets(pc.utf8_length(texts).to_numpy() + 1))


def _append_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty ranges of bytes, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data), "<u8", padded, strides=1)
    counts = (ends - starts + 7) // 8
    owner, place = expand_counts(counts)
    at = starts[owner] + 8 * place
    left = (ends[owner] - at).view(np.uint64)
    chunks = eight_from[at] << 8 * (8 - np.minimum(left, 8))
    return np.add.reduceat(
        mix64(chunks + GOLDEN_GAMMA * left), counts_to_offsets(counts)[:-1]
    )
