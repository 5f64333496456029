"""Partition a vector space from a sample and train a classifier to route vectors to partitions.

Based on Dong, Indyk, Razenshteyn and Wagner, *Learning Space Partitions for Nearest Neighbor
Search* (ICLR 2020): the sample's k-NN graph is split into balanced partitions with a small edge
cut, and a small neural network learns to predict which partitions hold a vector's neighbours.
"""

from __future__ import annotations

import io
from dataclasses import astuple, dataclass
from typing import Self

import numpy as np

from linkset.llm.arrays import cumulative_count, softmax

_NUM_GRAPH_NEIGHBOURS = 16
_SMOOTHING_STEPS = 40
_EXCHANGE_PASSES = 12
_ROWS_PER_CHUNK = 256

_HIDDEN_UNITS = 256
_TRAINING_STEPS = 600
_TRAINING_BATCH_SIZE = 256
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that scores every partition for a unit vector."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def n_partitions(self) -> int:
        return len(self.output_bias)

    def chances(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Predict the fraction of a vector's neighbours in each partition, one row per vector."""
        activations = np.maximum(unit_vectors @ self.hidden + self.hidden_bias, 0)
        return softmax(activations @ self.output + self.output_bias)

    def to_bytes(self) -> bytes:
        """Serialize the weights for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, *astuple(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a router from the output of :meth:`to_bytes`."""
        return cls(*np.load(io.BytesIO(data)).values())


def train_router(unit_vectors: np.ndarray, n_levels: int, seed: int) -> Router:
    """Train a router with ``2 ** n_levels`` partitions on a sample of unit vectors."""
    rng = np.random.default_rng(seed)
    unit_vectors = unit_vectors.astype(np.float32)
    neighbours = build_knn_graph(
        unit_vectors, min(_NUM_GRAPH_NEIGHBOURS, len(unit_vectors))
    )
    part_ids = partition_graph(neighbours, n_levels, rng)
    return _train_network(unit_vectors, part_ids[neighbours], 2**n_levels, rng)


def build_knn_graph(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest neighbours, including itself."""
    neighbours = np.empty((len(unit_vectors), k), np.int64)
    for start in range(0, len(unit_vectors), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        neighbours[chunk] = np.argpartition(unit_vectors[chunk] @ unit_vectors.T, -k)[
            :, -k:
        ]
    return neighbours


def partition_graph(
    neighbours: np.ndarray, n_levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph into ``2 ** n_levels`` partitions whose sizes differ by at most one.

    Uses recursive spectral bisection, approximating each Fiedler vector by power iteration. Nodes
    are then swapped in pairs to co-locate them with more of their neighbours, which preserves the
    partition sizes (Ugander and Backstrom, *Balanced Label Propagation*, WSDM 2013).
    """
    n, k = neighbours.shape
    node_ids = np.repeat(np.arange(n), k)
    src = np.append(node_ids, neighbours)
    dst = np.append(neighbours, node_ids)
    part_ids = np.zeros(n, np.int64)
    for _ in range(n_levels):
        is_internal = part_ids[src] == part_ids[dst]
        order = np.argsort(
            _approximate_fiedler_vector(
                src[is_internal], dst[is_internal], part_ids, rng
            )
        )
        part_ids[order] = 2 * part_ids[order] + (
            2 * cumulative_count(part_ids[order])
            >= np.bincount(part_ids)[part_ids[order]]
        )
    for _ in range(_EXCHANGE_PASSES):
        _refine_by_swaps(src, dst, part_ids, 2**n_levels, rng)
    return part_ids


def _approximate_fiedler_vector(
    src: np.ndarray, dst: np.ndarray, part_ids: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    degree = np.bincount(src, minlength=len(part_ids)) + 1
    values = rng.normal(size=len(part_ids))
    part_sizes = np.bincount(part_ids)[part_ids]
    for _ in range(_SMOOTHING_STEPS):
        values = (values + np.bincount(src, values[dst], len(part_ids))) / degree
        values -= np.bincount(part_ids, values)[part_ids] / part_sizes
        values /= np.sqrt(np.bincount(part_ids, values**2))[part_ids] + 1e-30
    return values


def _refine_by_swaps(
    src: np.ndarray,
    dst: np.ndarray,
    part_ids: np.ndarray,
    n_parts: int,
    rng: np.random.Generator,
) -> None:
    """Propose the best move for a random half of the nodes and apply balanced swaps in place."""
    node_part_keys, edge_counts = np.unique(
        src * n_parts + part_ids[dst], return_counts=True
    )
    node, target = np.divmod(node_part_keys, n_parts)
    gain = (
        edge_counts - np.bincount(node, edge_counts * (target == part_ids[node]))[node]
    )
    candidates = np.flatnonzero((gain > 0) & (rng.random(len(part_ids)) < 0.5)[node])
    candidates = candidates[np.argsort(-gain[candidates], kind="stable")]
    candidates = candidates[cumulative_count(node[candidates]) == 0]
    node = node[candidates]
    target = target[candidates]
    move_key = part_ids[node] * n_parts + target
    reverse_key = target * n_parts + part_ids[node]
    accepted = (
        cumulative_count(move_key)
        < np.bincount(move_key, minlength=n_parts**2)[reverse_key]
    )
    part_ids[node[accepted]] = target[accepted]


def _train_network(
    unit_vectors: np.ndarray,
    neighbour_part_ids: np.ndarray,
    n_parts: int,
    rng: np.random.Generator,
) -> Router:
    """Train with Adam to predict the fraction of each vector's neighbours in each partition."""
    centre = unit_vectors.mean(axis=0)
    scale = 1 / ((unit_vectors - centre).std() + 1e-9)
    inputs = (unit_vectors - centre) * scale
    n_inputs = unit_vectors.shape[1]
    shapes = (n_inputs, _HIDDEN_UNITS), _HIDDEN_UNITS, (_HIDDEN_UNITS, n_parts), n_parts
    weights, first_moments, second_moments = (
        [np.zeros(shape, np.float32) for shape in shapes] for _ in range(3)
    )
    hidden, hidden_bias, output, output_bias = weights
    hidden += rng.normal(scale=n_inputs**-0.5, size=hidden.shape)
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(unit_vectors), size=_TRAINING_BATCH_SIZE)
        activations = np.maximum(inputs[batch] @ hidden + hidden_bias, 0)
        error = softmax(activations @ output + output_bias)
        target_indices = (
            np.arange(_TRAINING_BATCH_SIZE)[:, None],
            neighbour_part_ids[batch],
        )
        np.subtract.at(
            error, target_indices, np.float32(1 / neighbour_part_ids.shape[1])
        )
        hidden_error = error @ output.T * (activations > 0)
        gradients = (
            inputs[batch].T @ hidden_error,
            hidden_error.sum(axis=0),
            activations.T @ error,
            error.sum(axis=0),
        )
        learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        for weight, m, v, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= learning_rate * m / (np.sqrt(v) + 1e-6)
    return Router(
        hidden * scale, hidden_bias - centre * scale @ hidden, output, output_bias
    )
