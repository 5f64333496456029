"""Task-local kernels for components, spanning forests and distances on a bounded block of edges.

The operators merge the per-block results with joins and aggregations.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Target number of arcs covered by one batch of simultaneous searches. Bounds memory usage.
_ARCS_PER_BATCH = 1 << 21


def map_blocks(
    kernel: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split a task's rows into tables of at most ``size`` rows and apply ``kernel`` to each."""
    buffer: list[pa.RecordBatch] = []
    remaining = size
    for batch in batches:
        while len(batch) >= remaining:
            yield from kernel(pa.Table.from_batches([*buffer, batch[:remaining]]))
            batch = batch[remaining:]
            buffer = []
            remaining = size
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < size:
        yield from kernel(pa.Table.from_batches(buffer))


def label_weak_components(block: pa.Table, seed: int) -> Iterator[pa.RecordBatch]:
    """Label the weakly connected components of ``(src, dst)`` edges as ``(node, piece)``.

    ``piece`` is the component's node with the smallest hash, so overlapping components in
    different blocks tend to get the same label, regardless of how the ids are distributed.
    """
    ids, src, dst = _factorize_endpoints(block)
    order = np.argsort(_hash_ids(ids, seed))
    rank = np.argsort(order)
    component = order[find_min_connected_node(rank[src], rank[dst], len(ids))[rank]]
    yield pa.record_batch({"node": ids, "piece": ids[component]})


def label_strong_components(block: pa.Table) -> pa.Table:
    """Map ``(src, dst)`` edges to ``(node, piece)`` using the ``strong_components`` algorithm."""
    ids, src, dst = _factorize_endpoints(block)
    component = np.arange(len(ids))
    rng = np.random.default_rng(0)
    while len(src):
        rank = np.argsort(order := rng.permutation(len(ids)))
        forward = _find_min_reaching_node(rank[src], rank[dst], len(ids))[rank]
        backward = _find_min_reaching_node(rank[dst], rank[src], len(ids))[rank]
        is_resolved = (forward == backward)[src]
        component[src[is_resolved]] = order[forward[src[is_resolved]]]
        is_active = (
            ~is_resolved
            & (forward[src] == forward[dst])
            & (backward[src] == backward[dst])
        )
        src, dst = src[is_active], dst[is_active]
    return pa.table({"node": ids, "piece": ids[component]})


def find_safe_links(block: pa.Table, only_block: bool) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a block that must be in the full graph's minimum spanning forest.

    The block contains all edges for a range of ``src`` values, except that the first and last
    value may continue in other blocks. All nodes with incomplete edge lists are contracted into
    one. The forest of a contracted graph is a subset of the forest of the original graph.
    """
    links = block.sort_by(
        [(name, "ascending") for name in ("weight", "node1", "node2")]
    )
    ids, src, dst = _factorize_endpoints(links)
    is_complete = only_block | ((ids > ids[src].min()) & (ids < ids[src].max()))
    component = np.where(is_complete, np.arange(len(ids)), len(ids))
    rows = np.arange(len(links))
    while np.any(is_cut_edge := component[src] != component[dst]):
        src = component[src][is_cut_edge]
        dst = component[dst][is_cut_edge]
        rows = rows[is_cut_edge]
        min_edge = np.full(len(ids) + 1, len(rows))
        for endpoint in (src, dst):
            np.minimum.at(min_edge, endpoint, np.arange(len(rows)))
        selected = np.unique(min_edge[min_edge < len(rows)])
        yield from links.take(rows[selected]).to_batches()
        component = find_min_connected_node(src[selected], dst[selected], len(ids) + 1)


def compute_cell_distances(edges: pa.Table, queries: pa.Table) -> pa.Table:
    """Append the shortest ``distance`` within the cell to each ``(start, outward, node)`` query.

    ``edges`` has columns ``(cell, src, dst, weight)``. The distance is infinite if no path exists.
    """
    distances = np.zeros(len(queries))
    rows = np.flatnonzero(queries["start"].to_numpy() != queries["node"].to_numpy())
    if len(rows):
        ids, src, dst = _factorize_endpoints(edges)
        cell = np.empty(len(ids), np.int64)
        cell[src] = cell[dst] = np.unique_inverse(
            edges["cell"].to_numpy()
        ).inverse_indices
        rank = np.argsort(order := np.argsort(cell))
        start, node = (
            rank[
                pc.index_in(
                    queries[name].take(rows).cast(pa.int64()), pa.array(ids)
                ).to_numpy()
            ]
            for name in ("start", "node")
        )
        outward = queries["outward"].to_numpy()[rows]
        weight = edges["weight"].to_numpy()
        for mask, tail, head in ((outward, src, dst), (~outward, dst, src)):
            arcs = rank[tail], rank[head], weight
            distances[rows[mask]] = _multi_source_bellman_ford(
                cell[order], arcs, start[mask], node[mask]
            )
    return queries.append_column("distance", pa.array(distances))


def find_min_connected_node(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    root = np.arange(n_nodes)
    while np.any(is_cut_edge := root[src] != root[dst]):
        src = root[src][is_cut_edge]
        dst = root[dst][is_cut_edge]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _multi_source_bellman_ford(
    cell: np.ndarray,
    arcs: tuple[np.ndarray, ...],
    start: np.ndarray,
    target: np.ndarray,
) -> np.ndarray:
    """Run Bellman-Ford from many start nodes at once. Nodes must be numbered in cell order.

    Each search has one slot per node in its cell, so following an arc is a fixed slot offset.
    """
    by_tail = np.argsort(arcs[0])
    tail, head, weight = (column[by_tail] for column in arcs)
    first_arc = tail.searchsorted(np.arange(len(cell) + 1))
    slot_delta = head - tail
    degree = np.diff(first_arc)
    cell_size = np.bincount(cell)
    starts, search_ids = np.unique_inverse(start)
    batch_ids = (
        np.cumsum(np.bincount(cell[tail])[cell[starts]])[search_ids] // _ARCS_PER_BATCH
    )
    result = np.empty(len(start))
    for rows in (
        np.flatnonzero(batch_ids == batch_id) for batch_id in np.unique(batch_ids)
    ):
        starts, search_ids = np.unique_inverse(start[rows])
        first_node = cell.searchsorted(cell[starts])
        sizes = cell_size[cell[starts]]
        slot_to_node = concat_ranges(first_node, sizes)
        offset = np.cumsum(sizes) - sizes - first_node
        distance = np.full(len(slot_to_node), np.inf)
        distance[frontier := offset + starts] = 0
        while len(frontier):
            nodes = slot_to_node[frontier]
            out_arcs = concat_ranges(first_arc[nodes], degree[nodes])
            slots = frontier.repeat(degree[nodes])
            candidates = distance[slots] + weight[out_arcs]
            slots = slots + slot_delta[out_arcs]
            improved = candidates < distance[slots]
            np.minimum.at(distance, slots[improved], candidates[improved])
            frontier = np.sort(slots[improved])
            frontier = frontier[np.diff(frontier, prepend=-1) > 0]
        result[rows] = distance[offset[search_ids] + target[rows]]
    return result


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``counts``."""
    return np.arange(counts.sum()) + np.repeat(
        starts + counts - np.cumsum(counts), counts
    )


def _find_min_reaching_node(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """For each node, return the smallest node that can reach it."""
    min_node = np.arange(n_nodes)
    while np.any(improved := min_node[src] < min_node[dst]):
        np.minimum.at(min_node, dst[improved], min_node[src[improved]])
        min_node = min_node[min_node]
    return min_node


def _factorize_endpoints(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique ids in order of first appearance, and each edge's endpoints as indices."""
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy().astype(np.int64)
    return endpoints.dictionary.to_numpy(), codes[: len(edges)], codes[len(edges) :]


def _hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Apply a multiplicative hash. The factor is odd, so distinct ids never collide."""
    factor = np.random.default_rng(seed).integers(2**64, dtype=np.uint64) | np.uint64(1)
    mixed = ids.view(np.uint64) * factor
    return (mixed ^ (mixed >> np.uint64(32))) * factor
