"""Small synthetic datasets for tests."""

from __future__ import annotations

import math
import random

EDGES = "src long, dst long, weight double"
SETS = "rid long, tokens array<long>"

#: Covers equal-cost paths, a cheaper path with more hops, cycles, a self-loop, a parallel edge
#: and a disconnected component.
MINI_GRAPH = [
    (10, 20, 2.0),
    (10, 30, 1.0),
    (20, 40, 3.0),
    (30, 40, 4.0),
    (10, 40, 9.0),
    (40, 50, 1.5),
    (50, 40, 2.5),
    (50, 50, 0.0),
    (20, 40, 6.0),
    (60, 10, 0.5),
    (40, 70, 6.5),
    (80, 90, 4.0),
    (60, 40, 5.5),
]

#: Rows with a null endpoint, which are not valid edges.
NULL_ENDPOINT_ROWS = [(None, 1, 1.0), (777, None, 1.0), (None, None, None)]
#: Rows with valid endpoints but a null or non-finite weight.
INVALID_WEIGHT_ROWS = [
    (1, 2, None),
    (2, 3, math.nan),
    (3, 0, math.inf),
    (4, 0, -math.inf),
]


def random_graph(
    seed: int, n_nodes: int = 50, n_edges: int = 110
) -> list[tuple[int, int, float]]:
    """Generate an edge list with duplicates, self-loops, zero weights and extreme node ids.

    The graph is skewed: about a third of the edges point to node 0.
    """
    rng = random.Random(seed)
    nodes = [*range(n_nodes - 3), -(2**63), 2**63 - 1, 2**53 + 1]
    edges = [
        (
            rng.choice(nodes),
            0 if rng.random() < 1 / 3 else rng.choice(nodes),
            rng.randrange(5) / 2,
        )
        for _ in range(n_edges)
    ]
    return [*edges, *edges[:5], (0, 1, 1.0), (0, 2, 0.5), (0, 3, 2.0), (999, 999, 1.0)]


def random_sets(seed: int, n_records: int = 70) -> list[tuple[int, list | None]]:
    """Generate near-duplicates of a few token sets of widely varying sizes.

    Also includes many identical sets and edge cases such as nulls, empty arrays and duplicate ids.
    """
    rng = random.Random(seed)
    base_sets = [
        random.Random(size).sample(range(90), size) for size in (1, 2, 4, 9, 20, 26, 60)
    ]
    rows: list[tuple[int, list | None]] = []
    for rid in range(n_records):
        if rid % 4 == 0:
            tokens = list(base_sets[2])
        else:
            sampled_tokens = [
                token for token in rng.choice(base_sets) if rng.random() < 0.9
            ]
            tokens = sampled_tokens + rng.sample(range(140), rng.randrange(3))
        rng.shuffle(tokens)
        rows.append((rid, tokens))
    edge_cases = [
        (100, None),
        (101, []),
        (102, [None]),
        (103, [5, 5, None, 6]),
        (103, [7]),
        rows[1],
    ]
    return [
        *rows,
        *edge_cases,
        (104, [5, 6, 7]),
        (105, base_sets[-1]),
        (106, base_sets[-1][::-1]),
    ]


def shuffled_node_ids(n: int) -> list[int]:
    """Return ``n`` distinct random node ids whose order is unrelated to the graph topology."""
    return random.Random(n).sample(range(1, 10**12), n)


def make_road_network(n_towns: int) -> list[tuple[int, int, float]]:
    """Generate 8x8 street grids with some one-way streets, linked by a few long highways."""
    rng = random.Random(n_towns)
    ids = shuffled_node_ids(64 * n_towns)
    streets = [(n, n + 1) for n in range(len(ids)) if n % 8 < 7]
    streets += [(n, n + 8) for n in range(len(ids)) if n % 64 < 56]
    highways = [
        (64 * town, 64 * rng.randrange(town) + 9) for town in range(1, n_towns - 1)
    ]
    highways += [
        (64 * town, 64 * rng.randrange(town)) for town in range(4, n_towns - 1, 4)
    ]
    return [
        (ids[src], ids[dst], float(rng.randrange(*weight_range)))
        for roads, weight_range in ((streets, (0, 9)), (highways, (300, 900)))
        for road in roads
        for src, dst in (road, road[::-1])
        if rng.random() < 0.9
    ]
