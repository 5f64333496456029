"""Brute-force reference implementations used to verify the Spark jobs."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations


def get_nodes(edges: Iterable[tuple]) -> set[int]:
    return {node for edge in edges for node in edge[:2]}


def reverse_edges(edges: Iterable[tuple]) -> list[tuple]:
    return [(dst, src, *rest) for src, dst, *rest in edges]


def successors(edges: Iterable[tuple]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst, *_ in edges:
        adjacency[src].add(dst)
    return adjacency


def shortest_paths(
    edges: list[tuple], target: int
) -> dict[int, tuple[float, list[int]]]:
    """Run Bellman-Ford with exact arithmetic, breaking ties by fewest hops, then smallest ids."""
    best = {target: (Fraction(0), 0, [target])} if target in get_nodes(edges) else {}
    changed = True
    while changed:
        changed = False
        for src, dst, weight in edges:
            if dst in best:
                distance, hops, path = best[dst]
                candidate = (distance + Fraction(str(weight)), hops + 1, [src, *path])
                if src not in best or candidate < best[src]:
                    best[src], changed = candidate, True
    return {node: (float(distance), path) for node, (distance, _, path) in best.items()}


def has_negative_cycle(edges: list[tuple], target: int) -> bool:
    distances = {target: 0.0}
    for _ in get_nodes(edges):
        previous = dict(distances)
        for src, dst, weight in edges:
            if dst in distances:
                distances[src] = min(
                    distances.get(src, math.inf), distances[dst] + weight
                )
    return distances != previous


def trip_distances(edges: list[tuple], trips: Iterable[tuple]) -> dict[tuple, float]:
    """Compute each trip's shortest distance with Dijkstra, omitting trips that have no path."""
    out_edges = defaultdict(list)
    nodes = get_nodes(edges)
    distances = {}
    for src, dst, weight in edges:
        out_edges[src].append((dst, weight))
    for start, end in trips:
        queue = [(0.0, start)] if start in nodes else []
        visited = set()
        while queue and end not in visited:
            distance, node = heapq.heappop(queue)
            if node not in visited:
                visited.add(node)
                for neighbour, weight in out_edges[node]:
                    heapq.heappush(queue, (distance + weight, neighbour))
        if end in visited:
            distances[start, end] = distance
    return distances


def closure_detours(edges: list[tuple], target: int) -> list[tuple]:
    """Compute each node's detour distance with the first hop of its shortest path removed."""
    rows = []
    for node, (distance, path) in shortest_paths(edges, target).items():
        if node != target:
            remaining_edges = [edge for edge in edges if list(edge[:2]) != path[:2]]
            detour = trip_distances(remaining_edges, [(node, target)]).get(
                (node, target)
            )
            rows.append((node, path[1], distance, detour))
    return rows


def core_numbers(edges: list[tuple]) -> dict[int, int]:
    """Compute k-core numbers by repeatedly removing a node of minimum degree."""
    links = [edge for edge in edges if edge[0] != edge[1]]
    neighbours = successors(links + reverse_edges(links))
    cores = {}
    k = 0
    while neighbours:
        node = min(neighbours, key=lambda node: len(neighbours[node]))
        cores[node] = k = max(k, len(neighbours[node]))
        for neighbour in neighbours.pop(node):
            neighbours[neighbour].remove(node)
    return cores


def hops_from(adjacency: dict[int, set[int]], source: int) -> dict[int, int]:
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def gateways(links: list[tuple], source: int) -> list[tuple]:
    """Return ``(node, gateway, n_cut_off)``, where ``gateway`` is the immediate dominator.

    Runs one BFS per node with that node's outgoing edges removed.
    """
    adjacency = successors(links)
    hops = hops_from(adjacency, source)
    dominated = {
        n: hops.keys() - hops_from(adjacency | {n: set()}, source).keys() for n in hops
    }
    idom = {
        node: dominator
        for dominator in sorted(hops, key=hops.get)
        for node in dominated[dominator]
    }
    return [(node, idom.get(node), len(dominated[node])) for node in hops]


def strong_components(edges: list[tuple]) -> list[tuple[int, int, int]]:
    adjacency = successors(edges)
    reachable = {node: hops_from(adjacency, node) for node in get_nodes(edges)}
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def weak_components(edges: list[tuple]) -> list[tuple[int, int, int]]:
    return strong_components(edges + reverse_edges(edges))


def is_connected(links: list[tuple], source: int, target: int) -> bool:
    return target in hops_from(successors(links + reverse_edges(links)), source)


def bridges(edges: list[tuple]) -> list[tuple[int, int]]:
    links = {(min(edge[:2]), max(edge[:2])) for edge in edges}
    return [link for link in links if not is_connected(list(links - {link}), *link)]


def spanning_forest(edges: list[tuple]) -> list[tuple[int, int, float]]:
    forest: list[tuple] = []
    for weight, low, high in sorted((w, min(a, b), max(a, b)) for a, b, w in edges):
        if not is_connected(forest, low, high):
            forest.append((low, high, weight))
    return forest


def page_rank(
    edges: list[tuple], iterations: int, damping: float = 0.85
) -> dict[int, float]:
    nodes = get_nodes(edges)
    adjacency = successors(edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        previous = scores
        scores = dict.fromkeys(nodes, (1 - damping) / len(nodes))
        for node, score in previous.items():
            targets = adjacency[node] or nodes
            for target in targets:
                scores[target] += damping * score / len(targets)
    return scores


def betweenness(edges: list[tuple]) -> dict[int, float]:
    """Compute betweenness with Brandes' algorithm, averaged over ordered pairs of other nodes."""
    nodes = get_nodes(edges)
    adjacency = successors(edges)
    centrality = dict.fromkeys(nodes, 0.0)
    for source in nodes:
        hops = hops_from(adjacency, source)
        dag_edges = [
            (a, b) for a in hops for b in adjacency[a] if hops[b] == hops[a] + 1
        ]
        path_counts = Counter({source: 1})
        dependency = Counter()
        for src, dst in dag_edges:
            path_counts[dst] += path_counts[src]
        for src, dst in reversed(dag_edges):
            dependency[src] += (
                path_counts[src] / path_counts[dst] * (1 + dependency[dst])
            )
        for node in dependency.keys() - {source}:
            centrality[node] += dependency[node] / ((len(nodes) - 1) * (len(nodes) - 2))
    return centrality


def modularity(edges: list[tuple], community: dict[int, int]) -> float:
    links = {(min(edge[:2]), max(edge[:2])) for edge in edges if edge[0] != edge[1]}
    n_internal = sum(community[a] == community[b] for a, b in links)
    volumes = Counter(community[node] for link in links for node in link)
    return n_internal / len(links) - sum(
        (volume / len(links) / 2) ** 2 for volume in volumes.values()
    )


def collect_sets(rows: Iterable[tuple]) -> dict[int, frozenset]:
    tokens_by_rid = defaultdict(set)
    for rid, tokens in rows:
        tokens_by_rid[rid].update(token for token in tokens or () if token is not None)
    return {rid: frozenset(tokens) for rid, tokens in tokens_by_rid.items() if tokens}


def jaccard(left: frozenset, right: frozenset) -> Fraction:
    return Fraction(len(left & right), len(left | right))


def similar_pairs(rows: Iterable[tuple], threshold) -> list[tuple[int, int, float]]:
    sets = collect_sets(rows)
    scored_pairs = (
        (a, b, jaccard(sets[a], sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, float(score))
        for a, b, score in scored_pairs
        if score >= Fraction(str(threshold))
    ]


def ranked_matches(
    tokens: frozenset, stored: dict, threshold, exclude_rid
) -> list[tuple[int, float]]:
    """Return the stored records similar to ``tokens``, in descending order of similarity."""
    scores = {
        rid: jaccard(tokens, stored_tokens)
        for rid, stored_tokens in stored.items()
        if rid != exclude_rid
    }
    ranked_rids = sorted(scores, key=lambda rid: (-scores[rid], rid))
    return [
        (rid, float(scores[rid]))
        for rid in ranked_rids
        if scores[rid] >= Fraction(str(threshold))
    ]
