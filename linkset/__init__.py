"""Graph and set-similarity analytics on Apache Spark.

This package exports text file readers and writers, and DataFrame transformations. End-to-end jobs
are in :mod:`linkset.jobs` and :mod:`linkset.streaming`, trained models in :mod:`linkset.models`,
and predefined queries over a directory of tables in :mod:`linkset.plans`.
"""

from linkset.operators.changes import apply_changes, latest_changes
from linkset.operators.components import strong_components, weak_components
from linkset.operators.cores import core_numbers
from linkset.operators.detours import closure_detours
from linkset.operators.duplicates import (
    best_matches,
    identical_sets,
    similar_set_groups,
    threshold_sweep,
    top_similar_sets,
)
from linkset.operators.forests import bridges, spanning_forest
from linkset.operators.gateways import gateway_nodes
from linkset.operators.graph import (
    collapse_parallel_edges,
    degree_distribution,
    graph_links,
    graph_vertices,
    reverse_adjacency,
    triangle_counts,
)
from linkset.operators.means import (
    avg_in_weight,
    avg_out_weight,
    merge_means,
    node_length_profile,
    partial_means,
    rank_by_avg_out,
    rolling_incoming_means,
    unusually_long_edges,
)
from linkset.operators.minhash import approximate_similarity_join
from linkset.operators.paths import empty_route, relax_paths, shortest_paths_to
from linkset.operators.prefixes import (
    candidate_pairs,
    dedupe_pairs,
    length_filter,
    order_tokens,
    positional_filter,
    prefix_index,
    token_frequencies,
)
from linkset.operators.reach import (
    reach_counts,
    reach_zones,
    reachable_count,
    reachable_nodes,
)
from linkset.operators.search import NegativeCycleError
from linkset.operators.similarity import (
    SetMatcher,
    contained_sets,
    related_tokens,
    similar_in_time,
    similar_nodes,
    similarity_join,
    verify_jaccard,
)
from linkset.operators.stretches import simplify_roads
from linkset.scratch import scratch_scope
from linkset.session import build_session
from linkset.sources.reports import read_results, write_results
from linkset.sources.store import Store
from linkset.sources.text import read_edges, read_packed_edges, read_sets

__all__ = [
    "NegativeCycleError",
    "SetMatcher",
    "Store",
    "apply_changes",
    "approximate_similarity_join",
    "avg_in_weight",
    "avg_out_weight",
    "best_matches",
    "bridges",
    "build_session",
    "candidate_pairs",
    "closure_detours",
    "collapse_parallel_edges",
    "contained_sets",
    "dedupe_pairs",
    "degree_distribution",
    "empty_route",
    "graph_links",
    "graph_vertices",
    "identical_sets",
    "latest_changes",
    "length_filter",
    "merge_means",
    "node_length_profile",
    "order_tokens",
    "partial_means",
    "positional_filter",
    "prefix_index",
    "rank_by_avg_out",
    "reach_counts",
    "read_edges",
    "read_packed_edges",
    "read_results",
    "read_sets",
    "related_tokens",
    "relax_paths",
    "reverse_adjacency",
    "rolling_incoming_means",
    "scratch_scope",
    "shortest_paths_to",
    "similar_in_time",
    "similar_nodes",
    "similar_set_groups",
    "similarity_join",
    "simplify_roads",
    "threshold_sweep",
    "token_frequencies",
    "top_similar_sets",
    "triangle_counts",
    "unusually_long_edges",
    "verify_jaccard",
    "write_results",
]
