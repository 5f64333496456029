"""Verify candidate clusters on the full sets, keeping enough edges to connect all similar sets.

Overlapping clusters are merged into a neighbourhood, so each set is shuffled once rather than once
per tree. A neighbourhood is partitioned into blocks of bounded size. A task compares the sets of a
block in one matrix product and returns a spanning forest. Nearly all neighbourhoods are one block.

The blocks of a larger neighbourhood share a sample, which connects a group of near-duplicates into
one component at linear cost. Pairs within that component can then be skipped. Only the outliers,
the sets outside it, are compared with the other blocks, so no edge between components is missed.

Pages generated from one template are all nearly similar, yet all outliers. Such a neighbourhood is
split by prefix filtering: similar sets must share one of their rarest shingles, so the template
itself is never compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkset.functions.jaccard import Threshold
from linkset.functions.values import unit_hash
from linkset.llm.arrays import RaggedArray, expand_counts
from linkset.operators.components import label_connected_nodes
from linkset.operators.kernels import find_min_connected_node
from linkset.operators.skew import skew_join, with_group_aggregates
from linkset.scratch import counted, measure, stage
from linkset.session import TILE_ROWS, get_shuffle_partitions

# Approximate token limit per block, and the number of sampled sets replicated to every block.
_TOKENS_PER_BLOCK = 1 << 20
_NUM_SAMPLE_SETS = 16
# Narrower scopes replicate each set, so they cannot be cheaper with this few outlier blocks.
_SMALL_BLOCK_COUNT = 8
# Maximum number of incidence matrix cells to multiply at once.
_MAX_MATRIX_CELLS = 1 << 22

# Prevents floating-point error from excluding a pair that is exactly at the threshold.
_ROUNDING_FACTOR = 1 - 1e-12

#: Strategies for splitting a neighbourhood into scopes such that any two similar sets share one.
_BLOCKING_STRATEGIES = "whole", "clusters", "rare tokens"
_SCOPE_KEY = ["neighbourhood", "way", "scope"]


def assign_neighbourhoods(clusters: DataFrame) -> DataFrame:
    """Merge overlapping ``(cluster, root, set_id)`` clusters into ``(set_id, neighbourhood)``."""
    edges = clusters.selectExpr("root AS src", "set_id AS dst").filter("src <> dst")
    return label_connected_nodes(edges).toDF("set_id", "neighbourhood")


def find_verified_components(
    sets: DataFrame, clusters: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return ``(set_id, component)`` for each set that is similar to at least one other.

    ``sets`` is ``(set_id, neighbourhood, size, tokens)``, with distinct 64-bit tokens as binary.
    """
    find_edges = partial(_links_within, threshold=threshold)
    sizes, stats = measure(
        sets.groupBy("neighbourhood")
        .agg(F.expr("count(*) AS n"), F.expr("sum(size) AS weight"))
        .withColumn("n_blocks", F.expr(_block_count_sql(sets, "n", "weight"))),
        stage,
        n_sets="coalesce(max(n), 0)",
        n_blocks="coalesce(max(n_blocks), 0)",
    )
    join = partial(skew_join, at_most=stats["n_sets"])
    blocks = _assign_blocks(join(sets, sizes, ["neighbourhood"]))
    edges = stage(find_edges(blocks, ["neighbourhood", "block"]))
    components = label_connected_nodes(edges).toDF("set_id", "component")
    if stats["n_blocks"] <= 1:
        return components

    large_neighbourhoods = sizes.filter("n_blocks > 1").select("neighbourhood")
    members = (
        join(sets.drop("tokens"), large_neighbourhoods, ["neighbourhood"])
        .join(components, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    tokens = sets.select("set_id", "tokens")
    tiles = _build_outlier_tiles(members, clusters, tokens, threshold).join(
        tokens, "set_id"
    )
    tile_members = tiles.select("set_id", "tokens", "scope", F.inline("tiles"))
    edges = edges.union(
        find_edges(tile_members, ["scope", "probe_block", "other_block"])
    )
    return label_connected_nodes(edges).toDF("set_id", "component")


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Hash-partition ``n`` sets into ``n_blocks`` blocks, replicating a sample to every block."""
    n, n_blocks = F.col("n"), F.col("n_blocks")
    # Cap the sample at the block size, which is small when the sets are very large.
    is_sample = unit_hash("set_id") * n < F.least(F.lit(_NUM_SAMPLE_SETS), n / n_blocks)
    hashed_block = F.array(F.pmod(F.hash("set_id"), n_blocks))
    blocks = F.when(is_sample, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        hashed_block
    )
    return sets.withColumn("block", F.explode(blocks)).withColumn(
        "is_probe", F.lit(True)
    )


def _build_outlier_tiles(
    members: DataFrame, clusters: DataFrame, tokens: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return ``(set_id, scope, tiles)``, pairing each outlier with every set in its scope.

    Each neighbourhood uses the blocking strategy that shuffles the fewest tokens: no split for
    near-duplicates, by cluster for a long chain of loosely related texts, and by rare token for
    templated pages.
    """
    unsplit = members.selectExpr(
        "*", "'whole' AS way", "xxhash64(neighbourhood) AS scope"
    )
    scoped, n_rows = counted(unsplit, save=stage)
    join = partial(skew_join, at_most=n_rows)
    is_expensive = f"n_stray > {_SMALL_BLOCK_COUNT}"
    selected_scopes, n_expensive = counted(
        _compute_scope_sizes(scoped), is_expensive, save=stage
    )
    if n_expensive:
        expensive = selected_scopes.filter(is_expensive)
        cheap = selected_scopes.filter(f"NOT {is_expensive}")
        sets = join(
            scoped.drop("way", "scope"), expensive, ["neighbourhood"], "left_semi"
        )
        by_cluster = clusters.selectExpr(
            "set_id", "'clusters' AS way", "cluster AS scope"
        )
        by_token = _build_prefix_filter_scopes(
            sets.join(tokens, "set_id"), threshold, n_rows
        )
        subscopes = stage(sets.join(by_cluster.unionByName(by_token), "set_id"))
        scoped = scoped.unionByName(subscopes)
        selected_scopes = cheap.unionByName(
            _select_cheapest_strategy(
                stage(expensive.union(_compute_scope_sizes(subscopes)))
            )
        )
    # Outlier blocks are numbered first and pair with every block. The rest pair only with them.
    block_sql = "if(is_stray, pmod(draw, n_stray), n_stray + pmod(draw, n_main))"
    tiles_sql = """transform(
        sequence(0, n_stray + if(is_stray, n_main, 0) - 1),
        other -> struct(
            least(own, other) AS probe_block,
            greatest(own, other) AS other_block,
            own <= other AS is_probe
        )
    )"""
    return (
        join(scoped, selected_scopes.filter("n_stray > 0"), _SCOPE_KEY)
        .withColumns(
            {"is_stray": F.expr("component <> main"), "draw": F.xxhash64("set_id")}
        )
        .withColumn("own", F.expr(block_sql))
        .select("set_id", "scope", F.expr(tiles_sql).alias("tiles"))
    )


def _select_cheapest_strategy(scopes: DataFrame) -> DataFrame:
    """Keep the scopes of each neighbourhood's cheapest strategy. One with no scopes costs zero."""
    cost_sql = "1D * weight * n_stray"
    costs = (
        F.expr(f"(sum(if(way = '{strategy}', {cost_sql}, 0)) cost, '{strategy}' way)")
        for strategy in _BLOCKING_STRATEGIES
    )
    cheapest = scopes.groupBy("neighbourhood").agg(F.least(*costs)["way"].alias("way"))
    return skew_join(scopes, cheapest, ["neighbourhood", "way"])


def _build_prefix_filter_scopes(
    sets: DataFrame, threshold: Threshold, n_sets: int
) -> DataFrame:
    """Return ``(set_id, way, scope)``, with a scope per token that can be a pair's rarest match.

    The suffixes of both sets from that token on (of length ``rest``) must contain their whole
    overlap, which is a fixed fraction of their combined size. So the smaller set's suffix must be
    long enough to match a set of its own size, and the other's to match the smallest such set.
    Tokens that occur in the same sets are deduplicated into one scope.
    """
    with_token_stats = partial(with_group_aggregates, by=["token"], at_most=n_sets)
    overlap_ratio = _ROUNDING_FACTOR * threshold.p / (threshold.p + threshold.q)
    set_tokens = sets.withColumn(
        "at", F.expr("explode(sequence(0, size - 1))")
    ).selectExpr(
        "set_id",
        "size",
        "xxhash64(neighbourhood, substr(tokens, int(8 * at + 1), 8)) AS token",
    )
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("n"), "token")
    size, suffix_size = F.col("size"), F.col("rest")
    prefixes = stage(
        with_token_stats(set_tokens, n=F.count("*"))
        .withColumn("rest", F.row_number().over(frequency_window))
        .filter(
            (F.col("n") > 1) & (suffix_size >= overlap_ratio * (size + suffix_size))
        )
    )
    with_min_size = with_token_stats(
        prefixes, least=F.min(F.when(suffix_size >= overlap_ratio * 2 * size, size))
    )
    eligible = with_min_size.filter(
        suffix_size >= overlap_ratio * (size + F.col("least"))
    )
    scoped = with_token_stats(
        eligible, scope=F.bit_xor(F.xxhash64("set_id", F.lit("scope")))
    )
    return scoped.selectExpr("set_id", "'rare tokens' AS way", "scope").distinct()


def _compute_scope_sizes(scoped: DataFrame) -> DataFrame:
    """Return each scope's token count, largest component, and main and outlier block counts."""
    return (
        scoped.groupBy(*_SCOPE_KEY, "component")
        .agg(F.expr("count(*) AS n"), F.expr("sum(size) AS weight"))
        .groupBy(*_SCOPE_KEY)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(weight) AS weight"),
            F.expr("max(struct(n, weight, component)) AS main"),
        )
        .selectExpr(
            *_SCOPE_KEY,
            "weight",
            "main.component AS main",
            f"{_block_count_sql(scoped, 'main.n', 'main.weight')} AS n_main",
            f"{_block_count_sql(scoped, 'n - main.n', 'weight - main.weight')} AS n_stray",
        )
    )


def _block_count_sql(df: DataFrame, n: str, weight: str) -> str:
    max_rows = TILE_ROWS.get(df.sparkSession)
    return f"least({n}, ceil(greatest(({n}) / {max_rows}, ({weight}) / {_TOKENS_PER_BLOCK})))"


def _links_within(sets: DataFrame, tile: list[str], threshold: Threshold) -> DataFrame:
    """Return a ``(src, dst)`` spanning forest of each tile's similar pairs that include a probe."""
    tiles = (
        sets.select(*tile, F.struct("set_id", "is_probe", "tokens").alias("member"))
        .repartition(get_shuffle_partitions(sets.sparkSession), *tile)
        .groupBy(*tile)
        .agg(F.collect_list("member").alias("members"))
    )
    compute_forests = partial(_compute_spanning_forests, threshold.p, threshold.q)
    return tiles.select("members").mapInArrow(compute_forests, "src long, dst long")


def _compute_spanning_forests(
    p: int, q: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for tile in batch["members"]:
            ids, is_probe, tokens = tile.values.flatten()
            sets = RaggedArray.from_binary(tokens, np.uint64)
            probes = np.flatnonzero(is_probe)
            intersection_sizes = _count_shared_tokens(sets, probes)
            union_sizes = sets.lengths[probes, None] + sets.lengths - intersection_sizes
            probe_idx, match_idx = np.nonzero(
                intersection_sizes * float(q) >= union_sizes * float(p)
            )
            roots = find_min_connected_node(probes[probe_idx], match_idx, len(sets))
            non_root_idx = np.flatnonzero(roots != np.arange(len(sets)))
            edges.append(ids.to_numpy()[np.stack([roots[non_root_idx], non_root_idx])])
        yield pa.record_batch(list(np.hstack(edges)), ["src", "dst"])


def _count_shared_tokens(sets: RaggedArray, probes: np.ndarray) -> np.ndarray:
    """Return the number of tokens that each probe shares with every other set."""
    order = np.argsort(sets.values)
    tokens = sets.values[order]
    set_idx = expand_counts(sets.lengths)[0][order]
    is_repeat = np.concatenate([[False], tokens[1:] == tokens[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_idx = set_idx[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(sets))
    counts = np.zeros((len(probes), len(sets)))
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_idx[chunk], columns[chunk] - start] = 1
        counts += incidence[probes] @ incidence.T
    return counts
