"""Duplicate and near-duplicate summaries that avoid enumerating the pairs within a duplicate group."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.functions.jaccard import Threshold, ThresholdLike
from linkset.operators.collection import SIMILARITY_EXPR
from linkset.operators.components import label_connected_nodes
from linkset.operators.copies import DeduplicatedSets
from linkset.operators.index import SimilarityIndex, build_self_join_index
from linkset.operators.ranking import top_k_per_group
from linkset.operators.skew import skew_join, with_group_aggregates
from linkset.scratch import counted, materialize

_SYMMETRIC_PAIRS_EXPR = "stack(2, rid1, rid2, rid2, rid1) AS (rid1, rid2)"


def identical_sets(sets: DataFrame) -> DataFrame:
    """Return ``(rid, kept_rid, n_copies)``: the smallest rid and size of each record's duplicate group."""
    return DeduplicatedSets.of(sets).members


def similar_set_groups(sets: DataFrame, threshold: ThresholdLike) -> DataFrame:
    """Return ``(rid, group_rid, group_size)`` for the connected components of the similarity graph.

    Each group is identified by its smallest rid. The rids must be integers.
    """
    threshold = Threshold.of(threshold)
    deduped, index = build_self_join_index(sets, threshold)
    links = index.connecting_pairs().unionByName(deduped.inner_pairs(threshold))
    components = label_connected_nodes(links.selectExpr("rid1 AS src", "rid2 AS dst"))
    labeled = _expand_to_records(deduped, components.toDF("kept_rid", "piece"), "left")
    labeled, n_records = counted(
        labeled.selectExpr("rid", "coalesce(piece, rid) AS piece")
    )
    aggs = {"group_rid": F.min("rid"), "group_size": F.count("*")}
    return with_group_aggregates(labeled, ["piece"], at_most=n_records, **aggs).drop(
        "piece"
    )


def top_similar_sets(
    sets: DataFrame, threshold: ThresholdLike, k: int = 5
) -> DataFrame:
    """Return ``(rid, match_no, match_rid, similarity)`` for each record's k most similar other records.

    Ties are broken by smallest rid. All duplicates of a set share one list of k + 1 matches, from
    which each record excludes itself.
    """
    threshold = Threshold.of(threshold)
    deduped, index = build_self_join_index(sets, threshold)
    cross_pairs = index.pairs().selectExpr(_SYMMETRIC_PAIRS_EXPR, SIMILARITY_EXPR)
    self_pairs = deduped.inner_pairs(threshold).selectExpr(
        "rid1", "rid2", SIMILARITY_EXPR
    )
    neighbours, n_neighbours = counted(cross_pairs.union(self_pairs))
    top_matches = _get_top_k_records(neighbours, n_neighbours, deduped, k + 1)
    other_matches = f"slice(filter(best, match -> match.match_rid <> rid), 1, {k})"
    return (
        _expand_to_records(deduped, top_matches.withColumnRenamed("rid1", "kept_rid"))
        .selectExpr("rid", f"posexplode({other_matches}) AS (pos, match)")
        .selectExpr(
            "rid", "pos + 1L AS match_no", "match.match_rid", "match.similarity"
        )
    )


def best_matches(
    arrivals: DataFrame, stored: DataFrame, threshold: ThresholdLike
) -> DataFrame:
    """Return ``(arrival_id, match_rid, similarity, n_matches)``: each arrival's closest stored record.

    ``arrivals`` has ``arrival_id``, ``rid`` and ``tokens``. An arrival never matches its own
    ``rid``, and ties are broken by smallest rid. Unmatched arrivals are kept with ``n_matches`` 0.
    """
    threshold = Threshold.of(threshold)
    records = DeduplicatedSets.of(stored)
    probes = DeduplicatedSets.of(arrivals.selectExpr("arrival_id AS rid", "tokens"))
    index = SimilarityIndex(records.distinct, threshold, for_probes=True)
    if index.is_crowded:
        stored_tokens, probe_tokens = (
            side.distinct.tokens().distinct() for side in (records, probes)
        )
        shared_tokens = materialize(stored_tokens.join(probe_tokens, "token"))
        records, probes = records.equal_in(shared_tokens), probes.equal_in(
            shared_tokens
        )
        index = SimilarityIndex(records.distinct, threshold, for_probes=True)
    pairs, n_pairs = counted(
        index.matches(probes.distinct).selectExpr("rid1", "rid2", SIMILARITY_EXPR)
    )
    group_sizes = records.distinct.records("rid AS rid2", "n_copies")
    by_probe = skew_join(pairs, group_sizes, ["rid2"], at_most=n_pairs).groupBy("rid1")
    summary = by_probe.agg(F.expr("sum(n_copies) AS n_records")).join(
        _get_top_k_records(pairs, n_pairs, records, 2), "rid1"
    )

    queries = arrivals.select("arrival_id", "rid").distinct()
    query_sets = probes.members.selectExpr("rid AS arrival_id", "kept_rid AS rid1")
    queries, n_queries = counted(queries.join(query_sets, "arrival_id", "left"))
    for lookup, join_keys in (
        (records.members.selectExpr("rid", "kept_rid AS rid2"), ["rid"]),
        (pairs.selectExpr("rid1", "rid2", "1 AS n_own"), ["rid1", "rid2"]),
        (summary, ["rid1"]),
    ):
        queries = skew_join(queries, lookup, join_keys, "left", at_most=n_queries)
    return queries.withColumn(
        "match", F.expr("get(filter(best, match -> NOT match.match_rid <=> rid), 0)")
    ).selectExpr(
        "arrival_id",
        "match.match_rid",
        "match.similarity",
        "coalesce(n_records, 0) - coalesce(n_own, 0) AS n_matches",
    )


def threshold_sweep(
    sets: DataFrame, percents: Sequence[int] = range(50, 101, 5)
) -> DataFrame:
    """Return ``(threshold_pct, n_pairs, n_records)``: the size of the self-join at each threshold.

    A single join at the lowest threshold covers all of them. Duplicates are counted as weights
    rather than expanded.
    """
    threshold = Threshold.of(Fraction(min(percents), 100))
    deduped, index = build_self_join_index(sets, threshold)
    pairs = index.pairs().unionByName(deduped.inner_pairs(threshold))
    pairs, n_pairs = counted(
        pairs.selectExpr(
            "rid1", "rid2", "100 * n_shared div (n1 + n2 - n_shared) AS percent"
        )
    )
    weighted = pairs
    for side in "12":
        weights = deduped.distinct.records(f"rid AS rid{side}", f"n_copies AS k{side}")
        weighted = skew_join(weighted, weights, [f"rid{side}"], at_most=n_pairs)
    pair_counts = weighted.selectExpr(
        "percent",
        "if(rid1 = rid2, k1 * (k1 - 1) div 2, k1 * k2) AS n_pairs",
        "0L AS n_records",
    )
    record_counts = (
        pairs.selectExpr("explode(array(rid1, rid2)) AS rid", "percent")
        .groupBy("rid")
        .agg(F.max("percent").alias("percent"))
        .join(deduped.distinct.records("rid", "n_copies"), "rid")
        .selectExpr("percent", "0L", "n_copies")
    )
    zero_counts = sets.sparkSession.range(1).selectExpr("100L", "0L", "0L")
    sums = [F.sum(name).alias(name) for name in ("n_pairs", "n_records")]
    return (
        pair_counts.union(record_counts)
        .union(zero_counts)
        .groupBy("percent")
        .agg(*sums)
        .withColumn(
            "threshold_pct", F.explode(F.lit(sorted(set(percents))).cast("array<long>"))
        )
        .filter("threshold_pct <= percent")
        .groupBy("threshold_pct")
        .agg(*sums)
    )


def _get_top_k_records(
    pairs: DataFrame, n_pairs: int, deduped: DeduplicatedSets, k: int
) -> DataFrame:
    """Return ``(rid1, best)``: the k most similar records in the duplicate groups of the ``rid2`` sets."""
    candidates = top_k_per_group(deduped.members, ["kept_rid"], ["rid"], k)
    candidates = candidates.selectExpr("kept_rid AS rid2", "rid AS match_rid")
    matches = skew_join(pairs, candidates, ["rid2"], at_most=n_pairs)
    top_matches = top_k_per_group(
        matches, ["rid1"], [F.desc("similarity"), "match_rid"], k
    )
    return top_matches.groupBy("rid1").agg(
        F.expr("sort_array(collect_list(struct(place, match_rid, similarity))) AS best")
    )


def _expand_to_records(
    deduped: DeduplicatedSets, per_set: DataFrame, how: str = "inner"
) -> DataFrame:
    return skew_join(
        deduped.members, per_set, ["kept_rid"], how, at_most=deduped.most_copies
    )
