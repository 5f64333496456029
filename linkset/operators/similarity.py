"""Set similarity joins based on Jaccard similarity (intersection size divided by union size).

A record's set is the distinct non-null ``tokens`` of all rows with its ``rid``, and an empty set
matches nothing. Thresholds lie in (0, 1], are compared exactly and are inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.functions.jaccard import Threshold, ThresholdLike
from linkset.functions.values import MICROS_PER_SECOND, epoch_micros
from linkset.operators.collection import (
    SIMILARITY_EXPR,
    SetCollection,
    with_overlap_counts,
    explode_shared_tokens,
    with_set_sizes,
)
from linkset.operators.copies import DeduplicatedSets
from linkset.operators.index import (
    SIGNATURE_EXPR,
    SimilarityIndex,
    build_self_join_index,
)
from linkset.operators.skew import skew_join, tiled_join
from linkset.scratch import counted, materialize, measure


def similarity_join(sets: DataFrame, threshold: ThresholdLike) -> DataFrame:
    """Return ``(rid1, rid2, similarity)``, ``rid1 < rid2``, from an exact similarity self-join."""
    return _find_similar_records(sets, threshold).drop("n_shared")


def related_tokens(
    sets: DataFrame, threshold: ThresholdLike, min_records: int = 1
) -> DataFrame:
    """Return ``(token1, token2, n_both, similarity)`` for tokens with similar sets of records."""
    inverted_sets = sets.selectExpr("array(rid) AS members", "explode(tokens) AS token")
    pairs = _find_similar_records(
        inverted_sets.toDF("tokens", "rid"), threshold, min_records
    )
    return pairs.toDF("token1", "token2", "n_both", "similarity")


def similar_nodes(
    edges: DataFrame, threshold: ThresholdLike, min_links: int = 1
) -> DataFrame:
    """Return ``(node1, node2, n_shared, similarity)`` for nodes with similar successor sets."""
    successors = edges.filter("src <> dst").selectExpr(
        "src AS rid", "array(dst) AS tokens"
    )
    pairs = _find_similar_records(successors, threshold, min_links)
    return pairs.toDF("node1", "node2", "n_shared", "similarity")


class SetMatcher:
    """Indexes a stored collection once so that any number of batches can be matched against it."""

    def __init__(self, stored: DataFrame, threshold: ThresholdLike):
        threshold = Threshold.of(threshold)
        self.stored = DeduplicatedSets.of(stored)
        self.index = SimilarityIndex(self.stored.distinct, threshold, for_probes=True)

    def match(self, sets: DataFrame) -> DataFrame:
        """Return ``(rid, match_rid, similarity)`` for each similar input and stored record pair."""
        probes = DeduplicatedSets.of(sets)
        pairs, n_pairs = counted(self.index.matches(probes.distinct))
        pairs = self.stored.expand(
            probes.expand(pairs, "rid1", n_pairs), "rid2", n_pairs
        )
        return pairs.selectExpr("rid1 AS rid", "rid2 AS match_rid", SIMILARITY_EXPR)


def similar_in_time(
    sets: DataFrame,
    other_sets: DataFrame,
    threshold: ThresholdLike,
    time_col: str,
    seconds: int,
) -> DataFrame:
    """Return ``(rid, match_rid, similarity)`` for similar sets at most ``seconds`` apart.

    Both tables must have one row per ``rid``. ``time_col`` is bucketed into windows twice as long
    as the maximum gap, and sets are compared only within a window. Each set in the first table
    probes the two windows that can contain its matches. Duplicate sets are indexed once,
    regardless of their table and timestamp.
    """
    threshold = Threshold.of(threshold)
    max_gap = seconds * MICROS_PER_SECOND
    window_size = max(2 * max_gap, 1)

    def tag_records(df: DataFrame, is_probe: bool) -> DataFrame:
        df = df.withColumn("at", epoch_micros(df, time_col)).filter("at IS NOT NULL")
        return df.selectExpr(
            f"struct(at, rid AS id, {is_probe} AS seeks) AS rid", "tokens"
        )

    deduped = DeduplicatedSets.of(
        tag_records(sets, True).unionByName(tag_records(other_sets, False))
    )
    distinct_sets, members = deduped.renumbered()

    def assign_windows(side_filter: str, offsets: set[int]) -> DataFrame:
        window_ids = (
            f"(rid.at + {offset} - pmod(rid.at + {offset}, {window_size})) div {window_size}"
            for offset in offsets
        )
        scope_expr = f"explode(array({', '.join(window_ids)})) AS scope"
        return members.filter(side_filter).selectExpr(
            "number AS rid", scope_expr, "rid.id", "rid.at"
        )

    probes = assign_windows("rid.seeks", {-max_gap, max_gap})
    targets = assign_windows("NOT rid.seeks", {0})
    probe_scopes = materialize(probes.select("rid", "scope").distinct())
    target_scopes = materialize(targets.select("rid", "scope").distinct())
    similar_pairs = SimilarityIndex(distinct_sets, threshold).pairs_in_scopes(
        probe_scopes, target_scopes
    )
    identical_pairs = target_scopes.selectExpr(
        "rid AS rid1", "rid AS rid2", "scope", "1D AS similarity"
    )
    pairs = identical_pairs.union(
        similar_pairs.selectExpr("rid1", "rid2", "scope", SIMILARITY_EXPR)
    )
    for suffix, records in (("1", probes), ("2", targets)):
        pairs, n_pairs = counted(pairs)
        records = records.toDF(f"rid{suffix}", "scope", f"id{suffix}", f"at{suffix}")
        max_rows_per_key = n_pairs, deduped.most_copies
        pairs = tiled_join(
            pairs, records, [f"rid{suffix}", "scope"], at_most=max_rows_per_key
        )
    return pairs.filter(f"abs(at1 - at2) <= {max_gap}").selectExpr(
        "id1 AS rid", "id2 AS match_rid", "similarity"
    )


def verify_jaccard(
    pairs: DataFrame, sets: DataFrame, threshold: ThresholdLike
) -> DataFrame:
    """Return ``(rid1, rid2, similarity)``, ``rid1 < rid2``, for given pairs meeting the threshold.

    Repeated and reversed pairs are deduplicated, and self-pairs are dropped.
    """
    threshold = Threshold.of(threshold)
    collection = SetCollection.of(sets)
    ordered_ids = ("least(rid1, rid2) AS rid1", "greatest(rid1, rid2) AS rid2")
    candidates = with_set_sizes(
        pairs.filter("rid1 <> rid2").selectExpr(*ordered_ids).distinct(), collection
    )
    return (
        with_overlap_counts(
            candidates.filter(threshold.sizes_fit("n1", "n2")), collection, collection
        )
        .filter(f"n_shared >= {threshold.needed_overlap('n1', 'n2')}")
        .selectExpr("rid1", "rid2", SIMILARITY_EXPR)
    )


def contained_sets(sets: DataFrame, min_size: int = 1) -> DataFrame:
    """Return ``(inner_rid, outer_rid, n_inner, n_outer)`` for each proper subset-superset pair.

    Jaccard similarity misses these pairs when the set sizes differ widely. Sets with fewer than
    ``min_size`` tokens are excluded.
    """
    deduped = DeduplicatedSets.of(sets, min_size)
    candidates = materialize(_find_containment_candidates(deduped.distinct))
    shared_tokens = explode_shared_tokens(
        candidates, deduped.distinct, deduped.distinct
    )
    pairs, n_pairs = counted(
        shared_tokens.groupBy(*candidates.columns).count().filter("count = n1")
    )
    pairs = deduped.expand(deduped.expand(pairs, "rid1", n_pairs), "rid2", n_pairs)
    return pairs.drop("count").toDF("inner_rid", "outer_rid", "n_inner", "n_outer")


def _find_containment_candidates(collection: SetCollection) -> DataFrame:
    """Return ``(rid1, rid2, n1, n2)`` where set 2 has set 1's rarest token and signature bits."""
    with_signatures = collection.chunks.selectExpr("rid", "n", SIGNATURE_EXPR, "tokens")
    postings = with_signatures.selectExpr(
        "explode(tokens) AS token", "rid", "n", "bits"
    )
    token_freqs, token_stats = measure(
        collection.tokens().groupBy("token").agg(F.expr("count(*) AS freq")),
        most="coalesce(max(freq), 0)",
    )
    subsets, rarest_stats = measure(
        skew_join(postings, token_freqs, ["token"], at_most=token_stats["most"])
        .groupBy("rid", "n", "bits")
        .agg(F.expr("min_by(token, freq) AS token"), F.expr("min(freq) AS freq"))
        .filter("freq > 1")
        .selectExpr("token", "rid AS rid1", "n AS n1", "bits AS bits1", "freq"),
        most="coalesce(max(freq), 0)",
    )
    supersets = postings.toDF("token", "rid2", "n2", "bits2")
    return (
        tiled_join(
            subsets,
            supersets,
            ["token"],
            at_most=(rarest_stats["most"], rarest_stats["most"]),
        )
        .filter("n1 < n2 AND coalesce(bits1 & ~bits2, 0) = 0")
        .select("rid1", "rid2", "n1", "n2")
    )


def _find_similar_records(
    sets: DataFrame, threshold: ThresholdLike, min_size: int = 1
) -> DataFrame:
    threshold = Threshold.of(threshold)
    deduped, index = build_self_join_index(sets, threshold, min_size)
    return deduped.record_pairs(index.pairs(), threshold)
