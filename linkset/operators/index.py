"""An inverted index for exact set similarity joins with a Jaccard threshold.

Narrow index rows are equi-joined on their token. Size, position and 64-bit signature filters run
inside that join, and tokens are fetched only for the pairs that pass. None of the filters can
produce false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linkset.functions.jaccard import Threshold, ThresholdLike, token_bitmask_sql
from linkset.operators.collection import SetCollection, with_overlap_counts
from linkset.operators.components import label_connected_nodes
from linkset.operators.copies import DeduplicatedSets
from linkset.operators.ranking import with_row_positions
from linkset.operators.skew import HotKeys, skew_join, tiled_join, with_group_aggregates
from linkset.scratch import counted, materialize, measure, stage
from linkset.session import HOT_KEY_ROWS, TILE_ROWS

#: The 64-bit signature of a set. Null for large sets, which would set every bit.
SIGNATURE_EXPR = f"""if(
    n <= 256 AND n = size(tokens),
    aggregate(tokens, 0L, (bits, token) -> bits | {token_bitmask_sql("token")}),
    NULL
) AS bits"""

_SCOPED_TOKEN_COLUMNS = ("token", "scope")


class SimilarityIndex:
    """A prefix index of the rarest tokens of each set, stored as ``(token, rid, n, pos, bits)``.

    Tokens that occur in only one set are omitted, unless the index is built ``for_probes`` from
    outside the collection. All methods return ``(rid1, rid2, n1, n2, n_shared)``.
    """

    def __init__(
        self,
        collection: SetCollection,
        threshold: Threshold,
        *,
        for_probes: bool = False,
    ):
        self.collection = collection
        self.threshold = threshold
        self.for_probes = for_probes
        self._freqs, stats = measure(
            _count_token_frequencies(collection), most="coalesce(max(freq), 0)"
        )
        indexed_freqs = self._freqs if for_probes else self._freqs.filter("freq > 1")
        hot_keys = HotKeys.find(
            indexed_freqs, ["token"], count="freq", at_most=stats["most"]
        )
        self._entries = _build_prefix_entries(
            collection, indexed_freqs, hot_keys, threshold
        )
        self._longest_list = _get_posting_list_bound(self._entries, stats["most"])

    @property
    def is_crowded(self) -> bool:
        """Whether any posting list is so long that its pairs would dominate the join."""
        return self._longest_list > TILE_ROWS.get(self._entries.sparkSession)

    def pairs(self) -> DataFrame:
        """Return each similar pair within the collection exactly once."""
        # A set only has to match sets at least as large, so a shorter prefix is enough.
        overlap = self.threshold.needed_overlap("n", "n")
        short_prefixes = self._entries.filter(
            _prefix_predicate(overlap, self.threshold)
        )
        token_matches = self._meet(self._entries, short_prefixes, self._longest_list)
        return self._verify(
            token_matches.filter("n1 > n2 OR n1 = n2 AND rid1 < rid2"), self.collection
        )

    def matches(self, probes: SetCollection) -> DataFrame:
        """Return all similar pairs of a probe set (``rid1``) and an indexed set (``rid2``)."""
        if not self.for_probes:
            raise ValueError("this index was not built for probes")
        entries = _build_prefix_entries(
            probes, self._freqs, _find_hot_tokens(probes), self.threshold
        )
        return self._verify(self._meet(entries, self._entries, probes.n_chunks), probes)

    def pairs_in_scopes(
        self, probe_scopes: DataFrame, indexed_scopes: DataFrame
    ) -> DataFrame:
        """Return all similar pairs of different sets, with one row per shared ``scope``.

        Both inputs hold distinct ``(rid, scope)`` rows: ``probe_scopes`` for the ``rid1`` side and
        ``indexed_scopes`` for the ``rid2`` side. Sets with no shared scope are never compared.
        """
        left, right = (
            _with_side_suffix(
                skew_join(scopes, self._entries, ["rid"]), suffix, _SCOPED_TOKEN_COLUMNS
            )
            for scopes, suffix in ((probe_scopes, "1"), (indexed_scopes, "2"))
        )
        token_matches = tiled_join(
            left, right, _SCOPED_TOKEN_COLUMNS, at_most=(self._longest_list,) * 2
        )
        non_self_matches = token_matches.filter("rid1 <> rid2")
        candidates = materialize(
            _filter_candidate_pairs(non_self_matches, self.threshold, "scope").drop(
                "count"
            )
        )
        sets = self.collection
        similar_pairs = _score(
            candidates.drop("scope").distinct(), sets, sets, self.threshold
        )
        return similar_pairs.join(candidates.drop("n1", "n2"), ["rid1", "rid2"])

    def connecting_pairs(self) -> DataFrame:
        """Return enough similar pairs to preserve the similarity graph's connected components.

        A cluster of near-duplicates has quadratically many pairs, so each set is first compared
        with just one leader set per token. Only sets that end up outside the leader's component
        are then compared with the rest of that token's posting list.
        """
        if not self.is_crowded:
            return self.pairs()
        with_leader = with_group_aggregates(
            self._entries, ["token"], leader=F.min(F.struct("n", "rid"))
        )
        leader_pairs = with_leader.filter("rid <> leader.rid").selectExpr(
            "rid AS rid1", "leader.rid AS rid2", "n AS n1", "leader.n AS n2"
        )
        sets = self.collection
        leader_pairs = materialize(
            _score(leader_pairs.distinct(), sets, sets, self.threshold)
        )
        components = label_connected_nodes(
            leader_pairs.selectExpr("rid1 AS src", "rid2 AS dst")
        )
        labelled = skew_join(
            self._entries, components.toDF("rid", "piece"), ["rid"], "left"
        )
        labelled = materialize(labelled.withColumn("piece", F.coalesce("piece", "rid")))
        leader_component = F.min_by("piece", F.struct("n", "rid"))
        unmatched = with_group_aggregates(
            labelled, ["token"], leading=leader_component
        ).filter("piece <> leading")
        token_matches = self._meet(
            materialize(unmatched.drop("leading")), labelled, self._longest_list
        )
        needs_swap = F.col("rid1") > F.col("rid2")
        ordered_columns = {
            f"{name}{side}": F.when(needs_swap, F.col(f"{name}{other}")).otherwise(
                F.col(f"{name}{side}")
            )
            for name in ("rid", "n", "pos")
            for side, other in ("12", "21")
        }
        cross_component = token_matches.filter("piece1 <> piece2").withColumns(
            ordered_columns
        )
        return leader_pairs.unionByName(self._verify(cross_component, self.collection))

    def _meet(self, left: DataFrame, right: DataFrame, left_bound: int) -> DataFrame:
        return _meet(left, right, (left_bound, self._longest_list))

    def _verify(self, token_matches: DataFrame, left: SetCollection) -> DataFrame:
        return _score(
            _filter_candidate_pairs(token_matches, self.threshold),
            left,
            self.collection,
            self.threshold,
        )


@dataclass(frozen=True)
class IncrementalIndex:
    """An index that supports appending sets by fixing the token order at creation.

    Tokens missing from ``freqs`` are treated as the rarest. Any fixed order gives exact results.
    """

    collection: SetCollection
    threshold: Threshold
    freqs: DataFrame
    entries: DataFrame

    @classmethod
    def of(cls, collection: SetCollection, threshold: ThresholdLike) -> Self:
        """Index a collection using its own token frequencies."""
        freqs = materialize(_count_token_frequencies(collection))
        return cls._ordered_by(freqs, collection, Threshold.of(threshold))

    def index_alike(self, collection: SetCollection) -> Self:
        """Index another collection using the same token order."""
        return self._ordered_by(self.freqs, collection, self.threshold)

    def union(self, other: Self) -> Self:
        """Return an index containing the sets of both indexes."""
        left, right = self.collection, other.collection
        combined = SetCollection(
            left.chunks.unionByName(right.chunks),
            left.n_chunks + right.n_chunks,
            max(left.largest, right.largest),
        )
        return replace(
            self, collection=combined, entries=self.entries.unionByName(other.entries)
        )

    def matches_of(self, probes: Self) -> DataFrame:
        """Return ``(rid1, rid2, n1, n2, n_shared)`` for each probe and similar indexed set."""
        probe_tokens = stage(probes.entries.select("token").distinct())
        hot_keys = HotKeys.find(
            self.entries, ["token"], at_most=self.collection.n_chunks
        )
        postings, n_postings = counted(
            hot_keys.join(self.entries, probe_tokens, "left_semi")
        )
        bounds = probes.collection.n_chunks, _get_posting_list_bound(
            postings, n_postings
        )
        candidates = _filter_candidate_pairs(
            _meet(probes.entries, postings, bounds), self.threshold
        )
        return _score(candidates, probes.collection, self.collection, self.threshold)

    @classmethod
    def _ordered_by(
        cls, freqs: DataFrame, collection: SetCollection, threshold: Threshold
    ) -> Self:
        entries = _build_prefix_entries(
            collection, freqs, _find_hot_tokens(collection), threshold, "left"
        )
        return cls(collection, threshold, freqs, entries)


def build_self_join_index(
    sets: DataFrame, threshold: Threshold, min_size: int = 1
) -> tuple[DeduplicatedSets, SimilarityIndex]:
    """Deduplicate the sets and index one representative per group.

    If a posting list is still too long, also group sets that differ only in tokens that no other
    record contains.
    """
    deduplicated = DeduplicatedSets.of(sets, min_size)
    index = SimilarityIndex(deduplicated.distinct, threshold)
    if index.is_crowded:
        token_counts = deduplicated.everyone.tokens().groupBy("token").count()
        deduplicated = deduplicated.equal_in(token_counts.filter("count > 1"))
        index = SimilarityIndex(deduplicated.distinct, threshold)
    return deduplicated, index


def _count_token_frequencies(collection: SetCollection) -> DataFrame:
    return (
        collection.tokens()
        .groupBy(_token_join_key(collection))
        .agg(F.expr("count(*) AS freq"))
    )


def _find_hot_tokens(collection: SetCollection) -> HotKeys:
    tokens = collection.tokens().select(_token_join_key(collection))
    return HotKeys.find(tokens, ["token"], at_most=collection.n_chunks)


def _build_prefix_entries(
    collection: SetCollection,
    freqs: DataFrame,
    hot_keys: HotKeys,
    threshold: Threshold,
    how: str = "inner",
) -> DataFrame:
    with_signature = collection.chunks.selectExpr("rid", "n", SIGNATURE_EXPR, "tokens")
    # Join a set's size and signature back after its tokens are colocated again. That never happens
    # for a set too large for one task, so in that case carry the columns on every token row.
    spans_tasks = collection.largest > HOT_KEY_ROWS.get(with_signature.sparkSession)
    extra_columns = ["n", "bits"] if spans_tasks else []
    tokens = with_signature.selectExpr(
        "rid", *extra_columns, "explode(tokens) AS token"
    )
    # Tokens without a frequency come first in a prefix. When they cannot match, an inner join drops
    # them, and counting positions from the end gives the same prefixes with fewer rows.
    with_freq = hot_keys.join(
        tokens.withColumn("token", _token_join_key(collection)), freqs, how
    )
    freq_desc_order = [F.desc("freq"), F.desc("token")]
    ranked = with_row_positions(
        with_freq, ["rid"], freq_desc_order, at_most=collection.largest
    )
    if not spans_tasks:
        ranked = ranked.join(
            collection.records("rid", "n", SIGNATURE_EXPR).hint("merge"), "rid"
        )
    entries = ranked.selectExpr("token", "rid", "n", "n - 1 - pos AS pos", "bits")
    return materialize(
        entries.filter(_prefix_predicate(threshold.least_overlap("n"), threshold))
    )


def _get_posting_list_bound(entries: DataFrame, at_most: int) -> int:
    """Return an upper bound on posting list length, counting only if it could exceed a tile."""
    if at_most <= TILE_ROWS.get(entries.sparkSession):
        return at_most
    return entries.groupBy("token").count().agg(F.max("count")).first()[0] or 0


def _prefix_predicate(overlap: str, threshold: Threshold) -> str:
    return f"pos <= n - {overlap} + {threshold.spare_tokens('n')}"


def _meet(left: DataFrame, right: DataFrame, at_most: tuple[int, int]) -> DataFrame:
    return tiled_join(
        _with_side_suffix(left, "1"),
        _with_side_suffix(right, "2"),
        ["token"],
        at_most=at_most,
    )


def _with_side_suffix(
    df: DataFrame, suffix: str, join_keys: Sequence[str] = ("token",)
) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else name + suffix for name in df.columns)
    )


def _filter_candidate_pairs(
    token_matches: DataFrame, threshold: Threshold, *by: str
) -> DataFrame:
    min_overlap = threshold.needed_overlap("n1", "n2")
    prefix_extension = threshold.spare_tokens("least(n1, n2)")
    return (
        token_matches.filter(threshold.sizes_fit("n1", "n2"))
        .filter(f"least(n1 - pos1, n2 - pos2) + {prefix_extension} >= {min_overlap}")
        .filter(threshold.signatures_fit("n1", "n2", "bits1", "bits2"))
        .groupBy("rid1", "rid2", "n1", "n2", *by)
        .count()
        .filter(f"count > {prefix_extension}")
    )


def _score(
    candidates: DataFrame,
    left: SetCollection,
    right: SetCollection,
    threshold: Threshold,
) -> DataFrame:
    scored = with_overlap_counts(candidates, left, right)
    return scored.filter(f"n_shared >= {threshold.needed_overlap('n1', 'n2')}")


def _token_join_key(collection: SetCollection) -> Column:
    """Return the token join key, hashing strings. A collision only adds a candidate to verify."""
    is_string = collection.chunks.schema["tokens"].dataType.elementType == StringType()
    return F.expr("xxhash64(token) AS token" if is_string else "token")
