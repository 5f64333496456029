"""Deduplication of records that are interchangeable in a similarity join."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.functions.jaccard import Threshold
from linkset.operators.collection import SIMILARITY_EXPR, SetCollection
from linkset.operators.skew import (
    split_by_bitmap_filter,
    skew_join,
    tiled_join,
    with_group_aggregates,
)
from linkset.scratch import counted, materialize, measure, release


@dataclass(frozen=True)
class DeduplicatedSets:
    """A collection deduplicated to its ``distinct`` sets, each represented by its smallest rid.

    Joins run on the distinct sets, so a large duplicate group costs no more than one record until
    its pairs are expanded. The chunks of both collections also have ``kept_rid`` and ``n_copies``.
    """

    everyone: SetCollection
    distinct: SetCollection
    most_copies: int

    @classmethod
    def of(cls, sets: DataFrame, min_size: int = 1) -> Self:
        """Group records that have identical token sets."""
        return cls._group(SetCollection.of(sets, min_size))

    def equal_in(self, vocabulary: DataFrame) -> Self:
        """Regroup, treating same-size sets that differ only outside ``vocabulary`` as duplicates.

        If no out-of-vocabulary token can match, such sets have the same similarity to any set.
        This collapses many near-duplicates, each with a few unique tokens, into one set.
        """
        return self._group(self.everyone.showing_only(vocabulary))

    @property
    def members(self) -> DataFrame:
        """``(rid, kept_rid, n_copies)`` for every record."""
        return self.everyone.records("rid", "kept_rid", "n_copies")

    def renumbered(self) -> tuple[SetCollection, DataFrame]:
        """Return the distinct sets with integer surrogate keys, and ``(rid, number)`` for every record.

        An index repeats a set's rid for each of its tokens, so wide rids should be replaced first.
        """
        surrogate_key = F.monotonically_increasing_id()
        chunks = materialize(self.distinct.chunks.withColumn("number", surrogate_key))
        key_mapping = chunks.select("kept_rid", "number")
        if self.distinct.is_split:
            key_mapping = materialize(
                key_mapping.groupBy("kept_rid").agg(F.min("number").alias("number"))
            )
            is_single_chunk = F.col("n") == F.size("tokens")
            split_chunks = (
                chunks.filter(~is_single_chunk)
                .drop("number")
                .join(key_mapping, "kept_rid")
            )
            chunks = chunks.filter(is_single_chunk).unionByName(
                materialize(split_chunks)
            )
        sets = chunks.selectExpr("number AS rid", "n", "part", "tokens")
        members = skew_join(
            self.members, key_mapping, ["kept_rid"], at_most=self.most_copies
        )
        return replace(self.distinct, chunks=sets), materialize(
            members.select("rid", "number")
        )

    def inner_pairs(self, threshold: Threshold) -> DataFrame:
        """Return a scored self-pair for each distinct set whose duplicates meet the threshold."""
        return (
            self.distinct.chunks.filter("n_copies > 1")
            .groupBy("rid", "n")
            .agg(F.expr("sum(size(tokens)) AS n_shared"))
            .filter(f"n_shared >= {threshold.needed_overlap('n', 'n')}")
            .selectExpr("rid AS rid1", "rid AS rid2", "n AS n1", "n AS n2", "n_shared")
        )

    def expand(self, rows: DataFrame, column: str, at_most: float) -> DataFrame:
        """Repeat each row for every duplicate of the set in ``column``, given ``at_most`` rows per set."""
        if self.most_copies <= 1:
            return rows
        duplicates = self.members.selectExpr(f"kept_rid AS {column}", "rid AS _copy")
        joined = tiled_join(
            rows, duplicates, [column], at_most=(at_most, self.most_copies)
        )
        return joined.withColumn(column, F.col("_copy")).select(*rows.columns)

    def record_pairs(self, pairs: DataFrame, threshold: Threshold) -> DataFrame:
        """Expand similar pairs of distinct sets into all record pairs, with ``rid1 < rid2``."""
        rows = pairs.unionByName(self.inner_pairs(threshold))
        rows, n_rows = counted(rows.withColumn("within", F.expr("rid1 = rid2")))
        max_matches = min(n_rows, self.distinct.n_chunks)
        rows = self.expand(self.expand(rows, "rid1", max_matches), "rid2", max_matches)
        return rows.filter("rid1 < rid2 OR NOT within").selectExpr(
            "least(rid1, rid2) AS rid1",
            "greatest(rid1, rid2) AS rid2",
            "n_shared",
            SIMILARITY_EXPR,
        )

    @classmethod
    def _group(cls, collection: SetCollection) -> Self:
        """Group records by a SHA-256 digest of their set size and tokens."""
        chunks = collection.chunks.selectExpr(
            "*", "unhex(sha2(n || to_json(tokens), 256)) digest"
        )
        to_release = [collection.chunks]
        if collection.has_long_sets:
            to_release.append(
                chunks := materialize(chunks.select("rid", "part", "digest"))
            )
        if collection.is_split:
            set_digest = F.expr(
                "unhex(sha2(to_json(sort_array(collect_list(digest))), 256)) AS digest"
            )
            chunks = chunks.drop("digest").join(
                chunks.groupBy("rid").agg(set_digest), "rid"
            )
        aggs = {"kept_rid": F.min("rid"), "n_copies": F.count("*")}
        labeled = with_group_aggregates(
            chunks, ["digest", "part"], at_most=collection.n_chunks, **aggs
        )
        labeled = labeled.drop("digest")
        if collection.has_long_sets:
            to_release.append(duplicates := materialize(labeled.filter("n_copies > 1")))
            labeled = _with_duplicate_groups(collection.chunks, duplicates)
        labeled, stats = measure(
            labeled, n="count_if(rid = kept_rid)", most="coalesce(max(n_copies), 0)"
        )
        release(*to_release)
        return cls(
            everyone=replace(collection, chunks=labeled),
            distinct=replace(
                collection, chunks=labeled.filter("rid = kept_rid"), n_chunks=stats["n"]
            ),
            most_copies=stats["most"],
        )


def _with_duplicate_groups(chunks: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``kept_rid`` and ``n_copies``, shuffling only the sets that may be in ``duplicates``."""
    candidates, unique_chunks = split_by_bitmap_filter(chunks, duplicates, "rid")
    return (
        candidates.join(duplicates, ["rid", "part"], "left")
        .unionByName(unique_chunks, allowMissingColumns=True)
        .selectExpr(
            *chunks.columns, "nvl(kept_rid, rid) kept_rid", "nvl(n_copies, 1) n_copies"
        )
    )
