"""Incrementally maintain a stored set collection and its similar pairs as sets are upserted."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.functions.jaccard import Threshold, ThresholdLike
from linkset.operators.changes import latest_versions
from linkset.operators.collection import SIMILARITY_EXPR, SetCollection
from linkset.operators.index import IncrementalIndex
from linkset.operators.ranking import top_k_per_group
from linkset.operators.similarity import similarity_join
from linkset.operators.skew import skew_join
from linkset.scratch import counted, scratch_scope, stage
from linkset.session import CHUNK_TOKENS
from linkset.sources.store import Store

_PAIR_COLUMNS = ["rid1", "rid2"]
#: Key columns of the tables that are deduplicated to the latest version per key on read.
_TABLE_KEYS = {"uploads": ["rid"], "pairs": _PAIR_COLUMNS}
# Each record version is stored as a separate set, so sets and their index entries are immutable.
_VERSIONED_RID_EXPR = "struct(rid AS record, version) AS rid"


class SimilarPairStore:
    """A set collection and its similar pairs, stored under ``path``. Upserts write only deltas.

    The ``sets`` and ``index`` tables hold every version of each record, and ``token_order`` holds
    the token frequencies used to index all of them. ``uploads`` tracks the current version of each
    changed record. ``pairs`` holds versioned rows for each pair, and the latest version wins.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    @classmethod
    def create(cls, path: str, sets: DataFrame, threshold: ThresholdLike) -> Self:
        """Create a store at an unused path with ``(rid, tokens)``, its index and similar pairs."""
        spark = sets.sparkSession
        pair_store = cls(spark, path)
        if pair_store.store.version:
            raise FileExistsError(f"{path} is in use already")
        initial_sets = sets.selectExpr("rid", "tokens", "bigint(NULL) AS version")
        with scratch_scope(spark):
            index = IncrementalIndex.of(
                SetCollection.of(
                    initial_sets.selectExpr(_VERSIONED_RID_EXPR, "tokens")
                ),
                threshold,
            )
            tables = {
                "sets": index.collection.chunks,
                "index": index.entries,
                "token_order": index.freqs,
                "uploads": initial_sets.drop("tokens").limit(0),
                "pairs": similarity_join(sets, threshold).withColumn(
                    "version", F.lit(0)
                ),
            }
            metadata = {
                "threshold": str(threshold),
                "chunk_tokens": CHUNK_TOKENS.get(spark),
            }
            pair_store.store.commit(
                replace=tables, notes=metadata | _sizes(index.collection)
            )
        return pair_store

    def pairs(self) -> DataFrame:
        """Return the current similar pairs as ``(rid1, rid2, similarity)`` with ``rid1 < rid2``."""
        return self._current("pairs").filter("similarity IS NOT NULL").drop("version")

    def upsert(self, updates: DataFrame) -> None:
        """Upsert ``(arrival_id, rid, tokens)`` rows into the collection and update its pairs.

        For each record, the row with the highest ``arrival_id`` replaces the stored set, so
        duplicate and stale updates are no-ops. Only changed records are indexed and compared.
        """
        versioned_updates = updates.selectExpr(
            "rid", "tokens", "bigint(arrival_id) AS version"
        )
        latest_updates = top_k_per_group(
            versioned_updates, ["rid"], [F.desc("version")], 1
        )
        with_applied_version = latest_updates.join(
            self._current("uploads").toDF("rid", "applied"), "rid", "left"
        )
        newer_updates = with_applied_version.filter(
            "applied IS NULL OR version > applied"
        ).select(versioned_updates.columns)
        with scratch_scope(self.store.spark):
            changed_sets, n_changed = counted(newer_updates, save=stage)
            if not n_changed:
                return
            stored_index = self._index()
            delta_index = stored_index.index_alike(
                SetCollection.of(changed_sets.selectExpr(_VERSIONED_RID_EXPR, "tokens"))
            )
            merged_index = stored_index.union(delta_index)
            uploads = changed_sets.select("rid", "version")
            tables = {
                "sets": delta_index.collection.chunks,
                "index": delta_index.entries,
                "uploads": uploads,
                "pairs": self._pair_versions(
                    merged_index.matches_of(delta_index), uploads
                ),
            }
            self.store.commit(append=tables, notes=_sizes(merged_index.collection))

    def compact(self) -> None:
        """Rewrite all tables, dropping superseded versions from ``uploads`` and ``pairs``."""
        self.store.commit(
            replace={name: self._current(name) for name in self.store.tables}
        )

    def _current(self, name: str) -> DataFrame:
        df = self.store.read(name)
        return latest_versions(df, _TABLE_KEYS[name]) if name in _TABLE_KEYS else df

    def _index(self) -> IncrementalIndex:
        metadata, read = self.store.notes, self.store.read
        if CHUNK_TOKENS.get(self.store.spark) != metadata["chunk_tokens"]:
            raise ValueError(
                f"this store needs {CHUNK_TOKENS.key}={metadata['chunk_tokens']}"
            )
        collection = SetCollection(
            read("sets"), metadata["n_chunks"], metadata["largest"]
        )
        threshold = Threshold.of(metadata["threshold"])
        return IncrementalIndex(
            collection, threshold, read("token_order"), read("index")
        )

    def _pair_versions(self, matches: DataFrame, uploads: DataFrame) -> DataFrame:
        """Return new, rescored and deleted pairs of the changed records.

        Deleted pairs are written as tombstones with a null similarity.
        """
        current_versions = latest_versions(
            self._current("uploads").union(uploads), ["rid"]
        )
        matches, n_matches = counted(
            matches.filter("rid1.record <> rid2.record").selectExpr(
                "rid1.record AS probe",
                "rid2.record AS rid",
                "rid2.version AS matched",
                SIMILARITY_EXPR,
            )
        )
        new_pairs = (
            skew_join(matches, current_versions, ["rid"], "left", at_most=n_matches)
            .filter("matched <=> version")
            .selectExpr(
                "least(probe, rid) AS rid1",
                "greatest(probe, rid) AS rid2",
                "similarity",
            )
        )
        affected_by_rid1, affected_by_rid2 = (
            skew_join(
                self.pairs(),
                uploads.selectExpr(f"rid AS {join_key}"),
                [join_key],
                "left_semi",
            )
            for join_key in _PAIR_COLUMNS
        )
        old_pairs = affected_by_rid1.unionByName(affected_by_rid2).withColumnRenamed(
            "similarity", "old"
        )
        return (
            new_pairs.unionByName(old_pairs, allowMissingColumns=True)
            .groupBy(_PAIR_COLUMNS)
            .agg(F.max("similarity").alias("similarity"), F.max("old").alias("old"))
            .filter("NOT similarity <=> old")
            .select(
                *_PAIR_COLUMNS, "similarity", F.lit(self.store.version).alias("version")
            )
        )


def diff_pairs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of pairs and return ``(rid1, rid2, status, similarity)``.

    ``status`` is ``added``, ``removed`` or ``kept``, and ``similarity`` is the most recent score.
    """
    old_pairs = before.withColumnRenamed("similarity", "old")
    return old_pairs.join(after, _PAIR_COLUMNS, "full").selectExpr(
        *_PAIR_COLUMNS,
        "if(old IS NULL, 'added', if(similarity IS NULL, 'removed', 'kept')) AS status",
        "coalesce(similarity, old) AS similarity",
    )


def _sizes(collection: SetCollection) -> dict[str, int]:
    return {"n_chunks": collection.n_chunks, "largest": collection.largest}
