"""Group near-duplicate documents by word shingle similarity and keep one document per group.

Identical shingle sets are deduplicated first. Chosen-path trees over MinHash sketches then generate
candidates (:mod:`.chosen_path`), and every match is verified against the full sets
(:mod:`.confirmation`). There are therefore no false positives, and false negatives are rare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkset.functions.jaccard import Threshold, ThresholdLike
from linkset.llm.arrays import RaggedArray, WordHashes, iter_text_slices
from linkset.llm.chosen_path import (
    ChosenPathForest,
    find_candidate_clusters,
    compute_minhash_sketches,
)
from linkset.llm.confirmation import find_verified_components, assign_neighbourhoods
from linkset.llm.frames import text_or_empty
from linkset.operators.skew import HotKeys, skew_join, repartition_to_cores
from linkset.scratch import counted, stage

_TEXT_KEY = ["doc_id", "version"]


def near_duplicate_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: ThresholdLike = 0.8,
    recall: float = 0.999,
    leaf_size: int = 250,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs(doc_id, text)``.

    Each document is represented by the set of ``width``-word shingles in its full text, with A-Z
    lower-cased and words split on ASCII whitespace. A shorter text is a single shingle. Shingles
    are compared by 64-bit hash. Documents are linked if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``kept`` is
    true if that is the row's own id.

    ``recall`` is the probability that a pair exactly at the threshold becomes a candidate,
    regardless of tree depth; it is much higher for more similar pairs. Nodes with up to
    ``leaf_size`` sets are compared exhaustively.

    A null or blank text has no shingles and no links. Rows that share an id are each matched on
    their own text. A row with a null id is never linked: its component is null and it is kept.
    Other columns are ignored, and empty input returns an empty result.
    """
    groups = _groups(docs, width, Threshold.of(threshold), recall, leaf_size)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: ThresholdLike = 0.8,
    recall: float = 0.999,
    leaf_size: int = 250,
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. All rows with a null id are retained.
    """
    groups = _groups(docs, width, Threshold.of(threshold), recall, leaf_size)
    rows = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", _text_version_hash(), F.struct("*").alias("row")
    )
    deduplicated = rows.dropDuplicates(_TEXT_KEY).join(
        groups.filter("NOT kept"), _TEXT_KEY, "left_anti"
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _groups(
    docs: DataFrame, width: int, threshold: Threshold, recall: float, leaf_size: int
) -> DataFrame:
    if width < 1:
        raise ValueError(f"width must be at least 1, not {width}")
    forest = ChosenPathForest(threshold.p / threshold.q, recall, leaf_size)
    texts = docs.select("doc_id", "text", _text_version_hash())
    summary = _map_shingle_sets(
        _summarize_sets, width, "n_shingles long, digest binary, sketch binary"
    )
    summarized = repartition_to_cores(texts).select(
        *_TEXT_KEY, summary.alias("summary")
    )
    sketches, n_docs = counted(summarized.select(*_TEXT_KEY, "summary.*"), save=stage)
    is_linkable = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = _deduplicate_sets(sketches.filter(is_linkable))

    clusters = find_candidate_clusters(distinct_sets, forest)
    candidates = distinct_sets.join(assign_neighbourhoods(clusters), "set_id")
    candidate_texts = texts.join(candidates, _TEXT_KEY).dropDuplicates(_TEXT_KEY)
    tokens = _map_shingle_sets(_serialize_sets, width, "binary").alias("tokens")
    sets = stage(
        candidate_texts.select(
            "set_id", "neighbourhood", F.expr("n_shingles AS size"), tokens
        )
    )
    component_ids = _assign_component_ids(
        distinct_sets, find_verified_components(sets, clusters, threshold)
    )

    hot_keys = HotKeys.find(distinct_sets, ["digest"], count="copies", at_most=n_docs)
    return (
        hot_keys.join(sketches.filter(is_linkable), component_ids, "left")
        .unionByName(sketches.filter(~is_linkable), allowMissingColumns=True)
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct set with a new ``set_id``, its ``copies`` count and smallest text key."""
    return stage(
        sketches.groupBy("digest", "n_shingles", "sketch")
        .agg(F.min(F.struct(*_TEXT_KEY)).alias("first"), F.count("*").alias("copies"))
        .selectExpr(
            "monotonically_increasing_id() AS set_id", "* EXCEPT (first)", "first.*"
        )
    )


def _assign_component_ids(distinct_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(digest, component_id)`` for the sets that have exact or near duplicates."""
    members, n_members = counted(
        distinct_sets.join(components, "set_id", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr("digest", "doc_id", "coalesce(component, set_id) AS component"),
        save=stage,
    )
    min_doc_ids = stage(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    labelled = skew_join(members, min_doc_ids, ["component"], at_most=n_members)
    return labelled.select("digest", "component_id")


def _text_version_hash() -> Column:
    """Hash ``text`` to distinguish different texts that share an id."""
    return F.xxhash64("text").alias("version")


def _map_shingle_sets(
    func: Callable[[RaggedArray], pa.Array], width: int, return_type: str
) -> Column:
    """Return a column that applies ``func`` to the shingle sets of ``text`` in an Arrow UDF."""

    @F.arrow_udf(return_type)
    def map_texts(texts: pa.Array) -> pa.Array:
        sets = (
            WordHashes(texts[rows]).grams(width).distinct()
            for rows in iter_text_slices(texts)
        )
        return pa.concat_arrays([*map(func, sets)])

    return map_texts(text_or_empty("text"))


def _summarize_sets(sets: RaggedArray) -> pa.Array:
    digests = [hashlib.sha256(tokens).digest()[:16] for tokens in sets]
    sketches = [sketch.tobytes() for sketch in compute_minhash_sketches(sets)]
    columns = pa.array(sets.lengths), pa.array(digests), pa.array(sketches)
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "sketch"])


def _serialize_sets(sets: RaggedArray) -> pa.Array:
    return pa.array([tokens.tobytes() for tokens in sets], pa.binary())
