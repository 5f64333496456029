"""MinHash LSH similarity join for low thresholds, where prefix filtering prunes few pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkset.functions.jaccard import Threshold, ThresholdLike, token_bitmask_sql
from linkset.operators.collection import SetCollection, with_overlap_counts
from linkset.operators.copies import DeduplicatedSets
from linkset.operators.skew import tiled_join
from linkset.scratch import counted, release
from linkset.session import TILE_ROWS, get_shuffle_partitions

#: Number of sets whose MinHash signatures one task holds in memory.
_SETS_PER_TASK = 200_000


def approximate_similarity_join(
    sets: DataFrame, threshold: ThresholdLike, recall: float = 0.95, band_size: int = 3
) -> DataFrame:
    """Return ``(rid1, rid2, similarity)`` for most of the similar pairs, with no false positives.

    Two sets become a candidate pair when they match on a full band of MinHash values (Broder,
    1997). The number of bands is chosen so that a pair exactly at the threshold is found with
    probability ``recall``. More similar pairs are more likely to be found, and identical sets
    always are. All returned similarities are exact.
    """
    threshold = Threshold.of(threshold)
    if not 0 < recall < 1:
        raise ValueError(f"recall must lie between 0 and 1, not {recall}")
    band_miss_prob = 1 - (threshold.p / threshold.q) ** band_size
    n_bands = (
        math.ceil(math.log(1 - recall) / math.log(band_miss_prob))
        if band_miss_prob
        else 1
    )

    deduplicated = DeduplicatedSets.of(sets)
    distinct_sets = deduplicated.distinct
    # Most sets are alone in their bucket. Counting a bucket is linear, so cheaper than pairing it.
    buckets = _build_lsh_buckets(distinct_sets, n_bands, band_size).withColumn(
        "size", F.count("*").over(Window.partitionBy("bucket"))
    )
    is_large = f"size > {TILE_ROWS.get(sets.sparkSession)}"
    shared_buckets, n_large_bucket_rows = counted(buckets.filter("size > 1"), is_large)
    left, right = _get_self_join_sides(shared_buckets.filter(f"NOT {is_large}"))
    collisions = left.join(right.hint("merge"), "bucket")
    if n_large_bucket_rows:
        collisions = collisions.unionByName(
            tiled_join(
                *_get_self_join_sides(shared_buckets.filter(is_large)), ["bucket"]
            )
        )
    candidates = (
        collisions.filter(f"rid1 < rid2 AND {threshold.sizes_fit('n1', 'n2')}")
        .filter(threshold.signatures_fit("n1", "n2", "bits1", "bits2"))
        .select("rid1", "rid2", "n1", "n2")
        .distinct()
    )
    min_overlap = threshold.needed_overlap("n1", "n2")
    similar_pairs = with_overlap_counts(
        candidates, distinct_sets, distinct_sets
    ).filter(f"n_shared >= {min_overlap}")
    release(shared_buckets)
    return deduplicated.record_pairs(similar_pairs, threshold).drop("n_shared")


def _build_lsh_buckets(sets: SetCollection, n_bands: int, band_size: int) -> DataFrame:
    """Return one ``(bucket, rid, n, bits)`` row per set and band."""
    band_hashes = ", ".join(
        _band_hash_expr(band_index, band_size) for band_index in range(n_bands)
    )
    sketch_aggs = F.expr(f"array({band_hashes}) AS bands"), F.expr(
        f"bit_or({token_bitmask_sql('token')}) AS bits"
    )

    def compute_sketches(chunks: DataFrame) -> DataFrame:
        return (
            chunks.withColumn("token", F.explode("tokens"))
            .groupBy("rid", "n")
            .agg(*sketch_aggs)
        )

    # A short set is smaller than its MinHash signature, so shuffle the set instead.
    is_short = F.expr(f"n <= {n_bands * band_size}")
    n_partitions = max(
        get_shuffle_partitions(sets.chunks.sparkSession),
        sets.n_chunks // _SETS_PER_TASK,
    )
    short_sets = sets.chunks.filter(is_short).repartition(n_partitions, "rid")
    sketches = compute_sketches(short_sets).union(
        compute_sketches(sets.chunks.filter(~is_short))
    )
    return sketches.selectExpr("explode(bands) AS bucket", "rid", "n", "bits")


def _get_self_join_sides(buckets: DataFrame) -> list[DataFrame]:
    df = buckets.select("bucket", "rid", "n", "bits")
    return [df.toDF("bucket", f"rid{side}", f"n{side}", f"bits{side}") for side in "12"]


def _band_hash_expr(band_index: int, size: int) -> str:
    """Return a SQL expression that hashes one band of a set's MinHash signature."""
    min_hashes = ", ".join(
        f"min(xxhash64(token, {band_index * size + row}))" for row in range(size)
    )
    return f"xxhash64({min_hashes})"
