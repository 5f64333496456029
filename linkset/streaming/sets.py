"""Streaming jobs for uploads with the schema ``(arrival_id, rid, tokens, tagged_at)``.

Redelivered uploads are deduplicated on ``arrival_id`` using Spark's state store.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.functions.jaccard import ThresholdLike
from linkset.functions.values import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    utc_date,
)
from linkset.operators.ranking import top_k_per_group
from linkset.operators.similarity import SetMatcher, similar_in_time
from linkset.operators.skew import skew_join
from linkset.streaming.job import StreamJob, BatchUpdate, deduplicate_stream

# This composite key carries each upload's record id through the similarity join.
_UPLOAD_KEY_EXPR = "struct(arrival_id, rid AS record) AS rid"


class TopTokens(StreamJob):
    """Maintain the top ``k`` tokens per UTC day as ``(tagged_on, place, token, n_arrivals)``.

    Counts are kept in the state store and only increase, so a token can enter a day's top ``k``
    only in a batch that changes its count. It is therefore enough to re-rank the previous top
    ``k`` together with the updated counts.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, k: int = 10):
        super().__init__(spark, path)
        self.k = k

    def prepare(self, stream: DataFrame) -> DataFrame:
        tagged_on = utc_date(stream, "tagged_at").alias("tagged_on")
        uploads = stream.filter("tagged_at IS NOT NULL").select(
            "arrival_id", "tokens", tagged_on
        )
        return (
            deduplicate_stream(uploads, ["arrival_id"])
            .select("tagged_on", F.explode(F.array_distinct("tokens")).alias("token"))
            .filter("token IS NOT NULL")
            .groupBy("tagged_on", "token")
            .agg(F.count("*").alias("n_arrivals"))
        )

    def update(self, batch: DataFrame) -> BatchUpdate:
        if self.store.version:
            grouped = batch.unionByName(self.result().drop("place")).groupBy(
                "tagged_on", "token"
            )
            batch = grouped.agg(F.max("n_arrivals").alias("n_arrivals"))
        top_tokens = top_k_per_group(
            batch, ["tagged_on"], [F.desc("n_arrivals"), "token"], self.k
        )
        return BatchUpdate(
            replace={
                "result": top_tokens.select("tagged_on", "place", "token", "n_arrivals")
            }
        )


class SimilarToStored(StreamJob):
    """Match uploads to similar stored records, producing ``(arrival_id, match_rid, similarity)``.

    Matches with the upload's own record are excluded. The stored records are indexed once, when
    the job is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stored: DataFrame,
        threshold: ThresholdLike,
    ):
        super().__init__(spark, path)
        self._matcher = SetMatcher(stored, threshold)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select("arrival_id", "rid", "tokens"), ["arrival_id"]
        )

    def update(self, batch: DataFrame) -> BatchUpdate:
        matches = self._matcher.match(batch.selectExpr(_UPLOAD_KEY_EXPR, "tokens"))
        non_self_matches = matches.filter("NOT match_rid <=> rid.record")
        return BatchUpdate(
            append={
                "result": non_self_matches.select(
                    "rid.arrival_id", "match_rid", "similarity"
                )
            }
        )


class SimilarArrivals(StreamJob):
    """Find similar uploads of different records, as ``(arrival_id1, arrival_id2, similarity)``.

    The two uploads must be tagged at most ``seconds`` apart. All uploads are retained in the
    ``uploads`` table, so one that arrives weeks late is still matched. The table is clustered by
    date; a batch reads only the relevant dates, and is compared only with uploads in the same or
    adjacent time buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, threshold: ThresholdLike, seconds: int
    ):
        super().__init__(spark, path)
        self.threshold = threshold
        self.seconds = seconds

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_uploads = stream.filter("tagged_at IS NOT NULL AND size(tokens) > 0")
        uploads = valid_uploads.select("arrival_id", "rid", "tokens", "tagged_at")
        return deduplicate_stream(uploads, ["arrival_id"]).selectExpr(
            _UPLOAD_KEY_EXPR, "tokens", "tagged_at"
        )

    def update(self, batch: DataFrame) -> BatchUpdate:
        batch = candidates = batch.withColumn("tagged_on", utc_date(batch, "tagged_at"))
        if self.store.version:
            candidates = batch.unionByName(
                self._nearby(self.store.read("uploads"), batch)
            )
        matches = similar_in_time(
            batch, candidates, self.threshold, "tagged_at", self.seconds
        )
        pairs = matches.filter("rid.record <> match_rid.record").selectExpr(
            "least(rid.arrival_id, match_rid.arrival_id) AS arrival_id1",
            "greatest(rid.arrival_id, match_rid.arrival_id) AS arrival_id2",
            "similarity",
        )
        clustered_uploads = batch.hint("rebalance", "tagged_on").sortWithinPartitions(
            "tagged_on"
        )
        return BatchUpdate(
            append={"result": pairs.distinct(), "uploads": clustered_uploads}
        )

    def _nearby(self, uploads: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the stored uploads within one time bucket of any upload in the batch."""
        bucket_micros = max(self.seconds, 1) * MICROS_PER_SECOND
        margin_days = math.ceil(bucket_micros / MICROS_PER_DAY)
        day = F.unix_date("tagged_on")
        days = (
            batch.select(F.explode(F.sequence(day - margin_days, day + margin_days)))
            .distinct()
            .collect()
        )
        date_literals = [
            F.date_from_unix_date(F.lit(epoch_day)) for (epoch_day,) in days
        ]
        uploads = uploads.filter(F.col("tagged_on").isin(date_literals))

        def with_time_bucket(df: DataFrame) -> DataFrame:
            micros_df = df.withColumn("stretch", epoch_micros(df, "tagged_at"))
            return micros_df.withColumn(
                "stretch", F.expr(f"stretch div {bucket_micros}")
            )

        adjacent_buckets_expr = "explode(sequence(stretch - 1, stretch + 1)) AS stretch"
        buckets = with_time_bucket(batch).selectExpr(adjacent_buckets_expr).distinct()
        return skew_join(
            with_time_bucket(uploads), buckets, ["stretch"], "left_semi"
        ).drop("stretch")
