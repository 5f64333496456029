"""Sample documents from a corpus to match a target distribution using importance resampling.

Based on Xie et al., *Data Selection for Language Models via Importance Resampling* (NeurIPS 2023).
Both corpora are modelled as bags of hashed word n-grams. A document's log importance weight is the
sum of the per-bucket log ratios of the two models over its features. Adding Gumbel noise and taking
the top k scores gives a weighted sample without replacement. The cutoff is found by k-th element
selection (:mod:`.selection`), so only the sampled rows are sorted and no text is shuffled.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkset.llm.frames import text_or_empty
from linkset.llm.selection import key_to_struct, kth_smallest
from linkset.operators.ranking import with_row_positions
from linkset.scratch import counted, stage

#: Logarithms are stored as integer thousandths, so sums do not depend on summation order.
_FIXED_POINT_SCALE = 1_000

#: Non-alphanumeric ASCII characters separate words, and A-Z is lower-cased.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)
_SORT_COLUMNS = ["lack", "doc_id", "row"]


@dataclass(frozen=True)
class HashedNgrams:
    """Featurizer that hashes n-grams of 1 to ``max_words`` words into ``n_buckets`` with CRC-32."""

    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if min(self.max_words, self.n_buckets) < 1:
            raise ValueError("max_words and n_buckets must be at least 1")

    def counts(self, docs: DataFrame) -> np.ndarray:
        """Count the features of ``text`` per bucket. Each task emits at most one row per bucket."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.n_buckets, np.int64)
            for batch in batches:
                for _, buckets in self._of_texts(batch[0]):
                    np.add.at(totals, buckets, 1)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
            )

        partial_counts = docs.select(text_or_empty("text")).mapInArrow(
            count_partition, "bucket long, n long"
        )
        bucket_totals = partial_counts.groupBy("bucket").sum("n").toArrow()
        counts = np.zeros(self.n_buckets, np.int64)
        counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
        return counts

    def weighed(self, log_ratios: np.ndarray) -> Column:
        """Compute ``(n_words, n_features, weight)`` for each ``text`` from per-bucket log ratios."""

        @F.arrow_udf("n_words long, n_features long, weight long")
        def compute_weights(texts: pa.Array) -> pa.Array:
            rows = [
                (n, len(buckets), log_ratios[buckets].sum())
                for n, buckets in self._of_texts(texts)
            ]
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            return pa.StructArray.from_arrays(
                list(columns), ["n_words", "n_features", "weight"]
            )

        return compute_weights(text_or_empty("text"))

    def _of_texts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's word count and the bucket indices of its features."""
        for text in texts.cast(pa.large_binary()):
            words = text.as_py().translate(_NORMALIZATION_TABLE).split()
            ngrams = (
                map(b" ".join, zip(*(words[shift:] for shift in range(width))))
                for width in range(2, self.max_words + 1)
            )
            checksums = np.fromiter(map(zlib.crc32, chain(words, *ngrams)), np.int64)
            yield len(words), checksums % self.n_buckets


def compute_bucket_log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the fixed-point log(P_target / P_raw) of each bucket, with add-one smoothing."""
    ratio = (
        (target + 1.0)
        * (raw.sum() + len(raw))
        / ((raw + 1.0) * (target.sum() + len(target)))
    )
    return np.floor(_FIXED_POINT_SCALE * np.log(ratio)).astype(np.int64)


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    share: float | Fraction = 0.1,
    min_words: int = 20,
    features: HashedNgrams = HashedNgrams(),
    seed: int = 2024,
) -> DataFrame:
    """Return ``(doc_id, n_features, weight, score, rank)`` for each row of ``docs(doc_id, text)``.

    Samples the top-scoring fraction ``share`` (rounded down) of the documents with at least
    ``min_words`` words, breaking ties by smallest id. Sampled rows get a 1-based ``rank``; all
    others get null. The score is the log importance weight for ``target(text)`` plus Gumbel noise,
    both in thousandths of a nat. The noise comes from a hash of ``seed`` and the id, so the sample
    does not depend on partitioning or task retries.

    A null or empty text has no features and weight 0. A row with a null id contributes to the
    corpus model, but has a null score and is never sampled. Duplicate rows are counted and sampled
    individually, with consecutive ranks up to the sample size. An empty target is treated as
    uniform over the buckets, an empty corpus returns no rows, and other columns are ignored.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    log_ratios = compute_bucket_log_ratios(
        features.counts(docs), features.counts(target)
    )
    weighted = docs.select(
        F.col("doc_id").cast("long"), features.weighed(log_ratios).alias("found")
    )
    scored, n_eligible = counted(
        weighted.select(
            "doc_id", "found.*", F.monotonically_increasing_id().alias("row")
        )
        .withColumn("lack", -(F.col("weight") + _gumbel_noise(seed)))
        .withColumn(
            "is_eligible", F.isnotnull("doc_id") & (F.col("n_words") >= min_words)
        ),
        "is_eligible",
        save=stage,
    )
    ranked = scored.withColumn("pos", F.lit(None).cast("long"))
    if sample_size := math.floor(Fraction(str(share)) * n_eligible):
        cutoff = kth_smallest(
            scored.filter("is_eligible").select(_SORT_COLUMNS), sample_size
        )
        is_sampled = F.col("is_eligible") & (
            F.struct(*_SORT_COLUMNS) <= key_to_struct(cutoff, _SORT_COLUMNS)
        )
        sampled = with_row_positions(scored.filter(is_sampled), [], _SORT_COLUMNS)
        ranked = sampled.unionByName(ranked.filter(~is_sampled))
    return ranked.selectExpr(
        "doc_id", "n_features", "weight", "-lack AS score", "pos + 1 AS rank"
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))
