"""Train a quality classifier on labelled documents, then score or filter a corpus with it.

Training uses a bounded sample. Each shard runs stochastic gradient descent (SGD) in a task from the
same initial parameters, and the results are averaged (Zinkevich et al., *Parallelized Stochastic
Gradient Descent*, NIPS 2010). Scoring reads each text in full and requires no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkset.llm.frames import bounded_sample, text_or_empty
from linkset.llm.subwords import SubwordNetwork
from linkset.scratch import counted, measure, release, stage

#: Minimum score for a document to be classified as high quality.
MIN_SCORE = 0.7

# Approximate upper bounds on the rows and text bytes per training shard.
_SHARD_ROWS = 2_500
_SHARD_BYTES = 12 << 20
# The default epoch count targets this many steps per shard, clamped to the range below.
_MIN_TRAINING_STEPS = 4_000
_LEAST_EPOCHS, _MOST_EPOCHS = 3, 100
# Average the parameters in this many parts so that no task holds every shard's full parameters.
_NUM_PARAMETER_PARTS = 32
_PART_SCHEMA = "part long, values binary"


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier and the number of examples it was trained on."""

    network: SubwordNetwork
    parameters: np.ndarray
    n_examples: int

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text has label 1. Null is scored as the empty string.

        The score depends only on the text, so identical texts get identical scores.
        """
        network = self.network
        logits = self.network.logits_by_bucket(self.parameters)

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(network.probabilities(logits, texts))

        return predict_probability(text_or_empty(text))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``min_score``, preserving all columns.

        A model trained on no examples has no basis for filtering and keeps all rows.
        """
        return docs.filter(self.score() >= min_score) if self.n_examples else docs


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    epochs: int | None = None,
    learning_rate: float = 2.0,
    network: SubwordNetwork = SubwordNetwork(),
    seed: int = 0,
) -> QualityModel:
    """Fit a model to ``docs(doc_id, text)`` and ``labels(doc_id, quality)``.

    Uses at most ``max_examples`` labelled documents, sampled by a hash of their id.
    ``learning_rate`` decays linearly to 0. ``epochs`` defaults to 3, or up to 100 if the sample
    would otherwise get fewer than 4,000 steps. Training is deterministic for the same rows and
    ``seed``.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Labels and
    documents are deduplicated: ids with conflicting labels are dropped, and if an id has several
    texts, the lexicographically largest is used. With no examples, every text scores 0.5. Other
    columns are not read.
    """
    if epochs is not None and epochs < 1:
        raise ValueError(f"epochs must be at least 1, not {epochs}")
    sample, stats = measure(
        _sample_training_examples(docs, labels, max_examples, seed),
        stage,
        n_rows="count(*)",
        n_bytes="coalesce(sum(octet_length(text)), 0)",
    )
    n_shards = math.ceil(
        max(stats["n_rows"] / _SHARD_ROWS, stats["n_bytes"] / _SHARD_BYTES, 1)
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        examples = [
            *zip(
                network.bags(shard["text"].combine_chunks()), shard["label"].to_pylist()
            )
        ]
        rng = np.random.default_rng(seed)
        parameters = network.initial(seed)
        n_epochs = epochs or max(
            _LEAST_EPOCHS, min(_MIN_TRAINING_STEPS // len(shard), _MOST_EPOCHS)
        )
        shuffled = [
            examples[i] for _ in range(n_epochs) for i in rng.permutation(len(shard))
        ]
        network.descend(
            parameters, shuffled, np.linspace(learning_rate, 0, len(shuffled))
        )
        weighted_parts = np.array_split(
            parameters * (len(shard) / stats["n_rows"]), _NUM_PARAMETER_PARTS
        )
        return pa.table(
            {
                "part": range(_NUM_PARAMETER_PARTS),
                "values": [part.tobytes() for part in weighted_parts],
            }
        )

    parts = (
        sample.withColumn("shard", F.pmod(F.hash("doc_id"), n_shards))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, _PART_SCHEMA)
        .groupBy("part")
        .applyInArrow(_sum_parameter_part, _PART_SCHEMA)
        .collect()
    )
    release(sample)
    if not parts:
        return QualityModel(network, network.initial(seed), 0)
    mean_parameters = np.frombuffer(
        b"".join(values for _, values in sorted(parts)), np.float32
    )
    return QualityModel(
        network, mean_parameters.reshape(-1, network.dimensions), stats["n_rows"]
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Return ``(doc_id, label, text)`` for at most ``limit`` labelled documents."""
    valid_labels, n_labels = counted(
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi"),
        save=stage,
    )
    # Broadcast the sampled labels to avoid shuffling the corpus; the limit bounds their size.
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, "doc_id", limit, seed, n_labels)
    )
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", F.col("label").cast("int").alias("label"))
        .agg(F.max(text_or_empty("text")).alias("text"))
    )


def _sum_parameter_part(shares: pa.Table) -> pa.Table:
    """Sum one part of the parameters across shards, in a fixed order for reproducibility."""
    total = sum(
        np.frombuffer(values, np.float32) for values in sorted(shares[1].to_pylist())
    )
    return pa.table({"part": shares["part"][:1], "values": [total.tobytes()]})
