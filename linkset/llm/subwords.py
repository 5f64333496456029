"""A fastText-style text classifier over averaged embeddings of hashed word and character n-grams.

The model follows Joulin et al., *Bag of Tricks for Efficient Text Classification* (EACL 2017), with
the character n-grams of Bojanowski et al. (TACL 2017). Each n-gram type has equal weight in the
average, so the far more numerous character n-grams do not dominate the word features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linkset.llm.arrays import (
    RaggedArray,
    WordHashes,
    counts_to_offsets,
    to_code_points,
    mix64,
    softmax,
    expand_counts,
    iter_text_slices,
)

#: A text's distinct hash buckets and the normalized n-gram weight of each.
FeatureBag = tuple[np.ndarray, np.ndarray]

# Output vectors are updated on every step, so they use a lower learning rate than the embeddings.
_OUTPUT_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class SubwordNetwork:
    """The model architecture. Its parameters are a single matrix with ``dimensions`` columns.

    The first ``buckets`` rows are the hashed n-gram embeddings. The last two are the output
    vectors for classes 0 and 1.
    """

    buckets: int = 1 << 18
    dimensions: int = 8
    character_widths: tuple[int, ...] = (3, 4)

    def initial(self, seed: int) -> np.ndarray:
        """Return initial parameters that score every text 0.5. Unseen n-grams stay neutral."""
        parameters = np.zeros((self.buckets + 2, self.dimensions), np.float32)
        output_vectors = np.random.default_rng(seed).normal(size=(2, self.dimensions))
        parameters[-2:] = output_vectors / np.linalg.norm(
            output_vectors[1] - output_vectors[0]
        )
        return parameters

    def bags(self, texts: pa.Array) -> Iterator[FeatureBag]:
        """Yield the bag of features for each text."""
        for chunk in iter_text_slices(texts):
            for features in zip(*self._features(texts[chunk])):
                sizes = np.array([*map(len, features)])
                buckets, bucket_indices = np.unique_inverse(np.concatenate(features))
                weights = np.bincount(
                    bucket_indices, 1 / np.repeat(sizes * len(sizes), sizes)
                )
                yield buckets, weights.astype(np.float32)

    def descend(
        self,
        parameters: np.ndarray,
        examples: Sequence[tuple[FeatureBag, int]],
        learning_rates: np.ndarray,
    ) -> None:
        """Update ``parameters`` in place with one SGD step on cross-entropy loss per example."""
        output_vectors = parameters[-2:]
        for ((buckets, weights), label), learning_rate in zip(
            examples, learning_rates.tolist()
        ):
            embeddings = parameters.take(buckets, axis=0)
            hidden = weights @ embeddings
            error = softmax(output_vectors @ hidden)
            error[label] -= 1
            # Normalize so the update to the mean embedding is independent of the n-gram count.
            step_sizes = weights * (learning_rate / (weights @ weights))
            parameters[buckets] = embeddings - np.outer(
                step_sizes, error @ output_vectors
            )
            output_vectors -= (
                _OUTPUT_LEARNING_RATE
                * learning_rate
                * np.outer(error, hidden)
                / (1 + hidden @ hidden)
            )

    def logits_by_bucket(self, parameters: np.ndarray) -> np.ndarray:
        """Return per-bucket class logits. The model is linear, so a text's logits are their mean."""
        return parameters[-2:].astype(float) @ parameters[:-2].T

    def probabilities(
        self, logits_by_bucket: np.ndarray, texts: pa.Array
    ) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        logits = np.zeros((len(texts), 2))
        for chunk in iter_text_slices(texts):
            features = self._features(texts[chunk])
            for label, class_logits in enumerate(logits_by_bucket):
                for buckets in features:
                    sums = buckets.reduce(np.add, class_logits.take(buckets.values))
                    logits[chunk, label] += (
                        sums / np.maximum(buckets.lengths, 1) / len(features)
                    )
        return softmax(logits)[:, 1]

    def _features(self, texts: pa.Array) -> list[RaggedArray]:
        """Hash words, word bigrams and character n-grams to buckets, at least one per text."""
        words = WordHashes(texts, lower_case=False)
        code_points = to_code_points(texts)
        ngram_hashes = [
            words,
            _hash_word_bigrams(words),
            *map(code_points.grams, self.character_widths),
        ]
        return [
            RaggedArray(
                ((hashes.values >> 32) * self.buckets >> 32).astype(np.int32),
                hashes.bounds,
            )
            for hashes in ngram_hashes
        ]


def _hash_word_bigrams(words: WordHashes) -> RaggedArray:
    """Hash adjacent word pairs. All repeated-word pairs share a hash, as each signals repetition."""
    counts = np.maximum(words.lengths - 1, 0)
    text_indices, positions = expand_counts(counts)
    starts = words.bounds[text_indices] + positions
    return RaggedArray(
        mix64(words.values[starts] - words.values[starts + 1]),
        counts_to_offsets(counts),
    )
