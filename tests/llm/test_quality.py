"""Tests for the quality classifier, including its accuracy on held-out documents."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from linkset.llm import quality, train_quality_model
from linkset.llm.arrays import softmax
from linkset.llm.subwords import SubwordNetwork
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text

DOCS = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def make_document_text(doc_id: int) -> str:
    """Return prose for even ids and synthetic spam (all caps or repeated words) for odd ids."""
    words = generate_text(doc_id, 60).split()
    spam_variants = {
        1: [f"{word.upper()}!!" for word in words],
        3: [words[0]] * 30 + [words[1]] * 30,
    }
    return " ".join(spam_variants.get(doc_id % 4, words))


def test_scores_match_softmax_of_projected_mean_embedding():
    network = SubwordNetwork(buckets=64, dimensions=3)
    parameters = np.random.default_rng(0).normal(size=(66, 3))
    texts = pa.array(["one two two three", "", "é", generate_text(1, 500)])
    mean_embeddings = [
        weights @ parameters[buckets] for buckets, weights in network.bags(texts)
    ]
    scores = network.probabilities(network.logits_by_bucket(parameters), texts)
    assert scores == pytest.approx(
        softmax(mean_embeddings @ parameters[-2:].T)[:, 1], abs=1e-6
    )


def uniform_ngram_weights(text: str) -> list[float]:
    """Return the sorted weights of the distinct n-grams in ``text``.

    Words, word bigrams, character 3-grams and character 4-grams each get the same total weight.
    """
    words, padded = text.split(), f"{text} "
    bigrams = [pair if pair[0] != pair[1] else "twice" for pair in pairwise(words)]
    char_ngrams = [
        [padded[i : i + n] for i in range(len(padded) - n + 1)] for n in (3, 4)
    ]
    feature_groups = [words, bigrams, *char_ngrams]
    return sorted(
        count / len(group) / 4
        for group in feature_groups
        for count in Counter(group).values()
    )


def test_bag_weights_match_naive_ngram_counts():
    texts = ["one two two one one é", generate_text(1, 40)]
    for text, (_, weights) in zip(
        texts, SubwordNetwork(buckets=1 << 30).bags(pa.array(texts))
    ):
        assert sorted(weights) == pytest.approx(uniform_ngram_weights(text))


def test_sgd_step_matches_numerical_gradient():
    network = SubwordNetwork(buckets=4, dimensions=3)
    before = np.random.default_rng(0).normal(size=(6, 3))
    buckets = np.array([0, 2])
    weights = np.array([0.25, 0.75])

    def loss(parameters: np.ndarray) -> float:
        return -np.log(softmax(parameters[-2:] @ (weights @ parameters[buckets]))[1])

    perturbations = 1e-6 * np.eye(before.size).reshape(-1, *before.shape)
    gradient = np.reshape(
        [(loss(before + h) - loss(before - h)) / 2e-6 for h in perturbations], (6, 3)
    )
    after = before.copy()
    network.descend(after, [((buckets, weights), 1)], np.array([weights @ weights]))
    assert (before - after)[:-2] == pytest.approx(gradient[:-2], abs=1e-6)


def test_respects_explicit_epochs_on_small_training_set(table):
    docs = table([(1, make_document_text(1))], DOCS)
    labels = table([(1, 0)], LABELS)
    network = SubwordNetwork(buckets=64)
    expected = network.initial(0)
    (bag,) = network.bags(pa.array([make_document_text(1)]))
    network.descend(expected, [(bag, 0)] * 3, np.array([2.0, 1.0, 0.0]))
    model = train_quality_model(docs, labels, epochs=3, network=network)
    assert model.parameters == pytest.approx(expected)


def test_shard_averaged_model_classifies_held_out_documents(table, monkeypatch):
    monkeypatch.setattr(quality, "_SHARD_ROWS", 60)
    rows = [(i, make_document_text(i), "x") for i in range(400)]
    docs = table(rows, f"{DOCS}, label string")
    labels = table([(i, 1 - i % 2) for i in range(200)], LABELS)
    model = train_quality_model(docs, labels, max_examples=150)
    assert model.n_examples == 150
    assert_rows_equal(model.keep_good(docs), rows[::2])
    retrained = train_quality_model(
        docs.repartition(3), labels.repartition(2), max_examples=150
    )
    assert np.array_equal(retrained.parameters, model.parameters)


def test_training_and_scoring_handle_edge_case_rows(table):
    long_text = generate_text(0, 100_000)
    rows = [
        (0, long_text),
        (1, make_document_text(1)),
        (1, make_document_text(1)),
        (2, None),
        (3, ""),
        (None, long_text),
    ]
    docs = table(rows, DOCS)
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, None),
        (2, 7),
        (3, 0),
        (3, 1),
        (None, 1),
        (99, 1),
    ]
    model = train_quality_model(docs, table(labels, LABELS))
    assert model.n_examples == 2
    scores = dict(docs.select("doc_id", model.score()).collect())
    assert (
        scores[1] < 0.3
        and 0 <= scores[2] == scores[3] <= 1
        and scores[0] == scores[None] > 0.7
    )


def test_model_without_training_examples_keeps_all_documents(table):
    model = train_quality_model(table([], DOCS), table([], LABELS))
    docs = table([(1, "any text")], DOCS)
    assert docs.select(model.score()).first()[0] == 0.5
    assert_rows_equal(model.keep_good(docs), [(1, "any text")])
