"""Test fingerprint similarity estimates against exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pytest

from linkset.llm import Fingerprinter, with_fingerprints
from tests.llm.corpus import jaccard, get_executed_plan, generate_text, get_shingles


@pytest.mark.parametrize("bits, tolerance", [(4, 0.035), (1, 0.06)])
def test_similarity_estimates_jaccard_for_dense_and_sparse_bins(table, bits, tolerance):
    fingerprinter = Fingerprinter(bits=bits)
    pairs = []
    for seed, n_words in enumerate([8, 20, 100, 1_500] * 40):
        words = generate_text(seed, 2 * n_words).split()
        shift = max(1, n_words * (1 + seed % 5) // 10)
        pairs.append(
            (" ".join(words[:n_words]), " ".join(words[shift : shift + n_words]))
        )
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
    )
    estimates = [
        row[0]
        for row in table(pairs, "a string, b string").select(similarity).collect()
    ]
    exact = [float(jaccard(get_shingles(a, 5), get_shingles(b, 5))) for a, b in pairs]
    errors = np.subtract(estimates, exact)
    assert abs(errors.mean()) < 0.012 and errors.std() < tolerance


def test_unrelated_single_shingle_texts_have_low_similarity(table):
    fingerprinter = Fingerprinter()
    pairs_df = table([(f"a{i}", f"b{i}") for i in range(100)], "a string, b string")
    similarity_df = pairs_df.select(
        fingerprinter.likeness(
            fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
        )
    )
    assert all(0 <= row[0] < 0.08 for row in similarity_df.collect())


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(table):
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        long_text,
        long_text,
        long_text[:300_000],
    ]
    docs_df = table([(text, None) for text in texts], "text string, fingerprint int")
    result_df = with_fingerprints(docs_df)
    fingerprints = [row.fingerprint for row in result_df.collect()]
    assert [fingerprints.index(fp) for fp in fingerprints] == [0, 0, 0, 3, 3, 5, 5, 7]
    assert {len(bytes.fromhex(fp)) for fp in fingerprints} == {128}
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)
    assert with_fingerprints(docs_df.limit(0)).collect() == []

    pairs_df = table(
        [(fingerprints[0], fingerprints[0]), (fingerprints[0], None)],
        "a string, b string",
    )
    assert pairs_df.select(Fingerprinter().likeness("a", "b")).collect() == [
        (1.0,),
        (None,),
    ]


@pytest.mark.parametrize("options", [{"bins": 100}, {"bits": 3}, {"width": 0}])
def test_invalid_options_raise(options):
    with pytest.raises(ValueError):
        Fingerprinter(**options)
