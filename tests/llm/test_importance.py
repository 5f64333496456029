"""Test importance resampling and cutoff selection against naive counting and sorting."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkset.llm import HashedNgrams, importance_resample, queries
from linkset.llm.selection import kth_smallest, weighted_median
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import generate_text, tokenize

DOCS_SCHEMA = "doc_id long, text string"


def reference_resample(
    docs: list[tuple], targets: list, percent: int, max_words: int, n_buckets: int
) -> list:
    def extract_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(tokenize(text)))

    def hash_ngrams(text: str | None) -> list[int]:
        words = extract_words(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]

    raw_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    scale = (raw_counts.total() + n_buckets) / (target_counts.total() + n_buckets)
    rows = []
    ratios = [
        (target_counts[bucket] + 1) / (raw_counts[bucket] + 1) * scale
        for bucket in range(n_buckets)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    for doc_id, text in docs:
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        id_hash = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append(
            [
                doc_id,
                len(hash_ngrams(text)),
                weight,
                None if doc_id is None else score,
                None,
            ]
        )
    eligible = [
        r
        for r, (i, text) in zip(rows, docs)
        if i is not None and len(extract_words(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return rows


@given(st.lists(st.integers(0, 9), min_size=1, max_size=200))
def test_pivot_has_at_least_a_quarter_of_keys_on_each_side(partition_ids):
    partitions = [
        [key for key, pid in enumerate(partition_ids) if pid == part]
        for part in set(partition_ids)
    ]
    pivot = weighted_median(
        sorted((keys[(len(keys) - 1) // 2], len(keys)) for keys in partitions)
    )
    assert 4 * min(pivot + 1, len(partition_ids) - pivot) >= len(partition_ids)


@pytest.mark.parametrize("k", [1, 3_333, 9_000])
def test_kth_smallest_handles_skewed_sorted_partitions_with_ties_in_first_column(
    table, k
):
    rng = random.Random(1)
    keys = sorted(
        (0 if n % 3 else rng.randrange(-(2**63), 2**63), n) for n in range(9_000)
    )
    part_dfs = [
        table(part, "one long, other long") for part in (keys[:8_000], keys[8_000:])
    ]
    assert kth_smallest(part_dfs[0].coalesce(1).union(part_dfs[1]), k) == keys[k - 1]


def test_bigram_resampling_matches_reference_on_edge_case_rows(table):
    docs = [(n, generate_text(n, 15 + n % 20).replace("x", "X-É_")) for n in range(200)]
    docs += [
        (200, None),
        (201, ""),
        (202, "?! …"),
        (None, generate_text(1, 30)),
        (-7, generate_text(2, 100_000)),
    ]
    docs += [(300, generate_text(5, 25))] * 40
    targets = [generate_text(5, 25), generate_text(7, 22), None, ""] * 30
    docs_df = table(
        [(*row, "x", 1) for row in docs], f"{DOCS_SCHEMA}, score string, row int"
    )
    options = {"share": 0.15, "features": HashedNgrams(2, 5_000)}
    result_df = importance_resample(
        docs_df, table(zip(targets), "text string"), **options
    )
    assert_rows_equal(result_df, reference_resample(docs, targets, 15, 2, 5_000))


def test_breaks_score_ties_by_smaller_id(table):
    docs = [(n, "same " * 20) for n in range(600)]
    expected = reference_resample(docs, [], 50, 1, 10_000)
    sampled_scores = [row[3] for row in expected if row[4]]
    assert len(set(sampled_scores)) < len(sampled_scores)
    assert_rows_equal(
        importance_resample(
            table(docs, DOCS_SCHEMA), table([], DOCS_SCHEMA), share=0.5
        ),
        expected,
    )


def test_samples_nothing_from_empty_or_tiny_input(table):
    docs = [(1, generate_text(1, 30))]
    single_row_df = table(docs, DOCS_SCHEMA)
    empty_df = table([], DOCS_SCHEMA)
    assert_rows_equal(importance_resample(empty_df, single_row_df), [])
    assert_rows_equal(
        importance_resample(single_row_df, empty_df),
        reference_resample(docs, [], 10, 1, 10_000),
    )


def test_resampling_matches_sql_on_sample_corpus(spark, small_data):
    result_df = queries.resampled_documents(spark, small_data)
    assert_matches_sql(
        result_df.columns,
        result_df.collect(),
        small_data,
        queries.RESAMPLED_DOCUMENTS_SQL,
    )
