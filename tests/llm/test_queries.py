"""Tests for the built-in corpus queries on the sample tables."""

from __future__ import annotations

import hashlib
import html
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from linkset.llm import queries
from tests.comparison import assert_rows_equal, run_concurrently
from tests.llm.corpus import tokenize
from tests.llm.test_neighbours import brute_force_knn, recall

SQL_BY_QUERY = {
    queries.near_duplicate_documents: queries.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
}
NON_SQL_QUERIES = [
    queries.deduplicated_passages,
    queries.mixed_sources,
    queries.nearest_embeddings,
    queries.quality_scores,
    queries.packed_pieces,
    queries.page_texts,
    queries.secret_spans,
]


@pytest.fixture(scope="module")
def rows_of(spark, medium_data):
    get_result = run_concurrently(spark, medium_data, [*SQL_BY_QUERY, *NON_SQL_QUERIES])
    return lambda query: get_result(query)[1]


@pytest.fixture(scope="module")
def column(medium_data):
    """Return a function that reads a sample table column into a dict keyed by the first (id) column."""

    def read_column(table_name: str, column_name: str) -> dict:
        arrow_table = pq.read_table(f"{medium_data}/{table_name}.parquet")
        return dict(
            zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist())
        )

    return read_column


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(rows_of, medium_data, query):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{medium_data}/{name}.parquet'")
        assert_rows_equal(rows_of(query), conn.execute(SQL_BY_QUERY[query]).fetchall())


def test_secret_digests_match_reference_regex_scan(rows_of, column):
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    texts = column("documents", "text")
    rows = rows_of(queries.secret_spans)
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        matches = [
            (kind, *match.span())
            for kind, pattern, min_length in rules
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        ]
        spans = [
            ":".join(map(str, match)) for match in sorted(matches, key=lambda m: m[1])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:4]) == [
            [m[0] for m in matches].count(kind) for kind, *_ in rules
        ]
        assert set(spans) <= set(row.spans.split(","))


def test_passages_are_removed_only_from_later_duplicates(rows_of, column):
    texts, seen = column("documents", "text"), set()
    for row in sorted(rows_of(queries.deduplicated_passages)):
        text = texts.pop(row.doc_id)
        assert len(text) - len(row.text) == row.removed_chars
        assert (row.text == text) == (row.n_passages == 0)
        if text in seen and len(tokenize(text)) >= 50:
            assert not row.text.strip()
        seen.add(text)
    assert not texts


def test_sampled_source_sizes_are_within_one_document_of_target(rows_of, column):
    texts = column("documents", "text")
    sources = column("documents", "source")
    rows = rows_of(queries.mixed_sources)
    assert {row.doc_id: row.size for row in rows} == {
        i: len(tokenize(texts[i])) for i in texts
    }
    targets = {sources[row.doc_id]: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if sources[row.doc_id] == source]
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
    assert all(
        row.taken <= 3 * row.size and row.target <= 3 * row.source_size for row in rows
    )


def test_quality_predictions_are_accurate_on_held_out_documents(rows_of, column):
    labels = column("labels", "quality")
    rows = rows_of(queries.quality_scores)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 0] <= 0.02 * confusion[1, 1]
        and confusion[0, 1] <= 0.1 * confusion[0, 0]
    )


def test_packed_chunks_match_tokenizer_and_fill_sequences(rows_of, column):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    expected = []
    for doc_id, text in column("documents", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for index, chunk in enumerate(np.split(ids, range(2_048, len(ids), 2_048))):
            expected.append(
                (doc_id, index, 2_048 * index, len(chunk), zlib.crc32(chunk))
            )
    rows = rows_of(queries.packed_pieces)
    assert_rows_equal([row[:5] for row in rows], expected)
    min_sequences = math.ceil(sum(row.length for row in rows) / 2_048)
    assert len({row.sequence_id for row in rows}) <= min_sequences + 1


def test_page_texts_match_article_content(rows_of, column):
    expected = []
    for page_id, page in column("pages", "html").items():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, text, len(text)))
    assert_rows_equal(
        [(r.page_id, r.text, r.n_chars) for r in rows_of(queries.page_texts)], expected
    )


def test_nearest_embeddings_reach_target_recall(rows_of, column):
    embeddings = column("embeddings", "embedding")
    points = np.array([embeddings[i] for i in range(len(embeddings))])
    ground_truth = brute_force_knn(points, range(0, len(points), 50), 5)
    assert recall(rows_of(queries.nearest_embeddings), ground_truth) >= 0.9
