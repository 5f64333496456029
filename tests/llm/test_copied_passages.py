"""Test repeated-passage detection on corpora with many exact duplicates."""

from __future__ import annotations

from contextlib import contextmanager

from linkset.llm import passages, repeated_passages
from linkset.llm.signatures import paired_with_firsts
from tests.llm.corpus import generate_text, replace_words

DOCS_SCHEMA = "doc_id long, text string"


def test_extra_duplicates_add_no_windows_and_each_window_is_read_once(
    spark, table, monkeypatch
):
    pair_counts = []
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    @contextmanager
    def spy_paired_with_firsts(*args):
        with paired_with_firsts(*args) as pairs_df:
            pair_counts.append(pairs_df.count())
            yield pairs_df.mapInArrow(count_rows, pairs_df.schema)

    monkeypatch.setattr(passages, "paired_with_firsts", spy_paired_with_firsts)
    text = generate_text(1, 120)
    for n_copies in (3, 200):
        actual = repeated_passages(
            table([(n, text) for n in range(n_copies)], DOCS_SCHEMA)
        ).collect()
        assert sorted(actual) == [
            (n, 0, len(text), 0, 0, len(text), 1) for n in range(1, n_copies)
        ]
    assert pair_counts[:2] == pair_counts[2:]
    assert rows_read.value == sum(pair_counts) > 0


def test_later_duplicates_get_same_passages_as_full_search(table):
    text = generate_text(2, 150)
    docs = [
        (0, replace_words(text, [70])),
        (5, generate_text(3, 60)),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs += [(n, text) for n in (1, 1, 1, 3, 4, 5, 6, 6)] + [
        (7, replace_words(text, [20, 70], 7))
    ]
    # Trailing spaces make the texts distinct without changing any words or offsets.
    padded_docs = [(n, text and text + " " * (n or 0)) for n, text in docs]
    actual, expected = (
        sorted(repeated_passages(table(rows, DOCS_SCHEMA)).collect())
        for rows in (docs, padded_docs)
    )
    assert actual == expected
    assert {passage.doc_id for passage in actual} == {1, 3, 4, 5, 6, 7}
