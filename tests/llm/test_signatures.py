"""Tests for matching windows by signature and for the shuffle volume of passage deduplication."""

from __future__ import annotations

import random

from linkset.llm import remove_repeated_passages
from linkset.llm.signatures import paired_with_firsts
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text
from tests.shuffles import NO_AQE_NO_BROADCAST_CONF, measure_shuffle


def test_rare_and_frequent_signatures_are_paired_with_first_window(table):
    rng = random.Random(1)
    schema = "doc_id long, version int, start int, end int, signature long"
    rare = [
        (rng.randrange(-9, 9), -n, n, 2**31 - 1, rng.randrange(-99, 99))
        for n in range(300)
    ]
    rare += [(-(2**63), 0, 1, 2, 2**63 - 1)]
    frequent = [(n, 7, 0, 9, 2**63 - 1) for n in range(400)] + [
        (5, 7, n, 99, 500) for n in range(99)
    ]
    expected = []
    for window in rare + frequent:
        matches = [other[:4] for other in rare + frequent if other[4] == window[4]]
        if len({other[0] for other in matches}) > 1:
            expected.append((*window, *min(matches), len(matches)))
    windows = table(rare, schema).union(table(frequent, schema))
    with paired_with_firsts(windows, 800) as pairs:
        assert_rows_equal(pairs.select(*windows.columns, "source.*", "n"), expected)


def test_documents_without_duplicates_are_not_shuffled(table, configure):
    configure(NO_AQE_NO_BROADCAST_CONF)
    docs = table(
        [(n, generate_text(n % 199, 60)) for n in range(200)],
        "doc_id long, text string",
    )
    deduplicated = remove_repeated_passages(docs)
    assert measure_shuffle(deduplicated) < 10
    assert [row.doc_id for row in deduplicated.collect() if row.passages] == [199]
    assert deduplicated.count() == 200


def test_skewed_signatures_are_joined_to_first_window_in_batches(spark, configure):
    configure(NO_AQE_NO_BROADCAST_CONF)
    column_exprs = (
        "id div 5 AS doc_id",
        "0 AS version",
        "int(id % 5) AS start",
        "9 AS `end`",
    )
    windows = spark.range(0, 20_000, numPartitions=4).selectExpr(
        *column_exprs, "id % 5 AS signature"
    )
    expected = [(n // 5, n % 5, 0, n % 5, 4_000) for n in range(20_000)]
    with paired_with_firsts(windows, 20_000) as pairs:
        assert measure_shuffle(pairs) < 200
        actual = pairs.selectExpr(
            "doc_id", "start", "source.doc_id id", "source.start at", "n"
        )
        assert sorted(map(tuple, actual.collect())) == expected
