"""Test source mixing against hand-computed targets and fair queueing guarantees."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from linkset.llm import cyclic_weights, mix_sources
from linkset.llm.frames import with_running_total
from tests.comparison import assert_rows_equal
from tests.llm.corpus import get_executed_plan

DOCS = "doc_id long, source string, text string"
WEIGHTS = "source string, weight double"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}
#: The sources total 2,400, 480 and 120 words, with 1 to 15 words per document.
SOURCES = ["big"] * 300 + [None] * 60 + ["tiny"] * 15
ROWS = [(i, source, "w " * (1 + i % 15)) for i, source in enumerate(SOURCES)]


def test_running_totals_carry_across_range_partitions(table, configure):
    configure(NO_COALESCE_SETTINGS)
    rows = [(None if i % 5 else "rare", i, i % 7) for i in range(200)]
    values_df = table(rows, "g string, i int, v int")
    expected = [
        (g, i, v, sum(r[2] for r in rows[: i + 1] if r[0] == g)) for g, i, v in rows
    ]
    assert_rows_equal(
        with_running_total(values_df, "total", F.col("v"), ["i"], by=["g"]), expected
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(table):
    docs_df = table(
        [(source,) for source in ["b", None, "é", "B", "", "b"]], "source string"
    )
    expected = [("", 5.0), ("B", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)]
    assert_rows_equal(cyclic_weights(docs_df, (5, 2, 1)), expected)


def test_every_schedule_prefix_matches_target_proportions(
    table, configure, tight_limits
):
    configure(NO_COALESCE_SETTINGS)
    docs_df = table(ROWS, DOCS)
    weights_df = table([("big", 2), (None, 1), ("tiny", 5)], WEIGHTS)
    mix = mix_sources(docs_df, weights_df)
    targets = {"tiny": 360, "big": 1_760, None: 880}
    report = mix.report().collect()
    schedule = mix.schedule.orderBy("position").collect()
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert [row.position for row in schedule] == list(
        accumulate(row.size for row in schedule)
    )
    assert 3_000 - 15 < schedule[-1].position <= 3_000

    word_counts = Counter()
    for row in schedule:
        word_counts[row.source] += row.size
        assert row.finish == pytest.approx(
            word_counts[row.source] / targets[row.source] * 3_000
        )
        for source, target in targets.items():
            assert (
                -1e-9 <= row.finish * target / 3_000 - word_counts[source] <= 15 + 1e-9
            )
    assert all(
        abs(word_counts[source] - target) < 15 for source, target in targets.items()
    )

    copy_counts = Counter(row.doc_id for row in schedule)
    assert max(copy_counts.values()) == 3
    assert all(row.taken == row.size * copy_counts[row.doc_id] for row in report)
    assert_rows_equal(
        mix.apply(docs_df), [row for row in ROWS for _ in range(copy_counts[row[0]])]
    )
    assert_rows_equal(mix_sources(docs_df.repartition(7), weights_df).report(), report)
    assert "Python" not in get_executed_plan(mix.apply(docs_df))


def test_schedule_matches_queue_simulation_with_ties_broken_by_source(table, configure):
    configure(NO_COALESCE_SETTINGS)
    doc_sizes = {"a": 2, "b": 1, "c": 4}
    weights = {"a": 2, "b": 1, "c": 1}
    rows = [
        (i, source, "w " * doc_sizes[source]) for i, source in enumerate("abbc" * 32)
    ]
    word_counts, expected = Counter(), []
    while word_counts.total() < 256:
        _, source = min(
            ((word_counts[name] + doc_sizes[name]) / weights[name], name)
            for name in doc_sizes
        )
        word_counts[source] += doc_sizes[source]
        expected.append((source, word_counts.total()))
    mix = mix_sources(table(rows, DOCS), table(weights.items(), WEIGHTS))
    assert_rows_equal(mix.schedule.select("source", "position"), expected)


def test_handles_edge_case_rows_and_budget_exceeding_available_data(table):
    included_rows = [
        (1, "a", "w " * 50_000),
        (None, "a", "x"),
        (2, "a", "y z"),
        (2, "a", "y z"),
    ]
    excluded_rows = [
        (3, "wordless", None),
        (4, "wordless", " "),
        (5, "unweighted", "w"),
        (6, "nan", "w"),
    ]
    docs_df = table(
        [(*row, -1, "q") for row in included_rows + excluded_rows],
        f"{DOCS}, copies int, queue string",
    )
    weights_df = table(
        [("a", 1), ("wordless", 1), ("nan", float("nan")), ("absent", 1)], WEIGHTS
    )
    mix = mix_sources(docs_df, weights_df, share=5, max_epochs=2)
    assert_rows_equal(
        mix.apply(docs_df), [(*row, -1, "q") for row in included_rows * 2]
    )


def test_empty_input_produces_empty_mix(table):
    docs_df = table([], DOCS)
    mix = mix_sources(docs_df, cyclic_weights(docs_df, [1]))
    assert mix.report().collect() == mix.apply(docs_df).collect() == []
