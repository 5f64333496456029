"""Test that skew handling distributes hot keys across partitions without changing results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.operators.means import avg_in_weight
from linkset.operators.ranking import with_row_positions, top_k_per_group
from linkset.operators.skew import (
    RepeatedJoin,
    skew_join,
    tiled_join,
    with_group_aggregates,
)
from linkset.session import BLOCK_EDGES
from linkset.sources.tables import load_table
from tests.comparison import assert_rows_equal
from tests.shuffles import NO_AQE_NO_BROADCAST_CONF, measure_shuffle

ROWS = [(0 if n % 3 else n, n % 97) for n in range(600)]
SCHEMA = "key long, value long"


@pytest.fixture
def plain_shuffles(configure, tight_limits) -> None:
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def explain_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(table, plain_shuffles, how):
    df = table(ROWS + [(None, n) for n in range(30)], SCHEMA)
    lookup = table([(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key int, name string")
    assert_rows_equal(
        skew_join(df, lookup, ["key"], how), df.join(lookup, "key", how).collect()
    )


def test_hot_key_is_distributed_across_partitions(spark, table, plain_shuffles):
    df = table(ROWS, SCHEMA)
    lookup = spark.range(600).toDF("key")
    assert largest_partition_fraction(df.join(lookup, "key")) > 0.66
    assert largest_partition_fraction(skew_join(df, lookup, ["key"])) < 0.4
    with RepeatedJoin(df, ["key"]) as repeated_join:
        assert largest_partition_fraction(repeated_join.join(lookup)) < 0.4


def test_tiled_join_balances_many_to_many_join(table, plain_shuffles):
    left = table(ROWS[:150], SCHEMA)
    right = table(ROWS[:90], "key long, other long")
    tiled = tiled_join(left, right, ["key"])
    assert_rows_equal(tiled, left.join(right, "key").collect())
    assert largest_partition_fraction(tiled) < 0.4


def test_row_positions_span_partitions_for_skewed_groups(table, plain_shuffles):
    rows = ROWS + [(None, n) for n in range(30)]
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(value for row_key, value in rows if row_key == key)
        expected += [(key, value, pos, len(values)) for pos, value in enumerate(values)]
    assert_rows_equal(
        with_row_positions(table(rows, SCHEMA), ["key"], ["value"], size="n"), expected
    )


def test_row_positions_are_global_without_group_keys(spark, plain_shuffles):
    numbered = with_row_positions(spark.range(100), [], [F.desc("id")])
    assert_rows_equal(numbered, [(99 - pos, pos) for pos in range(100)])


def test_group_aggregates_avoid_partition_skew(table, plain_shuffles):
    rows = ROWS + [(None, n) for n in range(30)]
    actual = with_group_aggregates(table(rows, SCHEMA), ["key"], n=F.count("*"))
    sizes = Counter(key for key, _ in rows)
    assert_rows_equal(actual, [(*row, sizes[row[0]]) for row in rows])
    assert largest_partition_fraction(actual) < 0.4


def test_top_k_applies_partial_limit_before_shuffle(table, capsys):
    top_k = top_k_per_group(table(ROWS, SCHEMA), ["key"], [F.desc("value")], 2)
    assert "row_number(), 2, Partial" in explain_plan(top_k, capsys)
    assert_rows_equal(top_k.filter("key = 0"), [(0, 96, 1), (0, 96, 2)])


def test_avg_in_weight_uses_column_pruning_and_partial_aggregation(
    spark, small_data, capsys
):
    plan = explain_plan(
        avg_in_weight(load_table(spark, small_data, "graph_edges")), capsys
    )
    assert "ReadSchema: struct<dst:bigint,weight:double>" in plan
    assert "IsNotNull(dst)" in plan
    assert "partial_avg" in plan


def test_prepartitioned_table_is_not_reshuffled_when_joined_to_aggregate(
    spark, configure
):
    configure({**NO_AQE_NO_BROADCAST_CONF, BLOCK_EDGES.key: 500})
    lookup = spark.range(10).groupBy(F.expr("id * 2 AS key")).count()
    with RepeatedJoin(spark.range(600).toDF("key"), ["key"]) as repeated_join:
        assert measure_shuffle(repeated_join.join(lookup)) == 10
