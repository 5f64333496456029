"""Helpers for measuring how much data a query shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkset.operators.search import RouteGraph

#: Disable AQE and automatic broadcast joins so small tables are joined and shuffled like large ones.
NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def measure_shuffle(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Run a query and sum a metric over its shuffles. Requires :data:`NO_AQE_NO_BROADCAST_CONF`."""
    df.collect()
    return _sum_shuffle_metric(df, metric)


def record_shuffled_rows(action: str, spark: SparkSession, monkeypatch) -> list[int]:
    """Patch ``checkpoint`` or ``take`` and return a list that records each call's shuffled row count."""
    dataframe_cls, counts = type(spark.range(0)), []
    original_action = getattr(dataframe_cls, action)

    def action_spy(df, *args):
        result = original_action(df, *args)
        counts.append(
            measure_shuffle(df)
            if action == "take"
            else _sum_shuffle_metric(df, "shuffleRecordsWritten")
        )
        return result

    monkeypatch.setattr(dataframe_cls, action, action_spy)
    return counts


def _sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        plan = stack.pop()
        if plan.nodeName() == "Exchange":
            total += plan.metrics().apply(metric).value()
        stack += map(plan.children().apply, range(plan.children().size()))
    return total


def record_label_counts(monkeypatch) -> list[int]:
    """Patch ``RouteGraph.search`` and return a list that records each call's label count."""
    counts, original_search = [], RouteGraph.search

    def search_spy(graph, seeds, **kwargs):
        labels = original_search(graph, seeds, **kwargs)
        counts.append(labels.count())
        return labels

    monkeypatch.setattr(RouteGraph, "search", search_spy)
    return counts
