"""Stored summaries of incoming edge lengths, updated incrementally without rescanning old edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.functions.values import is_finite
from linkset.operators.means import merge_means
from linkset.sources.store import Store


def store_batch_means(
    path: str, edges: DataFrame, batch_col: str = "loaded_on"
) -> DataFrame:
    """Aggregate edges by batch and node into a Parquet table, and return all stored summaries.

    The table ``(<batch_col>, node, avg_weight, n_edges)`` is partitioned by ``batch_col``. Dynamic
    partition overwrite replaces only the batches present in ``edges``. Rows with a null ``dst`` or
    without a finite weight are counted in a stored row with a null node, so a reloaded batch
    overwrites its previous summary even if it has no valid edges.
    """
    is_valid = F.isnotnull("dst") & is_finite("weight")
    summary = edges.groupBy(
        batch_col, F.when(is_valid, F.col("dst")).alias("node")
    ).agg(
        F.avg(F.when(is_valid, F.col("weight"))).alias("avg_weight"),
        F.count("*").alias("n_edges"),
    )
    writer = summary.hint("rebalance", batch_col).write.partitionBy(batch_col)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    stored_summaries = edges.sparkSession.read.schema(summary.schema).parquet(path)
    return stored_summaries.filter("node IS NOT NULL").select(summary.columns)


def merge_summary(store: Store, summary: DataFrame, batch_id: str) -> DataFrame:
    """Merge ``(node, avg_weight, n_edges)`` into the ``means`` table and return that table.

    ``batch_id`` is recorded in the ``merged`` table in the same commit, which makes retries
    idempotent.
    """
    if "means" in store:
        if not store.read("merged").filter(F.col("label") == batch_id).isEmpty():
            return store.read("means")
        summary = merge_means(store.read("means").unionByName(summary))
    log_entry = store.spark.range(0, 1, numPartitions=1).select(
        F.lit(batch_id).alias("label")
    )
    store.commit(replace={"means": summary}, append={"merged": log_entry})
    return store.read("means")
