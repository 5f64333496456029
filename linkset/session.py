"""Spark session setup for the CLI, and settings that limit the amount of work per task."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

#: Each shuffled id fans out to many edges or tokens, so even a small partition justifies a task.
#: Adaptive query execution (AQE) still creates only about one such small task per core.
SMALL_TASK_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"}

SESSION_DEFAULTS = {
    **SMALL_TASK_SETTINGS,
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes iterative plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs run many short stages. These settings cache and reuse generated classes, load
    # them without querying a per-session class server, and keep plan descriptions short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Every sort and aggregation in a task starts by zeroing a memory page, up to 64 MB by default.
    # With this page size a task can still address 64 GB.
    "spark.buffer.pageSize": "8m",
}


def build_session(
    app_name: str = "linkset", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library itself works with any session."""
    settings = {**SESSION_DEFAULTS, **(config or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class Setting:
    """A size limit read from the Spark configuration. It affects partitioning, not results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


#: Number of edges that one task of a graph algorithm holds in memory.
BLOCK_EDGES = Setting("spark.linkset.blockEdges", 1_000_000)
#: Row count above which a join or window key is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.linkset.hotKeyRows", 100_000)
#: Number of rows from each side that share one join key in a tiled many-to-many join.
TILE_ROWS = Setting("spark.linkset.tileRows", 1_024)
#: Token count above which a set is split into multiple arrays.
CHUNK_TOKENS = Setting("spark.linkset.chunkTokens", 16_384)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one file scan task reads."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count or the default parallelism, whichever is larger."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)
