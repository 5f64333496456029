"""Manage intermediate results in the cluster's shared checkpoint directory.

Iterative algorithms truncate their lineage here, so losing an executor recomputes one iteration
rather than the whole run. Files backing a returned DataFrame are kept; wrap the computation and
the use of its result in :func:`scratch_scope` to have them removed afterwards.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkset import filesystem
from linkset.session import default_settings, override_settings

_scratch_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[set[str] | None] = ContextVar("scratch_scope", default=None)

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A checkpoint retains its partitioning only if the plan is fixed before execution, so disable AQE.
_DISABLE_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "false"}
# Staged tables are written once and read soon after, so compress lightly and skip _SUCCESS markers.
_STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, creating it if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    if current_dir and (
        not shared_dir
        or current_dir.startswith(filesystem.qualify_path(spark, shared_dir) + "/")
    ):
        return current_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="linkset-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        shared_dir = f"file:{temp_dir}"
    sc.setCheckpointDir(shared_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return _track_scratch_dir(f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the block on exit."""
    tracked_dirs: set[str] = set()
    token = _scope.set(tracked_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in tracked_dirs:
            filesystem.remove(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    checkpointed_df = rows.checkpoint()
    plan = checkpointed_df._jdf.queryExecution().logical()
    # A checkpoint inherits the size estimate of its plan, and joins multiply estimates, so in a
    # loop the estimate grows until planning stalls. Drop it once it is too large to be meaningful.
    if estimated_bytes(checkpointed_df) >= 2**63:
        jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
            plan.rdd(), plan.schema(), False
        )
        checkpointed_df = DataFrame(jdf_without_stats, spark)
    _scratch_dirs[checkpointed_df] = _track_scratch_dir(
        plan.rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def materialize_with_partitioning(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but joins and aggregations on the partition keys avoid a shuffle.

    The size estimate is inherited, so a loop must not inner-join two of its own results from
    this function.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    with override_settings(spark, _DISABLE_AQE_SETTINGS):
        checkpointed_df = rows.select("*").checkpoint()
    plan = checkpointed_df._jdf.queryExecution().logical()
    _scratch_dirs[checkpointed_df] = _track_scratch_dir(
        plan.rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def stage(rows: DataFrame, **options: Any) -> DataFrame:
    """Like :func:`materialize`, but write a compressed Parquet table; for large or wide results.

    Readers benefit from column pruning and size statistics. Upstream shuffle files are no longer
    needed, so they are cleaned up immediately unless the session is configured otherwise.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**_STAGE_OPTIONS, **options).parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_dirs[staged_df] = path
    return staged_df


def union_staged(staged_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union staged tables that share a schema by reading them in a single scan."""
    reader = staged_dfs[0].sparkSession.read.schema(staged_dfs[0].schema)
    return reader.parquet(*(_scratch_dirs[df] for df in staged_dfs))


def measure(
    rows: DataFrame,
    save: Callable[[DataFrame], DataFrame] = materialize,
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Save the rows and evaluate the named SQL aggregates in the same pass."""
    observation = Observation()
    metric_cols = [F.expr(f"{expr} AS `{name}`") for name, expr in aggregates.items()]
    return save(rows.observe(observation, *metric_cols)), observation.get


def counted(
    rows: DataFrame,
    where: str = "true",
    *,
    save: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, int]:
    """Save the rows and count those that match a SQL predicate."""
    saved_df, metrics = measure(rows, save, n=f"count_if({where})")
    return saved_df, metrics["n"]


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized or staged DataFrames that will not be read again."""
    for df in dfs:
        path = _scratch_dirs.pop(df)
        filesystem.remove(df.sparkSession, path)
        if (tracked_dirs := _scope.get()) is not None:
            tracked_dirs.discard(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _track_scratch_dir(path: str) -> str:
    if (tracked_dirs := _scope.get()) is not None:
        tracked_dirs.add(path)
    return path
