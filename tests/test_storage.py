"""Test checkpointing of intermediate results and the table store."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkset import filesystem
from linkset.scratch import (
    checkpoint_root,
    counted,
    materialize,
    release,
    scratch_scope,
)
from linkset.sources.store import Store
from tests.comparison import assert_rows_equal


def test_checkpoints_use_shared_directory_and_are_cleaned_up(spark):
    root = checkpoint_root(spark)
    initial_paths = filesystem.children(spark, root)
    with scratch_scope(spark):
        first, n_even = counted(spark.range(10), "id % 2 = 0")
        second = materialize(first)
        assert len(filesystem.children(spark, root)) == len(initial_paths) + 2
        release(first)
        assert (n_even, second.count()) == (5, 10)
    assert filesystem.children(spark, root) == initial_paths


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_iterative_self_joins_do_not_stall_planner(spark):
    with scratch_scope(spark):
        df = spark.range(0, 3, numPartitions=1)
        for _ in range(16):
            df = materialize(df.join(df, "id").join(df, "id").join(df, "id"))
        assert df.count() == 3


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(replace={"a": spark.range(2), "b": spark.range(1)}, notes={"batch": 1})
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("long").alias("id")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(replace={"a": spark.range(5), "b": failing_df}, notes={"batch": 2})
    reopened = Store(spark, str(tmp_path))
    assert (reopened.read("a").count(), reopened.notes, reopened.version) == (
        2,
        {"batch": 1},
        1,
    )
    reopened.commit(append={"b": spark.range(1)})
    assert (reopened.read("a").count(), reopened.read("b").count()) == (2, 2)


def test_overwriting_table_with_itself_compacts_it(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for i in range(3):
        store.commit(append={"log": spark.range(i, i + 1)})
    assert len(list((tmp_path / "log").iterdir())) == 3
    store.commit(replace={"log": store.read("log")})
    assert [path.name for path in (tmp_path / "log").iterdir()] == ["commit=4"]
    store.commit(append={"log": spark.range(3, 4)})
    assert_rows_equal(store.read("log"), zip(range(4)))


def test_store_instance_deletes_only_its_own_files(spark, tmp_path: Path):
    Store(spark, str(tmp_path)).commit(replace={"a": spark.range(1)})
    (tmp_path / "a" / "notes.txt").write_text("someone else's file")
    initial_paths = set(tmp_path.rglob("*"))
    store = Store(spark, str(tmp_path))
    for size in range(2, 6):
        store.commit(replace={"a": spark.range(size)})
    assert initial_paths <= set(tmp_path.rglob("*"))
    assert len([path for path in (tmp_path / "a").iterdir() if path.is_dir()]) == 2
