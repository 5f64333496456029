"""Test that streaming jobs match batch results despite out-of-order data and crashes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from linkset.sources.tables import SCHEMAS
from linkset.sources.text import stream_lines
from linkset.streaming import edges, sets
from linkset.streaming.job import StreamJob, deduplicate_stream
from tests.comparison import assert_rows_equal
from tests.samples import SETS

NOON = datetime(2025, 3, 1, 12)


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


def run_until_crash(job: StreamJob, stream: DataFrame, *, after_commit: bool) -> None:
    """Run the job and inject a failure just before or just after its next batch commit."""
    original_commit = job.store.commit

    def failing_commit(**changes) -> None:
        if after_commit:
            original_commit(**changes)
        raise OSError("made-up power cut")

    job.store.commit = failing_commit
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.drain(stream)


@pytest.fixture
def play(spark, table, tmp_path: Path) -> Callable[..., StreamJob]:
    """Return a two-batch runner that crashes once per batch and restarts with a new job instance."""

    def run(
        job_factory: Callable[..., StreamJob],
        table_name: str,
        batch1: list,
        batch2: list,
    ) -> StreamJob:
        input_dir = str(tmp_path / "inbox")
        create_job = partial(job_factory, spark, str(tmp_path / "state"))
        for rows, after_commit in (batch1, False), (batch2, True):
            table(rows, SCHEMAS[table_name]).write.mode("append").parquet(input_dir)
            stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(input_dir)
            run_until_crash(create_job(), stream, after_commit=after_commit)
            job = create_job()
            job.drain(stream)
        return job

    return run


def test_incoming_means_processes_each_file_exactly_once(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    stream = stream_lines(spark, str(input_dir), maxFilesPerTrigger="1")
    state_dir = str(tmp_path / "state")
    (input_dir / "a.txt").write_text("1 1 5 1.0 2 1 5 2.0\n3 1 5 3.0\nnot an edge\n")
    run_until_crash(edges.IncomingMeans(spark, state_dir), stream, after_commit=True)
    (input_dir / "b.txt").write_text("4 1 5 10.0\n5 1 6 1.0\n")
    (job := edges.IncomingMeans(spark, state_dir)).drain(stream)
    assert_rows_equal(job.result(), [(5, 4.0, 4), (6, 1.0, 1)])
    assert_rows_equal(
        job.store.read("malformed"), [("a.txt", "not an edge", "field_count", None)]
    )


def test_lateness_depends_on_load_date_not_arrival_order(play):
    late_row = (3, 1, 5, 50.0, NOON, day(4))
    batch1 = [
        (1, None, 5, 1.0, NOON, day(3)),
        late_row,
        (4, 1, 5, 7.0, NOON + timedelta(20), day(21)),
    ]
    batch2 = [(2, 1, 5, 3.0, NOON, day(1)), (5, 1, 5, 9.0, None, day(1))]
    job = play(edges.DailyLengths, "graph_edges", batch1, batch2)
    assert_rows_equal(job.result(), [(day(1), 5, 2.0, 2), (day(21), 5, 7.0, 1)])
    assert_rows_equal(job.store.read("late"), [(*late_row, day(1))])


def test_distinct_edges_deduplicates_across_batches(play):
    invalid_row = (9, None, 2, 1.0, NOON, day(1))
    batch1 = [(1, 1, 2, 0.0, NOON, day(28)), (1, 1, 2, 0.0, None, day(28)), invalid_row]
    batch2 = [(1, 1, 2, -0.0, NOON, day(1)), (1, 1, 2, 5.0, NOON, day(1)), invalid_row]
    job = play(edges.DistinctEdges, "graph_edges", batch1, batch2)
    assert_rows_equal(job.result(), [(1, 1, 2, 0.0), (1, 1, 2, 5.0)])
    assert_rows_equal(job.store.read("invalid"), [invalid_row, invalid_row])


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, table, tmp_path):
    schema = SCHEMAS["graph_edges"]
    input_dir = str(tmp_path / "inbox")
    unique_edges = [(n, 1, n, 1.0) for n in range(100)]
    rows = [(*edge, NOON, day(1)) for edge in unique_edges + unique_edges[:1] * 50_000]
    table(rows, schema).write.parquet(input_dir)
    job = edges.DistinctEdges(spark, str(tmp_path / "state"))
    query = job.start(
        spark.readStream.schema(schema).parquet(input_dir), availableNow=True
    )
    query.awaitTermination()
    assert_rows_equal(job.result(), unique_edges)
    [progress] = query.recentProgress
    assert progress.stateOperators[0].customMetrics["numDroppedDuplicateRows"] < 20


def test_deduplicate_stream_preserves_full_rows_and_null_keys(table):
    rows = [(None, [1], NOON), (1, None, None), (2, [], NOON)]
    duplicated_df = table(rows * 3, "row long, tokens array<int>, at timestamp_ntz")
    assert_rows_equal(deduplicate_stream(duplicated_df, ["row"]), rows)
    assert_rows_equal(deduplicate_stream(duplicated_df.limit(0), ["row"]), [])


def test_stale_update_does_not_restore_deleted_road(play):
    tombstone = (2, True, 7, None, None, None, NOON)
    latest = (6, False, 8, 1, 2, None, NOON)
    stale = (3, False, 7, 1, 2, 1.0, NOON - timedelta(1))
    batch1 = [tombstone, (5, False, 8, 1, 2, 4.0, NOON)]
    batch2 = [stale, latest, latest]
    assert_rows_equal(
        play(edges.RoadState, "road_changes", batch1, batch2).result(),
        [tombstone, latest],
    )


def test_late_edges_connect_pending_edges_and_backdate_reachability(play):
    def make_edge_rows(*dated_edges: tuple) -> list[tuple]:
        return [
            (0, src, dst, None, None, day(load_day))
            for src, dst, load_day in dated_edges
        ]

    batch1 = make_edge_rows(
        (1, 2, 20), (2, 3, 5), (4, 5, 9), (3, 1, 1), (8, 9, 1), (None, 7, 1)
    )
    job = play(
        partial(edges.ReachableNodes, source=1),
        "graph_edges",
        batch1,
        make_edge_rows((1, 2, 2), (3, 4, 1)),
    )
    assert_rows_equal(
        job.result(), [(2, day(2)), (3, day(5)), (4, day(5)), (5, day(9))]
    )


def test_batch_appends_only_new_edges_and_changed_dates(spark, table, tmp_path):
    def commit_batch(*dated_edges: tuple) -> dict[str, list]:
        update = job.update(table(dated_edges, "src long, dst long, loaded_on date"))
        job.store.commit(append=update.append, replace=update.replace)
        return {name: sorted(df.collect()) for name, df in update.append.items()}

    job = edges.ReachableNodes(spark, str(tmp_path), source=0)
    commit_batch((0, 1, day(5)), *[(n, n + 1, day(1)) for n in range(10, 50, 2)])
    assert commit_batch((7, 8, day(2)), (0, 1, day(6))) == {
        "result": [],
        "pending": [(7, 8, day(2))],
    }
    reached = [(10, day(5)), (11, day(5))]
    assert commit_batch((1, 10, day(3))) == {
        "result": reached,
        "pending": [(1, 10, day(3))],
    }


def test_token_can_enter_top_k_in_later_batch(play):
    batch1 = [(1, 1, [5, 5, 6, 7], NOON), (2, 1, [5, 6, None], NOON), (3, 1, [9], None)]
    batch2 = [
        batch1[0],
        (4, 2, [7], NOON),
        (5, 2, [7], NOON),
        (6, 2, [8], NOON + timedelta(0.5)),
    ]
    job = play(partial(sets.TopTokens, k=2), "set_arrivals", batch1, batch2)
    assert_rows_equal(
        job.result(), [(day(1), 1, 7, 3), (day(1), 2, 5, 2), (day(2), 1, 8, 1)]
    )


def test_uploads_are_matched_to_stored_sets_exactly_once(play, table):
    stored = table([(10, [1, 2, 3]), (11, [1, 2]), (11, [3]), (12, [7])], SETS)
    batch1 = [(1, 10, [1, 2, 3], None), (2, 50, [], NOON)]
    batch2 = [batch1[0], (3, 51, [1, 2, 3, 99], NOON), (4, 52, [7, 98], NOON)]
    job_factory = partial(sets.SimilarToStored, stored=stored, threshold=0.75)
    actual = play(job_factory, "set_arrivals", batch1, batch2).result()
    assert_rows_equal(actual, [(1, 11, 1.0), (3, 10, 0.75), (3, 11, 0.75)])


def test_late_upload_is_matched_across_batches(play):
    hour, tags = timedelta(hours=1), [1, 2, 3]
    batch1 = [
        (5, 1, tags, NOON),
        (6, 2, tags, NOON + hour),
        (7, 3, tags, NOON + timedelta(20)),
    ]
    batch2 = [
        batch1[0],
        (1, 4, tags, NOON - hour),
        (2, 1, tags, NOON),
        (3, 5, tags, None),
    ]
    job_factory = partial(sets.SimilarArrivals, threshold=0.85, seconds=3600)
    actual = play(job_factory, "set_arrivals", batch1, batch2).result()
    assert_rows_equal(actual, [(5, 6, 1.0), (1, 5, 1.0), (1, 2, 1.0), (2, 6, 1.0)])


def test_batch_date_filter_is_pushed_down_to_uploads_scan(spark, table, tmp_path):
    schema = "tagged_at timestamp_ntz, tagged_on date"
    job = sets.SimilarArrivals(spark, str(tmp_path), threshold=0.85, seconds=3600)
    uploads = [(NOON + timedelta(n), day(1 + n)) for n in range(20)]
    job.store.commit(append={"uploads": table(uploads, schema)})
    actual = job._nearby(job.store.read("uploads"), table(uploads[9:10], schema))
    assert_rows_equal(actual, uploads[9:10])
    plan = spark._jvm.PythonSQLUtils.explainString(
        actual._jdf.queryExecution(), "formatted"
    )
    assert "In(tagged_on, [2025-03-09,2025-03-10,2025-03-11])" in plan
