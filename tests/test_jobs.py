"""End-to-end tests for jobs that build reports from text files or update stored tables incrementally."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from linkset import filesystem
from linkset.cli import main
from linkset.jobs import reports, summaries
from linkset.jobs.export import export_edge_lists
from linkset.jobs.pairs import SimilarPairStore, diff_pairs
from linkset.jobs.restart import resumable_shortest_paths
from linkset.jobs.roads import RoadNetworkStore
from linkset.operators.means import partial_means
from linkset.operators.search import NegativeCycleError
from linkset.scratch import checkpoint_root
from linkset.sources.store import Store
from linkset.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import (
    EDGES,
    NULL_ENDPOINT_ROWS,
    MINI_GRAPH,
    SETS,
    random_graph,
    random_sets,
)
from tests.test_text import read_report


def write_edges(path: Path, edges: list[tuple], header: str = "") -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        header + "".join(f"{n} {a} {b} {w}\n" for n, (a, b, w) in enumerate(edges))
    )


def count_stored_rows(store_path: Path) -> Counter:
    """Return the row count of each table in a store, summed over all its Parquet files."""
    counts = Counter()
    for part_file in store_path.glob("*/*/*.parquet"):
        counts[part_file.parent.parent.name] += pq.read_metadata(part_file).num_rows
    return counts


@pytest.fixture
def graph_folder(tmp_path: Path) -> str:
    write_edges(
        tmp_path / "in" / "a.txt", MINI_GRAPH[:6], header="edge from to length\n"
    )
    write_edges(tmp_path / "in" / "b.txt", MINI_GRAPH[6:])
    return str(tmp_path / "in")


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["incoming-means"], "10 0.5|20 2.0|30 1.0|40 5.0|50 0.75|70 6.5|90 4.0|"),
        (["outgoing-ranking"], "20 4.5|10 4.0|30 4.0|40 4.0|80 4.0|60 3.0|50 1.25|"),
        (["reachable-count", "10"], "5|"),
        (["reachable-count", "999"], "0|"),
        (["shortest-paths", "60"], "60 0.0 60|"),
        (["shortest-paths", "999"], ""),
        (
            ["shortest-paths", "40", "--single-file"],
            "10 5.0 10->20->40|20 3.0 20->40|30 4.0 30->40|40 0.0 40|50 2.5 50->40|60 5.5 60->40|",
        ),
    ],
)
def test_commands_write_reports_and_clean_up_checkpoints(
    spark, graph_folder, tmp_path, command, expected
):
    checkpoints_before = filesystem.children(spark, checkpoint_root(spark))
    assert main([command[0], graph_folder, str(tmp_path / "out"), *command[1:]]) == 0
    assert read_report(tmp_path / "out") == expected.replace(" ", "\t").replace(
        "|", "\n"
    )
    assert filesystem.children(spark, checkpoint_root(spark)) == checkpoints_before
    malformed_df = spark.read.parquet(str(tmp_path / "out" / reports.MALFORMED_TABLE))
    assert_rows_equal(malformed_df, [("a.txt", "edge from to length", "bad_id", 1)])


def test_similar_sets_command(spark, tmp_path, capsys):
    (tmp_path / "sets.txt").write_text("10 1 2 3 \n9 1 2 \n9 3\n2 1 2 4\n3\n")
    command = ["similar-sets", str(tmp_path / "sets.txt"), str(tmp_path / "out")]
    assert main([*command, "1.5"]) == 1
    assert "(0, 1]" in capsys.readouterr().err
    assert main([*command, "0.5"]) == 0
    assert read_report(tmp_path / "out") == "(2,9)\t0.5\n(2,10)\t0.5\n(9,10)\t1.0\n"
    assert main([*command, "0.5"]) == 1
    assert "exists already" in capsys.readouterr().err


def test_failed_job_leaves_no_output_or_checkpoints(spark, graph_folder, tmp_path):
    output = tmp_path / "out"
    checkpoints_before = filesystem.children(spark, checkpoint_root(spark))
    with pytest.raises(PySparkException, match="edge from to length"):
        reports.report_incoming_means(spark, graph_folder, str(output), strict=True)
    write_edges(tmp_path / "in" / "c.txt", [(20, 10, -3.0)])
    with pytest.raises(NegativeCycleError):
        reports.report_shortest_paths(spark, graph_folder, str(output), 40)
    assert not output.exists()
    assert filesystem.children(spark, checkpoint_root(spark)) == checkpoints_before


def test_report_and_malformed_lines_are_written_atomically(
    spark, graph_folder, tmp_path, monkeypatch
):
    def fail(*_) -> None:
        raise OSError("made-up power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(reports, "malformed_lines", fail)
        reports.report_incoming_means(spark, graph_folder, str(tmp_path / "out"))
    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    assert (
        reports.report_incoming_means(
            spark, graph_folder, str(tmp_path / "out")
        ).count()
        == 7
    )


def test_per_file_mode_treats_each_file_as_separate_graph(
    spark, graph_folder, tmp_path
):
    output = tmp_path / "out"
    report_df = reports.report_shortest_paths(
        spark, graph_folder, str(output), 40, per_file=True
    )
    expected = [
        (file_name, node, *route)
        for file_name, edges in (("a.txt", MINI_GRAPH[:6]), ("b.txt", MINI_GRAPH[6:]))
        for node, route in brute_force.shortest_paths(edges, 40).items()
    ]
    assert_rows_equal(report_df, expected)
    assert read_report(output / "file_name=b.txt").startswith(
        "20\t6.0\t20->40\n40\t0.0\t40\n"
    )
    empty_df = reports.report_shortest_paths(
        spark, graph_folder, f"{output}2", 999, per_file=True
    )
    assert_rows_equal(empty_df, [])


def test_interrupted_search_resumes_from_saved_state(
    spark, table, tight_limits, tmp_path
):
    graph = random_graph(1) + [(a, b, 0.5) for b, a in pairwise([0, *range(800, 850)])]
    edges = table(graph, EDGES)
    assert (
        resumable_shortest_paths(Store(spark, str(tmp_path)), edges, 0, stop_after=1)
        is None
    )
    assert "paths" not in Store(spark, str(tmp_path))
    # Simulate the partial files left by a run that crashed while saving its state.
    (tmp_path / "routes" / "commit=2").mkdir()
    (tmp_path / "routes" / "commit=2" / "part-0.parquet").write_text("half")
    (tmp_path / "_commits" / "2.json.draft").write_text('{"since": {"rou')

    state_dirs_before = set((tmp_path / "routes").iterdir())
    with pytest.raises(ValueError, match="another target"):
        resumable_shortest_paths(Store(spark, str(tmp_path)), edges, 1)
    actual = resumable_shortest_paths(Store(spark, str(tmp_path)), edges, 0)
    expected = brute_force.shortest_paths(graph, 0)
    assert_rows_equal(actual, [(node, *route) for node, route in expected.items()])
    assert Store(spark, str(tmp_path)).version > 4
    assert set((tmp_path / "routes").iterdir()) == state_dirs_before


def test_rerunning_batch_overwrites_only_its_partition(table, tmp_path):
    schema = f"{EDGES}, loaded_on date"
    day1 = date(2025, 3, 1)
    day2 = date(2025, 3, 2)
    initial_df = table(
        [(1, 5, 1.0, day1), (None, 5, 3.0, day1), (1, 6, 9.0, day2)], schema
    )
    summaries.store_batch_means(str(tmp_path), initial_df)
    rerun_df = table([(1, 7, 4.0, day2)], schema)
    stored_df = summaries.store_batch_means(str(tmp_path), rerun_df)
    assert_rows_equal(stored_df, [(day1, 5, 2.0, 2), (day2, 7, 4.0, 1)])
    invalid_df = table([(1, 7, None, day2)], schema)
    stored_df = summaries.store_batch_means(str(tmp_path), invalid_df)
    assert_rows_equal(stored_df, [(day1, 5, 2.0, 2)])
    assert_rows_equal(
        summaries.store_batch_means(str(tmp_path), initial_df.limit(0)),
        [(day1, 5, 2.0, 2)],
    )
    partition_dirs = {path.name for path in tmp_path.iterdir() if path.is_dir()}
    assert partition_dirs == {f"loaded_on={day1}", f"loaded_on={day2}"}


def test_summaries_handle_empty_input_and_null_batch_key(table, tmp_path):
    path = str(tmp_path / "new")
    schema = f"{EDGES}, file string"
    assert_rows_equal(summaries.store_batch_means(path, table([], schema), "file"), [])
    edges = table([(1, 5, 1.0, None), (1, 5, 3.0, "a/b=c")], schema)
    expected = [(None, 5, 1.0, 1), ("a/b=c", 5, 3.0, 1)]
    assert_rows_equal(summaries.store_batch_means(path, edges, "file"), expected)


def test_merge_summary_is_idempotent(spark, table, tmp_path):
    monday = partial_means(table([(1, 5, 1.0), (1, 5, 2.0), (1, 5, 3.0)], EDGES))
    tuesday = partial_means(table([(1, 5, 10.0), (1, 6, 1.0)], EDGES))
    for summary, batch_id in (
        (monday, "monday"),
        (tuesday, "tuesday"),
        (tuesday, "tuesday"),
    ):
        merged = summaries.merge_summary(Store(spark, str(tmp_path)), summary, batch_id)
    assert_rows_equal(merged, [(5, 4.0, 4), (6, 1.0, 1)])


def test_merging_changes_updates_roads_and_distances(spark, table, tmp_path):
    def merge(*changes: tuple) -> None:
        timestamped_changes = [
            (*change, datetime(2025, 3, change[0])) for change in changes
        ]
        RoadNetworkStore(spark, str(tmp_path)).merge(
            table(timestamped_changes, SCHEMAS["road_changes"])
        )

    roads = [
        (1, 1, 0, 1.0),
        (2, 2, 1, 1.0),
        (2, 2, 1, 1.0),
        (3, 3, 2, 1.0),
        (4, 3, 0, 9.0),
    ]
    network = RoadNetworkStore.create(
        str(tmp_path), table(roads, SCHEMAS["road_edges"])
    )
    assert_rows_equal(
        network.keep_distances(0), [(0, 0.0), (1, 1.0), (2, 2.0), (3, 3.0)]
    )

    closure = (5, True, 2, None, None, None)
    opening = (6, False, 8, 4, 1, 0.5)
    merge(closure, opening, (7, True, 99, None, None, None))
    merge(opening, (4, False, 2, 2, 1, 0.1))
    assert_rows_equal(network.roads(), [roads[0], roads[3], roads[4], (8, 4, 1, 0.5)])
    assert_rows_equal(network.distances(), [(0, 0.0), (1, 1.0), (3, 9.0), (4, 1.5)])

    network.compact()
    merge((8, True, 1, None, None, None), (9, False, 4, 3, 0, None))
    assert_rows_equal(network.distances(), [(0, 0.0)])


def test_incremental_merge_rewrites_only_affected_routes(table, tight_limits, tmp_path):
    edges = [(node, node // 2, 1.0) for node in range(1, 64)] + [(21, 3, 9.0)]
    roads_df = table(
        [(n, *edge) for n, edge in enumerate(edges, 1)], SCHEMAS["road_edges"]
    )
    network = RoadNetworkStore.create(str(tmp_path), roads_df)
    network.keep_distances(0)
    changes = [(1, True, 10, None, None, None), (2, False, 99, 15, 0, 0.5)]
    network.merge(
        table([(*c, datetime(2025, 3, 1)) for c in changes], SCHEMAS["road_changes"])
    )

    expected = brute_force.shortest_paths([*edges[:9], *edges[10:], (15, 0, 0.5)], 0)
    assert_rows_equal(
        network.distances(), [(node, route[0]) for node, route in expected.items()]
    )
    assert count_stored_rows(tmp_path) == {
        "roads": 64,
        "changes": 2,
        "routes": 64 + 7 + 7,
    }


def test_stored_pairs_match_full_join_after_upserts(spark, table, tmp_path):
    def upsert(*uploads: tuple) -> None:
        SimilarPairStore(spark, str(tmp_path)).upsert(
            table(uploads, f"arrival_id long, {SETS}")
        )

    rows = random_sets(2)
    pair_store = SimilarPairStore.create(str(tmp_path), table(rows, SETS), 0.6)
    pairs_before = pair_store.pairs()
    counts_before = count_stored_rows(tmp_path)
    uploads = [
        (1, 0, [5, 6]),
        (2, 0, [5, 6, 7]),
        (2, 0, [5, 6, 7]),
        (3, 4, None),
        (4, 200, [5, 7]),
    ]
    upsert(*uploads, (5, 201, [901, 902, 903]))

    updated = [row for row in rows if row[0] not in (0, 4)]
    updated += [(200, [5, 7]), (201, [901, 902, 903])]
    assert_rows_equal(
        pair_store.pairs(), brute_force.similar_pairs([*updated, (0, [5, 6, 7])], 0.6)
    )
    status = {
        row[:2]: row.status
        for row in diff_pairs(pairs_before, pair_store.pairs()).collect()
    }
    assert (status[0, 4], status[0, 200], status[8, 12]) == ("removed", "added", "kept")
    n_changed = sum(value != "kept" for value in status.values())
    expected_written = {"sets": 3, "index": 5, "uploads": 4, "pairs": n_changed}
    assert count_stored_rows(tmp_path) - counts_before == expected_written

    version = pair_store.store.version
    upsert(*uploads)
    assert pair_store.store.version == version
    pair_store.compact()
    upsert((6, 0, [901, 902]), (7, 202, [5, 6, 7]))
    updated += [(0, [901, 902]), (202, [5, 6, 7])]
    assert_rows_equal(pair_store.pairs(), brute_force.similar_pairs(updated, 0.6))


def test_export_assigns_contiguous_ids_and_round_trips_edges(spark, table, tmp_path):
    valid_rows = [
        (90, -5, 7.0),
        (2**62, 90, 0.1 + 0.2),
        (90, -5, 7.0),
        (90, 90, -1e-9),
        (90, -5, 6.0),
    ]
    edges = table([*valid_rows, *NULL_ENDPOINT_ROWS, (1, 2, float("nan"))], EDGES)
    output = tmp_path / "out"
    exported_df = export_edge_lists(edges, str(output), single_file=True)
    assert_rows_equal(exported_df.select("src", "dst", "weight"), valid_rows)
    expected_text = (
        "0 1 0 6.0\n1 1 0 7.0\n2 1 0 7.0\n3 1 1 -1.0E-9\n4 2 1 0.30000000000000004\n"
    )
    assert [
        part_file.read_text() for part_file in (output / "edges").glob("part-*")
    ] == [expected_text]
    assert spark.read.parquet(str(output / "invalid")).count() == 4
    with pytest.raises(FileExistsError):
        export_edge_lists(edges, str(output))
