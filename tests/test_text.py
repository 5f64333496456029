"""Test edge list and token set readers and report writers. All malformed lines are synthetic."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from linkset.functions.fields import (
    EDGE_FORMAT,
    EXACT_EDGE_FORMAT,
    LINK_FORMAT,
    PACKED_EDGES_FORMAT,
    TOKEN_SET_FORMAT,
)
from linkset.sources.replay import restore_text_files, with_archived_names
from linkset.sources.reports import read_results, write_results
from linkset.sources.tables import SCHEMAS
from linkset.sources.text import (
    malformed_lines,
    read_edges,
    read_lines,
    read_packed_edges,
    read_sets,
)
from tests.comparison import assert_rows_equal


def write_text_file(directory: Path, content: str) -> str:
    path = directory / "input.txt"
    path.write_bytes(content.encode())
    return str(path)


def read_report(directory: Path) -> str:
    return "".join(part.read_text() for part in sorted(directory.glob("part-*")))


def test_parses_irregular_whitespace_and_padded_ids(spark, tmp_path):
    path = write_text_file(
        tmp_path, "\n 1\t007  +7 7.5E+00 \r\n\t\n2\r-3\f4 -.5 extra\n3 1 1 7."
    )
    assert_rows_equal(
        read_edges(spark, path), [(1, 7, 7, 7.5), (2, -3, 4, -0.5), (3, 1, 1, 7.0)]
    )


def test_unweighted_edges_do_not_require_weight_field(spark, tmp_path):
    path = write_text_file(tmp_path, "1 2 3\n2 3 4 n/a\n3 4\n")
    assert_rows_equal(read_edges(spark, path, weighted=False), [(1, 2, 3), (2, 3, 4)])


def test_pruned_columns_are_still_validated(spark, tmp_path):
    path = write_text_file(tmp_path, "x 1 2 3.0\n1 5 6 NaN\n2 7 8 1.0\n")
    assert_rows_equal(read_edges(spark, path).select("src"), [(7,)])
    with pytest.raises(PySparkException, match=re.escape("'x 1 2 3.0'")):
        read_edges(spark, path, strict=True).select("src").count()


def test_malformed_packed_line_is_quarantined_in_full(spark, tmp_path):
    long_line = " ".join(f"{edge_id} 1 2 0.5" for edge_id in range(20_000))
    path = write_text_file(
        tmp_path, f"{long_line}\n{long_line} 1 2\n1 2 3 4 5 6 7 x\n1 2 3 4e0 5 6 7 8"
    )
    edges = read_packed_edges(spark, path, quarantine=str(tmp_path / "aside"))
    assert edges.count() == 20_002
    quarantined = spark.read.parquet(str(tmp_path / "aside")).select(
        "file_name", "reason", "field_no"
    )
    assert_rows_equal(
        quarantined,
        [("input.txt", "field_count", None), ("input.txt", "bad_length", 8)],
    )


def test_read_sets_preserves_token_order_and_duplicates(spark, tmp_path):
    path = write_text_file(tmp_path, "1 9 3 09 \n2\n1 -4\n3 a\n4,5\n")
    assert_rows_equal(read_sets(spark, path), [(1, [9, 3, 9]), (2, []), (1, [-4])])


@pytest.mark.parametrize(
    ("line_format", "faults"),
    [
        (
            EXACT_EDGE_FORMAT,
            {
                None: None,
                " \t\r": None,
                "9223372036854775807 -9223372036854775808 0000000000000000000001 1e308": None,
                "1 9223372036854775808 3 4": ("bad_id", 2),
                "1 2 7.0 4": ("bad_id", 3),
                "1 2 ٣ 4": ("bad_id", 3),
                "1\x0b 2 3 4": ("bad_id", 1),
                "1 2 3 1e309": ("bad_length", 4),
                "1 2 3 Infinity": ("bad_length", 4),
                "1 2 3 7,5": ("bad_length", 4),
                "1 2 3 7d": ("bad_length", 4),
                "1 2 3 0x1p3": ("bad_length", 4),
                "1 2 3 4 ": ("bad_length", 4),
                "1 2 3 4": ("field_count", None),
                "1 2 3 4 5": ("field_count", None),
            },
        ),
        (EDGE_FORMAT, {"1 2 3 4 junk": None, "1 2 3 4junk": ("bad_length", 4)}),
        (
            LINK_FORMAT,
            {"1 2 3 junk": None, "1 2": ("field_count", None), "1 2 +": ("bad_id", 3)},
        ),
        (
            PACKED_EDGES_FORMAT,
            {"1 2 3 4 5 6 7 8": None, "1 2 3 4 5.0 6 7 8": ("bad_id", 5)},
        ),
        (
            TOKEN_SET_FORMAT,
            {"5": None, "1 2 3 4.0": ("bad_id", 4), "1 2-3": ("bad_id", 2)},
        ),
    ],
)
def test_malformed_lines_report_reason_and_field_number(table, line_format, faults):
    actual = malformed_lines(
        table([(line,) for line in faults], "line string"), line_format
    )
    assert_rows_equal(
        actual, [(line, *error) for line, error in faults.items() if error]
    )


def test_restored_files_preserve_arbitrary_names(spark, table):
    names = ["plain.txt", "_hidden", ".dot", "a/b c+d%41é:*.gz", "007", ""]
    names.append("дороги_северо_западного_округа" * 9)
    rows = [(line_id, name, f"line {line_id}") for line_id, name in enumerate(names)]
    archive = table(rows, SCHEMAS["edge_lines"])
    lines = read_lines(spark, restore_text_files(archive))
    assert_rows_equal(with_archived_names(lines, archive), [row[1:] for row in rows])


def test_restored_line_with_bom_is_malformed_at_any_position(spark, table):
    lines = ["\ufeff1 1 2 1.0", "2 3 4 1.0", "\ufeff3 5 6 1.0"]
    archive = table(
        [(n, "a.txt", line) for n, line in enumerate(lines)], SCHEMAS["edge_lines"]
    )
    assert_rows_equal(read_edges(spark, restore_text_files(archive)), [(2, 3, 4, 1.0)])


def test_large_file_is_restored_in_parts_and_read_as_single_file(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    archive = spark.range(0, 4_000, numPartitions=4).selectExpr(
        "id AS line_id", "'big.txt' AS file_name", "string(id) AS line"
    )
    lines = read_lines(spark, restore_text_files(archive))
    assert len(lines.inputFiles()) == 4
    assert_rows_equal(
        with_archived_names(lines, archive).groupBy("file_name").count(),
        [("big.txt", 4_000)],
    )


AVG_WEIGHTS = "node long, avg_weight double"


@pytest.mark.parametrize(
    ("layout", "schema", "rows", "expected"),
    [
        (
            "means",
            AVG_WEIGHTS,
            [(10, 7.0), (9, 1e7), (-1, 0.1)],
            "-1\t0.1\n9\t1.0E7\n10\t7.0\n",
        ),
        (
            "ranking",
            AVG_WEIGHTS,
            [(10, 0.1 + 0.2), (9, 0.3), (1, -2.0), (50, 4.0)],
            "50\t4.0\n9\t0.3\n10\t0.30000000000000004\n1\t-2.0\n",
        ),
        (
            "paths",
            "node long, distance double, path array<long>",
            [(11, 2.5, [11, -3, 2]), (2, 0.0, [2])],
            "2\t0.0\t2\n11\t2.5\t11->-3->2\n",
        ),
        ("count", "n_reachable long", [(42,)], "42\n"),
        (
            "pairs",
            "rid1 long, rid2 long, similarity double",
            [(10, 11, 1.0), (2, 100, 1 / 9), (2, 28, 0.5)],
            "(2,28)\t0.5\n(2,100)\t0.1111111111111111\n(10,11)\t1.0\n",
        ),
    ],
)
def test_report_layouts_match_expected_text_and_round_trip(
    spark, table, tmp_path, layout, schema, rows, expected
):
    output = tmp_path / "report"
    write_results(table(rows, schema), str(output), layout, single_file=True)
    assert len(list(output.glob("part-*"))) == 1
    assert read_report(output) == expected
    assert_rows_equal(read_results(spark, str(output), layout), rows)
    with pytest.raises(AnalysisException, match="already exists"):
        write_results(table(rows, schema), str(output), layout)


def test_sort_order_and_line_numbers_are_preserved_across_files(
    spark, table, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": 200,
        }
    )
    rows = [(node * 37 % 200, 1.0) for node in range(200)]
    write_results(table(rows, AVG_WEIGHTS), str(tmp_path / "report"), "means")
    assert len(list((tmp_path / "report").glob("part-*"))) > 1
    assert read_report(tmp_path / "report") == "".join(
        f"{node}\t1.0\n" for node in range(200)
    )
    numbered = read_results(spark, str(tmp_path / "report"), "means", numbered=True)
    assert_rows_equal(numbered, [(node, 1.0, node + 1) for node in range(200)])


def test_writes_one_sorted_report_per_group(table, tmp_path):
    rows = [(name, node * 37 % 200, 1.0) for node in range(200) for name in "ab"]
    write_results(
        table(rows, f"part string, {AVG_WEIGHTS}"),
        str(tmp_path / "out"),
        "means",
        by="part",
    )
    for name in "ab":
        expected = "".join(f"{node}\t1.0\n" for node in range(200))
        assert read_report(tmp_path / "out" / f"part={name}") == expected
