"""Read edge lists and token sets from text files.

A path can be a file, a directory or a glob; a directory is read as one table. Blank lines are
skipped. Malformed lines produce no rows and are written to the ``quarantine`` table if one is
given. With ``strict=True`` they fail the read instead. The ``parse_*`` functions apply the same
parsing to a batch or streaming DataFrame that has a ``line`` column.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset import filesystem
from linkset.functions.fields import (
    EDGE_FORMAT,
    FIELD_PATTERN,
    LINK_FORMAT,
    PACKED_EDGES_FORMAT,
    TOKEN_SET_FORMAT,
    LineFormat,
    split_fields,
)

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_edges(
    spark: SparkSession,
    path: str,
    weighted: bool = True,
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read one edge per line as ``(edge_id, src, dst, weight)``, ignoring extra fields.

    With ``weighted=False`` only three fields are required and the weight column is omitted.
    """
    line_format = EDGE_FORMAT if weighted else LINK_FORMAT
    lines = _read_validated_lines(spark, path, line_format, quarantine)
    return parse_edges(lines, line_format, strict=strict)


def read_packed_edges(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read lines containing any number of complete edges as ``(edge_id, src, dst, weight)``."""
    return parse_packed_edges(
        _read_validated_lines(spark, path, PACKED_EDGES_FORMAT, quarantine),
        strict=strict,
    )


def read_sets(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read one record per line as ``(rid, tokens)``, preserving token order and duplicates."""
    return parse_sets(
        _read_validated_lines(spark, path, TOKEN_SET_FORMAT, quarantine), strict=strict
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line)``.

    A subdirectory, such as one holding a job's part files, counts as a single file. Only a line
    feed terminates a line; a carriage return is treated as whitespace.
    """
    return _with_file_name(spark.read.text(path, **_TEXT_OPTIONS), path)


def stream_lines(spark: SparkSession, directory: str, **options: str) -> DataFrame:
    """Stream ``(file_name, line)`` from a directory, passing ``options`` to the file source."""
    return _with_file_name(
        spark.readStream.options(**options).text(directory, **_TEXT_OPTIONS), directory
    )


def parse_edges(
    lines: DataFrame,
    line_format: LineFormat = EDGE_FORMAT,
    *,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse one edge from each valid line, passing through the ``keep`` columns."""
    columns = _edge_columns(F.lit(0))[: line_format.width]
    return _with_valid_fields(lines, line_format, strict).select(*keep, *columns)


def parse_packed_edges(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse all edges on each valid line. A bad field or incomplete edge invalidates the line."""
    start_indices = F.sequence(
        F.lit(0), F.size("fields") - 1, F.lit(PACKED_EDGES_FORMAT.width)
    )
    return (
        _with_valid_fields(lines, PACKED_EDGES_FORMAT, strict)
        .withColumn("start", F.explode(start_indices))
        .select(*_edge_columns(F.col("start")))
    )


def parse_sets(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse each valid line into ``(rid, tokens)``."""
    return _with_valid_fields(lines, TOKEN_SET_FORMAT, strict).selectExpr(
        "cast(fields[0] AS long) AS rid",
        "cast(slice(fields, 2, size(fields)) AS array<long>) AS tokens",
    )


def malformed_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the rows that fail format validation, with ``reason`` and ``field_no`` added.

    The reason is ``field_count``, ``bad_id`` or ``bad_length``. ``field_no`` is 1-based, and
    null when the number of fields is wrong.
    """
    reason, field_no = line_format.fault(F.col("line"))
    malformed = lines.filter(~line_format.accepts(F.col("line")))
    return malformed.withColumns({"reason": reason, "field_no": field_no})


def _with_file_name(text_df: DataFrame, path: str) -> DataFrame:
    depth = len(re.split("/+", filesystem.qualify_path(text_df.sparkSession, path)))
    name_expr = (
        f"coalesce(get(split(_metadata.file_path, '/+'), {depth}), _metadata.file_name)"
    )
    # Spark reports URI-encoded names. Escape plus signs so they are not decoded as spaces.
    return text_df.selectExpr(
        f"url_decode(replace({name_expr}, '+', '%2B')) AS file_name", "value AS line"
    )


def _read_validated_lines(
    spark: SparkSession, path: str, line_format: LineFormat, quarantine: str | None
) -> DataFrame:
    lines = read_lines(spark, path)
    if quarantine is not None:
        malformed_lines(lines, line_format).write.parquet(quarantine)
    return lines


def _with_valid_fields(
    lines: DataFrame, line_format: LineFormat, strict: bool
) -> DataFrame:
    """Filter to valid, non-blank lines and add a ``fields`` array column.

    Validation is a filter on the whole line, so column pruning cannot bypass it.
    Exploding a single-element array stops each downstream filter from re-evaluating the split.
    """
    line = F.col("line")
    is_valid = line_format.accepts(line)
    if strict:
        message = F.format_string(
            "malformed line (%s): '%s'", line_format.fault(line)[0], line
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(message))
    fields = F.explode(F.array(split_fields(line)))
    return lines.filter(is_valid & line.rlike(FIELD_PATTERN)).withColumn(
        "fields", fields
    )


def _edge_columns(start_index: Column) -> list[Column]:
    column_types = {"edge_id": "long", "src": "long", "dst": "long", "weight": "double"}
    return [
        F.get("fields", start_index + offset).cast(data_type).alias(name)
        for offset, (name, data_type) in enumerate(column_types.items())
    ]
