"""Replay archived tables as input files for the text and streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset import filesystem
from linkset.operators.skew import skew_join
from linkset.scratch import scratch_path


def restore_text_files(lines: DataFrame) -> str:
    """Write ``(line_id, file_name, line)`` as one text file per name and return the new directory.

    Each file goes in a subdirectory named after a hash of its name, so names can be any length and
    are never mistaken for hidden or compressed files. :func:`with_archived_names` restores the
    original names. A file too large for one task is written as several part files in its
    subdirectory, which the readers treat as a single file.
    """
    spark = lines.sparkSession
    output_dir = scratch_path(spark, "text")
    line = F.replace("line", F.lit("\n"), F.lit(" "))
    # Readers strip a BOM (U+FEFF) at the start of a file. Prepend a blank line to preserve it.
    bom_safe_line = F.when(
        line.startswith("\ufeff"), F.concat(F.lit("\n"), line)
    ).otherwise(line)
    (
        lines.withColumn("file", F.md5("file_name"))
        .hint("rebalance", "file")
        .sortWithinPartitions("file", "line_id")
        .select("file", bom_safe_line)
        .write.partitionBy("file")
        .text(output_dir)
    )
    if not _list_visible_files(spark, output_dir):
        filesystem.write_text(spark, f"{output_dir}/empty.lines", "")
    return output_dir


def with_archived_names(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Map the hashed ``file_name`` of restored files back to the original name in ``lines``."""
    names = lines.select("file_name").distinct()
    name_lookup = names.selectExpr(
        "'file=' || md5(file_name) AS file_name", "file_name AS archived"
    )
    joined = skew_join(df, name_lookup, ["file_name"])
    return joined.withColumn("file_name", F.col("archived")).select(df.columns)


def deliver_text_files(lines: DataFrame, n_batches: int = 2) -> Iterator[str]:
    """Move restored text files to a new inbox directory in batches, yielding it after each."""
    return _deliver_in_batches(lines.sparkSession, restore_text_files(lines), n_batches)


def deliver_parquet_files(
    df: DataFrame, order_by: str, n_batches: int = 2
) -> Iterator[str]:
    """Write Parquet files to a new inbox directory in batches, yielding it after each.

    Rows are range-partitioned by ``order_by``, so the batches arrive in that order.
    """
    spark = df.sparkSession
    staging_dir = scratch_path(spark, "files")
    n_files = max(n_batches, spark.sparkContext.defaultParallelism)
    df.repartitionByRange(n_files, order_by, F.xxhash64(*df.columns)).write.parquet(
        staging_dir
    )
    return _deliver_in_batches(spark, staging_dir, n_batches)


def _deliver_in_batches(
    spark: SparkSession, staging_dir: str, n_batches: int
) -> Iterator[str]:
    inbox_dir = scratch_path(spark, "inbox")
    filesystem.make_directory(spark, inbox_dir)
    names = _list_visible_files(spark, staging_dir)
    for i in range(n_batches):
        for name in names[
            i * len(names) // n_batches : (i + 1) * len(names) // n_batches
        ]:
            filesystem.rename(spark, f"{staging_dir}/{name}", f"{inbox_dir}/{name}")
        yield inbox_dir


def _list_visible_files(spark: SparkSession, directory: str) -> list[str]:
    return [
        name for name in filesystem.children(spark, directory) if name[0] not in "_."
    ]
