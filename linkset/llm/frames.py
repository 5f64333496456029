"""Column and DataFrame helpers shared by the corpus operators. All use native Spark SQL."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkset.functions.values import unit_hash
from linkset.operators.skew import join_group_aggregates
from linkset.scratch import stage

#: Matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace non-null ``text`` values, and update ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", F.when(F.col("text").isNotNull(), text))
    if "n_chars" not in docs.columns:
        return updated
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return updated.withColumn("n_chars", F.coalesce(length, "n_chars"))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` reads it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value``, ordered by ``order_by`` within groups ``by``.

    The rows are range-partitioned, and each partition is summed independently and then offset by
    the totals of the preceding partitions. No task has to process a whole group, even if the group
    is the entire table.
    """
    repartitioned = df.repartitionByRange(*by, *order_by)
    staged = stage(repartitioned.withColumn("_range", F.spark_partition_id()))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one: at most one row per partition.
    offsets = (
        staged.groupBy("_range", *by)
        .agg(F.sum(value).alias("total"))
        .select("_range", *by, F.sum("total").over(preceding_window).alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    partition_window = Window.partitionBy("_range", *by).orderBy(*order_by)
    local_total = F.sum(value).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = join_group_aggregates(
        staged, F.broadcast(offsets), ["_range", *by], "left"
    )
    return joined.withColumn(output_col, local_total + F.zeroifnull("_carried")).drop(
        "_range", "_carried"
    )


def bounded_sample(
    df: DataFrame, key: str, size: int, seed: int, n_rows: int
) -> DataFrame:
    """Return the ``size`` rows with the smallest hashes of ``key``, out of about ``n_rows``.

    A limit alone would collect ``size`` rows from every task, so most rows are filtered out first.
    """
    key_hash = unit_hash(key, F.lit(seed))
    return (
        df.filter(key_hash * n_rows < 2 * size + 100).orderBy(key_hash, key).limit(size)
    )
