"""Column expression helpers for lengths, ids and timestamps."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. False for infinities and NaN, which Spark sorts last."""
    return F.abs(value) < math.inf


def join_array(col_name: str, separator: str) -> Column:
    """Concatenate the elements of an array column into a delimited string."""
    return F.array_join(F.col(col_name).cast("array<string>"), separator)


def epoch_micros(df: DataFrame, col_name: str) -> Column:
    """Convert a timestamp column to epoch microseconds, treating TIMESTAMP_NTZ as UTC."""
    if isinstance(df.schema[col_name].dataType, TimestampNTZType):
        return F.expr(
            f"(`{col_name}` - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MICROSECOND"
        )
    return F.unix_micros(col_name)


def utc_date(df: DataFrame, col_name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    if isinstance(df.schema[col_name].dataType, TimestampNTZType):
        return F.col(col_name).cast("date")
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_name) / MICROS_PER_DAY).cast("int")
    )


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in (0, 1), stable across retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)
