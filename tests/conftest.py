"""Shared fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkset.session import (
    BLOCK_EDGES,
    CHUNK_TOKENS,
    HOT_KEY_ROWS,
    TILE_ROWS,
    build_session,
)

#: Low enough that a few dozen rows trigger multiple blocks, key salting, tiling and set chunking.
TIGHT_LIMITS = {
    BLOCK_EDGES.key: 40,
    HOT_KEY_ROWS.key: 12,
    TILE_ROWS.key: 6,
    CHUNK_TOKENS.key: 24,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "linkset-tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[Iterable[Sequence], str], DataFrame]:
    """Return a factory that creates a DataFrame from tuples and a DDL schema."""

    def create_df(rows: Iterable[Sequence], ddl: str) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark settings for a single test."""
    overridden_keys: list[str] = []

    def apply_settings(settings: dict) -> None:
        overridden_keys.extend(settings)
        for key, value in settings.items():
            spark.conf.set(key, str(value))

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tight_limits(configure: Callable[[dict], None]) -> None:
    """Lower the size limits so small tables exercise the code paths for large, skewed data."""
    configure(TIGHT_LIMITS)
