"""Parquet tables with atomic multi-table commits.

Each commit writes its rows to the ``commit=<n>`` partition of each table. The rows become visible
only once the marker ``_commits/<n>.json`` exists, so a job that fails mid-commit leaves the tables
unchanged. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from linkset import filesystem


class Store:
    """Named tables under one root directory. To compact a table, replace it with its own rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: dict[str, list[str]] = {}

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if nothing has been committed."""
        return max(self._numbers(".json"), default=0)

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata committed with the tables, such as the id of the last applied batch."""
        return self._marker()["notes"]

    @property
    def tables(self) -> list[str]:
        """The names of the tables."""
        return list(self._marker()["since"])

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read the rows committed to a table since it was last replaced."""
        first_version = self._marker()["since"][name]
        committed = {
            f"commit={version}"
            for version in self._numbers(".json")
            if version >= first_version
        }
        partitions = committed.intersection(
            filesystem.children(self.spark, f"{self.path}/{name}")
        )
        return self.spark.read.parquet(
            *(f"{self.path}/{name}/{part}" for part in sorted(partitions))
        )

    def commit(
        self,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        drop: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace, append to and drop tables, and update the ``notes`` metadata.

        Superseded partitions are deleted only if this ``Store`` instance wrote them.
        """
        replace, append, previous = replace or {}, append or {}, self._marker()
        version = max(self._numbers((".json", ".draft")), default=0) + 1
        first_versions = (
            dict.fromkeys(append, version)
            | previous["since"]
            | dict.fromkeys(replace, version)
        )
        manifest = {
            "since": {
                name: first
                for name, first in first_versions.items()
                if name not in drop
            },
            "notes": {**previous["notes"], **(notes or {})},
        }
        # The draft reserves the version, so later commits never pick up a failed commit's files.
        marker_path = self._marker_path(version)
        filesystem.write_text(self.spark, f"{marker_path}.draft", json.dumps(manifest))
        new_partitions = {
            name: f"{self.path}/{name}/commit={version}" for name in (*append, *replace)
        }
        for name, df in {**append, **replace}.items():
            df.write.parquet(new_partitions[name])
        filesystem.rename(self.spark, f"{marker_path}.draft", marker_path)

        for name in (*replace, *drop):
            for superseded in self._written.pop(name, []):
                filesystem.remove(self.spark, superseded)
        for name, partition in new_partitions.items():
            self._written.setdefault(name, []).append(partition)

    def _numbers(self, suffixes: str | tuple[str, ...]) -> list[int]:
        names = filesystem.children(self.spark, f"{self.path}/_commits")
        return [int(name.split(".")[0]) for name in names if name.endswith(suffixes)]

    def _marker_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version}.json"

    def _marker(self) -> dict[str, Any]:
        if not (version := self.version):
            return {"since": {}, "notes": {}}
        return json.loads(filesystem.read_text(self.spark, self._marker_path(version)))
