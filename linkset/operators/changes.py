"""Change data capture (CDC) feeds for an edge table.

A change record has ``change_id``, ``changed_at``, the affected ``edge_id``, a ``removed`` flag, and
the new ``src``, ``dst`` and ``weight``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.operators.ranking import top_k_per_group
from linkset.operators.skew import skew_join


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each edge by ``changed_at``, breaking ties by highest ``change_id``.

    Deletes are kept as tombstones, so a late-arriving older change cannot restore an edge.
    """
    newest_first = [F.desc("changed_at"), F.desc("change_id")]
    return top_k_per_group(changes, ["edge_id"], newest_first, 1).drop("place")


def latest_versions(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``version`` for each key."""
    return top_k_per_group(df, key_cols, [F.desc("version")], 1).drop("place")


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the edges, tolerating out-of-order and duplicate changes.

    The latest change for an ``edge_id`` replaces or deletes all rows with that id.
    """
    latest = latest_changes(changes)
    unchanged_edges = skew_join(
        edges, latest.select("edge_id"), ["edge_id"], "left_anti"
    )
    return (
        latest.filter("NOT removed").select(*edges.columns).unionByName(unchanged_edges)
    )
