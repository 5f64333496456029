"""Find windows whose signature occurs in multiple documents, and each signature's first occurrence.

A text has a window every few words, and most signatures occur in only one document. Shuffling one
row per window would cost more than shuffling the text itself. Windows are therefore encoded into
binary shuffle blocks (the ``parcel`` column), one per batch and signature bucket, and each bucket
is matched in one pass. To avoid skew, a signature that is common within a batch is salted into a
batch-specific bucket. Its windows are grouped into arrays (*packs*), so finding the first
occurrence and joining it back costs one row per pack rather than one per window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkset.llm.arrays import RaggedArray, mix64
from linkset.operators.kernels import map_blocks
from linkset.operators.skew import HotKeys
from linkset.scratch import counted, measure, release, stage
from linkset.session import get_shuffle_partitions

SPAN_FIELDS = {
    "doc_id": pa.int64(),
    "version": pa.int32(),
    "start": pa.int32(),
    "end": pa.int32(),
}
WINDOW_SCHEMA = pa.schema({**SPAN_FIELDS, "signature": pa.int64()})

_SOURCE_FIELDS = {
    "is_common": pa.bool_(),
    "source": pa.struct(SPAN_FIELDS),
    "n": pa.int64(),
}
_PACK_TYPE = pa.list_(pa.struct(SPAN_FIELDS))
_SHARED_WINDOW_SCHEMA = pa.schema(
    [*WINDOW_SCHEMA, *_SOURCE_FIELDS.items(), ("pack", _PACK_TYPE)]
)
_RECORD_DTYPE = np.dtype(
    [*((f.name, f"<i{f.type.byte_width}") for f in WINDOW_SCHEMA), ("is_common", "?")]
)

_WINDOWS_PER_BATCH = 1 << 19
_WINDOWS_PER_BUCKET = 1 << 19
_WINDOWS_PER_PACK = 1 << 8
#: A multi-document signature is salted when it has more than this many windows in a batch.
_COMMON_SIGNATURE_THRESHOLD = 32

Batches = Iterable[pa.RecordBatch]


@contextmanager
def paired_with_firsts(
    rows: DataFrame, n_windows: float, windows_of: Callable[[Batches], Batches] = iter
) -> Iterator[DataFrame]:
    """Yield shared windows with their signature's first occurrence (``source``) and count (``n``).

    ``windows_of`` converts a task's rows to batches with :data:`WINDOW_SCHEMA`. ``n_windows`` is
    the estimated total number of windows.
    """
    n_buckets = math.ceil(n_windows / _WINDOWS_PER_BUCKET)
    encode = partial(
        _encode_shuffle_blocks,
        max(n_buckets, 2 * get_shuffle_partitions(rows.sparkSession)),
    )

    def encode_partition(batches: Batches) -> Batches:
        return map_blocks(encode, _WINDOWS_PER_BATCH, windows_of(batches))

    buckets = rows.mapInArrow(encode_partition, "bucket long, parcel binary").groupBy(
        "bucket"
    )
    shared = buckets.applyInArrow(
        _find_shared_windows, from_arrow_schema(_SHARED_WINDOW_SCHEMA)
    )
    shared, n_packs = counted(shared, "is_common", save=stage)
    pairs = shared.where("NOT is_common").drop("is_common", "pack")
    staged_dfs = [shared]
    if n_packs:
        packs = shared.where("is_common")
        first_windows = packs.groupBy("signature").agg(
            F.expr("min(source) source"), F.expr("sum(n) n")
        )
        first_windows, stats = measure(first_windows, stage, most="max(n)")
        hot_keys = HotKeys.find(
            first_windows, ["signature"], count="n", at_most=stats["most"]
        )
        common_pairs = hot_keys.join(packs.select("signature", "pack"), first_windows)
        common_pairs = common_pairs.selectExpr("inline(pack)", *first_windows.columns)
        pairs = pairs.unionByName(common_pairs)
        staged_dfs = [shared, first_windows]
    yield pairs.withColumn("is_later", F.struct(*SPAN_FIELDS) != F.col("source"))
    release(*staged_dfs)


def _encode_shuffle_blocks(
    n_buckets: int, windows: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Encode windows as one binary block per bucket, byte-transposed for better compression.

    For each common signature, one document's windows stay in the unsalted bucket so that matching
    windows from other batches are also flagged as common.
    """
    records = np.empty(len(windows), _RECORD_DTYPE)
    for name in WINDOW_SCHEMA.names:
        records[name] = windows[name].to_numpy()
    records["end"] -= records["start"]
    group_ids, id_deltas = _group_by_signature(records)
    is_common = _any_in_group(group_ids, id_deltas != 0) & (
        np.bincount(group_ids)[group_ids] > _COMMON_SIGNATURE_THRESHOLD
    )
    records["is_common"] = is_common
    reference_ids = records["doc_id"] - id_deltas
    salted_keys = records["signature"] + (reference_ids | 1) * (
        is_common & (id_deltas != 0)
    )
    bucket = mix64(salted_keys.view(np.uint64)).view(np.int64) % n_buckets
    order = np.argsort(bucket, kind="stable")
    buckets, starts = np.unique(bucket[order], return_index=True)
    record_bytes = (
        records.view(np.uint8).reshape(-1, _RECORD_DTYPE.itemsize).take(order, axis=0)
    )
    blocks = [part.T.tobytes() for part in np.split(record_bytes, starts[1:])]
    yield pa.record_batch({"bucket": buckets, "parcel": blocks})


def _find_shared_windows(bucket: pa.Table) -> pa.Table:
    """Return a bucket's shared windows, one per row, or in packs if their signature is common."""
    blocks = RaggedArray.from_binary(bucket["parcel"].combine_chunks(), np.uint8)
    record_bytes = np.hstack(
        [block.reshape(_RECORD_DTYPE.itemsize, -1) for block in blocks]
    )
    records = np.frombuffer(record_bytes.T.tobytes(), _RECORD_DTYPE)
    group_ids, id_deltas = _group_by_signature(records)
    records = records[_any_in_group(group_ids, records["is_common"] | (id_deltas != 0))]
    records["end"] += records["start"]
    records = records[
        np.lexsort([records[name] for name in (*reversed(SPAN_FIELDS), "signature")])
    ]
    _, group_starts, group_ids, counts = np.unique_all(records["signature"])
    records["is_common"] = _any_in_group(group_ids, records["is_common"])
    unpacked = _build_shared_window_table(
        records,
        records[group_starts[group_ids]],
        counts[group_ids],
        pa.nulls(len(records), _PACK_TYPE),
    )
    is_common = records["is_common"]
    return pa.concat_tables(
        [unpacked.filter(~is_common), _pack_windows(records[is_common])]
    )


def _pack_windows(records: np.ndarray) -> pa.Table:
    """Group sorted windows into single-signature packs. ``source`` and ``n`` are per pack."""
    _, group_starts, group_ids, _ = np.unique_all(records["signature"])
    starts = np.flatnonzero(
        (np.arange(len(records)) - group_starts[group_ids]) % _WINDOWS_PER_PACK == 0
    )
    offsets = np.append(starts, len(records))
    packs = pa.ListArray.from_arrays(offsets.astype(np.int32), _to_span_array(records))
    return _build_shared_window_table(
        records[starts], records[starts], np.diff(offsets), packs
    )


def _build_shared_window_table(
    records: np.ndarray, sources: np.ndarray, counts: np.ndarray, packs: pa.Array
) -> pa.Table:
    columns = [records[name].copy() for name in _RECORD_DTYPE.names]
    return pa.table(
        [*columns, _to_span_array(sources), counts, packs], schema=_SHARED_WINDOW_SCHEMA
    )


def _to_span_array(records: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [records[name].copy() for name in SPAN_FIELDS], list(SPAN_FIELDS)
    )


def _group_by_signature(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's signature group id and its ``doc_id`` minus the group's reference id.

    The reference is an arbitrary document with that signature.
    """
    signatures, group_ids = np.unique_inverse(records["signature"])
    reference_ids = np.empty(len(signatures), np.int64)
    reference_ids[group_ids] = records["doc_id"]
    return group_ids, records["doc_id"] - reference_ids[group_ids]


def _any_in_group(group_ids: np.ndarray, flags: np.ndarray) -> np.ndarray:
    group_has_flag = np.zeros(len(group_ids), bool)
    group_has_flag[group_ids[flags]] = True
    return group_has_flag[group_ids]
