"""Pack tokenized documents into training sequences using best-fit decreasing.

Only documents longer than a sequence are split. Chunks are placed longest first, each into the
fullest sequence that can still fit it. A segment tree over the remaining capacities finds that
sequence in logarithmic time (Ding et al., *Fewer Truncations Improve Language Modeling*, ICML 2024).

Documents are hash-partitioned into pools of bounded size, and each pool is tokenized and packed by
one task. A pool fills thousands of sequences from a representative sample of lengths, so packing is
nearly as efficient as a global pass. Texts are shuffled once, and token ids are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.llm.arrays import counts_to_offsets, slice_by_weight, expand_counts
from linkset.llm.frames import text_or_empty
from linkset.llm.tokens import ID_TYPE, TextEncoder
from linkset.operators.skew import HotKeys
from linkset.scratch import measure, release, stage

# A sequence id holds the task index in its high bits and a per-task counter in this many low bits.
_SEQUENCE_BITS = 32
# Per-row overhead added to the text size, so that pools of empty texts are bounded too.
_ROW_BYTES = 64
_BYTES_PER_ENCODE_BATCH = 4 << 20

_PLACEMENT_SCHEMA = (
    "piece int, start long, length long, ids binary, sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents, split them into chunks and assign each chunk to a sequence.

    Returns one ``(doc_id, piece, start, length, ids, sequence_id, offset)`` row per chunk.

    Each document is encoded as the token ids of its full ``text`` followed by ``end_id``.
    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. ``ids`` holds little-endian
    unsigned 32-bit integers. ``start`` is the chunk's token offset in the document, and ``offset``
    is its token offset in the sequence. Sequences have no gaps and hold at most ``capacity`` tokens.
    ``pool_bytes`` is the approximate amount of text packed together.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Duplicate rows go to different sequences where that takes at most one extra
    sequence per pool. Chunks of equal length are placed in a deterministic pseudo-random order, so
    the result is independent of input partitioning, unless a row is duplicated so often that it must
    be salted across tasks. Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1 or pool_bytes < 1:
        raise ValueError("capacity and pool_bytes must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    texts = texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    sizes = texts.selectExpr("draw", f"octet_length(text) + {_ROW_BYTES}L AS weight")
    sizes, stats = measure(
        sizes, stage, n_rows="count(*)", weight="coalesce(sum(weight), 1)"
    )
    if hot_keys := HotKeys.find(sizes, ["draw"], at_most=stats["n_rows"]):
        texts = hot_keys.scatter(texts).selectExpr(
            "doc_id", "text", "draw ^ _salt AS draw"
        )
    release(sizes)
    n_tasks = math.ceil(stats["weight"] / pool_bytes)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so store the encoder there to keep its cache.
        encoder = tokenizer_bc.value.setdefault(
            "encoder", TextEncoder(tokenizer_bc.value["definition"])
        )
        n_sequences = 0
        for pool in _iter_packing_pools(batches, 2 * pool_bytes):
            chunks = pa.Table.from_batches(
                _tokenize_and_chunk(batch, encoder, capacity, end_id) for batch in pool
            )
            lengths, row_hashes = (
                chunks[name].to_pylist() for name in ("length", "draw")
            )
            bin_ids, offsets = best_fit_decreasing(lengths, capacity, row_hashes)
            base_id = (row_hashes[0] % n_tasks << _SEQUENCE_BITS) + n_sequences
            n_sequences += max(bin_ids) + 1
            packed = chunks.append_column(
                "sequence_id", pa.array(np.add(bin_ids, base_id))
            )
            packed = packed.append_column("offset", pa.array(offsets))
            yield from packed.drop_columns("draw").to_batches()

    return (
        texts.repartitionById(n_tasks, F.pmod("draw", n_tasks).cast("int"))
        .sortWithinPartitions("draw")
        .mapInArrow(
            pack_partition,
            f"doc_id {dict(texts.dtypes)['doc_id']}, {_PLACEMENT_SCHEMA}",
        )
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate each sequence's chunks in order into ``(sequence_id, ids, doc_ids, offsets)``.

    ``chunks`` is the output of :func:`pack_documents`. Null and duplicate ``doc_id`` values are
    preserved. Other columns are ignored, and empty input gives an empty result.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int, kinds: Sequence[int] | None = None
) -> tuple[list[int], list[int]]:
    """Pack items of length 1 to ``capacity`` into bins and return each item's bin id and offset.

    Consecutive items with the same length and kind are treated as duplicates. They are placed in
    different bins where that takes at most one bin more than the theoretical minimum.
    """
    bin_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    open_bins = _OpenBins(capacity)
    n_bins = 0
    min_bins = math.ceil(sum(lengths) / capacity)
    kinds = kinds or range(len(lengths))
    longest_first = sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True)
    for (length, _), duplicates in groupby(
        longest_first, lambda item: (lengths[item], kinds[item])
    ):
        excluded_bins: list[tuple[int, int]] = []
        for item in duplicates:
            best_fit = open_bins.take_tightest(length)
            if not best_fit and n_bins > min_bins:
                open_bins.put_back(excluded_bins)
                best_fit = open_bins.take_tightest(length)
            bin_id, remaining = best_fit or (n_bins, capacity)
            n_bins += bin_id == n_bins
            bin_ids[item], offsets[item] = bin_id, capacity - remaining
            if remaining > length:
                excluded_bins.append((bin_id, remaining - length))
        open_bins.put_back(excluded_bins)
    return bin_ids, offsets


class _OpenBins:
    """A max segment tree of open bins, with one leaf per remaining capacity."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << (capacity - 1).bit_length()
        self._most = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put_back(self, bins: list[tuple[int, int]]) -> None:
        """Insert ``(bin_id, remaining)`` pairs into the tree, emptying the input list."""
        while bins:
            bin_id, remaining = bins.pop()
            self._bins[remaining].append(bin_id)
            self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the best-fitting ``(bin_id, remaining)``, or ``None`` if no bin fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most[2 * node] < length)
        remaining = node - self._first_leaf
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return bin_id, remaining

    def _update(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        max_remaining = remaining if self._bins[remaining] else 0
        while node and self._most[node] != max_remaining:
            self._most[node] = max_remaining
            node, max_remaining = node // 2, max(max_remaining, self._most[node ^ 1])


def _iter_packing_pools(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield a task's rows as a single pool, or as several if duplicate rows made it oversized."""
    pool, pool_size = [], 0
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        for row_slice in slice_by_weight(
            row_sizes, min(max_bytes, _BYTES_PER_ENCODE_BATCH)
        ):
            if pool_size >= max_bytes:
                yield pool
                pool, pool_size = [], 0
            pool.append(batch[row_slice])
            pool_size += row_sizes[row_slice].sum()
    if pool:
        yield pool


def _tokenize_and_chunk(
    docs: pa.RecordBatch, encoder: TextEncoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens."""
    tokens = encoder.encode(docs["text"])
    ids = np.insert(tokens.values, tokens.bounds[1:], end_id)
    doc_idx, chunk_idx = expand_counts(tokens.lengths // capacity + 1)
    lengths = np.minimum(tokens.lengths[doc_idx] + 1 - chunk_idx * capacity, capacity)
    offsets = (counts_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            "draw": docs["draw"].take(doc_idx),
        }
    )
