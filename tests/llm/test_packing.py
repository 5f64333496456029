"""Tests for sequence packing, validated against a linear best-fit search and the tokenizer."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkset.llm import assemble_sequences, pack_documents, tokens
from linkset.llm.packing import best_fit_decreasing
from linkset.llm.queries import tokenizer_path
from linkset.llm.tokens import TextEncoder
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text

DOCS = "doc_id long, text string, length string"
TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n\r\x0b\x0c\x1c\x85\xa0́e'sΣİ1.,)日", "<|endoftext|>", "word"]
)


@cache
def load_encoders(name: str) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(texts=st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
@settings(deadline=None)
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = load_encoders(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(["x", *texts])[1:])
    ] == expected


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_WORDS", 8)
    monkeypatch.setattr(tokens, "_CACHE_IDS", 300)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = TextEncoder(tokenizer.to_str())
    for text in (generate_text(seed % 3, 30) for seed in range(9)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@given(st.data(), st.integers(1, 33))
@settings(deadline=None)
def test_assigns_each_chunk_to_best_fit_bin(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    assignments = zip(lengths, *best_fit_decreasing(lengths, capacity))
    bin_loads: dict[int, int] = {}
    for length, bin_id, offset in sorted(assignments, key=lambda item: -item[0]):
        best_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        assert offset == bin_loads.get(bin_id, 0) == best_load
        bin_loads[bin_id] = offset + length


@pytest.mark.parametrize("pool_bytes", [1 << 20, 2_000])
def test_sequences_contain_every_document_without_gaps(table, pool_bytes):
    rows = [(i, generate_text(i, i % 23)) for i in range(60)] + [
        (60, generate_text(0, 3_000))
    ]
    rows += [
        (61, None),
        (None, "a"),
        (62, "a " * 63),
        (63, "a " * 64),
        *[(64, "same row")] * 200,
    ]
    docs = table([(*row, "x") for row in rows], DOCS)
    chunks = pack_documents(
        docs, tokenizer_path(), capacity=64, end_id=9, pool_bytes=pool_bytes
    )

    expected = []
    for doc_id, text in rows:
        ids = [*load_encoders("word_bpe_49k.json")[1].encode(text or "").ids, 9]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assembled = assemble_sequences(chunks).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    chunk_rows = chunks.collect()
    actual = [
        (*c[:3], sequences[c.sequence_id][c.offset :][: c.length].tolist())
        for c in chunk_rows
    ]
    assert_rows_equal(actual, expected)
    assert max(map(len, sequences.values())) == 64
    if pool_bytes > 2_000:
        assert len(sequences) <= sum(c.length for c in chunk_rows) // 64 + 2


def test_separates_duplicates_using_at_most_one_extra_bin():
    assert best_fit_decreasing([4, 4, 3, 3], 8, kinds=[1, 1, 2, 2]) == (
        [0, 1, 0, 1],
        [0, 0, 4, 4],
    )
    assert set(best_fit_decreasing([1] * 8, 8, kinds=[1] * 8)[0]) == {0, 1}


def test_heavily_duplicated_row_is_distributed_across_tasks(table, tight_limits):
    docs = table([(1, "same row", None)] * 400, DOCS).repartition(16)
    chunks = pack_documents(
        docs, tokenizer_path(), capacity=64, pool_bytes=2_000
    ).collect()
    assert len(chunks) == 400 and len({chunk.sequence_id >> 32 for chunk in chunks}) > 4


def test_packing_is_independent_of_input_partitioning(table):
    docs = table([(i, generate_text(i, 40), None) for i in range(50)], DOCS)
    single_partition, multi_partition = (
        pack_documents(docs.repartition(n), tokenizer_path()) for n in (1, 3)
    )
    assert_rows_equal(single_partition, multi_partition.collect())
    assert pack_documents(docs.limit(0), tokenizer_path()).collect() == []
