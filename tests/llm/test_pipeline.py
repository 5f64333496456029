"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.comparison import assert_rows_equal

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
EXTENDED_DOCUMENTS = f"{DOCUMENTS}, score string, size int"


def test_each_stage_handles_edge_case_rows_and_preserves_schema(
    spark, table, medium_data
):
    samples, labels = (
        pq.read_table(f"{medium_data}/{n}.parquet") for n in ("documents", "labels")
    )
    labelled = samples.join(labels, "doc_id").sort_by("doc_id").to_pylist()
    quality_texts = [
        row["text"] for row in labelled if row["quality"] and row["n_chars"] > 2_000
    ]
    # The spam text and the credential are synthetic test data.
    rows = [
        (1, quality_texts[0], "a"),
        (1, quality_texts[0], "a"),
        (2, f"{quality_texts[0]} again", "a"),
        (3, "BUY!! NOW!! " * 100, "a"),
        (4, f"{quality_texts[1]} password=hunter2222", None),
        (None, "\n".join([quality_texts[2]] * 100), "b"),
    ]
    rows = [
        (doc_id, text, None, source, len(text), "x", -1)
        for doc_id, text, source in rows
    ]
    blank_docs = table(
        [(5, None, *[None] * 5), (6, "", *[None] * 5)], EXTENDED_DOCUMENTS
    )
    docs = table(rows, EXTENDED_DOCUMENTS)
    rows_by_stage = {}
    blanks_by_stage = {}
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        result = run_stage(spark, docs.union(blank_docs), medium_data)
        assert result.dtypes == docs.dtypes
        output_rows = result.collect()
        rows_by_stage[name] = [row for row in output_rows if row.text]
        blanks_by_stage[name] = [row for row in output_rows if not row.text]
        docs = spark.createDataFrame(rows_by_stage[name], docs.schema)

    assert blanks_by_stage["quality_classifier"] == []
    assert_rows_equal(blanks_by_stage["near_dedup"], blank_docs.collect())
    assert_rows_equal(
        [row[:2] for row in blanks_by_stage["secret_scan"]], [(5, None), (6, "")]
    )
    assert {row.doc_id for row in blanks_by_stage["source_mixing"]} == {5, 6}
    assert_rows_equal(rows_by_stage["quality_classifier"], rows[:3] + rows[4:])
    assert_rows_equal(rows_by_stage["near_dedup"], rows[:1] + rows[4:])
    redacted = {row.doc_id: row for row in rows_by_stage["secret_scan"]}
    assert redacted.keys() == {1, 4, None}
    assert redacted[4].text.endswith("password=[SECRET]")
    assert redacted[4].n_chars == len(redacted[4].text)
    copy_counts = Counter(row.doc_id for row in rows_by_stage["source_mixing"])
    assert copy_counts[1] == copy_counts[4] == 3
    first_chunks = corpus_pipeline.pack(
        spark, docs.union(blank_docs), medium_data
    ).filter("piece = 0")
    assert Counter(
        row.doc_id for row in first_chunks.collect()
    ) == copy_counts + Counter([5, 6])


def test_pipeline_packs_sample_corpus_without_gaps(spark, small_data):
    sequence_lengths = Counter()
    chunks = corpus_pipeline.run(spark, small_data).orderBy("offset").collect()
    assert len({(c.doc_id, c.piece) for c in chunks}) < len(chunks)
    assert len({(c.doc_id, c.piece, c.sequence_id) for c in chunks}) >= 0.99 * len(
        chunks
    )
    for chunk in chunks:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 2_048
    assert sequence_lengths.total() > 0.97 * 2_048 * len(sequence_lengths)


def test_pipeline_handles_empty_tables(spark, small_data, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_data}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
