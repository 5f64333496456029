"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Each text is reduced to compact windows with MinHash signatures (:mod:`.windows`).
2. Each window is paired with the first window that has the same signature, so a passage that occurs
   n times yields n - 1 candidates instead of n squared. Overlapping candidates are merged into
   intervals.
3. The intervals are verified against the words of both documents.
4. The first window with a signature may share only part of a passage, so anything that did not match
   it exactly is looked up again by the hash of all its words.
5. Words that are still unmatched are matched to the earliest other variant that shares a signature
   and agrees on enough hashes in the surrounding interval (:mod:`.variants`).

This finds every exact duplicate, and finds near duplicates with the probability given by the LSH
bands. Only the first few copies of an identical text go through these steps. Later copies would
produce the same result as the last searched copy, so they reuse its passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkset.llm.arrays import (
    RaggedArray,
    WordHashes,
    slice_by_weight,
    expand_counts,
    iter_text_slices,
)
from linkset.llm.frames import text_or_empty, with_text
from linkset.llm.signatures import SPAN_FIELDS, WINDOW_SCHEMA, paired_with_firsts
from linkset.llm.variants import find_variant_passages
from linkset.llm.windows import Excerpts, PassageRule
from linkset.operators.ranking import top_k_per_group
from linkset.operators.skew import (
    split_by_bitmap_filter,
    skew_join,
    repartition_to_cores,
)
from linkset.scratch import counted, release, stage

#: Composite key of a text: its id and a content hash that distinguishes texts sharing that id.
_TEXT_KEY = ["doc_id", "version"]
_SOURCE_FIELDS = {
    "source_id": pa.int64(),
    "source_start": pa.int32(),
    "source_end": pa.int32(),
}
_PASSAGE_SCHEMA = pa.schema(
    {**SPAN_FIELDS, **_SOURCE_FIELDS, "similarity": pa.float64()}
)
#: Verification emits passages (``similarity`` is set) and unmatched windows (``signature`` is set).
_VERIFIED_SCHEMA = pa.unify_schemas([_PASSAGE_SCHEMA, WINDOW_SCHEMA])

_DETAIL_COLUMNS = ["start", "end", *_SOURCE_FIELDS, "similarity"]
_HAS_SOURCE = "source_id IS NOT NULL"
_BYTES_PER_WORD = 5
_BYTES_PER_VERIFY_BATCH = 1 << 19
#: A signature shared by this many windows is frequent: a window's best match may not be the first.
_MAX_SEARCHED_COPIES = 3


def repeated_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Find passages that duplicate a passage in an earlier document.

    Returns ``(doc_id, start, end, source_id, source_start, source_end, similarity)`` per duplicate.

    ``docs`` must have an integer ``doc_id`` and a ``text`` column. Words are split on ASCII
    whitespace and compared by 64-bit hash, with A-Z lowercased. The source always has a smaller id,
    so first occurrences and repeats within a document are not reported. Offsets are in code points,
    with an exclusive end. Passages may overlap but are never nested. If the same span is found more
    than once, the match with the smallest source id is kept.

    Null texts, short texts and rows with a null id are skipped. Duplicate rows count once, and texts
    that share an id are not compared with each other. Other columns are ignored.
    """
    return _find_duplicate_passages(docs, rule).select("doc_id", *_DETAIL_COLUMNS)


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove :func:`repeated_passages` from ``text`` and list them in a ``passages`` array column.

    All rows and other columns are preserved, even if no text remains. Null texts stay null,
    ``n_chars`` is updated to match the new text, and any existing ``passages`` column is replaced.
    """
    passages_col = F.sort_array(F.collect_list(F.struct(*_DETAIL_COLUMNS))).alias(
        "passages"
    )
    passages_by_text = stage(
        _find_duplicate_passages(docs, rule).groupBy(_TEXT_KEY).agg(passages_col)
    )
    rows = docs.drop("passages").select(
        *_text_key_columns(), F.struct("*").alias("row")
    )
    candidates, unmatched = split_by_bitmap_filter(rows, passages_by_text, "doc_id")
    joined = candidates.join(passages_by_text, _TEXT_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    annotated = joined.selectExpr("row.*", "coalesce(passages, array()) AS passages")
    retained_expr = """zip_with(
        array_prepend(passages.`end`, 0),
        array_append(passages.start, length(text)),
        (after, until) -> substr(make_valid_utf8(text), after + 1, until - after)
    )"""
    return with_text(
        annotated,
        F.expr(f"if(size(passages) = 0, text, array_join({retained_expr}, ''))"),
    )


def _find_duplicate_passages(docs: DataFrame, rule: PassageRule) -> DataFrame:
    texts = docs.select(
        *_text_key_columns(), text_or_empty("text").alias("text")
    ).dropna()
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_windows = n_bytes / _BYTES_PER_WORD * rule.windows_per_word
    copies, n_copies = _find_excess_copies(texts)
    if not n_copies:
        release(copies)
        return _search_passages(texts, texts, n_windows, rule)

    candidates, unmatched = split_by_bitmap_filter(texts, copies, "doc_id")
    search_texts = unmatched.unionByName(
        candidates.join(copies, _TEXT_KEY, "left_anti")
    )
    passages = _search_passages(search_texts, texts, n_windows, rule)
    representative_passages = passages.withColumnRenamed("doc_id", "model")
    copied_passages = skew_join(
        copies, representative_passages, ["model", "version"], at_most=n_copies
    )
    return passages.unionByName(copied_passages.drop("model"))


def _find_excess_copies(texts: DataFrame) -> tuple[DataFrame, int]:
    """Find the copies of each text beyond the first ``_MAX_SEARCHED_COPIES``.

    Returns ``(doc_id, version, model)`` and its row count. ``model`` is the id of the last searched
    copy, which represents the excess copies because it has the same first windows and sources.
    """
    content_key = ["version", "digest"]
    digests = texts.select(*_TEXT_KEY, F.xxhash64("text").alias("digest")).distinct()
    digests, n_texts = counted(digests, save=stage)
    earliest = top_k_per_group(
        digests, content_key, ["doc_id"], _MAX_SEARCHED_COPIES
    ).groupBy(content_key)
    representatives = earliest.agg(
        F.expr("max(doc_id) model"), F.expr("count(*) n")
    ).where(f"n = {_MAX_SEARCHED_COPIES}")
    excess = skew_join(digests, representatives, content_key, at_most=n_texts).where(
        "doc_id > model"
    )
    result = counted(excess.select(*_TEXT_KEY, "model"), save=stage)
    release(digests)
    return result


def _search_passages(
    search_texts: DataFrame, texts: DataFrame, n_windows: float, rule: PassageRule
) -> DataFrame:
    """Find duplicate passages within ``search_texts``, a subset of ``texts``."""
    with paired_with_firsts(
        repartition_to_cores(search_texts), n_windows, partial(_generate_windows, rule)
    ) as pairs:
        shared_intervals, n_candidates = counted(
            _find_shared_intervals(pairs), _HAS_SOURCE, save=stage
        )
    candidates = shared_intervals.where(_HAS_SOURCE)
    frequent_segments = stage(_find_frequent_segments(shared_intervals))
    segments = frequent_segments.join(
        _lookup_texts(frequent_segments, texts), _TEXT_KEY
    )
    segments = segments.withColumn(
        "text", F.expr("substr(text, start + 1, `end` - start)")
    )
    segments = stage(segments)
    release(frequent_segments)

    unique_texts = _lookup_texts(
        candidates.selectExpr("explode(array(doc_id, source_id)) AS doc_id"), texts
    )
    sources = unique_texts.toDF("source_id", "source_version", "text")
    source_excerpt = F.expr(
        "substr(text, source_start + 1, source_end - source_start) AS source"
    )
    candidate = F.struct(
        "start", "end", "source_id", "source_start", source_excerpt
    ).alias("candidate")
    candidates_by_text = (
        skew_join(
            candidates, sources, ["source_id", "source_version"], at_most=n_candidates
        )
        .select(*_TEXT_KEY, candidate)
        .groupBy(_TEXT_KEY)
        .agg(F.collect_list("candidate").alias("candidates"))
    )
    excerpts_expr = "transform(candidates, c -> substr(text, c.start + 1, c.`end` - c.start)) excerpts"
    to_verify = unique_texts.join(candidates_by_text, _TEXT_KEY).selectExpr(
        *_TEXT_KEY, "candidates", excerpts_expr
    )
    verified = to_verify.mapInArrow(
        partial(_verify, rule), from_arrow_schema(_VERIFIED_SCHEMA)
    )
    verified, n_unmatched = counted(verified, "signature IS NOT NULL", save=stage)
    release(shared_intervals)

    unmatched_windows = verified.where("signature IS NOT NULL").select(
        WINDOW_SCHEMA.names
    )
    with paired_with_firsts(unmatched_windows, n_unmatched) as pairs:
        intervals = stage(_merge_intervals(pairs.where("is_later")))
    verified_matches = verified.where("similarity IS NOT NULL").select(
        _PASSAGE_SCHEMA.names
    )
    exact_matches = intervals.where("source_id < doc_id").withColumn(
        "similarity", F.lit(1.0)
    )
    passages = stage(
        _drop_nested_passages(
            verified_matches.union(exact_matches.select(_PASSAGE_SCHEMA.names))
        )
    )
    release(verified, intervals)

    variants = find_variant_passages(segments, passages, rule)
    release(segments)
    return _drop_nested_passages(passages.union(variants))


def _lookup_texts(doc_ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the deduplicated texts for ``doc_ids``, possibly with a few false positives."""
    return split_by_bitmap_filter(texts, doc_ids, "doc_id")[0].dropDuplicates(_TEXT_KEY)


def _find_shared_intervals(pairs: DataFrame) -> DataFrame:
    """Merge all shared windows into intervals in a single shuffle.

    Intervals of first occurrences have a null source. Each interval lists its frequent
    ``signatures`` and belongs to one segment (``stretch``), which is a run of overlapping windows.
    """
    window_spec = Window.partitionBy(_TEXT_KEY).orderBy("start", "end")
    max_prev_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_spec = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    windows = pairs.selectExpr(
        *SPAN_FIELDS,
        "if(is_later, source, NULL) AS source",
        f"if(is_later AND n >= {_MAX_SEARCHED_COPIES}, signature, NULL) AS signature",
    )
    segmented = windows.withColumn(
        "stretch", F.count_if(F.col("start") > max_prev_end).over(cumulative_spec)
    )
    return _merge_intervals(segmented, "stretch", signatures=F.collect_set("signature"))


def _find_frequent_segments(intervals: DataFrame) -> DataFrame:
    """Return the runs of overlapping shared windows that contain frequent signatures."""
    return (
        intervals.groupBy(*_TEXT_KEY, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(signatures)))) AS signatures"
            ),
            F.expr("min(source_id) FILTER (WHERE size(signatures) > 0) AS home"),
        )
        .where("home IS NOT NULL")
        .drop("stretch")
    )


def _merge_intervals(pairs: DataFrame, *by: str, **aggs: Column) -> DataFrame:
    """Merge window pairs that overlap in both texts, and compute ``aggs`` for each interval."""
    keys = [*_TEXT_KEY, *by, "source_id", "source_version"]
    window_spec = Window.partitionBy(keys).orderBy(
        "start", "end", "source_start", "source_end"
    )
    previous = {
        name: F.lag(name).over(window_spec)
        for name in ("end", "source_start", "source_end")
    }
    overlaps = (
        (F.col("start") <= previous["end"])
        & (F.col("source_start") <= previous["source_end"])
        & (F.col("source_end") >= previous["source_start"])
    )
    cumulative_spec = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    source_exprs = (
        f"source.{name} AS source_{name.removeprefix('doc_')}" for name in SPAN_FIELDS
    )
    return (
        pairs.selectExpr("* EXCEPT (source)", *source_exprs)
        .withColumn("interval", F.count_if(~overlaps).over(cumulative_spec))
        .groupBy(*keys, "interval")
        .agg(
            *(F.min(name).alias(name) for name in ("start", "source_start")),
            *(F.max(name).alias(name) for name in ("end", "source_end")),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    sort_cols = (
        "start",
        F.desc("end"),
        "source_id",
        F.desc("similarity"),
        "source_start",
        "source_end",
    )
    window_spec = Window.partitionBy(_TEXT_KEY).orderBy(*sort_cols)
    preceding_spec = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    with_max_end = passages.withColumn(
        "reach", F.zeroifnull(F.max("end").over(preceding_spec))
    )
    return with_max_end.where(F.col("end") > F.col("reach")).drop("reach")


def _text_key_columns() -> list[Column]:
    return [F.col("doc_id").cast("long"), F.hash("text").alias("version")]


def _generate_windows(
    rule: PassageRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_windows(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = WordHashes(docs["text"])
        starts, ends = words.spans
        for signatures, first_word, last_word in rule.windows(words):
            keys = docs.select(_TEXT_KEY).take(words.owners(first_word)).columns
            spans = starts.values[first_word], ends.values[last_word]
            yield pa.record_batch(
                [*keys, *spans, signatures.view(np.int64)], WINDOW_SCHEMA
            )

    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )
    return (windows for docs in slices for windows in iter_windows(docs))


def _verify(
    rule: PassageRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        excerpts = batch["excerpts"]
        n_bytes = np.diff(
            RaggedArray.from_binary(excerpts.values, np.uint8).bounds[excerpts.offsets]
        )
        for row_slice in slice_by_weight(n_bytes, _BYTES_PER_VERIFY_BATCH):
            yield from _verify_slice(
                rule, batch[row_slice]
            ).combine_chunks().to_batches()


def _verify_slice(rule: PassageRule, docs: pa.RecordBatch) -> pa.Table:
    """Verify a batch's candidates and return the matched passages and unmatched windows."""
    candidates = docs["candidates"].flatten()
    doc_idx = docs["candidates"].value_parent_indices()
    targets = Excerpts(docs["excerpts"].flatten(), candidates.field("start"), rule)
    sources = Excerpts(
        candidates.field("source"), candidates.field("source_start"), rule
    )
    keys = docs.select(_TEXT_KEY).take(doc_idx)
    is_exact = RaggedArray(
        np.zeros(len(targets.passages.values), bool), targets.passages.bounds
    )
    pairs = zip(*keys.to_pydict().values(), candidates.field("source_id").tolist())
    passages = []
    for index, (doc_id, version, source_id) in enumerate(pairs):
        if source_id != doc_id:
            matches, is_exact[index][:] = rule.verify(
                targets.grams(index), sources.grams(index)
            )
            for match in matches:
                span = targets.span(index, *match[:2])
                source_span = sources.span(index, *match[2:4])
                passages.append(
                    (doc_id, version, *span, source_id, *source_span, match.similarity)
                )

    # Candidates overlap, so emit each minimum-length passage once, unless any matched it exactly.
    excerpt_idx, first_word = expand_counts(targets.passages.lengths)
    starts, ends = targets.span(excerpt_idx, first_word, first_word + rule.min_words)
    unique_positions = np.unique_all(doc_idx.to_numpy()[excerpt_idx] << 32 | starts)
    unmatched_idx = np.delete(
        unique_positions.indices, unique_positions.inverse_indices[is_exact.values]
    )
    columns = [
        *keys.take(excerpt_idx).columns,
        starts,
        ends,
        targets.passages.values.view(np.int64),
    ]
    unmatched_windows = pa.table(columns, schema=WINDOW_SCHEMA).take(unmatched_idx)
    matched_passages = pa.Table.from_struct_array(
        pa.array(passages, pa.struct(_PASSAGE_SCHEMA))
    )
    return pa.concat_tables(
        [matched_passages, unmatched_windows], promote_options="default"
    )
