"""Near-duplicate detection among the variants of a passage shared by many documents.

The first text with a signature may be too dissimilar to a later text that is close to another
variant. Each segment therefore lists its *uncovered* words in the ``wanted`` column: words that no
known passage covers, even though the earlier texts together contain enough of the surrounding
shingles. A word is resolved by matching it to the earliest variant whose hashes agree on an
interval around it (:mod:`.alignment`).

Variants are grouped by the earliest document with which they share a signature, and exact
duplicates count once. Each group is searched in generations of increasing size, earliest variants
first, until no uncovered words or no variants remain. The search is not capped, but its cost is
roughly linear in the number of variants of a template, because the first generation resolves
nearly every word that can be resolved.

Segments are packed into bundles of bounded size, and each pair of bundles (a tile) is one unit of
work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from linkset.llm.alignment import PositionalIndex, align_passages, disambiguate_repeats
from linkset.llm.arrays import (
    RaggedArray,
    WordHashes,
    counts_to_offsets,
    slice_by_weight,
    concat_ranges,
    expand_counts,
    iter_text_slices,
)
from linkset.llm.windows import Excerpts, PassageRule
from linkset.operators.ranking import with_row_positions, top_k_per_group
from linkset.operators.skew import tiled_join, with_group_aggregates
from linkset.scratch import counted, measure, union_staged, release, stage
from linkset.session import TILE_ROWS, get_shuffle_partitions

_TEXT_KEY = ["doc_id", "version"]
#: Uncovered words, each identified by its start offset in the text, in code points.
_UNCOVERED_FIELD = StructField("wanted", ArrayType(IntegerType()))

_FIRST_GENERATION_SIZE = 128
_GENERATION_GROWTH_FACTOR = 32
#: Number of segment characters that count as one row when sizing a tile.
_CHARS_PER_ROW = 512
_BYTES_PER_VERIFY_BATCH = 1 << 19


def find_variant_passages(
    segments: DataFrame, known_passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return passages that cover words missed by ``known_passages``, with the same columns.

    A segment is the ``text`` from ``start`` to ``end`` in ``(doc_id, version)``, with its
    ``signatures`` and its variant group, ``home``. Both inputs are read multiple times.
    """
    variants, n_variants = counted(
        segments.groupBy("text", "signatures", "home")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .select("first.*", "text", "signatures", "home"),
        save=stage,
    )
    uncovered, n_uncovered = counted(
        _find_uncovered_segments(segments, variants, known_passages, rule), save=stage
    )
    if not n_uncovered:
        release(variants, uncovered)
        return known_passages.limit(0)

    sources, stats = measure(
        _assign_generations(variants, n_variants), stage, last="max(generation)"
    )
    release(variants)
    results = []
    while n_uncovered and len(results) <= stats["last"]:
        bundled = stage(_assign_bundles(uncovered, ["home"], n_uncovered))
        generation = sources.where(F.col("generation") == len(results)).drop(
            "generation"
        )
        tiles = _tiles(bundled, generation, (n_uncovered, n_variants))
        results.append(
            stage(_find_earliest_passages(tiles, known_passages.schema, rule))
        )
        if len(results) <= stats["last"]:
            release(uncovered)
            uncovered, n_uncovered = counted(
                _filter_still_uncovered(bundled.drop("bundle"), results[-1]), save=stage
            )
        release(bundled)
    release(uncovered, sources)
    return union_staged(results)


def _find_uncovered_segments(
    segments: DataFrame,
    variants: DataFrame,
    known_passages: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Return segments with uncovered words, keeping only the ``signatures`` around those words."""
    novel_shingles = (
        variants.select("doc_id", "text")
        .mapInArrow(partial(_find_first_occurrences, rule), "shingle long, doc_id long")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("shingle").alias("novel"))
    )
    uncovered_expr = """filter(stretches, s ->
        NOT exists(coalesce(spans, array()), k -> k.start <= s.start AND k.`end` >= s.`end`))"""
    per_text = (
        segments.groupBy(_TEXT_KEY)
        .agg(F.collect_list(F.struct(*segments.columns)).alias("stretches"))
        .join(_collect_spans(known_passages), _TEXT_KEY, "left")
        .withColumn("stretches", F.expr(uncovered_expr))
        .where("size(stretches) > 0")
        .join(novel_shingles, "doc_id", "left")
        .selectExpr(
            "stretches",
            "coalesce(spans, array()) spans",
            "coalesce(novel, array()) novel",
        )
    )
    schema = StructType([*segments.schema, _UNCOVERED_FIELD]).toNullable()
    return per_text.mapInArrow(partial(_find_uncovered_words, rule), schema).drop("end")


def _filter_still_uncovered(segments: DataFrame, passages: DataFrame) -> DataFrame:
    remaining_expr = "filter(wanted, at -> NOT exists(spans, span -> span.start <= at AND at < span.end))"
    return (
        segments.join(_collect_spans(passages), _TEXT_KEY, "left")
        .withColumn("wanted", F.expr(f"if(spans IS NULL, wanted, {remaining_expr})"))
        .where("size(wanted) > 0")
        .drop("spans")
    )


def _collect_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy(_TEXT_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _assign_generations(variants: DataFrame, n_variants: int) -> DataFrame:
    """Add a zero-based ``generation`` column and a ``bundle`` id within each generation."""
    ranked = with_row_positions(
        variants, ["home"], ["doc_id", "start"], at_most=n_variants
    )
    later_generation = (
        F.floor(
            F.log(
                float(_GENERATION_GROWTH_FACTOR), F.col("pos") / _FIRST_GENERATION_SIZE
            )
        )
        + 1
    )
    generation = F.when(F.col("pos") < _FIRST_GENERATION_SIZE, 0).otherwise(
        later_generation
    )
    with_generation = ranked.withColumn("generation", generation).drop("pos")
    return _assign_bundles(with_generation, ["home", "generation"], n_variants)


def _assign_bundles(segments: DataFrame, by: list[str], n_segments: int) -> DataFrame:
    """Add a ``bundle`` id that splits each group into hash buckets of bounded size."""
    chars_per_bundle = TILE_ROWS.get(segments.sparkSession) * _CHARS_PER_ROW
    with_sizes = with_group_aggregates(
        segments, by, at_most=n_segments, n=F.sum(F.length("text"))
    )
    bucket = F.pmod(
        F.xxhash64("doc_id", "start"), F.ceil(F.col("n") / chars_per_bundle)
    )
    return with_sizes.withColumn("bundle", F.xxhash64(*by, bucket)).drop("n")


def _tiles(own: DataFrame, sources: DataFrame, at_most: tuple[int, int]) -> DataFrame:
    """Return ``(owns, sources)``: the segments of each pair of bundles that share a signature."""
    sides = {"own": own, "source": sources}
    indexes = (
        df.selectExpr(
            f"bundle AS {side}", "explode(signatures) AS signature"
        ).distinct()
        for side, df in sides.items()
    )
    tiles = (
        tiled_join(*indexes, ["signature"], at_most=at_most).select(*sides).distinct()
    )
    for side, df in sides.items():
        members = F.collect_list(F.struct(*df.drop("bundle", "home").columns)).alias(
            f"{side}s"
        )
        tiles = tiles.join(df.groupBy(F.col("bundle").alias(side)).agg(members), side)
    return tiles.repartition(get_shuffle_partitions(own.sparkSession), *sides).drop(
        *sides
    )


def _find_earliest_passages(
    tiles: DataFrame, schema: StructType, rule: PassageRule
) -> DataFrame:
    """Select each uncovered word's passage from the earliest source, preferring the longest on ties."""
    candidate_schema = StructType([*schema, _UNCOVERED_FIELD]).toNullable()
    candidates = tiles.mapInArrow(
        partial(_compare_tiles, rule, to_arrow_schema(candidate_schema)),
        candidate_schema,
    )
    order = (
        "source_id",
        F.col("start") - F.col("end"),
        "start",
        "source_start",
        "source_end",
    )
    per_word = candidates.withColumn("wanted", F.explode("wanted"))
    return (
        top_k_per_group(per_word, [*_TEXT_KEY, "wanted"], order, 1)
        .select(schema.names)
        .distinct()
    )


def _find_first_occurrences(
    rule: PassageRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        rows = rows.sort_by("doc_id")
        shingles = WordHashes(rows["text"]).grams(rule.width)
        hashes, first_indices = np.unique(
            shingles.values.view(np.int64), return_index=True
        )
        doc_ids = rows["doc_id"].take(shingles.owners(first_indices))
        yield pa.record_batch([hashes, doc_ids], ["shingle", "doc_id"])


def _find_uncovered_words(
    rule: PassageRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segment_lists = batch["stretches"]
        byte_offsets = RaggedArray.from_binary(
            segment_lists.values.field("text"), np.uint8
        ).bounds
        for row_slice in slice_by_weight(
            np.diff(byte_offsets[segment_lists.offsets]), _BYTES_PER_VERIFY_BATCH
        ):
            yield _with_uncovered_words(rule, batch[row_slice])


def _with_uncovered_words(rule: PassageRule, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Find uncovered words by aligning each segment with an ideal source of its non-``novel`` shingles."""
    rows = pa.RecordBatch.from_struct_array(docs["stretches"].flatten())
    text_indices = {
        name: docs[name].value_parent_indices().to_numpy() for name in docs.column_names
    }
    excerpts = Excerpts(rows["text"], rows["start"], rule)
    segment_idx, shingle_idx = expand_counts(excerpts.shingles.lengths)
    # Add the text index to each value so that a single lookup handles all texts.
    keys = (
        excerpts.shingles.values.view(np.int64) + text_indices["stretches"][segment_idx]
    )
    is_novel = np.isin(keys, docs["novel"].flatten().to_numpy() + text_indices["novel"])
    positions = RaggedArray(
        np.where(is_novel, -1, shingle_idx), excerpts.shingles.bounds
    )
    ideal_matches = align_passages(rule, positions, any_gaps=rule.exhaustive)

    lengths = ideal_matches.stop - ideal_matches.first
    segment_idx, word_idx = np.divmod(
        np.unique(
            concat_ranges(ideal_matches.sequence << 32 | ideal_matches.first, lengths)
        ),
        2**32,
    )
    starts, _ = excerpts.span(segment_idx, word_idx, word_idx + 1)
    keys, spans = (
        text_indices["stretches"][segment_idx] << 32 | starts,
        docs["spans"].flatten().flatten(),
    )
    boundaries = (
        np.sort(text_indices["spans"] << 32 | endpoints.to_numpy())
        for endpoints in spans
    )
    n_started, n_ended = (
        endpoints.searchsorted(keys, "right") for endpoints in boundaries
    )
    segment_idx, word_idx, starts = (
        column[n_started == n_ended] for column in (segment_idx, word_idx, starts)
    )
    uncovered_segments, counts = np.unique_counts(segment_idx)
    rows = rows.take(uncovered_segments)
    signatures = _get_covering_signatures(
        rule, rows["text"], RaggedArray(word_idx, counts_to_offsets(counts))
    )
    uncovered_words = pa.ListArray.from_arrays(
        counts_to_offsets(counts), starts.astype(np.int32)
    )
    rows = rows.set_column(
        rows.column_names.index("signatures"), "signatures", signatures
    )
    return rows.append_column("wanted", uncovered_words)


def _get_covering_signatures(
    rule: PassageRule, texts: pa.Array, word_indices: RaggedArray
) -> pa.Array:
    """Return, for each text, the signatures of the windows that cover any of its ``word_indices``."""
    words = WordHashes(texts)
    positions = word_indices.values + np.repeat(words.bounds[:-1], word_indices.lengths)
    signatures, first, last = map(np.concatenate, zip(*rule.windows(words)))
    covering = np.flatnonzero(
        positions.searchsorted(first) < positions.searchsorted(last, "right")
    )
    covering = covering[np.argsort(first[covering])]
    offsets = first[covering].searchsorted(words.bounds)
    return pa.ListArray.from_arrays(offsets, signatures[covering].view(np.int64))


def _compare_tiles(
    rule: PassageRule, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in zip(batch["owns"], batch["sources"]):
            sides = (pa.RecordBatch.from_struct_array(side.values) for side in tile)
            if passages := list(_find_best_tile_passages(rule, *sides)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(passages, pa.struct(schema))
                )


def _find_best_tile_passages(
    rule: PassageRule, query_rows: pa.RecordBatch, source_rows: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield a source bundle's best passages for the uncovered words, each with its assigned words."""
    signatures = RaggedArray.from_lists(query_rows["signatures"])
    source_ids = source_rows["doc_id"].to_numpy()
    signature_index = PositionalIndex(
        RaggedArray.from_lists(source_rows["signatures"]), signatures.values
    )
    candidate_mask = np.array([*map(signature_index.holders, signatures)])
    candidate_mask &= source_ids < query_rows["doc_id"].to_numpy()[:, None]
    if not candidate_mask.any():
        return
    query_mask = candidate_mask.any(axis=1)
    source_mask = candidate_mask.any(axis=0)
    query_rows, source_rows, source_ids = (
        query_rows.filter(query_mask),
        source_rows.filter(source_mask),
        source_ids[source_mask],
    )
    queries, sources = (
        Excerpts(side["text"], side["start"], rule)
        for side in (query_rows, source_rows)
    )
    shingles = disambiguate_repeats(queries.shingles)
    uncovered_words = RaggedArray.from_lists(query_rows["wanted"])
    shingle_index = PositionalIndex(
        disambiguate_repeats(sources.shingles), shingles.values
    )
    keys = zip(*query_rows.select(_TEXT_KEY).to_pydict().values())
    for query_idx, (key, is_candidate) in enumerate(
        zip(keys, candidate_mask[query_mask][:, source_mask])
    ):
        positions = shingle_index.of(shingles[query_idx])[is_candidate]
        matches = align_passages(rule, RaggedArray.from_rows(positions))
        source_idx = np.flatnonzero(is_candidate)[matches.sequence]
        start, end = queries.span(query_idx, matches.first, matches.stop)
        source_spans = sources.span(
            source_idx, matches.source_first, matches.source_stop
        )
        order = np.lexsort(
            (*source_spans[::-1], start, start - end, source_ids[source_idx])
        )
        best_ranks = _find_first_covering_span(
            uncovered_words[query_idx], start[order], end[order]
        )
        match_columns = (
            start,
            end,
            source_ids[source_idx],
            *source_spans,
            matches.similarity,
        )
        for rank in np.unique(best_ranks[best_ranks < len(order)]):
            assigned_words = uncovered_words[query_idx][best_ranks == rank]
            yield *key, *(
                column[order[rank]] for column in match_columns
            ), assigned_words


def _find_first_covering_span(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index of the first span covering each sorted point, or the span count if none does."""
    first = points.searchsorted(starts)
    stop = points.searchsorted(ends)
    span_indices = np.full(len(points), len(starts))
    np.minimum.at(
        span_indices,
        concat_ranges(first, stop - first),
        np.arange(len(starts)).repeat(stop - first),
    )
    return span_indices
