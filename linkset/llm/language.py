"""Tell the language of a text by how few phrases of each language's sample it takes to spell it.

A text of n bytes that a sample of m bytes spells in c longest matches has a cross entropy of about
c log(m) / n against the sample's source (Ziv and Merhav, *A Measure of Relative Entropy Between
Individual Sequences*, IEEE Trans. Inf. Theory 1993). The language with the least one wins.

Each language's suffix automaton (:mod:`.automata`) is built by a task from a bounded sample.
Prediction reads every whole text once and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkset.llm.arrays import (
    RaggedArray,
    counts_to_offsets,
    slice_by_weight,
    concat_ranges,
    softmax,
)
from linkset.llm.automata import MAX_BYTES, PADDING, SuffixAutomaton
from linkset.llm.frames import text_or_empty
from linkset.operators.ranking import top_k_per_group
from linkset.scratch import release, stage

#: The code of ISO 639 for a language that cannot be determined.
UNDETERMINED = "und"
#: A phrase ends after each so many bytes of a text. The segments of one text, however long, can
#: then be parsed side by side, and a passage quoted from a sample does not count as one phrase.
SEGMENT_BYTES = 256

_SEGMENTS_PER_BATCH = 8_192
_EXCERPT_CHARS = 128


@dataclass(frozen=True)
class LanguageModel:
    """The languages, commonest first, each with the automaton and the length of its sample."""

    languages: tuple[str, ...]
    automata: tuple[SuffixAutomaton, ...]
    sample_bytes: tuple[int, ...]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` for each whole ``text``, replacing columns so named.

        The score, from 0 to 1, is the winner's share of the odds if each further phrase divides a
        language's odds by e. Ties go to the commoner language. A text that is null or has no letter
        is :data:`UNDETERMINED` with score 0, as is every text if no language was learnt. The result
        depends on the text alone. Every row is kept, repeated or not, with its other columns.
        """
        # The bounds on the languages and on their samples bound the broadcast.
        shared = docs.sparkSession.sparkContext.broadcast(
            [(automaton.cells, automaton.dead) for automaton in self.automata]
        )
        names, sizes = self.languages, self.sample_bytes

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            automata = tuple(SuffixAutomaton(*fields) for fields in shared.value)
            return LanguageModel(names, automata, sizes)._predict(texts)

        found = predict(normalize_letters("text"))
        return docs.withColumns({name: found[name] for name in ("lang_pred", "score")})

    def count_phrases(self, texts: pa.Array) -> np.ndarray:
        """The phrases that each language (column) needs for each text (row)."""
        n_segments = -(-pc.binary_length(texts).to_numpy() // SEGMENT_BYTES)
        counts = np.zeros((len(texts), len(self.automata)), np.int64)
        for part in slice_by_weight(n_segments, _SEGMENTS_PER_BATCH):
            some = RaggedArray.from_binary(texts[part], np.uint8)
            bounds = counts_to_offsets(n_segments[part])
            padded = np.full(bounds[-1] * SEGMENT_BYTES, PADDING, np.uint8)
            padded[concat_ranges(bounds[:-1] * SEGMENT_BYTES, some.lengths)] = (
                some.values
            )
            segments = padded.reshape(-1, SEGMENT_BYTES).T.copy()
            n_padding = n_segments[part] * SEGMENT_BYTES - some.lengths
            for column, automaton in enumerate(self.automata):
                totals = counts_to_offsets(automaton.count_phrases(segments))
                counts[part, column] = np.diff(totals[bounds]) - n_padding
        return counts

    def _predict(self, texts: pa.Array) -> pa.Array:
        winners = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            # A phrase is named by its place in the sample, or is one of 256 single bytes.
            bits = np.log2(np.add(self.sample_bytes, 256))
            phrases = self.count_phrases(texts) * (bits / bits.max())
            has_letters = phrases[:, 0] > 0
            winners[has_letters] = phrases.argmin(axis=1)[has_letters]
            scores[has_letters] = softmax(-phrases).max(axis=1)[has_letters]
        names = pa.array([*self.languages, UNDETERMINED]).take(winners)
        return pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 1_000,
    sample_chars: int = 65_536,
    max_languages: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Learn the languages of ``docs(text, lang)``.

    Of each language, at most ``max_examples`` distinct texts are picked by their hashes. Its sample
    is at most ``sample_chars`` characters of distinct excerpts from anywhere in them. The model
    takes some tens of bytes per character of a sample; over ``max_languages`` are refused.

    Rows without a language or without a letter are ignored, and copies of a text count once. The
    model depends on the rows and ``seed`` alone. Other columns are not read.
    """
    if max_examples < 1 or not _EXCERPT_CHARS <= sample_chars <= MAX_BYTES // 4:
        limits = f"between {_EXCERPT_CHARS} and {MAX_BYTES // 4}"
        raise ValueError(
            f"max_examples must be at least 1, and sample_chars must lie {limits}"
        )
    labelled = (
        docs.select(F.col("lang").cast("string"), text_or_empty("text").alias("text"))
        .filter(F.isnotnull("lang") & _has_letter(F.col("text")))
        .withColumn("draw", F.xxhash64("text", F.lit(seed)))
    )
    draws = stage(labelled.select("lang", "draw").distinct())
    by_size = draws.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = tuple(row.lang for row in by_size.take(max_languages + 1))
    if len(languages) > max_languages:
        release(draws)
        raise ValueError(f"there are more than max_languages={max_languages} languages")

    # The two limits bound the broadcast, which spares the corpus a shuffle.
    chosen = F.broadcast(top_k_per_group(draws, ["lang"], ["draw"], max_examples))
    examples = labelled.join(chosen, ["lang", "draw"], "left_semi").distinct()
    pieces = F.regexp_extract_all(
        normalize_letters("text"), F.lit(f".{{1,{_EXCERPT_CHARS}}}"), 0
    )
    excerpts = examples.select("lang", F.explode(pieces).alias("excerpt")).distinct()
    order = F.xxhash64("excerpt", F.lit(seed)), "excerpt"
    built = (
        top_k_per_group(excerpts, ["lang"], order, sample_chars // _EXCERPT_CHARS)
        .groupBy("lang")
        .agg(F.expr("array_join(sort_array(collect_list(excerpt)), '') AS sample"))
        .repartition(max(len(languages), 1))
        .mapInArrow(
            _build_automata, "lang string, cells binary, dead long, n_bytes long"
        )
    )
    rows = sorted(built.collect(), key=lambda row: languages.index(row.lang))
    release(draws)
    automata = (
        SuffixAutomaton(np.frombuffer(row.cells, np.uint32), row.dead) for row in rows
    )
    return LanguageModel(languages, tuple(automata), tuple(row.n_bytes for row in rows))


def normalize_letters(text: Column | str) -> Column:
    """A text in lower case, with one blank around each run of letters; empty if it has none."""
    text = text_or_empty(text)
    framed = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    return F.when(
        _has_letter(text), F.regexp_replace(framed, r"[^\p{L}\p{M}]+", " ")
    ).otherwise("")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _build_automata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, sample in zip(
            batch["lang"], batch["sample"].cast(pa.binary()).to_pylist()
        ):
            automaton = SuffixAutomaton.of(sample)
            fields = {"cells": [automaton.cells.tobytes()], "dead": [automaton.dead]}
            yield pa.record_batch({"lang": [lang], **fields, "n_bytes": [len(sample)]})
