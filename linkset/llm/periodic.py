"""Detect and collapse periodic runs, in which a text repeats the same word sequence consecutively.

Words are scanned one at a time. At the end of each block of 2^k words, a matcher called a *catcher*
is created. A run that starts in the block, and whose period is short enough for it, appears as a
square (the same word sequence twice) starting at the catcher (Kosolobov, *Online Detection of
Repetitions with Backtracking*, CPM 2015). With each word, a catcher matches the current suffix
against its own prefix, as in Knuth-Morris-Pratt. A new square is either extended backwards into a
run or merged into the ongoing run with the same period.

Only one catcher per block size exists at a time, and a catcher with no partial match is idle until
its first word recurs. The cost per word is therefore logarithmic in the worst case and roughly
constant for ordinary prose. Documents are processed independently, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from linkset.llm.frames import text_or_empty


class PeriodicRun(NamedTuple):
    """A run of ``length`` words starting at word index ``start``, with minimal period ``period``."""

    start: int
    length: int
    period: int


_RUNS_TYPE = pa.list_(pa.struct(dict.fromkeys(PeriodicRun._fields, pa.int64())))
_RESULT_TYPE = pa.struct({"runs": _RUNS_TYPE, "collapsed": pa.string()})


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_repeats < 3:
            raise ValueError("min_words must be at least 1, and min_repeats at least 3")

    def runs(self, words: Sequence[Hashable]) -> Iterator[PeriodicRun]:
        """Yield each maximal run that meets the thresholds, as soon as it ends."""
        return (
            run for run in self._caught(words) if run.length >= self._needed(run.period)
        )

    def _caught(self, words: Sequence[Hashable]) -> Iterator[PeriodicRun]:
        # A catcher is (start, end, borders); borders is a sparse KMP failure table by prefix length.
        active: list[tuple[int, int, dict[int, int]]] = []
        idle_by_word: dict[Hashable, list] = {}
        starts_by_period: dict[int, int] = {}
        min_block_size = self._smallest_block
        for pos, word in enumerate(words):
            if starts_by_period:
                for period in [p for p in starts_by_period if words[pos - p] != word]:
                    start = starts_by_period.pop(period)
                    yield PeriodicRun(start, pos - start, period)
            if active or word in idle_by_word:
                to_advance = active + idle_by_word.pop(word, [])
                active = []
                for catcher in to_advance:
                    start, end, borders = catcher
                    if pos >= end:
                        continue
                    match_len = borders.get(pos - start, 0)
                    while match_len and words[start + match_len] != word:
                        match_len = borders.get(match_len, 0)
                    if words[start + match_len] != word:
                        idle_by_word.setdefault(words[start], []).append(catcher)
                        continue
                    borders[pos + 1 - start] = match_len = match_len + 1
                    active.append(catcher)
                    if (
                        2 * match_len == pos + 1 - start
                        and match_len not in starts_by_period
                    ):
                        starts_by_period[match_len] = _extend_run_backward(
                            words, start, match_len
                        )
            if not pos % min_block_size:
                max_period = (2 * (pos & -pos or len(words)) - 2) // (
                    self.min_repeats - 2
                )
                idle_by_word.setdefault(word, []).append(
                    (pos, pos + 2 * max_period, {})
                )
        for period, start in starts_by_period.items():
            yield PeriodicRun(start, len(words) - start, period)

    def _needed(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    @cached_property
    def _smallest_block(self) -> int:
        """Minimum number of consecutive square starts in a run, rounded down to a power of two."""
        min_square_starts = min(
            self._needed(p) - 2 * p + 1 for p in range(1, self.min_words + 1)
        )
        return 1 << min_square_starts.bit_length() - 1


def with_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add or replace the ``runs`` and ``collapsed`` columns, computed from the full ``text``.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. ``runs`` lists every
    ``(start, length, period)``, sorted by start and then period; runs may overlap or be nested.
    ``collapsed`` drops the words after the first period of each run and joins the remaining words
    with single spaces.

    A null or blank text has no runs and collapses to an empty string. All rows, including duplicates,
    and all other columns are preserved. Task memory grows only with the length of the longest text.
    """

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def detect(texts: pa.Array) -> pa.Array:
        results = []
        for text in texts.cast(pa.large_binary()):
            words = text.as_py().split()
            runs = sorted(rule.runs(words), key=lambda run: (run.start, run.period))
            results.append((runs, b" ".join(_collapse_runs(words, runs))))
        return pa.array(results, _RESULT_TYPE)

    result_col = detect(text_or_empty("text"))
    return docs.withColumns({name: result_col[name] for name in _RESULT_TYPE.names})


def _extend_run_backward(words: Sequence[Hashable], start: int, period: int) -> int:
    while start and words[start - 1] == words[start - 1 + period]:
        start -= 1
    return start


def _collapse_runs(words: list[bytes], runs: list[PeriodicRun]) -> list[bytes]:
    collapsed, cursor = [], 0
    for skip_start, skip_end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        collapsed += words[cursor:skip_start]
        cursor = max(cursor, skip_end)
    return collapsed + words[cursor:]
