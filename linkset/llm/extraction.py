"""Extract the main text of web pages based on per-line text density.

With the markup stripped, a page is a sequence of lines. The sliding-window sum of their lengths
rises sharply where the article begins and drops where it ends (Chen, *General Web Page Content
Extraction Based on the Line Block Distribution Function*, 2010).

Served pages are often minified, so :func:`build_density_profile` rebuilds the layout with one line
per block and blank lines for the tags between containers. :func:`find_content_range` then works on
the numeric profile alone. Each page is processed independently, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.llm.frames import text_or_empty
from linkset.llm.markup import HEADING_TAGS, Element, Line, parse_text_lines

#: Typically short blocks. These, and all lines in an <article>, count as at least a full line.
_SHORT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "li dt dd td th caption figcaption pre blockquote".split()
)
_FULL_LINE_LENGTH = 120

# Score multipliers for text under the page title, inside <main> or <article>, and in a container
# that has a boilerplate-like name or is one of several similar ones, such as comments and teasers.
_TITLE_FACTOR = 4
_CONTENT_MARKUP_FACTOR = 4
_LOW_CONFIDENCE_FACTOR = 0.2


class DensityRow(NamedTuple):
    """A line of the density profile. ``length`` feeds the window sums; ``worth`` ranks regions."""

    text: str = ""
    length: int = 0
    worth: float = 0.0


#: Blank lines that represent the tags between two containers.
_GAP_ROWS = [DensityRow()] * 3


@dataclass(frozen=True)
class LineBlocks:
    """Density thresholds: text starts where ``window`` lines sum to ``surge``, ends below ``dive``."""

    window: int = 3
    surge: int = 120
    dive: int = 60

    def __post_init__(self) -> None:
        if self.window < 1 or not 0 <= self.dive <= self.surge:
            raise ValueError(
                "window must be at least 1, and dive must lie between 0 and surge"
            )


def extract_main_text(pages: DataFrame, config: LineBlocks = LineBlocks()) -> DataFrame:
    """Add or replace a ``text`` column with the article extracted from each full ``html`` page.

    The article spans the lines between the start and end thresholds of the page's highest-scoring
    region; ties go to the first. Within that range, only scripts, styles, hidden elements, controls
    and embedded boilerplate are dropped. Embedded boilerplate means link lists and containers that
    are marked up as an advert, form, sidebar or similar.

    Character references are decoded, whitespace is collapsed, and lines are joined with one space.
    The text is empty, never null, if the html is null or has no text. Malformed markup is parsed on
    a best-effort basis. All rows, including duplicates, and all other columns are preserved.
    """

    @F.arrow_udf("string")
    def extract(html_pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py(), config) for page in html_pages],
            pa.string(),
        )

    return pages.withColumn("text", extract(text_or_empty("html")))


def extract_page_text(page: str, config: LineBlocks = LineBlocks()) -> str:
    """Extract the main text of a single page, as described in :func:`extract_main_text`."""
    texts, lengths, scores = zip(*build_density_profile(page))
    return " ".join(filter(None, texts[find_content_range(lengths, scores, config)]))


def find_content_range(
    lengths: Sequence[int], scores: Sequence[float], config: LineBlocks
) -> slice:
    """Return the slice of lines that holds the main content.

    A region is a run of windows with positive sums, and the one with the highest total score is
    selected. The slice starts at its first window that reaches ``surge``, and ends where the sum
    drops below ``dive`` after the last such window. If the region never reaches ``surge``, as in a
    very short article, its peak is used as the start threshold.
    """
    lookback = config.window - 1
    prefix_sums = [0] * config.window + [*accumulate([*lengths, *[0] * lookback])]
    # Each window is indexed by its last line.
    window_sums = [
        upper - lower for lower, upper in zip(prefix_sums, prefix_sums[config.window :])
    ]
    runs = groupby(range(len(window_sums)), lambda i: window_sums[i] > 0)
    regions = [list(run) for has_text, run in runs if has_text]
    if not regions:
        return slice(0)
    best_region = max(regions, key=lambda run: sum(scores[run[0] : run[-1] + 1]))
    start_threshold = min(config.surge, max(window_sums[i] for i in best_region))
    dense_windows = [i for i in best_region if window_sums[i] >= start_threshold]
    end_candidates = (
        i
        for i in range(dense_windows[-1] + 1, best_region[-1] + 1)
        if window_sums[i] < config.dive
    )
    return slice(
        max(dense_windows[0] - lookback, 0), next(end_candidates, best_region[-1] + 1)
    )


def build_density_profile(page: str) -> list[DensityRow]:
    """Return the page's per-line density. Links and boilerplate keep their text but add no length."""
    groups = [
        list(lines) for _, lines in groupby(parse_text_lines(page), _get_layout_key)
    ]
    layout_keys = [None, *(_get_layout_key(lines[0]) for lines in groups), None]
    # Drop boilerplate embedded in a single container, along with its markup, so it leaves no gap.
    lines = (
        line
        for prev_key, group, next_key in zip(layout_keys, groups, layout_keys[2:])
        if not (group[0].is_furniture and prev_key and prev_key == next_key)
        for line in group
    )
    profile, pending_lines = [DensityRow()], []
    for layout_key, group_lines in groupby(lines, _get_layout_key):
        if layout_key is None:
            profile += (
                _to_density_rows(pending_lines)
                + [DensityRow(line.text) for line in group_lines]
                + _GAP_ROWS
            )
            pending_lines = []
            continue
        # Headings in their own container are merged with the text that follows.
        pending_lines += group_lines
        if not all(line.block.tag in HEADING_TAGS for line in pending_lines):
            profile += _to_density_rows(pending_lines)
            pending_lines = []
    return profile + _to_density_rows(pending_lines)


def _to_density_rows(lines: list[Line]) -> list[DensityRow]:
    """Convert the lines of one layout group to density rows, followed by a gap."""
    container_lengths = [
        (container, sum(line.length for line in group))
        for container, group in groupby(lines, _get_container)
    ]
    largest_container, _ = max(
        container_lengths, key=lambda item: item[1], default=(None, 0)
    )
    title_idx = next(
        (index for index, line in enumerate(lines) if line.block.tag == "h1"), None
    )
    factor = 1 if title_idx is None else _TITLE_FACTOR
    if all(line.block.tag in HEADING_TAGS and not line.block.article for line in lines):
        factor = 0

    def to_row(line: Line) -> DensityRow:
        block = line.block
        container = _get_container(line)
        is_full_line = block.article or _SHORT_BLOCK_TAGS & {
            block.tag,
            block.parent and block.parent.tag,
        }
        length = max(line.length, _FULL_LINE_LENGTH) if is_full_line else line.length
        score = factor * (
            length * _CONTENT_MARKUP_FACTOR
            if block.article or block.in_main
            else length
        )
        is_low_confidence = (
            block.is_suspect
            or container.has_blocks
            and container is not largest_container
        )
        return DensityRow(
            line.text,
            length,
            score * _LOW_CONFIDENCE_FACTOR if is_low_confidence else score,
        )

    rows = [*map(to_row, lines), *_GAP_ROWS]
    # Outside an <article>, short lines above the title are not treated as part of the content.
    if (
        title_idx
        and not lines[0].block.article
        and max(r.length for r in rows[:title_idx]) < _FULL_LINE_LENGTH
    ):
        rows[title_idx:title_idx] = _GAP_ROWS
    return rows


def _get_container(line: Line) -> Element:
    return line.block.story or line.block.box


def _get_layout_key(line: Line) -> tuple | None:
    """Return a key that groups lines of one ``story`` or of sibling containers with equal markup."""
    if line.is_furniture:
        return None
    container = _get_container(line)
    return (
        (container,)
        if line.block.story
        else (container.parent, container.tag, container.names, container.has_blocks)
    )
