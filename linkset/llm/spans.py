"""Replace spans of text given as code point offsets."""

from __future__ import annotations

from collections.abc import Iterable


def replace_spans(
    text: str, spans: Iterable[tuple[int, int]], replacement: str = ""
) -> str:
    """Replace each span with ``replacement``, merging adjacent or overlapping spans."""
    pieces, cursor = [], 0
    for start, end in sorted(spans):
        if start > cursor or not pieces:
            pieces += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])
