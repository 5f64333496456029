"""Detect and redact credentials in text. Rows are scanned independently, without a shuffle."""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from linkset.llm.assignments import SENSITIVE_NAME_PATTERN, find_sensitive_literals
from linkset.llm.frames import text_or_empty, with_text
from linkset.llm.spans import replace_spans

# Maps each kind to (regex, capture group of the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: All finding kinds, in tie-break order for findings with the same start offset.
SECRET_KINDS = (*SECRET_PATTERNS, "literal", "propagated")

# A text that does not match this pattern cannot have findings, so most texts skip lexing.
_PREFILTER_PATTERN = f"(?i:{SENSITIVE_NAME_PATTERN})|AKIA|[0-9a-f]{{24}}"

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "name": pa.string(),
            "score": pa.float64(),
        }
    )
)


class Finding(NamedTuple):
    """A secret at code point offsets ``[start, end)`` and the name it is assigned to."""

    kind: str
    start: int
    end: int
    name: str | None
    score: float


def scan_secrets(
    docs: DataFrame, *, min_score: float = 0.5, whole_matches: bool = False
) -> DataFrame:
    """Scan the full ``text`` and add ``secrets``, an array of ``(kind, start, end, name, score)``.

    Assignments in source and configuration syntax are lexed into names and literals, and constants
    are propagated through references, concatenation and interpolation. A literal is reported if it
    flows into a name that scores at least ``min_score`` (see :mod:`.assignments`). Matches of
    :data:`SECRET_PATTERNS` are always reported with score 1, and literals inside them are skipped.
    An ``assign`` finding spans the value, or starts at the keyword if ``whole_matches`` is set.
    Findings are sorted by start offset, then in :data:`SECRET_KINDS` order.

    Null and empty texts have no findings. All rows, including duplicates, and all other columns
    are preserved; an existing ``secrets`` column is replaced.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        candidates = _prefilter_texts(texts)
        findings = [
            find_secrets(text, min_score, whole_matches) if text else []
            for text in candidates
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    return docs.withColumn("secrets", scan(text_or_empty("text")))


def redact_secrets(
    docs: DataFrame, *, mark: str = "[SECRET]", min_score: float = 0.5
) -> DataFrame:
    """Replace the findings of :func:`scan_secrets` in ``text`` with ``mark``, merging overlaps.

    All rows and columns are preserved, null texts stay null, and ``n_chars`` is recomputed.
    """

    def redact_text(text: str) -> str:
        return replace_spans(
            text, [(f.start, f.end) for f in find_secrets(text, min_score)], mark
        )

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = [text and redact_text(text) for text in _prefilter_texts(texts)]
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    return with_text(docs, redact(text_or_empty("text")))


def find_secrets(
    text: str, min_score: float = 0.5, whole_matches: bool = False
) -> list[Finding]:
    """Return the findings for a single text. See :func:`scan_secrets` for the rules."""
    findings = [
        Finding(
            kind,
            *match.span(0 if whole_matches else group),
            match[1] if group else None,
            1.0,
        )
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    findings.sort(key=lambda finding: finding.start)
    starts = [finding.start for finding in findings]
    max_ends = [0, *accumulate((finding.end for finding in findings), max)]
    for literal in map(Finding._make, find_sensitive_literals(text)):
        if (
            literal.score >= min_score
            and literal.end > max_ends[bisect_right(starts, literal.start)]
        ):
            findings.append(literal)
    return sorted(
        findings, key=lambda finding: (finding.start, SECRET_KINDS.index(finding.kind))
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts, replacing those that cannot contain a secret with None."""
    return pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
    ).to_pylist()
