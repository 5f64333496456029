"""Synthetic test texts and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    stems = "wé", "x", "longer"
    return " ".join(
        rng.choice(stems) + str(rng.randrange(9_999)) for _ in range(n_words)
    )


def replace_words(text: str, positions: Sequence[int], tag: object = "") -> str:
    """Replace the words at the given positions with new tokens."""
    return " ".join(
        f"new{tag}_{i}" if i in positions else w for i, w in enumerate(text.split())
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = tokenize(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def near_groups(
    docs: Sequence[tuple], width: int, threshold: str = "0.8"
) -> list[tuple]:
    """Cluster near-duplicates by brute force into ``(doc_id, n_shingles, component_id, kept)``."""
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if right not in groups[left] and jaccard(
            shingles[left], shingles[right]
        ) >= Fraction(threshold):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    ]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_periodic_runs(
    words: Sequence, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Find ``(start, length, period)`` runs by brute force, sorted by start and period."""
    min_periods: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = "".join(
            "=" if a == b else " " for a, b in zip(words, words[period:])
        )
        for match in re.finditer(
            f"={{{max(min_words, min_repeats * period) - period},}}", match_mask
        ):
            min_periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*run, period) for run, period in min_periods.items()),
        key=lambda r: (r[0], r[2]),
    )


def collapsed(words: Sequence[str]) -> str:
    dropped = {
        i
        for start, length, period in find_periodic_runs(words)
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)
