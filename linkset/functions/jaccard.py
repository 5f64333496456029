"""Jaccard thresholds in integer arithmetic.

In floating point, 100 * 0.55 is slightly greater than 55, which is enough to drop a pair that lies
exactly on the threshold. Bounds are therefore computed from the exact fraction p/q. The
methods take and return SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from typing import Self

ThresholdLike = float | str | Decimal | Fraction


@dataclass(frozen=True)
class Threshold:
    """Minimum similarity for a pair of sets, stored as the exact fraction p/q."""

    p: int
    q: int

    @classmethod
    def of(cls, value: ThresholdLike) -> Self:
        """Parse a threshold from its string form, so 0.85 and "17/20" are exactly equal."""
        try:
            fraction = Fraction(str(value))
        except (ValueError, ZeroDivisionError):
            raise ValueError(f"the threshold must be a number, not {value!r}") from None
        if not 0 < fraction <= 1:
            raise ValueError(f"the threshold must lie in (0, 1], not {value}")
        return cls(fraction.numerator, fraction.denominator)

    def least_overlap(self, n: str) -> str:
        """Return the minimum overlap between a set of size n and any similar set."""
        return _ceil_fraction_sql(n, self.p, self.q)

    def needed_overlap(self, n1: str, n2: str) -> str:
        """Return the overlap required for two sets of these sizes to meet the threshold."""
        return _ceil_fraction_sql(f"{n1} + {n2}", self.p, self.p + self.q)

    def sizes_fit(self, n1: str, n2: str) -> str:
        """Return the length filter: whether sets of these sizes can meet the threshold."""
        return f"least({n1}, {n2}) >= {self.least_overlap(f'greatest({n1}, {n2})')}"

    def signatures_fit(self, n1: str, n2: str, signature1: str, signature2: str) -> str:
        """Return the bitmap filter: whether sets with these signatures can meet the threshold.

        A null signature always passes. A signature is the bitwise OR of :func:`token_bitmask_sql`
        over a set's tokens. The Hamming distance between two signatures is at most the size of the
        symmetric difference of their sets (Sandes et al., *Bitmap Filter*, 2020).
        """
        max_distance = f"{n1} + {n2} - 2 * {self.needed_overlap(n1, n2)}"
        return (
            f"coalesce(bit_count({signature1} ^ {signature2}) <= {max_distance}, true)"
        )

    def spare_tokens(self, n: str) -> str:
        """Return the prefix extension length. Each extra token allows requiring one more match.

        Large sets often share a single token by chance. Requiring several matches (Wang, Li and
        Feng, SIGMOD 2012) prunes those pairs. The result is non-decreasing in n and is always less
        than the minimum overlap.
        """
        return f"(({n}) * {_sql_literal(min(self.p, self.q - self.p))} div {_sql_literal(8 * self.q)})"


def token_bitmask_sql(token: str) -> str:
    """Return SQL for a 64-bit mask with a single bit set, selected by the token's hash."""
    return f"shiftleft(1L, hash({token}))"


def _ceil_fraction_sql(n: str, numerator: int, denominator: int) -> str:
    dividend = f"({n}) * {_sql_literal(numerator)} + {_sql_literal(denominator - 1)}"
    return f"(({dividend}) div {_sql_literal(denominator)})"


def _sql_literal(value: int) -> str:
    """Return a long literal, or a decimal literal if multiplying by a set size could overflow."""
    return f"{value}L" if value < 10**6 else f"{value}BD"
