"""Line formats and field validation for edge-list and token-set files.

Fields are delimited by one or more ASCII whitespace characters. An id is a 64-bit integer written
in ASCII digits with an optional sign, so ``007`` and ``+7`` both parse as 7. A length is a finite
decimal with an optional exponent.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkset.functions.values import is_finite

WHITESPACE_PATTERN = r"[ \t\r\n\f]"
FIELD_PATTERN = r"[^ \t\r\n\f]+"
ID_PATTERN = r"[+-]?[0-9]+"
LENGTH_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Fast path: these values are too short to overflow, so a matching line is valid without casting.
_SHORT_ID_PATTERN = r"[+-]?[0-9]{1,18}+"
_SHORT_LENGTH_PATTERN = r"[+-]?[0-9]{1,18}+(?:\.[0-9]++)?+"


def split_fields(line: Column) -> Column:
    """Split a line into an array of string fields."""
    return F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 0)


def is_id(field: Column) -> Column:
    """Check whether a field is a 64-bit integer."""
    return field.rlike(rf"\A{ID_PATTERN}\z") & field.try_cast("long").isNotNull()


def is_length(field: Column) -> Column:
    """Check whether a field is a finite decimal."""
    return field.rlike(rf"\A{LENGTH_PATTERN}\z") & is_finite(field.try_cast("double"))


@dataclass(frozen=True)
class LineFormat:
    """Schema of a line: a group of id fields then length fields, and a rule for trailing fields."""

    ids: int
    lengths: int
    rest: Literal["nothing", "anything", "more groups"]

    @property
    def width(self) -> int:
        return self.ids + self.lengths

    def accepts(self, line: Column) -> Column:
        """Check whether a line is well formed. Null and blank lines count as valid."""
        fields = split_fields(line)
        return F.when(line.isNull() | line.rlike(self._usual_line()), True).otherwise(
            self._has_field_count(fields) & (self._first_bad_field(fields) == 0)
        )

    def fault(self, line: Column) -> tuple[Column, Column]:
        """Return a malformed line's error reason and the 1-based index of its first bad field."""
        fields = split_fields(line)
        field_no = F.when(self._has_field_count(fields), self._first_bad_field(fields))
        reason = (
            F.when(field_no.isNull(), "field_count")
            .when((field_no - 1) % self.width < self.ids, "bad_id")
            .otherwise("bad_length")
        )
        return reason, field_no

    def _usual_line(self) -> str:
        field_patterns = [_SHORT_ID_PATTERN] * self.ids + [
            _SHORT_LENGTH_PATTERN
        ] * self.lengths
        group = "".join(
            rf"{pattern}(?:{WHITESPACE_PATTERN}++|\z)" for pattern in field_patterns
        )
        line_patterns = {
            "nothing": rf"(?:{group})?+\z",
            "anything": rf"(?:{group}|\z)",
            "more groups": rf"(?:{group})*+\z",
        }
        return rf"\A{WHITESPACE_PATTERN}*+{line_patterns[self.rest]}"

    def _has_field_count(self, fields: Column) -> Column:
        count = F.size(fields)
        if self.rest == "more groups":
            return count % self.width == 0
        return count >= self.width if self.rest == "anything" else count == self.width

    def _first_bad_field(self, fields: Column) -> Column:
        def is_valid(field: Column, index: Column) -> Column:
            return F.when(index % self.width < self.ids, is_id(field)).otherwise(
                is_length(field)
            )

        fields_to_check = (
            F.slice(fields, 1, self.width) if self.rest == "anything" else fields
        )
        return F.array_position(F.transform(fields_to_check, is_valid), False)


#: ``edge_id from to length``; trailing fields are ignored.
EDGE_FORMAT = LineFormat(ids=3, lengths=1, rest="anything")
#: ``edge_id from to length``; trailing fields are not allowed.
EXACT_EDGE_FORMAT = LineFormat(ids=3, lengths=1, rest="nothing")
#: Any number of complete edges per line.
PACKED_EDGES_FORMAT = LineFormat(ids=3, lengths=1, rest="more groups")
#: ``edge_id from to``; trailing fields, including the length, are ignored.
LINK_FORMAT = LineFormat(ids=3, lengths=0, rest="anything")
#: ``rid token token ...``
TOKEN_SET_FORMAT = LineFormat(ids=1, lengths=0, rest="more groups")
