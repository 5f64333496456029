"""Find literals in a text that flow into a variable or setting with a sensitive name.

The lexer is language-agnostic. It starts at anything that looks like an assignment, so it also
finds code and configuration embedded in prose, where quotes may be unbalanced.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

# How strongly each name suffix indicates that the value is a secret.
SENSITIVE_SUFFIXES = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "api_key": 1.0,
    "access_key": 1.0,
    "secret_key": 1.0,
    "private_key": 1.0,
    "signing_key": 1.0,
    "encryption_key": 1.0,
    "token": 0.9,
    "credential": 0.8,
    "credentials": 0.8,
    "authorization": 0.8,
    "pwd": 0.7,
}
#: Every sensitive name contains a case-insensitive match of this pattern.
SENSITIVE_NAME_PATTERN = "|".join(
    suffix.replace("_", "[_.-]?") for suffix in SENSITIVE_SUFFIXES
)
_SENSITIVE_SUFFIX_RE = re.compile(
    rf"({SENSITIVE_NAME_PATTERN})[\d_]*\Z", re.ASCII | re.IGNORECASE
)
_SENSITIVITY_BY_SUFFIX = {
    suffix.replace("_", ""): weight for suffix, weight in SENSITIVE_SUFFIXES.items()
}

# Placeholder values that are not real secrets.
_PLACEHOLDER_RE = re.compile(
    r"|null|none|true|false|undefined|(?:bearer|basic) ?|change.?me|redacted|placeholder"
    r"|(?:your|example|dummy)\b.*|your_.*|<.*>|\[.*\]",
    re.IGNORECASE,
)

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET_RE = re.compile(
    rf"""
      <(?P<element>{_NAME_PATTERN})>
    | (?<![\w.-]) -{{0,2}} (?P<name>{_NAME_PATTERN}) ["']? \]?          # bare, quoted or a subscript
      (?: [ \t]*+ : [ \t]*+ &?(?i:str|string|bytes) (?=[ \t]*+=) )?     # a type annotation
      [ \t]*+ (?P<operator> := | => | <- | \+= | =(?!=) | :(?![:/]) ) [ \t]*+
      (?: &(?P<anchor>{_NAME_PATTERN}) [ \t]++ )?                       # a YAML anchor
    """,
    re.ASCII | re.VERBOSE,
)
_TERM_RE = re.compile(
    r"""
      (?i:[bfru]{0,2}) (?P<quote>\"{3}|'{3}) (?P<long>(?s:.*?)) (?P=quote)
    | (?i:[bfru]{0,2}) (?P<mark>["'`]) (?P<short>(?:\\.|(?!(?P=mark))[^\\\n])*+) (?P=mark)
    | (?P<bare>(?:\$\{[\w.-]++\}|[^\s"'`,;&<>()\[\]{}])++)
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR_RE = re.compile(
    r"""[ \t]*+(?:\+|\.\.?|\|\|)[ \t]++|[ \t]*+\+|[ \t]++(?=["'])"""
)
_BLOCK_HEADER_RE = re.compile(r"[|>][-+\d]{0,2}(?=[ \t]*+\r?\n)")
_BLOCK_LINE_RE = re.compile(r"(?:[ \t\r]*+\n)++(?P<indent>[ \t]*+)(?P<value>.*\S)")
_INTERPOLATION_RE = re.compile(
    rf"[$#]?\{{({_NAME_PATTERN})\}}|\$([A-Za-z_]\w*)|%\(({_NAME_PATTERN})\)s"
)


@dataclass
class Assignment:
    """A parsed ``name = expression``, with the literals and references that it concatenates."""

    name: str
    anchor: str | None
    quoted: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)
    #: Unquoted terms. They are references if the text assigns to them, and literals otherwise.
    bare: list[tuple[int, int]] = field(default_factory=list)
    references: list[str] = field(default_factory=list)


def find_sensitive_literals(text: str) -> Iterator[tuple[str, int, int, str, float]]:
    """Yield ``(kind, start, end, name, score)`` for each literal that flows into a sensitive name.

    The kind is ``literal`` for a direct assignment and ``propagated`` if the value passes through
    other names. The score, from 0 to 1, is the sensitivity of the name multiplied by the
    likelihood that the fully resolved value is a secret.
    """
    assignments = list(_parse_assignments(text))
    dependencies = _resolve_references(text, assignments)
    alphabets = [
        {c for start, end in assignment.literals for c in text[start:end]}
        for assignment in assignments
    ]
    _propagate_alphabets(alphabets, dependencies)
    scores = [
        _score_name_sensitivity(assignment.name)
        * _score_secret_likelihood(alphabet, assignment.quoted or bool(sources))
        for assignment, alphabet, sources in zip(assignments, alphabets, dependencies)
    ]
    visited: set[int] = set()
    for target in sorted(range(len(scores)), key=lambda index: -scores[index]):
        stack = [target] if scores[target] else []
        while stack:
            if (index := stack.pop()) not in visited:
                visited.add(index)
                stack += dependencies[index]
                kind = "literal" if index == target else "propagated"
                for start, end in assignments[index].literals:
                    yield kind, start, end, assignments[target].name, scores[target]


def _propagate_alphabets(
    alphabets: list[set[str]], dependencies: list[list[int]]
) -> None:
    """Extend each alphabet in place with those of its transitive dependencies. Handles cycles."""
    dependents: dict[int, list[int]] = defaultdict(list)
    for index, sources in enumerate(dependencies):
        for source in sources:
            dependents[source].append(index)
    worklist = list(dependents)
    while worklist:
        source = worklist.pop()
        for dependent in dependents[source]:
            if not alphabets[source] <= alphabets[dependent]:
                alphabets[dependent] |= alphabets[source]
                worklist.append(dependent)


def _parse_assignments(text: str) -> Iterator[Assignment]:
    position = 0
    while target := _ASSIGNMENT_TARGET_RE.search(text, position):
        assignment = Assignment(target["name"] or target["element"], target["anchor"])
        if target["operator"] == "+=":
            assignment.references.append(assignment.name)
        position = target.end()
        # In "note: key = value" and "outer: inner: value" the value belongs to the last name.
        if target["operator"] == ":" and _is_nested(text, position):
            continue
        # A YAML block may contain a script, so its lines are lexed as well.
        if target["operator"] == ":" and (
            header := _BLOCK_HEADER_RE.match(text, position)
        ):
            assignment.quoted, position = True, header.end()
            assignment.literals += _iter_yaml_block_lines(
                text, target.start(), position
            )
        while term := _TERM_RE.match(text, position):
            # The result of a call or subscript cannot be determined statically.
            if term["bare"] and text.startswith(("(", "["), term.end()):
                position = term.end()
                break
            assignment.quoted |= term.lastgroup != "bare"
            (assignment.bare if term["bare"] else assignment.literals).append(
                term.span(term.lastgroup)
            )
            concat_operator = _CONCAT_OPERATOR_RE.match(text, term.end())
            position = (concat_operator or term).end()
            if not concat_operator:
                break
        yield assignment


def _iter_yaml_block_lines(
    text: str, key_start: int, position: int
) -> Iterator[tuple[int, int]]:
    """Yield the span of each line of a YAML block scalar, while indented deeper than its key."""
    key_indent = key_start - text.rfind("\n", 0, key_start) - 1
    while (line := _BLOCK_LINE_RE.match(text, position)) and len(
        line["indent"]
    ) > key_indent:
        yield line.span("value")
        position = line.end()


def _is_nested(text: str, position: int) -> bool:
    inner = _ASSIGNMENT_TARGET_RE.match(text, position)
    return bool(inner and text[inner.end() : inner.end() + 1].strip("=\r\n"))


def _resolve_references(text: str, assignments: list[Assignment]) -> list[list[int]]:
    """Classify terms as literals or references in place and return each assignment's dependencies.

    A name resolves to its most recent assignment or, failing that, to its next one, since
    configuration files allow forward references.
    """
    indices_by_name: dict[str, list[int]] = defaultdict(list)
    for index, assignment in enumerate(assignments):
        indices_by_name[assignment.name].append(index)
        if assignment.anchor:
            indices_by_name[f"*{assignment.anchor}"].append(index)
    dependencies = []
    for index, assignment in enumerate(assignments):
        assignment.references += [text[start:end] for start, end in assignment.bare]
        terms = assignment.literals + [
            (a, b) for a, b in assignment.bare if text[a:b] not in indices_by_name
        ]
        literal_spans = []
        for start, end in terms:
            for interpolation in _INTERPOLATION_RE.finditer(text, start, end):
                name = interpolation[interpolation.lastindex]
                # A dollar sign inside a value may be a literal character, not an interpolation.
                if (
                    name in indices_by_name
                    or interpolation[0] != f"${name}"
                    or interpolation.span() == (start, end)
                ):
                    assignment.references.append(name)
                    literal_spans.append((start, interpolation.start()))
                    start = interpolation.end()
            literal_spans.append((start, end))
        assignment.literals = [
            span for span in literal_spans if not _PLACEHOLDER_RE.fullmatch(text, *span)
        ]
        definitions = (
            indices_by_name[name]
            for name in assignment.references
            if name in indices_by_name
        )
        dependencies.append(
            [
                indices[max(bisect_left(indices, index) - 1, 0)]
                for indices in definitions
            ]
        )
    return dependencies


def _score_name_sensitivity(name: str) -> float:
    suffix_match = _SENSITIVE_SUFFIX_RE.search(name)
    return (
        _SENSITIVITY_BY_SUFFIX[re.sub("[_.-]", "", suffix_match[1].lower())]
        if suffix_match
        else 0.0
    )


def _score_secret_likelihood(alphabet: set[str], is_code: bool) -> float:
    """Score high for diverse characters, and low for masked values, numbers and plain words."""
    diversity = min(1.0, len(alphabet) / 8) if len(alphabet) > 3 else 0.0
    if any(map(str.isdigit, alphabet)) and any(map(str.isalpha, alphabet)):
        return diversity
    is_plain = all(
        character.isalnum() or character in " .!?:/_-" for character in alphabet
    )
    return diversity * (0.4 if is_plain and not is_code else 0.8)
