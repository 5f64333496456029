"""Build the suffix automaton of a text and greedily parse other texts into its substrings."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import numpy as np

#: Sentinel bytes that never occur in UTF-8: one marks an unused cell, the other pads a segment.
_FREE, PADDING = 0xFF, 0xFE
#: Maximum text size. For longer texts, a state offset could overflow a cell.
MAX_BYTES = 1 << 20


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts exactly the substrings of a UTF-8 text (Blumer et al., TCS 1985).

    The transition rows of all states are interleaved in ``cells``. A state is the offset of its
    row, and the cell at ``state + byte`` stores that byte in its low 8 bits and the next state in
    the high bits. The start state is 0, and ``dead`` has no transitions.
    """

    cells: np.ndarray
    dead: int

    @classmethod
    def of(cls, text: bytes) -> Self:
        """Build the automaton in time and space linear in the text length."""
        transitions, last_state = _build_transitions(text)
        offsets, occupied, offset = [0] * len(transitions), set(), -1
        # Pack the densest rows first, while there is room. The start state has a transition for
        # every byte in the text, so it gets offset 0.
        for state in sorted(
            range(len(transitions)), key=lambda state: -len(transitions[state])
        ):
            offset += 1
            while any(offset + byte in occupied for byte in transitions[state]):
                offset += 1
            offsets[state] = offset
            occupied.update(offset + byte for byte in transitions[state])
        cells = np.full(offset + 256, _FREE, np.uint32)
        for offset, row in zip(offsets, transitions):
            for byte, next_state in row.items():
                cells[offset + byte] = offsets[next_state] << 8 | byte
        return cls(cells, offsets[last_state])

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each byte column against the text.

        A byte that is not in the text, such as :data:`PADDING`, counts as its own phrase. The parse
        is vectorized across columns, so each byte position takes only a few array operations.
        """
        start_row = self.cells[:256]
        restart_states = np.where(
            start_row & 0xFF == np.arange(256), start_row >> 8, self.dead
        )
        states = np.full(segments.shape[1], self.dead, np.uint32)
        n_phrases = np.zeros(segments.shape[1], np.uint32)
        for symbols in segments:
            cells = self.cells.take(states + symbols)
            is_mismatch = cells.astype(np.uint8) != symbols
            states = np.where(is_mismatch, restart_states.take(symbols), cells >> 8)
            n_phrases += is_mismatch
        return n_phrases


def _build_transitions(text: bytes) -> tuple[list[dict[int, int]], int]:
    """Return each state's byte-to-state transitions and the state reached by the full text."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last_state = [-1], [0], 0
    for byte in text:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last_state] = next_state = transitions[state][byte]
        if lengths[next_state] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            lengths.append(lengths[state] + 1)
            suffix_links[last_state] = suffix_links[next_state] = clone
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions, last_state
