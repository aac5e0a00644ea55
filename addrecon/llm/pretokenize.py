r"""Vectorised pre-tokenisation that splits texts into pieces for byte-level BPE.

The pieces are the matches of this pattern, computed without running a regular expression::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class, and each class is a transition function of a small finite-state
machine. Function composition is associative, so a parallel prefix scan computes the state before
every character at once (Mytkowicz et al., "Data-parallel finite-state machines", ASPLOS 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from enum import IntEnum

import numpy as np

from addrecon.llm.arrays import SPACE, TextArray
from addrecon.llm.characters import letters_and_numbers

#: The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

#: Suffixes that form a separate piece together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

#: Maximum bytes needed to decide whether a character starts a piece: itself and the next two.
LOOKAHEAD_BYTES = 12


class CharClass(IntEnum):
    """Character classes. The last four also depend on the following characters."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    WHITE = 3
    LAST_WHITE = 4
    LAST_SPACE = 5
    APOSTROPHE_AND_ONE = 6
    APOSTROPHE_AND_TWO = 7


class State(IntEnum):
    """State machine states, describing the contents of the current piece so far."""

    CLOSED = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    WHITES = 4
    LEADING_SPACE = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


def step(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the state after a character, and whether that character starts a new piece."""
    if char_class == CharClass.WHITE:
        return State.WHITES, state != State.WHITES
    if char_class == CharClass.LAST_WHITE:
        return State.CLOSED, True
    if char_class == CharClass.LAST_SPACE:
        return State.LEADING_SPACE, True
    if char_class == CharClass.LETTER and state == State.TWO_TO_GO:
        return State.ONE_TO_GO, False
    if char_class == CharClass.LETTER and state == State.ONE_TO_GO:
        return State.CLOSED, False
    run_state = {CharClass.LETTER: State.LETTERS, CharClass.NUMBER: State.NUMBERS}.get(
        char_class, State.OTHERS
    )
    if state in (run_state, State.LEADING_SPACE):
        return run_state, False
    contraction_states = {
        CharClass.APOSTROPHE_AND_ONE: State.ONE_TO_GO,
        CharClass.APOSTROPHE_AND_TWO: State.TWO_TO_GO,
    }
    return contraction_states.get(char_class, run_state), True


class Pretokenizer:
    """Splits texts into pieces using lookup tables for character classes and state transitions.

    Transition functions are indexed. Those of the character classes come first, in order, and the
    next resets the state between texts. ``compose[f << 8 | g]`` is ``f`` followed by ``g``.
    """

    def __init__(self) -> None:
        is_letter, is_number = letters_and_numbers()
        self.kinds = np.select(
            [is_letter, is_number], [CharClass.LETTER, CharClass.NUMBER]
        ).astype(np.uint8)
        self.kinds[list(WHITE_SPACE)] = CharClass.WHITE
        self.opens = np.array(
            [
                [step(state, char_class)[1] for char_class in CharClass]
                for state in State
            ]
        )
        generators = [
            tuple(step(state, char_class)[0] for state in State)
            for char_class in CharClass
        ]
        generators.append((State.CLOSED,) * len(State))
        transitions = list(generators)
        for first in transitions:
            composed = {
                tuple(second[state] for state in first) for second in generators
            }
            transitions.extend(sorted(composed.difference(transitions)))
        self.compose = np.zeros(len(transitions) << 8, np.uint16)
        for f, first in enumerate(transitions):
            for g, second in enumerate(transitions):
                self.compose[f << 8 | g] = transitions.index(
                    tuple(second[state] for state in first)
                )
        self.is_constant = np.array(
            [len(set(transition)) == 1 for transition in transitions]
        )
        self.outcome = np.array(
            [transition[State.CLOSED] for transition in transitions], np.uint8
        )

    def pieces(self, texts: TextArray, size: int) -> Iterator[TextArray]:
        """Yield all pieces of the texts in order, in batches of about ``size`` bytes.

        The pattern has no lookbehind, so each window restarts at the last confirmed piece boundary
        of the previous one. A window grows only while it contains no complete piece.
        """
        start, window_size = 0, size
        while start < len(texts.data):
            window = texts.window(start, window_size)
            boundaries = np.append(self.piece_starts(window), len(window.data))
            if start + len(window.data) < len(texts.data):
                boundaries = boundaries[
                    boundaries <= len(window.data) - LOOKAHEAD_BYTES
                ]
            if len(boundaries) > 1:
                yield TextArray(window.data[: boundaries[-1]], boundaries)
                start, window_size = start + boundaries[-1], size
            else:
                window_size *= 2

    def piece_starts(self, texts: TextArray) -> np.ndarray:
        """Return the byte offset in ``texts.data`` at which each piece starts."""
        code_points, byte_offsets = texts.code_points()
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[
            np.searchsorted(byte_offsets, texts.offsets[:-1][texts.lengths > 0])
        ] = True
        char_classes = self._classify(code_points, is_text_start)
        transitions = char_classes.astype(np.uint16)
        transitions[is_text_start] = self.compose[
            len(CharClass) << 8 | transitions[is_text_start]
        ]
        # A constant transition does not depend on earlier input, so the scan can stop early.
        stride = 1
        while not self.is_constant.take(transitions).all():
            transitions[stride:] = self.compose.take(
                transitions[:-stride] << 8 | transitions[stride:]
            )
            stride *= 2
        is_piece_start = is_text_start
        is_piece_start[1:] |= self.opens.take(
            self.outcome.take(transitions[:-1]) * len(CharClass) + char_classes[1:]
        )
        return byte_offsets[is_piece_start]

    def _classify(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        char_classes = self.kinds.take(code_points)
        is_whitespace = char_classes == CharClass.WHITE.value
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
        )
        char_classes[run_ends] = np.where(
            code_points[run_ends] == SPACE, CharClass.LAST_SPACE, CharClass.LAST_WHITE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            char_classes[matches] = (
                CharClass.APOSTROPHE_AND_ONE
                if len(suffix) == 1
                else CharClass.APOSTROPHE_AND_TWO
            )
        return char_classes
