r"""Pre-tokenize texts with the standard byte-level BPE pattern, using vectorised operations instead of a regex.

The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Encoding its lookahead in
each character's input symbol reduces it to a small finite automaton. Each symbol defines a state transition function,
and function composition is associative, so a single prefix scan computes the state at every character.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from dewline.llm.blocks import TextBuffer
from dewline.llm.characters import (
    LETTER,
    MARK,
    OTHER,
    SPACE,
    Characters,
    build_class_table,
)

# Suffixes that form a separate piece together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Symbols in addition to the four character classes: a space or other whitespace directly before non-whitespace, and an
# apostrophe before a one- or two-letter contraction.
_LEADING_BLANK, _LONE_SPACE, _QUOTE_OF_ONE, _QUOTE_OF_TWO = range(4, 8)
# Additional states. States 0-3 represent a run of one of the four character classes.
_AFTER_BLANK, _BETWEEN_PIECES, _ONE_LETTER_LEFT, _TWO_LETTERS_LEFT = range(4, 8)
_SYMBOLS = _STATES = range(8)


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new piece."""
    if symbol == LETTER and state == _TWO_LETTERS_LEFT:
        return _ONE_LETTER_LEFT, False
    if symbol == LETTER and state == _ONE_LETTER_LEFT:
        return _BETWEEN_PIECES, False
    if symbol == _LEADING_BLANK:
        return _AFTER_BLANK, True
    if symbol == _LONE_SPACE:
        return _BETWEEN_PIECES, True
    if symbol in (_QUOTE_OF_ONE, _QUOTE_OF_TWO):
        if state in (_AFTER_BLANK, OTHER):
            return OTHER, False
        return _ONE_LETTER_LEFT if symbol == _QUOTE_OF_ONE else _TWO_LETTERS_LEFT, True
    return symbol, state not in (_AFTER_BLANK, symbol)


@dataclass(frozen=True)
class Pretokenizer:
    """Splits texts using lookup tables of indexed transition functions.

    Constant functions come first, indexed by their target state, followed by the transition function of each symbol.
    """

    classes: np.ndarray
    composed: np.ndarray
    starts_piece: np.ndarray

    @classmethod
    def build(cls) -> Self:
        """Build the lookup tables from the closure of the transition functions under composition."""
        transitions = [
            tuple(_transition(state, symbol)[0] for state in _STATES)
            for symbol in _SYMBOLS
        ]
        functions = [*((state,) * len(_STATES) for state in _STATES), *transitions]
        for function in functions:
            functions.extend(
                sorted(
                    {_compose_transitions(function, t) for t in transitions}
                    - set(functions)
                )
            )
        composed = [
            [functions.index(_compose_transitions(f, g)) for g in functions]
            for f in functions
        ]
        starts_piece = [
            [_transition(state, symbol)[1] for symbol in _SYMBOLS] for state in _STATES
        ]
        classes = np.where(build_class_table() == MARK, OTHER, build_class_table())
        return cls(classes, np.array(composed, np.uint16), np.array(starts_piece))

    def boundaries(self, texts: TextBuffer) -> np.ndarray:
        """Return each piece's starting byte offset, followed by the final end offset. Texts must be valid UTF-8."""
        characters = Characters.of(texts)
        is_text_start = np.zeros(len(characters.points) + 2, bool)
        is_text_start[characters.offsets] = True
        symbols = self._symbols(characters.points, is_text_start)
        states = self._scan(symbols, np.flatnonzero(is_text_start[:-2]))
        is_piece_start = is_text_start[:-1]
        is_piece_start[1:-1] |= self.starts_piece.take(
            states[:-1] * len(_SYMBOLS) + symbols[1:]
        )
        return characters.positions[is_piece_start]

    def _symbols(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        symbols = self.classes.take(code_points)
        is_space = symbols == SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-2]
        )
        symbols[last_spaces] = np.where(
            code_points[last_spaces] == ord(" "), _LEADING_BLANK, _LONE_SPACE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            symbols[matches] = _QUOTE_OF_ONE if len(suffix) == 1 else _QUOTE_OF_TWO
        return symbols

    def _scan(self, symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state after each character, doubling the prefix scan's stride until all functions are constant."""
        functions = symbols.astype(np.uint16) + len(_STATES)
        functions[text_starts] = self.composed[_BETWEEN_PIECES, functions[text_starts]]
        stride = 1
        while functions.max(initial=0) >= len(_STATES):
            functions[stride:] = self.composed.take(
                functions[:-stride] * len(self.composed) + functions[stride:]
            )
            stride *= 2
        return functions


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
