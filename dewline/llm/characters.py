"""Code points of UTF-8 texts and their Unicode classes, as arrays."""

import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dewline.llm.blocks import TextBuffer

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    *range(0x9, 0xE),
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
_SURROGATES = slice(0xD800, 0xE000)


def build_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Models ship the table to their tasks so that all use the same Unicode version. Letters and numbers are classified
    by Arrow, whose Unicode tables are newer than Python's.
    """
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[_SURROGATES] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = (
        TextBuffer(data, _character_starts(data)).to_arrow().cast(pa.large_string())
    )
    classes = np.full(len(code_points), OTHER, np.uint8)
    classes[pc.indices_nonzero(pc.utf8_is_alpha(characters))] = LETTER
    classes[pc.indices_nonzero(pc.utf8_is_numeric(characters))] = NUMBER
    mark_candidates = np.flatnonzero(
        (classes == OTHER)
        & pc.utf8_is_printable(characters).to_numpy(zero_copy_only=False)
    )
    classes[
        [
            code_point
            for code_point in mark_candidates
            if unicodedata.category(chr(code_point)).startswith("M")
        ]
    ] = MARK
    classes[list(WHITE_SPACE)] = SPACE
    return classes


@dataclass(frozen=True)
class Characters:
    """The code points of multiple texts, with the starting character offset of each text.

    ``positions`` holds the starting byte offset of each character, followed by the end offset of the last.
    """

    points: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> Self:
        """Decode ``texts``, which must be valid UTF-8."""
        code_points = np.frombuffer(str(texts.data, "utf-8").encode("utf-32-le"), "<u4")
        positions = _character_starts(texts.data)
        return cls(code_points, positions, np.searchsorted(positions, texts.offsets))


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
