"""Vectorized Unicode properties, based on Arrow's tables, which are newer than Python's."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from addrecon.llm.arrays import GROUP_BYTES, TextArray


@cache
def letters_and_numbers() -> tuple[np.ndarray, np.ndarray]:
    """Return the is-letter and is-number lookup tables, indexed by code point."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = ord("?")
    all_chars = TextArray.from_arrow(
        pa.array([code_points.tobytes().decode("utf-32-le")])
    )
    offsets = np.append(all_chars.code_points()[1], len(all_chars.data))
    characters = TextArray(all_chars.data, offsets).to_arrow().cast(pa.large_string())
    return np.asarray(pc.utf8_is_alpha(characters)), np.asarray(
        pc.utf8_is_numeric(characters)
    )


def has_letter(texts: TextArray, size: int = GROUP_BYTES) -> np.ndarray:
    """Check each valid UTF-8 text for a letter, decoding about ``size`` bytes at a time."""
    found, start = np.zeros(len(texts), bool), 0
    while start < len(texts.data) and not found.all():
        window = texts.window(start, size)
        code_points, positions = window.code_points()
        letter_positions = positions[letters_and_numbers()[0].take(code_points)]
        found |= np.diff(np.searchsorted(letter_positions, window.offsets)) > 0
        start += len(window.data)
    return found


def to_lowercase(texts: TextArray) -> TextArray:
    """Convert valid UTF-8 texts to lowercase."""
    return TextArray.from_arrow(pc.utf8_lower(texts.to_arrow().cast(pa.large_string())))
