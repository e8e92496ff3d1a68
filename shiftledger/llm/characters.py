"""Vectorized character classification for batches of text."""

import sys
import unicodedata
from collections.abc import Sequence
from enum import IntEnum
from functools import cache

import numpy as np

from shiftledger.llm.arrays import sizes_to_offsets


class CharClass(IntEnum):
    """Character classes, ordered with letters first and combining marks next."""

    SMALL_LETTER = 0
    CAPITAL = 1
    MARK = 2
    DIGIT = 3
    SPACE = 4
    LINE_END = 5
    FULL_STOP = 6
    COMMA = 7
    PUNCTUATION = 8
    SYMBOL = 9
    OTHER = 10


# Classes keyed by Unicode general category or its first letter, then per-character overrides.
_CLASS_BY_CATEGORY = {
    "Lu": CharClass.CAPITAL,
    "L": CharClass.SMALL_LETTER,
    "M": CharClass.MARK,
    "N": CharClass.DIGIT,
    "Z": CharClass.SPACE,
    "P": CharClass.PUNCTUATION,
    "S": CharClass.SYMBOL,
    "C": CharClass.OTHER,
}
_CLASS_BY_CHARACTER = {
    "\t": CharClass.SPACE,
    "\r": CharClass.SPACE,
    "\n": CharClass.LINE_END,
    ".": CharClass.FULL_STOP,
    ",": CharClass.COMMA,
}


def classify_characters(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points, their character classes, and per-text offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return (
        code_points,
        _build_char_class_table().take(code_points),
        sizes_to_offsets([len(text) for text in texts]),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classify = cache(
        lambda category: int(
            _CLASS_BY_CATEGORY.get(category, _CLASS_BY_CATEGORY[category[0]])
        )
    )
    char_classes = np.fromiter(map(classify, categories), np.uint8)
    char_classes[list(map(ord, _CLASS_BY_CHARACTER))] = list(
        _CLASS_BY_CHARACTER.values()
    )
    return char_classes
