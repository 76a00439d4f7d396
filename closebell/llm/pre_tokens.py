"""Vectorized pre-tokenization of text batches by character class.

Both split patterns break at transitions between letters, numbers, symbols and whitespace, with a few local
exceptions. This needs only a few array operations, and only distinct pre-tokens are converted to Python strings.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

# Non-whitespace classes come first. BORDER marks the separator between two texts.
LETTER, NUMBER, SIGN, SPACE, BORDER, UNSEEN = range(6)
CLASS_PATTERN = regex.compile(r"(\p{L})|(\p{N})|(\S)|(\s)")
# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens. For text ``n``, ``places[borders[n]:borders[n + 1]]`` indexes ``distinct``."""

    distinct: list[str]
    places: np.ndarray
    borders: np.ndarray


class PreTokenizer:
    """Splits text like byte-level BPE if ``keeps_space`` is set, otherwise like BPE with end-of-word markers."""

    def __init__(self, keeps_space: bool):
        self._keeps_space = keeps_space
        self._class_of = np.full(0x110000, UNSEEN, np.uint8)

    def cut(self, texts: Sequence[str]) -> PreTokens:
        """Pre-tokenize ``texts``, which must be normalized and contain no special tokens."""
        joined = "\n".join(["", *texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        classes = self._classes(code_points)
        classes[np.cumsum([0, *(len(text) + 1 for text in texts)])] = BORDER
        is_start = self._starts(code_points, classes)

        utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
        is_start_byte = np.zeros(len(utf8_bytes), bool)
        is_start_byte[utf8_bytes & 0xC0 != 0x80] = is_start
        offsets = np.r_[np.flatnonzero(is_start_byte), len(utf8_bytes)]
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)
        )

        start_classes = classes.compress(is_start)
        is_pre_token = start_classes < (BORDER if self._keeps_space else SPACE)
        encoded = segments.filter(is_pre_token).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return PreTokens(
            distinct,
            encoded.indices.to_numpy(),
            np.cumsum(is_pre_token)[start_classes == BORDER],
        )

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._class_of[code_points]
        cache_misses = np.flatnonzero(classes == UNSEEN)
        for code_point in np.unique(code_points[cache_misses]).tolist():
            self._class_of[code_point] = (
                CLASS_PATTERN.match(chr(code_point)).lastindex - 1
            )
        classes[cache_misses] = self._class_of[code_points[cache_misses]]
        return classes

    def _starts(self, code_points: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a segment. The first and last characters must be separators."""
        is_start = np.r_[True, classes[1:] != classes[:-1]] | (classes == BORDER)
        if self._keeps_space:
            # Split off the last whitespace character before non-whitespace. A plain space joins the next segment.
            last_whitespace = np.flatnonzero(
                (classes[:-1] == SPACE) & (classes[1:] < SPACE)
            )
            is_start[last_whitespace] = True
            is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")
        else:
            is_start |= classes == NUMBER
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start
