"""Wu-Manber (1994) multi-pattern search, vectorized across many cursors.

A window the length of the shortest pattern slides over the text. Its suffix block is looked up in the shift
table to find how far to advance. The block's bucket of patterns is compared only where the shift is zero.
"""

from typing import NamedTuple

import numpy as np

from closebell.llm.arrays import GOLDEN_64, sliding_uint64

MAX_WINDOW_BYTES = 64
# Patterns of at least this many bytes share a table. Shorter ones get one table per power-of-two length
# class, because a single short pattern would otherwise limit every shift.
LONG_PATTERN_BYTES = 32
SLOTS_PER_BLOCK = 8
MAX_SLOT_BITS = 26
BYTES_PER_CURSOR = 512


class SearchTable(NamedTuple):
    """Shift table and hash buckets for a group of patterns. ``patterns`` holds their ids, sorted by bucket ``keys``."""

    window: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    patterns: np.ndarray


def build_tables(
    source: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[SearchTable]:
    """Build the search tables for the non-empty patterns ``source[start:end]``."""
    words = sliding_uint64(source)
    lengths = ends - starts
    length_classes = np.log2(np.minimum(lengths, LONG_PATTERN_BYTES)).astype(int)
    tables = []
    for length_class in np.unique(length_classes):
        pattern_ids = np.flatnonzero(length_classes == length_class)
        window_size = int(min(lengths[pattern_ids].min(), MAX_WINDOW_BYTES))
        block_size = min(window_size // 2 + 1, 8)
        suffix_offset = window_size - block_size
        pattern_starts = starts[pattern_ids]
        num_blocks = min(len(pattern_ids) * (suffix_offset + 1), len(source))
        shifts = np.full(
            2
            ** min((SLOTS_PER_BLOCK * num_blocks + 2**12).bit_length(), MAX_SLOT_BITS),
            suffix_offset + 1,
            np.uint8,
        )
        for offset in range(suffix_offset + 1):
            shifts[
                _hash_to_slots(words[pattern_starts + offset], block_size, len(shifts))
            ] = (suffix_offset - offset)
        keys = _bucket_keys(words, pattern_starts, window_size, block_size, len(shifts))
        order = np.argsort(keys)
        tables.append(
            SearchTable(
                window_size,
                block_size,
                shifts,
                keys[order],
                pattern_ids[order].astype(np.int32),
            )
        )
    return tables


def find_patterns(
    text: bytes,
    source: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    tables: list[SearchTable],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position in ``text`` and the pattern id of every match, including overlapping matches."""
    words, matches = sliding_uint64(text), []
    for table in tables:
        positions = _find_zero_shift_positions(words, table)
        keys = _bucket_keys(
            words, positions, table.window, table.block, len(table.shifts)
        )
        lows = np.searchsorted(table.keys, keys)
        highs = np.searchsorted(table.keys, keys, "right")
        for position, low, high in np.column_stack([positions, lows, highs])[
            lows < highs
        ].tolist():
            for pattern_id in table.patterns[low:high].tolist():
                if text.startswith(
                    source[starts[pattern_id] : ends[pattern_id]], position
                ):
                    matches += (position, pattern_id)
    return np.array(matches[::2], np.int64), np.array(matches[1::2], np.int64)


def _find_zero_shift_positions(words: np.ndarray, table: SearchTable) -> np.ndarray:
    """Return the start positions of windows with a zero shift. Each cursor scans its own chunk of the text."""
    suffix_offset = table.window - table.block
    end = len(words) - table.block + 1
    cursors = np.arange(suffix_offset, end, BYTES_PER_CURSOR)
    limits = np.minimum(cursors + BYTES_PER_CURSOR, end)
    candidates = [cursors[:0]]
    while len(cursors):
        shifts = table.shifts[
            _hash_to_slots(words[cursors], table.block, len(table.shifts))
        ]
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < limits
        cursors = cursors[is_active]
        limits = limits[is_active]
    return np.concatenate(candidates) - suffix_offset


def _hash_to_slots(words: np.ndarray, block_size: int, num_slots: int) -> np.ndarray:
    """Hash the first ``block_size`` bytes of each 64-bit word to a slot. ``num_slots`` must be a power of two."""
    return (
        (words & (256**block_size - 1)) * GOLDEN_64 >> (65 - num_slots.bit_length())
    ).view(np.int64)


def _bucket_keys(
    words: np.ndarray,
    positions: np.ndarray,
    window_size: int,
    block_size: int,
    num_slots: int,
) -> np.ndarray:
    """Pack each window's suffix and prefix hashes into one key. The prefix hash prunes candidates before comparison."""
    return _hash_to_slots(
        words[positions + window_size - block_size], block_size, num_slots
    ) << 32 | _hash_to_slots(words[positions], block_size, 2**32)
