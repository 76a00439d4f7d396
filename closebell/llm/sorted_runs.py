"""Front-coded runs of sorted strings, merged with a loser tree that tracks longest common prefixes (LCP).

This follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np


class SortedRun(NamedTuple):
    """Sorted, front-coded keys of a fixed width. ``shared`` holds each key's common prefix length with the
    previous key, and ``tails`` concatenates the remaining bytes. ``values`` has one row per key.
    """

    shared: np.ndarray
    tails: bytes
    values: np.ndarray


def sort_order(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically."""
    return np.argsort(
        np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel(), kind="stable"
    )


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix with the previous row."""
    mismatches = np.ones((len(keys), keys.shape[1] + 1), bool)
    mismatches[1:, :-1] = keys[1:] != keys[:-1]
    return mismatches.argmax(axis=1)


def front_code(keys: np.ndarray, values: np.ndarray) -> SortedRun:
    """Front-code the already sorted rows of a byte matrix into a run."""
    prefix_lengths = common_prefix_lengths(keys)
    return SortedRun(
        prefix_lengths,
        keys[np.arange(keys.shape[1]) >= prefix_lengths[:, None]].tobytes(),
        values,
    )


def decode_keys(run: SortedRun, width: int) -> np.ndarray:
    """Decode a run's keys into the rows of a byte matrix."""
    keys = accumulate(
        _entries(run, width),
        lambda prev_key, entry: prev_key[: entry[0]] + entry[1],
        initial=b"",
    )
    return np.frombuffer(b"".join(keys), np.uint8).reshape(-1, width)


def merge_runs(runs: Sequence[SortedRun], width: int) -> SortedRun:
    """Perform a k-way merge of sorted runs without decoding their keys.

    Each tree node stores the loser of its last comparison, front-coded against the winner. Along the path of
    the last winning run, that winner is the last key emitted, so the key with the longer common prefix is
    the smaller one. Bytes are compared only on a tie, starting after the known common prefix.
    """
    num_runs = len(runs)
    run_offsets = list(accumulate((len(run.shared) for run in runs), initial=0))
    iterators = [
        _entries(run, width, offset)
        for run, offset in zip(runs, run_offsets, strict=False)
    ]
    paths = [
        [leaf >> level for level in range(1, leaf.bit_length())]
        for leaf in range(num_runs, 2 * num_runs)
    ]
    sentinel = (-1, b"", -1)
    prefix_lengths = [0] * num_runs
    tails = [b""] * num_runs
    row_indices = [0] * num_runs
    losers: list[int | None] = [None] * num_runs

    def advance(winner: int) -> int | None:
        """Sift a run's next key up the tree and return the winning run, or None while the tree is being built."""
        prefix_lengths[winner], tails[winner], row_indices[winner] = next(
            iterators[winner], sentinel
        )
        winner_lcp = prefix_lengths[winner]
        for node in paths[winner]:
            opponent = losers[node]
            if opponent is None:
                losers[node] = winner
                return None
            if prefix_lengths[opponent] > winner_lcp:
                losers[node], winner, winner_lcp = (
                    winner,
                    opponent,
                    prefix_lengths[opponent],
                )
            elif prefix_lengths[opponent] == winner_lcp >= 0:
                winner_tail = int.from_bytes(tails[winner])
                opponent_tail = int.from_bytes(tails[opponent])
                if opponent_tail < winner_tail:
                    losers[node], winner, opponent = winner, opponent, winner
                prefix_lengths[opponent] = (
                    width - ((winner_tail ^ opponent_tail).bit_length() + 7) // 8
                )
                tails[opponent] = tails[opponent][
                    prefix_lengths[opponent] - winner_lcp :
                ]
        return winner

    winner = [advance(run_index) for run_index in range(num_runs)][-1]
    merged_prefix_lengths = []
    merged_tails = []
    order = []
    for _ in range(run_offsets[-1]):
        merged_prefix_lengths.append(prefix_lengths[winner])
        merged_tails.append(tails[winner])
        order.append(row_indices[winner])
        winner = advance(winner)
    return SortedRun(
        np.array(merged_prefix_lengths, np.int64),
        b"".join(merged_tails),
        np.concatenate([run.values for run in runs])[order],
    )


def _entries(
    run: SortedRun, width: int, first_row: int = 0
) -> Iterator[tuple[int, bytes, int]]:
    """Iterate over each key's common prefix length, tail and row index."""
    offsets = [0, *np.cumsum(width - run.shared).tolist()]
    return zip(
        run.shared.tolist(),
        (run.tails[start:end] for start, end in pairwise(offsets)),
        count(first_row),
    )
