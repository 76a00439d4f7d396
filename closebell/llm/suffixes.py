"""Minimizer-based suffix sampling, and duplicate window detection over the sorted suffixes.

A window is ``length`` consecutive bytes. Its anchor is the position of its minimizer: the short substring,
or seed, with the smallest hash. This depends only on the window's content, so equal windows have equal
anchors. Adjacent windows usually share an anchor, so about one suffix in sixteen covers every window.

A suffix's sort key is the text from its anchor to the end of its last window, followed by the reversed
text between the start of its first window and the anchor.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from closebell.llm.arrays import (
    GOLDEN_64,
    expand_ranges,
    rolling_hashes,
    run_boundaries,
)
from closebell.llm.sorted_runs import (
    SortedRun,
    decode_keys,
    common_prefix_lengths,
    sort_order,
)

# A suffix's windows start between ``near`` and ``far`` bytes before its ``anchor``, inclusive.
SUFFIX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("anchor", "<i8"), ("near", "u1"), ("far", "u1")]
)
WINDOWS_PER_BATCH = 2**16

Ranges = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Sampling:
    """Samples and compares suffixes for windows of ``length`` bytes."""

    length: int

    @property
    def lead(self) -> int:
        """Maximum offset of an anchor within its window, in bytes."""
        return min(3 * self.length // 5, 255)

    @property
    def seed(self) -> int:
        return self.length - self.lead

    @property
    def key_width(self) -> int:
        return self.length + self.lead + 2

    def suffixes(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Sample the suffixes that cover every window in the documents ``data[start:end]``."""
        batches = [np.empty(0, SUFFIX_DTYPE)]
        for batch_start in range(0, len(data) - self.length + 1, WINDOWS_PER_BATCH):
            anchors = self._anchors(
                data[batch_start : batch_start + WINDOWS_PER_BATCH + self.length - 1]
            )
            offsets = run_boundaries(anchors)
            anchors = anchors[offsets[:-1]] + batch_start
            doc_indices = np.maximum(np.searchsorted(starts, anchors, "right") - 1, 0)
            far = anchors - np.maximum(offsets[:-1] + batch_start, starts[doc_indices])
            near = anchors - np.minimum(
                offsets[1:] + batch_start - 1, ends[doc_indices] - self.length
            )
            columns = [
                column[near <= far]
                for column in (doc_ids[doc_indices], anchors, near, far)
            ]
            batches.append(np.rec.fromarrays(columns, dtype=SUFFIX_DTYPE))
        return np.concatenate(batches)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor, using a sliding minimum over (hash, position) computed by doubling."""
        hashes = rolling_hashes(data, self.seed)
        minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        span = 1
        while span <= self.lead:
            step = min(span, self.lead + 1 - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima & (2**31 - 1)

    def keys(self, data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Build the sort keys as a byte matrix. ``data`` must extend ``length`` bytes on both sides of every anchor.

        Bytes outside a suffix's windows are zeroed. ``near`` and ``far`` are appended to distinguish this
        padding from real zero bytes.
        """
        anchors = suffixes["anchor"]
        near = suffixes["near"][:, None]
        far = suffixes["far"][:, None]
        right_context = sliding_window_view(data, self.length)[anchors]
        left_context = sliding_window_view(data[::-1], self.lead)[len(data) - anchors]
        right_context[:, self.seed :] *= np.arange(self.lead, 0, -1, np.uint8) > near
        left_context *= np.arange(self.lead, dtype=np.uint8) < far
        return np.hstack([right_context, left_context, near, far])

    def drop_later_copies(self, run: SortedRun) -> tuple[SortedRun, Ranges]:
        """Keep each key's suffixes with the smallest ``doc_id``. Return the new run and the dropped byte ranges."""
        is_new_key = run.shared < self.key_width
        group_starts = np.flatnonzero(is_new_key)
        group_ids = np.cumsum(is_new_key) - 1
        is_duplicate = (
            run.values["doc_id"]
            > np.minimum.reduceat(run.values["doc_id"], group_starts)[group_ids]
        )
        duplicates = run.values[is_duplicate]
        retained_group_ids = group_ids[~is_duplicate]
        prefix_lengths = np.full(len(retained_group_ids), self.key_width)
        prefix_lengths[run_boundaries(retained_group_ids)[:-1]] = run.shared[
            group_starts
        ]
        duplicate_ranges = (
            duplicates["anchor"] - duplicates["far"],
            duplicates["anchor"] - duplicates["near"] + self.length,
        )
        return (
            SortedRun(prefix_lengths, run.tails, run.values[~is_duplicate]),
            duplicate_ranges,
        )

    def repeated_windows(self, run: SortedRun) -> Ranges:
        """Return the byte ranges of the run's windows that also occur in a document with a smaller id.

        Windows starting ``offset`` bytes before their anchors are equal if the ``length - offset`` bytes from
        the anchor onward and the ``offset`` bytes before it both match.
        """
        max_neighbor_lcp = np.maximum(run.shared, np.r_[run.shared[1:], 0])
        candidate_rows = np.flatnonzero(
            max_neighbor_lcp + run.values["far"] >= self.length
        )
        suffixes = run.values[candidate_rows]
        left_context = decode_keys(run, self.key_width)[candidate_rows, self.length :]
        order = sort_order(left_context)
        left_prefix_lengths = common_prefix_lengths(left_context[order])
        ranks = np.argsort(order)
        duplicate_starts = []
        for offset in range(self.lead + 1):
            indices = np.flatnonzero(
                (suffixes["near"] <= offset) & (offset <= suffixes["far"])
            )
            right_group_ids = np.cumsum(run.shared < self.length - offset)[
                candidate_rows[indices]
            ]
            left_group_ids = np.cumsum(left_prefix_lengths < offset)[ranks[indices]]
            _, first_indices, window_ids = np.unique(
                right_group_ids << 32 | left_group_ids,
                return_index=True,
                return_inverse=True,
            )
            doc_ids = suffixes["doc_id"][indices]
            min_doc_ids = doc_ids[first_indices]
            np.minimum.at(min_doc_ids, window_ids, doc_ids)
            duplicate_starts.append(
                suffixes["anchor"][indices[doc_ids > min_doc_ids[window_ids]]] - offset
            )
        starts = np.concatenate(duplicate_starts)
        return starts, starts + self.length


def explode_windows(suffixes: np.ndarray) -> np.ndarray:
    """Explode ``suffixes`` into one suffix per window."""
    source_indices, offsets = expand_ranges(
        suffixes["near"].astype(np.int64), suffixes["far"].astype(np.int64) + 1
    )
    exploded = suffixes[source_indices]
    exploded["near"] = exploded["far"] = offsets
    return exploded


def hash_at(uint64_view: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``width`` bytes at each position, given the text's ``sliding_uint64`` view."""
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, width, 8):
        hashes = (
            hashes
            ^ (uint64_view[positions + offset] & (256 ** min(width - offset, 8) - 1))
        ) * GOLDEN_64
        hashes ^= hashes >> 29
    return hashes
