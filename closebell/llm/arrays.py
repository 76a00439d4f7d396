"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

import numpy as np
import pyarrow as pa

# Odd multipliers with well-mixed bits: the golden ratio as a 32-bit and as a 64-bit fraction.
GOLDEN_32 = 0x9E3779B1
GOLDEN_64 = 0x9E3779B97F4A7C15


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.r_[True, gaps]], ends[np.r_[gaps, True]]


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit polynomial hash of every ``width``-byte window, indexed by start offset.

    Hashes of adjacent windows can be combined, so the window grows by doubling instead of byte by byte.
    """
    if len(data) < width:
        return np.empty(0, np.uint32)
    hashes, current_width = data.astype(np.uint32), 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * pow(GOLDEN_32, current_width, 2**32)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_32 + data[current_width:]
            current_width += 1
    hashes ^= hashes >> 15
    hashes *= GOLDEN_32
    return hashes


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_array(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build a list array of ``(start, end)`` structs, split at ``offsets``."""
    return to_list_array(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and element values."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(
        zero_copy_only=False
    )
