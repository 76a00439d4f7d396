"""Content-defined chunking and concatenation of separately encoded chunks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np

from closebell.llm.arrays import rolling_hashes
from closebell.llm.vocabulary import WORD_BREAK

HASH_WIDTH = 16
DIGEST_BYTES = 16
INITIAL_REPAIR_RADIUS = 8

# Encodes each text in a batch as packed, fixed-width token ids.
Encoder = Callable[[Sequence[str]], list[bytes]]


def split_chunks(text: bytes, chunk_bytes: int) -> list[bytes]:
    """Split UTF-8 text into chunks of about ``chunk_bytes``, at character boundaries chosen by a rolling hash.

    A boundary depends on the bytes just before it, so a passage is split consistently wherever it appears.
    """
    data = np.frombuffer(text, np.uint8)
    candidates = (
        np.flatnonzero(
            rolling_hashes(data[:-1], HASH_WIDTH) < (2**32 - 1) // chunk_bytes
        )
        + HASH_WIDTH
    )
    boundaries = [0]
    for offset in candidates[data[candidates] & 0xC0 != 0x80].tolist():
        if offset - boundaries[-1] >= chunk_bytes // 4:
            boundaries.append(offset)
    return [text[start:end] for start, end in pairwise([*boundaries, len(text)])]


def digest_of(chunk: bytes) -> bytes:
    return sha256(chunk).digest()[:DIGEST_BYTES]


def encode_with_reuse(
    chunked_texts: Sequence[list[bytes]], cache: Mapping[bytes, bytes], encode: Encoder
) -> list[bytes]:
    """Encode each chunked text, reusing the token ids of chunks whose digest is in ``cache``."""
    parts_by_text = [
        list(_split_by_cache_hit(chunks, cache)) for chunks in chunked_texts
    ]
    new_ids = iter(
        encode([text for parts in parts_by_text for text, ids in parts if ids is None])
    )
    return [
        _concat_encoded_parts(
            [(text, next(new_ids) if ids is None else ids) for text, ids in parts],
            encode,
        )
        for parts in parts_by_text
    ]


def _split_by_cache_hit(
    chunks: list[bytes], cache: Mapping[bytes, bytes]
) -> Iterator[tuple[str, bytes | None]]:
    """Yield ``(text, ids)`` for each reusable chunk and ``(text, None)`` for each run of other chunks."""
    parts = [(chunk.decode(), cache.get(digest_of(chunk))) for chunk in chunks]
    # Treat a chunk with no word break as a cache miss: boundary repair would re-encode all of it anyway.
    for is_reusable, group in groupby(
        parts, lambda part: part[1] is not None and bool(WORD_BREAK.search(part[0]))
    ):
        if is_reusable:
            yield from group
        else:
            yield "".join(text for text, _ in group), None


def _concat_encoded_parts(parts: list[tuple[str, bytes]], encode: Encoder) -> bytes:
    full_text = "".join(text for text, _ in parts)
    boundary = len(parts[0][0])
    ids = bytearray(parts[0][1])
    for text, next_ids in parts[1:]:
        _repair_chunk_boundary(
            full_text, boundary, boundary + len(text), ids, next_ids, encode
        )
        boundary += len(text)
    return bytes(ids)


def _repair_chunk_boundary(
    text: str, boundary: int, end: int, ids: bytearray, next_ids: bytes, encode: Encoder
) -> None:
    """Extend ``ids`` in place from ``text[:boundary]`` to ``text[:end]``, reusing the next part's ``next_ids``.

    A window around the boundary doubles until it has a word break on each side and its re-encoded halves
    exactly match the ids they replace. Tokens never cross a word break, so the ids outside the window
    remain valid.
    """
    radius = INITIAL_REPAIR_RADIUS
    while True:
        low, high = max(boundary - radius, 0), min(boundary + radius, end)
        breaks = [match.start() for match in WORD_BREAK.finditer(text, low, high)]
        first = 0 if low == 0 else min(breaks, default=high)
        last = end if high == end else max(breaks, default=low)
        if first <= boundary <= last:
            left_ids, right_ids, window_ids = encode(
                [text[first:boundary], text[boundary:last], text[first:last]]
            )
            if (
                ids.endswith(left_ids) and next_ids.startswith(right_ids)
            ) or last - first == end:
                ids[len(ids) - len(left_ids) :] = (
                    window_ids + next_ids[len(right_ids) :]
                )
                return
        radius *= 2
