"""Brute-force reference implementations used to verify the operators."""

import re
from collections import defaultdict
from itertools import groupby

import xxhash


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_consecutive_runs(positions: set[int]) -> tuple[tuple[int, int], ...]:
    groups = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return tuple((group[0][1], group[-1][1] + 1) for group in groups)


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )
    return unsigned - 2**64 * (unsigned >= 2**63)


def find_component_roots(fingerprints: list[int], max_distance: int) -> dict[int, int]:
    roots = {}
    for root in sorted(set(fingerprints)):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for node in queue:
            neighbors = {
                fp
                for fp in fingerprints
                if fp not in roots and ((node ^ fp) % 2**64).bit_count() <= max_distance
            }
            roots |= dict.fromkeys(neighbors, root)
            queue += neighbors
    return roots


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, re.I | re.A, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 20),
        ("hex", "[0-9a-f]+", 0, 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, flags, group, min_length in rules
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_benchmark_hits(
    text: str | None, items: list[tuple], ngram_size: int = 10
) -> tuple:
    """Return the word count, the spans of matched words and the ids of the matched benchmark items."""

    def tokenize(raw_text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(raw_text))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = tokenize(item_text)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[i : i + ngram_size]].add(item_id)
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, item_ids_by_ngram)):
        for i in range(len(words) - size + 1):
            if words[i : i + size] in item_ids_by_ngram:
                matched_positions.update(range(i, i + size))
                matched_ids |= item_ids_by_ngram[words[i : i + size]]
    return (
        len(words),
        find_consecutive_runs(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def remove_repeated_spans(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return each row's id, original size in bytes, removed spans and remaining bytes."""
    ranked_texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_span = {}
    for rank, text in sorted(ranked_texts):
        for i in range(len(text) - min_length + 1):
            min_rank_by_span.setdefault(text[i : i + min_length], rank)
    results = []
    for (doc_id, _), (rank, text) in zip(rows, ranked_texts):
        starts = [
            i
            for i in range(len(text) - min_length + 1)
            if min_rank_by_span[text[i : i + min_length]] < rank
        ]
        removed_offsets = {
            offset for i in starts for offset in range(i, i + min_length)
        }
        remaining_bytes = bytes(
            byte for i, byte in enumerate(text) if i not in removed_offsets
        )
        results.append(
            (doc_id, len(text), find_consecutive_runs(removed_offsets), remaining_bytes)
        )
    return results
