"""Detect secrets in text, including credential components that are only sensitive in combination.

The three base kinds are always reported. A username, short password, random-looking string or host is
only a weak candidate, reported if an interval join finds a complementary match anywhere in the same
scope. A scope ends at a blank line or a ``[section]`` header and never spans documents, so the join
needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from closebell.llm.columns import (
    to_valid_text,
    unique_column_name,
    with_computed_columns,
)

MASK = "[REDACTED]"
MIN_ASSIGNED_LENGTH = 6

# Patterns for each kind of credential component, valid in both Python and RE2.
ASSIGNMENT_OPERATOR = r"""["']? *[:=] *["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]+"
ASSIGNMENT = (
    rf"(?i:password|passwd|secret|token|api_?key){ASSIGNMENT_OPERATOR}({VALUE})"
)
URL = r"\b[a-z][a-z0-9+]{1,15}://(?:([^\s:@/]*):([^\s@/]+)@)?([A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)"
ACCOUNT = r"(?i:user(?:_?name|_?id)?|login|(?:client|account|key)_?id)"
PATTERNS = {
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "identifier": rf"\bASIA[A-Z0-9]{{16}}\b|{ACCOUNT}{ASSIGNMENT_OPERATOR}[\w.@+-]+",
    "password": rf"""(?i:(?:\b|_)(?:pwd|pass|passphrase|pin)|password|passwd){ASSIGNMENT_OPERATOR}[^\s"';,]+""",
    "opaque": r"[A-Za-z0-9+/]{32,}=*",
    "endpoint": rf"(?i:host(?:name)?|server|endpoint){ASSIGNMENT_OPERATOR}[\w.:/-]+|\b(?:[0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}:[0-9]+",
}
SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[^\]\n]{1,80}\][ \t\r]*\n)")

BASE_KINDS = ("assign", "access", "hex")
# Maps each weak kind to the kinds that confirm it.
COMPLEMENTS = {
    "identifier": ("assign", "hex", "password", "opaque"),
    "password": ("access", "identifier", "endpoint"),
    "opaque": ("access", "identifier"),
    "endpoint": ("assign", "access", "password"),
}
KINDS = (*BASE_KINDS, *COMPLEMENTS)
# Identifiers and endpoints do not confirm each other, so a text matching none of these patterns has no findings.
ANY_SECRET = "|".join(
    [
        ASSIGNMENT,
        r"://[^\s:@/]*:[^\s@/]+@",
        *(PATTERNS[kind] for kind in ("access", "hex", "password", "opaque")),
    ]
)


class SecretMatch(NamedTuple):
    kind: str
    start: int
    end: int


def with_secrets(documents: DataFrame) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and exclusive ``end`` as code point offsets into ``text``.

    Findings are sorted by start offset, then in ``KINDS`` order, and different kinds may overlap. Matches in
    the same scope confirm each other at any distance. Null and empty texts have no findings, and long texts
    are scanned in full. All rows, including duplicates, and all other columns are preserved. An existing
    ``secrets`` column is replaced.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            yield [
                [find_secrets(text) if text else [] for text in _prefilter_texts(texts)]
            ]

    return with_computed_columns(
        documents,
        to_valid_text(),
        scan_batches,
        "secrets array<struct<kind: string, start: long, end: long>>",
    )


def redact_secrets(documents: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each run of findings in ``text`` with ``mask``. All rows are kept; null and clean texts are unchanged."""

    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            yield [
                [
                    _mask_findings(text, find_secrets(text), mask) if text else None
                    for text in _prefilter_texts(texts)
                ]
            ]

    masked_col = unique_column_name(documents, "masked")
    scanned_df = with_computed_columns(
        documents, to_valid_text(), redact_batches, f"{masked_col} string"
    )
    return scanned_df.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def find_secrets(text: str) -> list[SecretMatch]:
    """Return the base matches in ``text``, plus weak candidates with a complementary match in the same scope."""
    candidates = list(_find_candidates(text))
    scope_boundaries = [
        0,
        *(match.start() for match in SCOPE_END.finditer(text)),
        len(text),
    ]
    findings = {match for match in candidates if match.kind in BASE_KINDS}
    for kind, confirming_kinds in COMPLEMENTS.items():
        weak_candidates = [match for match in candidates if match.kind == kind]
        findings.update(
            _interval_semi_join(
                weak_candidates,
                [match for match in candidates if match.kind in confirming_kinds],
                scope_boundaries,
            )
        )
    return sorted(
        findings, key=lambda match: (match.start, KINDS.index(match.kind), match.end)
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Replace texts that cannot contain a finding with None, using a single linear regex pass."""
    return pc.if_else(
        pc.match_substring_regex(texts, ANY_SECRET), texts, None
    ).to_pylist()


def _find_candidates(text: str) -> Iterator[SecretMatch]:
    assignment_spans = set()
    for match in re.finditer(ASSIGNMENT, text, re.ASCII):
        assignment_spans.add(match.span())
        yield SecretMatch(
            "assign" if len(match[1]) >= MIN_ASSIGNED_LENGTH else "password",
            *match.span(),
        )
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if not (
                (kind == "password" and match.span() in assignment_spans)
                or (kind == "opaque" and _is_plain_word(match[0]))
            ):
                yield SecretMatch(kind, *match.span())
    for match in re.finditer(URL, text, re.ASCII):
        for group, kind in enumerate(("identifier", "password", "endpoint"), 1):
            if match[group]:
                yield SecretMatch(kind, *match.span(group))


def _is_plain_word(word: str) -> bool:
    """Return True if a long word lacks the mix of uppercase, lowercase and digits typical of a generated key."""
    return (
        word.islower()
        or word.isupper()
        or not re.search("[0-9]", word)
        or not re.search("[a-z]", word)
    )


def _interval_semi_join(
    candidates: list[SecretMatch],
    complements: list[SecretMatch],
    scope_boundaries: list[int],
) -> Iterator[SecretMatch]:
    """Yield the ``candidates`` that share a scope with a non-overlapping match from ``complements``.

    Overlapping matches are alternative interpretations of the same characters, so they do not confirm each other.
    """
    starts = sorted(match.start for match in complements)
    ends = sorted(match.end for match in complements)
    for candidate in candidates:
        scope = bisect_right(scope_boundaries, candidate.start)
        low = scope_boundaries[scope - 1] + 1
        high = scope_boundaries[scope]
        has_preceding = bisect_left(ends, low) < bisect_right(ends, candidate.start)
        if has_preceding or bisect_left(starts, candidate.end) < bisect_right(
            starts, high
        ):
            yield candidate


def _mask_findings(text: str, findings: list[SecretMatch], mask: str) -> str | None:
    parts, offset = [], 0
    for _, start, end in findings:
        if start > offset or not parts:
            parts += [text[offset:start], mask]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]]) if findings else None
