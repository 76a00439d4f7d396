"""Tests for repeated passage removal, checked against a brute-force index of all windows."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm import repeats
from closebell.llm.repeats import remove_repeats
from closebell.llm.sorted_runs import decode_keys, front_code, merge_runs, sort_order
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import (
    make_edge_case_rows,
    collect_multiset,
    make_documents,
    generate_text,
)

COLUMNS = ("doc_id", "n_bytes", "removed", "kept")


def make_overlapping_texts() -> list[tuple]:
    """Build documents by concatenating substrings of one source, with lengths above and below the threshold."""
    rng = random.Random(5)
    source = generate_text(400, 5)

    def sample_substring() -> str:
        start = rng.randrange(len(source))
        separator = rng.choice(["", "#", "\0", generate_text(3, rng.randrange(10**6))])
        return source[start : start + rng.randint(10, 90)] + separator

    texts = ["".join(sample_substring() for _ in range(8)) for _ in range(60)]
    texts += [texts[3]] * 20 + [
        "a" * 300,
        "a" * 49,
        "b" + "a" * 50,
        "ab" * 99,
        "ba" * 99,
        "\0" * 70,
        "\0" * 60,
    ]
    texts += [
        generate_text(40, 77) * 3,
        generate_text(40, 77),
        generate_text(40_000, -1)[70_000:140_000],
    ]
    rng.shuffle(texts)
    return [*make_edge_case_rows(texts), (None, source)]


@pytest.mark.parametrize(
    ("length", "shape"),
    [
        (50, {}),
        (50, {"block_bytes": 20_000, "crowd": 3}),
        (7, {"crowd": 40}),
        (1, {}),
        (500, {}),
    ],
)
def test_result_matches_brute_force(spark, monkeypatch, length, shape):
    monkeypatch.setattr(repeats, "FAN_IN", 3)
    rows = [
        row
        for row in make_overlapping_texts()
        if length >= 50 or len(row[1] or "") < 10_000
    ]
    result_df = remove_repeats(make_documents(spark, rows), length, **shape)
    assert collect_multiset(result_df, *COLUMNS) == Counter(
        remove_repeated_spans(rows, length)
    )


def test_matches_use_original_text_and_do_not_span_document_boundaries(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "wxabcdyz"),
        (5, "wxyz"),
        (6, "cdyz!"),
        (7, "1234 1234"),
    ]
    result_df = remove_repeats(make_documents(spark, rows), min_length=4)
    expected = [b"abcd", b"efgh", b"cdef", b"wxyz", b"wxyz", b"!", b"1234 1234"]
    assert collect_multiset(result_df, "doc_id", "kept") == Counter(
        enumerate(expected, 1)
    )


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeats(make_documents(spark, [])).collect()


def make_sorted_run(keys: list[list[int]]):
    matrix = np.array(keys, np.uint8).reshape(-1, 5)
    return front_code(matrix[sort_order(matrix)], matrix[sort_order(matrix)])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5)),
        min_size=1,
        max_size=11,
    )
)
def test_merging_front_coded_runs_matches_full_sort(runs):
    merged = merge_runs([make_sorted_run(keys) for keys in runs], 5)
    keys = sorted(key for run in runs for key in run)
    assert decode_keys(merged, 5).tolist() == merged.values.tolist() == keys
    assert (merged.shared.tolist(), merged.tails) == (
        make_sorted_run(keys).shared.tolist(),
        make_sorted_run(keys).tails,
    )
