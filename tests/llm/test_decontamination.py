"""Tests for benchmark decontamination, checked against a brute-force lookup of every window."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm.decontamination import (
    SHARD_BYTES,
    drop_contaminated,
    with_benchmark_hits,
)
from closebell.llm.wu_manber import build_tables, find_patterns
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.corpus import (
    make_edge_case_rows,
    collect_multiset,
    make_documents,
    generate_text,
    make_dataframe,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    *((item_id, generate_text(25, 100 + item_id)) for item_id in (2, 9, 10)),
    (10, generate_text(25, 110)),
    (11, generate_text(25, 102)),
    (12, "Short, item!"),
    (13, "😀"),
    (14, "ha " * 30),
    (15, None),
    (16, "?!"),
    (None, "an item that has no id"),
]


def rows():
    first, second, third = (text.split() for _, text in BENCHMARK_ITEMS[:3])
    return make_edge_case_rows(
        [
            f"{generate_text(20, 1)} {', '.join(first[3:16])}.\n{' '.join(second[:10])} {generate_text(5, 2)} {' '.join(third)}",
            " ".join(first[:9]),
            " ".join(first[9:18]),
            "x" + " ".join(second[:10]),
            "a SHORT_ITEM and short items",
            "ha-" * 12,
            "An item that has no id",
        ]
    )


def benchmark(spark, items):
    return with_conflicting_columns(
        make_dataframe(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 400])
def test_hits_match_brute_force_with_single_or_multiple_shards(spark, shard_bytes):
    result_df = with_benchmark_hits(
        make_documents(spark, rows()),
        benchmark(spark, BENCHMARK_ITEMS),
        shard_bytes=shard_bytes,
    )
    expected = Counter(
        (doc_id, *find_benchmark_hits(text, BENCHMARK_ITEMS), "extra")
        for doc_id, text in rows()
    )
    assert (-20, 73, ((20, 43), (48, 73)), ("10", "11", "2", "9"), "extra") in expected
    assert (
        collect_multiset(
            result_df, "doc_id", "n_words", "hit_words", "item_ids", "hits"
        )
        == expected
    )


def test_drops_contaminated_documents(spark):
    input_df = make_documents(spark, rows())
    clean_df = drop_contaminated(input_df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == input_df.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        row for row in rows() if not find_benchmark_hits(row[1], BENCHMARK_ITEMS)[1]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert drop_contaminated(
        make_documents(spark, rows()), benchmark(spark, [])
    ).count() == len(rows())
    assert not with_benchmark_hits(
        make_documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()


@settings(max_examples=200, deadline=None)
@given(
    st.text("ab", max_size=40),
    st.integers(0, 60),
    st.lists(st.text("ab", min_size=1, max_size=80), max_size=8),
)
def test_wu_manber_finds_all_occurrences(unit, repeats, patterns):
    text = (unit * repeats + "".join(patterns[::2])).encode()
    patterns = [pattern.encode() for pattern in [*patterns, unit * 3 or "a"]]
    offsets = np.array([0, *accumulate(map(len, patterns))])
    pattern_buffer = b"".join(patterns)
    tables = build_tables(pattern_buffer, offsets[:-1], offsets[1:])
    actual = sorted(
        zip(*find_patterns(text, pattern_buffer, offsets[:-1], offsets[1:], tables))
    )
    assert actual == [
        (pos, i)
        for pos in range(len(text))
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]
