"""Tests for exact top-k vector search, checked against brute-force inner products."""

import math
import random
from collections import Counter

import pytest

from closebell.llm.search import SHARD_COMPONENTS, TILE_COMPONENTS, top_matches
from tests.llm.corpus import collect_multiset, make_dataframe, with_conflicting_columns


def make_vectors(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(queries, candidates, k):
    def quantize_valid_vectors(rows):
        for vec_id, vector in rows:
            if (
                vec_id is not None
                and vector is not None
                and all(x is not None and math.isfinite(x) for x in vector)
            ):
                yield vec_id, tuple(math.floor(1024 * x) for x in vector)

    for query_id, query in set(quantize_valid_vectors(queries)):
        products = [
            (sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in quantize_valid_vectors(candidates)
        ]
        ranking = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for score, vec_id in products
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranking[:k], 1)
        )


@pytest.mark.parametrize(
    ("k", "shard", "tile"),
    [
        (10, SHARD_COMPONENTS, TILE_COMPONENTS),
        (10, 100, 40),
        (500, 300, 40),
        (1, 300, 1),
    ],
)
def test_top_k_matches_brute_force(spark, k, shard, tile):
    rng = random.Random(9)
    rows = [
        (3 * n - 50, rng.choices([0.0, 0.0, 0.5, -0.5, -1e-9, 0.3337], k=5))
        for n in range(150)
    ]
    edge_cases = [None, [], [1.0], [0.0] * 5, [1.0, None], [math.nan], [-math.inf, 1.0]]
    edge_cases += [[0.1] * 900, [90.0] * 5, [1e30, -1e30]]
    rows += [*enumerate(edge_cases, 1000), (None, [1.0]), rows[0]]
    queries = [*rows[::7], *rows[150:]]
    result_df = top_matches(
        make_vectors(spark, queries),
        make_vectors(spark, rows),
        k,
        shard_components=shard,
        tile_components=tile,
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_multiset(result_df, *result_df.columns) == Counter(
        brute_force_top_k(queries, rows, k)
    )


@pytest.mark.parametrize("queries", [[], [(1, [1.0])]])
@pytest.mark.parametrize("candidates", [[], [(1, [1.0])]])
def test_empty_input_or_only_self_match_returns_no_rows(spark, queries, candidates):
    assert not top_matches(
        make_vectors(spark, queries), make_vectors(spark, candidates), 3
    ).collect()
