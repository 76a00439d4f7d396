"""Tests for SimHash near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm import near_duplicates
from closebell.llm.bk_trees import build_forest, link_probes
from closebell.llm.near_duplicates import (
    drop_near_duplicates,
    key_masks,
    link_fingerprints,
    near_duplicate_classes,
)
from tests.llm.brute_force import fingerprint, find_component_roots
from tests.llm.corpus import (
    make_edge_case_rows,
    collect_multiset,
    make_documents,
    generate_text,
    make_dataframe,
)


def make_near_duplicates() -> list[str]:
    rng, texts = random.Random(1), []
    for seed in range(6):
        words = generate_text(300, seed).split()
        for _ in range(12):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = "edit"
    return [*texts, texts[0].upper(), texts[5], "one two", "ONE\ttwo"]


def expected_classes(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = find_component_roots(fingerprints, 4)
    ids_by_root = {
        root: [row[0] for row, fp in zip(rows, fingerprints) if roots[fp] == root]
        for root in roots.values()
    }
    min_id_by_root = {
        root: min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for root, ids in ids_by_root.items()
    }
    return [
        (doc_id, fp, min_id_by_root[roots[fp]])
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def make_clustered_fingerprints(count: int, seed: int) -> list[int]:
    """Generate distinct fingerprints forming a dense cluster, a long chain and random outliers."""
    rng, fingerprints = random.Random(seed), set()
    centre = chain_tail = rng.getrandbits(64)
    for _ in range(count):
        chain_tail ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([4, 4, 4, 4, 4, 4, 5]))
        )
        fingerprints |= {
            chain_tail,
            centre ^ sum(1 << bit for bit in rng.sample(range(30), 5)),
            rng.getrandbits(64),
        }
    return [fp - 2**63 for fp in fingerprints]


def test_classes_match_brute_force(spark):
    rows = make_edge_case_rows(make_near_duplicates())
    expected = expected_classes(rows)
    assert (
        len({fp for _, fp, _ in expected})
        > len({component_id for _, _, component_id in expected}) + 20
    )
    result_df = near_duplicate_classes(make_documents(spark, rows))
    assert collect_multiset(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == Counter(expected)


def test_deduplication_keeps_one_complete_row_per_class(spark):
    rows = make_edge_case_rows(make_near_duplicates())
    input_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    component_ids = {component_id for _, _, component_id in expected_classes(rows)}
    assert deduplicated_df.columns == input_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text", "identity") == Counter(
        {(*row, "extra") for row in rows if row[0] in component_ids}
    )


@pytest.mark.parametrize("broadcast_nodes", [0, near_duplicates.BROADCAST_NODES])
def test_links_fingerprints_across_shards_of_large_bucket(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(near_duplicates, "BROADCAST_NODES", broadcast_nodes)
    fingerprints = make_clustered_fingerprints(250, 2)
    result_df = link_fingerprints(
        make_dataframe(spark, [(fp,) for fp in fingerprints], "fingerprint long"),
        shard_size=8,
    )
    expected = {
        (fp, root)
        for fp, root in find_component_roots(fingerprints, 4).items()
        if fp != root
    }
    assert collect_multiset(result_df, "fingerprint", "root") == Counter(expected)


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(make_documents(spark, [])).count() == 0


def test_short_text_is_hashed_as_single_shingle():
    assert fingerprint(" One\ttwo ") % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)


@settings(max_examples=25, deadline=None)
@given(st.integers(1, 120), st.integers(0, 1000), st.integers(0, 6))
def test_bk_tree_search_matches_brute_force(count, seed, radius):
    fingerprints = np.array(make_clustered_fingerprints(count, seed))
    roots = np.zeros(len(fingerprints), np.int64)
    actual = dict(
        zip(
            *(
                array.tolist()
                for array in link_probes(
                    build_forest(fingerprints, roots), fingerprints, roots, radius
                )
            )
        )
    )
    assert actual == {
        fp: root
        for fp, root in find_component_roots(fingerprints.tolist(), radius).items()
        if fp != root
    }


def test_bk_tree_node_has_at_most_one_child_per_distance():
    fingerprints = np.array(make_clustered_fingerprints(300, 3))
    forest = build_forest(fingerprints, np.zeros(len(fingerprints), np.int64))
    assert (
        len(set(zip(forest.parents[1:], forest.distances[1:]))) == len(fingerprints) - 1
    )


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 5), (10**6, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_fingerprints_at_hamming_distance_four_share_a_bucket_key(count, tables):
    masks = key_masks(count, 4)
    rng = random.Random(count)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)
