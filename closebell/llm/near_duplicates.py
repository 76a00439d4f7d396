"""Detect near-duplicate documents with SimHash and sharded BK-trees.

Fingerprints are deduplicated, then bucketed with the pigeonhole scheme of Manku et al. (2007), so that any
two within the maximum Hamming distance share a bucket. Each bucket is split into shards of bounded size.
Each shard is indexed as a BK-tree, which is broadcast to the bucket's shards for probing. Most buckets
have a single shard, so their tree is only searched locally.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from closebell.llm.arrays import to_list_array, flatten_lists, run_boundaries
from closebell.llm.bk_trees import BKForest, build_forest, link_probes
from closebell.llm.columns import (
    to_utf8_bytes,
    limit_arrow_batch_bytes,
    get_shuffle_partitions,
    unique_column_name,
    with_computed_columns,
)
from closebell.operators.components import find_connected_components, salted_left_join
from closebell.workspace import materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 2048
# Bucket keys are sized so that random collisions put at most about this many fingerprints in a bucket.
CHANCE_BUCKET_SIZE = 512
HASHES_AT_ONCE = 2**15
# Maximum number of tree nodes (13 bytes each) in one Spark broadcast.
BROADCAST_NODES = 2**21


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    minimum ``doc_id`` in the connected component. Null texts and texts without words have fingerprint zero and
    are linked normally. Duplicate rows are preserved. A null ``doc_id`` is clustered but never chosen as the
    component id. Other columns are ignored, and empty input produces empty output.
    """
    hashed_df = with_fingerprint(documents.select("doc_id", "text"), shingle_words)
    fingerprints_df = materialize(hashed_df.drop("text"))
    members = _assign_components(fingerprints_df, "doc_id", max_distance, shard_size)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component_lookup = salted_left_join(
        members, component_ids, ["root"], spread_by="fingerprint"
    ).select("fingerprint", "component_id")
    clustered_df = salted_left_join(
        fingerprints_df, component_lookup, ["fingerprint"], spread_by="doc_id"
    )
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one full row per ``near_duplicate_classes`` component, choosing one with the minimum ``doc_id``."""
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("id"),
        xxhash64("text").alias("text_hash"),
    )
    hashed_df = with_fingerprint(
        documents.select(row_key.alias("identity"), "text"), shingle_words
    )
    members = _assign_components(
        hashed_df.drop("text"), "identity", max_distance, shard_size
    )
    key_col = unique_column_name(documents, "identity")
    representatives = members.groupBy("root").agg(F.min("identity").alias(key_col))
    return (
        documents.withColumn(key_col, row_key)
        .join(representatives, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def with_fingerprint(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of ``text`` as a signed 64-bit integer."""

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            yield [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    return with_computed_columns(
        documents, to_utf8_bytes("text"), compute_fingerprints, "fingerprint long"
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the shingle hashes. A short text is a single shingle.

    On bytes, ``lower`` only affects A to Z and ``split`` only splits on ASCII whitespace.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + HASHES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Map each linked ``fingerprint`` to ``root``, the minimum fingerprint in its component. Roots are omitted.

    ``fingerprints_df`` must contain distinct fingerprints and is scanned multiple times.
    """
    limit_arrow_batch_bytes(fingerprints_df.sparkSession)
    trees = materialize(
        _build_shard_trees(
            fingerprints_df,
            key_masks(fingerprints_df.count(), max_distance),
            shard_size,
        )
    )
    local_searches = trees.select(
        *BKForest._fields, col("fingerprints").alias("probes")
    )
    searches = local_searches.union(
        _pair_with_later_shards(trees).select(local_searches.columns)
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree_indices, fingerprints = flatten_lists(batch["fingerprints"])
            roots = run_boundaries(tree_indices)
            parents = flatten_lists(batch["parents"])[1]
            distances = flatten_lists(batch["distances"])[1]
            probe_tree_indices, probes = flatten_lists(batch["probes"])
            forest = BKForest(fingerprints, roots[tree_indices] + parents, distances)
            yield pa.record_batch(
                list(
                    link_probes(forest, probes, roots[probe_tree_indices], max_distance)
                ),
                ["node", "root"],
            )

    return find_connected_components(
        searches.mapInArrow(search_trees, "node long, root long")
    ).withColumnRenamed("node", "fingerprint")


def key_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    With the bits split into ``max_distance + n`` blocks, at least ``n`` blocks are identical. ``n`` grows with
    the number of fingerprints, which keeps buckets small without changing the links found.
    """
    if not 0 <= max_distance <= BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4}")
    n_key_blocks = 1
    while n_fingerprints > CHANCE_BUCKET_SIZE * 2 ** (
        BITS * n_key_blocks / (max_distance + n_key_blocks)
    ):
        n_key_blocks += 1
    n_blocks = max_distance + n_key_blocks
    block_masks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return (
        np.array(
            [sum(key_blocks) for key_blocks in combinations(block_masks, n_key_blocks)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _assign_components(
    fingerprints_df: DataFrame, name: str, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum value of column ``name`` and its component ``root``."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(name).alias(name))
    )
    roots = link_fingerprints(
        distinct_df.select("fingerprint"), max_distance, shard_size
    )
    return distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _build_shard_trees(
    fingerprints_df: DataFrame, masks: list[int], shard_size: int
) -> DataFrame:
    """Build one row of BK-tree arrays per shard, skipping buckets that have a single fingerprint."""
    mask = col("mask")
    bucketed_df = fingerprints_df.withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    ).select(
        "fingerprint",
        xxhash64(mask, mask.bitwiseAND(col("fingerprint"))).alias("bucket"),
    )
    oversized_buckets = (
        bucketed_df.groupBy("bucket").count().filter(col("count") > shard_size)
    )
    shard_counts = oversized_buckets.select(
        "bucket", ceil(col("count") / shard_size).alias("shards")
    )
    shards = (
        salted_left_join(bucketed_df, shard_counts, ["bucket"], spread_by="fingerprint")
        .fillna(1, ["shards"])
        .groupBy(
            "bucket", "shards", pmod(F.hash("fingerprint"), "shards").alias("shard")
        )
        .agg(collect_list("fingerprint").alias("fingerprints"))
        .filter((size("fingerprints") > 1) | (col("shards") > 1))
    )

    def build_trees(batches: Iterator[pa.Array]) -> Iterator[list]:
        for batch in batches:
            tree_indices, fingerprints = flatten_lists(batch)
            roots = run_boundaries(tree_indices)
            forest = build_forest(fingerprints, roots[tree_indices])
            yield [
                to_list_array(roots, forest.parents - roots[tree_indices]),
                to_list_array(roots, forest.distances),
            ]

    return with_computed_columns(
        shards,
        col("fingerprints"),
        build_trees,
        "parents array<int>, distances array<byte>",
    )


def _pair_with_later_shards(trees: DataFrame) -> DataFrame:
    """Join each tree to the ``probes`` of every later shard in the same bucket.

    Each shard pair has its own partition key, so a large bucket is spread across tasks. The trees are
    broadcast if their total node count is within the limit. Otherwise, one copy per pair is shuffled.
    """
    pair_keys = ["bucket", "shard", "probing_shard"]
    target_trees = trees.filter(col("shard") < col("shards") - 1)
    probes = trees.filter(col("shard") > 0).select(
        "bucket",
        col("shard").alias("probing_shard"),
        col("fingerprints").alias("probes"),
        explode(sequence(lit(0), col("shard") - 1)).alias("shard"),
    )
    partitioned_probes = probes.repartition(
        get_shuffle_partitions(trees.sparkSession), *pair_keys
    )
    if (
        target_trees.agg(F.sum(size("fingerprints"))).first()[0] or 0
    ) <= BROADCAST_NODES:
        return partitioned_probes.join(broadcast(target_trees), ["bucket", "shard"])
    replicated_trees = target_trees.withColumn(
        "probing_shard", explode(sequence(col("shard") + 1, col("shards") - 1))
    )
    return partitioned_probes.join(replicated_trees.hint("shuffle_merge"), pair_keys)
