"""Exact top-k inner product search, using term-at-a-time scoring over posting lists.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each block-shard pair
has its own cogroup key, so nothing is broadcast and task size is independent of input size. Blocks and
shards are large to limit replication, and tasks process them in tiles whose postings and scores fit in cache.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from closebell.llm.arrays import flatten_lists, run_boundaries
from closebell.llm.columns import get_shuffle_partitions
from closebell.operators.frames import top_rows

SCALE = 1024
SHARD_COMPONENTS = 2**24
TILE_COMPONENTS = 2**20
MAX_SCORE = 2**63 - 1
# Matches are stored as an array with three rows: query ids, candidate ids and scores.
NO_MATCHES = np.empty((3, 0), np.int64)


class SparseRows(NamedTuple):
    """Vectors sorted by ``ids``, in coordinate (COO) format: the row, term and weight of each nonzero component."""

    ids: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = SCALE,
    shard_components: int = SHARD_COMPONENTS,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Each component ``x`` is quantized to
    ``floor(scale * x)``, so scores are exact integers, clamped to the int64 range. Ties are broken by the
    smaller id, and candidates with the query's own id are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors,
    including empty ones, are zero-padded. Duplicate candidates are ranked separately, and queries with the
    same id share one ranking. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    num_blocks = _count_partitions(queries, shard_components)
    num_shards = max(
        _count_partitions(candidates, shard_components),
        spark.sparkContext.defaultParallelism // num_blocks,
    )
    num_partitions = min(num_blocks * num_shards, get_shuffle_partitions(spark))

    def group_by_pair(
        vectors: DataFrame, block_id: Column, shard_id: Column
    ) -> GroupedData:
        """Group by block-shard pair, assigning pairs round-robin. Hash partitioning would skew the tasks."""
        paired = vectors.select("*", block_id.alias("block"), shard_id.alias("shard"))
        with_pair_id = paired.select(
            *vectors.columns,
            (col("block") * num_shards + col("shard")).alias("meeting")
        )
        return with_pair_id.repartitionById(num_partitions, "meeting").groupBy(
            "meeting"
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = [NO_MATCHES]
        for query_tile in _split_into_tiles(block, scale, tile_components):
            top_k = NO_MATCHES
            for candidate_tile in _split_into_tiles(shard, scale, tile_components):
                top_k = _merge_top_k(
                    [top_k, *_top_k_in_tile(query_tile, candidate_tile, k)], k
                )
            matches.append(top_k)
        return pa.table(
            list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
        )

    query_groups = group_by_pair(
        queries, _hash_partition_id(num_blocks), _explode_partition_ids(num_shards)
    )
    candidate_groups = group_by_pair(
        candidates, _explode_partition_ids(num_blocks), _hash_partition_id(num_shards)
    )
    shard_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    global_top_k = top_rows(shard_top_k, ["query_id"], [desc("score"), "vec_id"], k)
    return global_top_k.select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return vectors.filter(col("vec_id").isNotNull() & all_finite).select(
        col("vec_id").cast("long").alias("vec_id"), col("embedding").alias("embedding")
    )


def _count_partitions(vectors: DataFrame, components_per_partition: int) -> int:
    return (
        vectors.agg(F.sum(size("embedding") + 1)).first()[0] or 0
    ) // components_per_partition + 1


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _split_into_tiles(
    vectors: pa.Table, scale: int, tile_components: int
) -> Iterator[SparseRows]:
    sizes = pc.list_value_length(vectors["embedding"]).to_numpy() + 1
    return (
        _to_sparse_rows(vectors[start:end], scale)
        for start, end in pairwise(run_boundaries(np.cumsum(sizes) // tile_components))
    )


def _to_sparse_rows(vectors: pa.Table, scale: int) -> SparseRows:
    vectors = vectors.sort_by("vec_id")
    rows, components = flatten_lists(vectors["embedding"])
    limit = np.finfo(np.float64).max / (2 * scale)
    weights = np.floor(components.astype(np.float64).clip(-limit, limit) * scale)
    terms = np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(vectors)))[rows]
    is_nonzero = weights != 0
    return SparseRows(
        vectors["vec_id"].to_numpy(),
        rows[is_nonzero],
        terms[is_nonzero],
        weights[is_nonzero],
    )


def _top_k_in_tile(
    queries: SparseRows, tile: SparseRows, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` matches within a tile of candidates."""
    query_weights, tile_weights = _cast_weights_safely(queries, tile)
    term_order = np.argsort(tile.terms, kind="stable")
    postings = {
        int(tile.terms[term_order[start]]): (
            tile.rows[term_order[start:end]],
            tile_weights[term_order[start:end]],
        )
        for start, end in pairwise(run_boundaries(tile.terms[term_order]))
    }
    offsets = np.searchsorted(queries.rows, np.arange(len(queries.ids) + 1))
    for query_id, (start, end) in zip(queries.ids, pairwise(offsets), strict=True):
        scores = np.zeros(len(tile.ids), tile_weights.dtype)
        for term, weight in zip(
            queries.terms[start:end].tolist(), query_weights[start:end], strict=True
        ):
            if term in postings:
                rows, weights = postings[term]
                np.add.at(scores, rows, weights * weight)
        candidate_indices = np.flatnonzero(tile.ids != query_id)
        scores = (
            scores[candidate_indices].clip(-MAX_SCORE - 1, MAX_SCORE).astype(np.int64)
        )
        top_indices = _top_k_indices(scores, k)
        yield np.stack(
            [
                np.full(len(top_indices), query_id),
                tile.ids[candidate_indices[top_indices]],
                scores[top_indices],
            ]
        )


def _cast_weights_safely(queries: SparseRows, tile: SparseRows) -> list[np.ndarray]:
    """Cast query and candidate weights to the narrowest integer type in which no score can overflow."""
    weight_arrays = [queries.weights, tile.weights]
    score_bound = int(queries.terms.max(initial=0)) + 1
    for weights in weight_arrays:
        score_bound *= int(np.abs(weights).max(initial=1))
    if score_bound > MAX_SCORE:
        return [
            np.array([int(weight) for weight in weights], object)
            for weights in weight_arrays
        ]
    return [
        weights.astype(np.int32 if score_bound < 2**31 else np.int64)
        for weights in weight_arrays
    ]


def _merge_top_k(matches: list[np.ndarray], k: int) -> np.ndarray:
    """Merge ``matches``, keeping the top ``k`` per query."""
    query_ids, vec_ids, scores = all_matches = np.concatenate(matches, axis=1)
    order = np.lexsort([vec_ids, ~scores, query_ids])
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return all_matches[:, order[ranks < k]]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without sorting, breaking ties by the lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    higher_indices = np.flatnonzero(scores > kth_score)
    return np.r_[
        higher_indices, np.flatnonzero(scores == kth_score)[: k - len(higher_indices)]
    ]
