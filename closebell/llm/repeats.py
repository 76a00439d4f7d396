"""Exact substring deduplication across documents, using a distributed sparse suffix array.

Documents are partitioned into blocks once, and every later step reuses that shuffle.

1. Each block counts its suffix seeds by hash. A seed that is unique in the corpus cannot belong to a
   duplicate, so its suffix is never shuffled.
2. Each block sorts and deduplicates the remaining suffixes, then emits a front-coded run to each bucket.
3. Each bucket merges its runs with a loser tree. The resulting common prefix lengths identify duplicates.
4. Each block removes the duplicate ranges from its documents.

All suffixes with the same seed go to one bucket, unless the seed is skewed. Suffixes of a skewed seed are
exploded into single windows, which are partitioned by their full text and deduplicated within each run.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from closebell.llm.arrays import (
    to_list_array,
    to_span_array,
    sliding_uint64,
    flatten_lists,
    merge_ranges,
    run_boundaries,
)
from closebell.llm.columns import (
    SPANS_TYPE,
    to_utf8_bytes,
    limit_arrow_batch_bytes,
    get_shuffle_partitions,
)
from closebell.llm.sorted_runs import SortedRun, front_code, merge_runs, sort_order
from closebell.llm.suffixes import (
    SUFFIX_DTYPE,
    Ranges,
    Sampling,
    hash_at,
    explode_windows,
)

MIN_LENGTH = 50
BLOCK_BYTES = 4 * 2**20
CROWD = 50_000
SUFFIXES_PER_SORT = 2**17
FAN_IN = 256
# A corpus position packs the block id into the high bits and the offset within the block into this many low bits.
OFFSET_BITS = 32

SEED_ROWS = "bucket long, block long, marks array<int>, counts array<int>"
SHARED_ROWS = "block long, seeds array<long>"
# Each row holds either a compressed run or the duplicate ranges that a block found locally.
RUN_ROWS = pa.schema(
    {
        "bucket": pa.int64(),
        "numbers": pa.binary(),
        "tails": pa.binary(),
        "settled": pa.binary(),
    }
)
CUT_ROWS = "block long, starts array<long>, sizes array<int>"
RESULT_ROWS = f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = CROWD,
) -> DataFrame:
    """Remove substrings that also occur in a document with a smaller id.

    Returns one row per document: its integer ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the
    ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a ``min_length``-byte window that also occurs in a
    document with a smaller id. Matching uses the original input, so removals never cascade. A removal may
    split a character, which is why ``kept`` is binary. ``block_bytes`` and ``crowd`` (the count above which
    a seed is treated as skewed) only affect performance.

    Null text is treated as empty, and long text is not truncated. Rows with the same id are all returned and
    are not deduplicated against each other. A null id is treated as the largest. Other columns are ignored,
    and empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    limit_arrow_batch_bytes(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes("text").alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(length("text") + SUFFIX_DTYPE.itemsize)).first()[0] or 0
    )
    num_blocks = max(
        total_bytes // block_bytes + 1,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    steps = _TaskSteps(Sampling(min_length), num_blocks, crowd)
    num_partitions = min(num_blocks, get_shuffle_partitions(documents.sparkSession))

    def repartition_and_group(rows: DataFrame, key: str) -> GroupedData:
        """Group by ``key``, assigning groups to partitions round-robin. Hash partitioning would skew the tasks."""
        return (
            rows.withColumn(key, col(key).cast("int"))
            .repartitionById(num_partitions, key)
            .groupBy(key)
        )

    def group_by_block() -> GroupedData:
        """Group documents by block, with fresh columns to avoid ambiguity in a cogroup. All calls share one shuffle."""
        with_block_id = texts.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))
        )
        return repartition_and_group(
            with_block_id.toDF(*with_block_id.columns), "block"
        )

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return steps.merge_bucket(batches)

    seed_counts = repartition_and_group(
        group_by_block().applyInArrow(lambda rows: steps.count_seeds(rows), SEED_ROWS),
        "bucket",
    )
    shared_seeds = repartition_and_group(
        seed_counts.applyInArrow(lambda rows: steps.find_shared(rows), SHARED_ROWS),
        "block",
    )
    run_schema = from_arrow_schema(RUN_ROWS)
    runs = (
        group_by_block()
        .cogroup(shared_seeds)
        .applyInArrow(lambda rows, seeds: steps.sort_block(rows, seeds), run_schema)
    )
    duplicate_ranges = repartition_and_group(
        repartition_and_group(runs, "bucket").applyInArrow(merge_bucket, CUT_ROWS),
        "block",
    )
    return (
        group_by_block()
        .cogroup(duplicate_ranges)
        .applyInArrow(lambda rows, ranges: steps.cut_block(rows, ranges), RESULT_ROWS)
    )


class _DocumentBlock:
    """A block's documents concatenated into one buffer in deterministic order, separated by null bytes."""

    def __init__(self, rows: pa.Table, padding: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.text = b"\0".join(
            [bytes(padding), *self.rows["text"].to_pylist(), bytes(padding)]
        )
        self.data, self.loads = np.frombuffer(self.text, np.uint8), sliding_uint64(
            self.text
        )
        sizes = pc.binary_length(self.rows["text"]).to_numpy().astype(np.int64)
        self.ends = padding + np.cumsum(sizes + 1)
        self.starts = self.ends - sizes


@dataclass(frozen=True)
class _TaskSteps:
    """Executor-side steps, each of which processes one block or one bucket."""

    sampling: Sampling
    buckets: int
    crowd: int

    def count_seeds(self, rows: pa.Table) -> pa.Table:
        """Count the block's seeds, one row per bucket. A seed is keyed by its bucket and a 32-bit fingerprint."""
        block = _DocumentBlock(rows, self.sampling.length)
        seeds, counts = np.unique(self._suffixes(block)[1], return_counts=True)
        offsets = run_boundaries(seeds >> 32)
        return pa.table(
            {
                "bucket": seeds[offsets[:-1]] >> 32,
                "block": np.full(len(offsets) - 1, block.number),
                "marks": to_list_array(offsets, seeds.astype(np.int32)),
                "counts": to_list_array(offsets, counts.astype(np.int32)),
            }
        )

    def find_shared(self, rows: pa.Table) -> pa.Table:
        """Return this bucket's non-unique seeds for each block. Skewed seeds are flagged by bitwise inversion."""
        row_indices, fingerprints = flatten_lists(rows["marks"])
        seed_indices = np.unique(fingerprints, return_inverse=True)[1]
        totals = np.bincount(seed_indices, flatten_lists(rows["counts"])[1])[
            seed_indices
        ]
        seeds = rows["bucket"][0].as_py() << 32 | fingerprints.view(np.uint32).astype(
            np.int64
        )
        row_indices = row_indices[totals > 1]
        seeds = np.where(totals > self.crowd, ~seeds, seeds)[totals > 1]
        offsets = run_boundaries(row_indices)
        return pa.table(
            {
                "block": rows["block"].take(row_indices[offsets[:-1]]),
                "seeds": to_list_array(offsets, seeds),
            }
        )

    def sort_block(self, rows: pa.Table, shared_seeds: pa.Table) -> pa.Table:
        """Return the block's sorted runs and the duplicate ranges found locally."""
        block = _DocumentBlock(rows, self.sampling.length)
        compress = zstandard.ZstdCompressor().compress
        output_rows = []
        local_duplicates = []
        for suffixes, buckets in self._suffixes_to_send(
            block, flatten_lists(shared_seeds["seeds"])[1]
        ):
            keys = self.sampling.keys(block.data, suffixes)
            suffixes["anchor"] += block.number << OFFSET_BITS
            bucket_order = np.argsort(buckets, kind="stable")
            for start, end in pairwise(run_boundaries(buckets[bucket_order]).tolist()):
                indices = bucket_order[start:end]
                indices = indices[sort_order(keys[indices])]
                run, duplicate_ranges = self.sampling.drop_later_copies(
                    front_code(keys[indices], suffixes[indices])
                )
                byte_planes = _to_byte_planes(
                    np.stack(
                        [run.shared, *(run.values[name] for name in SUFFIX_DTYPE.names)]
                    )
                )
                output_rows.append(
                    {
                        "bucket": buckets[indices[0]],
                        "numbers": compress(byte_planes),
                        "tails": compress(run.tails),
                    }
                )
                local_duplicates.append(duplicate_ranges)
        output_rows.append(
            {
                "bucket": block.number,
                "settled": np.stack(_union_ranges(local_duplicates)).tobytes(),
            }
        )
        return pa.Table.from_pylist(output_rows, RUN_ROWS)

    def merge_bucket(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge a bucket's runs and yield batches of duplicate ranges, one row per block.

        Runs are merged ``FAN_IN`` at a time as they arrive, so duplicate keys do not accumulate in memory.
        """
        decompress = zstandard.ZstdDecompressor().decompress
        runs_by_level = defaultdict(list)
        duplicate_ranges = []

        def merge_and_deduplicate(runs: list[SortedRun]) -> SortedRun:
            run, dropped_ranges = self.sampling.drop_later_copies(
                merge_runs(runs, self.sampling.key_width)
            )
            duplicate_ranges.append(dropped_ranges)
            return run

        for batch in batches:
            for row in batch.to_pylist():
                if row["settled"] is not None:
                    duplicate_ranges.append(
                        np.frombuffer(row["settled"], np.int64).reshape(2, -1)
                    )
                    continue
                prefix_lengths, *columns = _from_byte_planes(
                    decompress(row["numbers"])
                ).reshape(1 + len(SUFFIX_DTYPE.names), -1)
                runs_by_level[0].append(
                    SortedRun(
                        prefix_lengths,
                        decompress(row["tails"]),
                        np.rec.fromarrays(columns, dtype=SUFFIX_DTYPE),
                    )
                )
                level = 0
                while len(runs_by_level[level]) == FAN_IN:
                    runs_by_level[level + 1].append(
                        merge_and_deduplicate(runs_by_level.pop(level))
                    )
                    level += 1
            yield _cuts_by_block(duplicate_ranges)
            duplicate_ranges.clear()
        if remaining_runs := [run for runs in runs_by_level.values() for run in runs]:
            windows = self.sampling.repeated_windows(
                merge_and_deduplicate(remaining_runs)
            )
            yield _cuts_by_block([*duplicate_ranges, windows])

    def cut_block(self, rows: pa.Table, duplicate_ranges: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, self.sampling.length)
        starts = flatten_lists(duplicate_ranges["starts"])[1]
        starts, ends = merge_ranges(
            starts, starts + flatten_lists(duplicate_ranges["sizes"])[1]
        )
        offsets = np.r_[np.searchsorted(starts, block.starts), len(starts)]
        retained_ranges = zip(
            np.sort(np.r_[block.starts, ends]),
            np.sort(np.r_[block.ends, starts]),
            strict=True,
        )
        segments = pa.array(
            [block.text[start:end] for start, end in retained_ranges], pa.binary()
        )
        doc_starts = np.repeat(block.starts, np.diff(offsets))
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "n_bytes": block.ends - block.starts,
                "removed": to_span_array(
                    offsets, starts - doc_starts, ends - doc_starts
                ),
                "kept": pc.binary_join(
                    to_list_array(offsets + np.arange(len(offsets)), segments), b""
                ),
            }
        )

    def _suffixes(self, block: _DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's suffixes and their seeds."""
        doc_ids = block.rows["doc_id"].fill_null(2**63 - 1).to_numpy()
        suffixes = self.sampling.suffixes(block.data, block.starts, block.ends, doc_ids)
        hashes = hash_at(block.loads, suffixes["anchor"], self.sampling.seed)
        return suffixes, self._bucket(hashes) << 32 | hashes.astype(np.uint32)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32).astype(np.int64) % self.buckets

    def _suffixes_to_send(
        self, block: _DocumentBlock, shared_seeds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffixes of shared seeds with their buckets, in batches small enough to sort."""
        suffixes, seeds = self._suffixes(block)
        unskewed_indices = np.flatnonzero(_is_in(seeds, shared_seeds))
        for start in range(0, len(unskewed_indices), SUFFIXES_PER_SORT):
            batch_indices = unskewed_indices[start : start + SUFFIXES_PER_SORT]
            yield suffixes[batch_indices], seeds[batch_indices] >> 32
        skewed_suffixes = suffixes[_is_in(~seeds, shared_seeds[shared_seeds < 0])]
        batch_size = SUFFIXES_PER_SORT // (self.sampling.lead + 1)
        for start in range(0, len(skewed_suffixes), batch_size):
            windows = explode_windows(skewed_suffixes[start : start + batch_size])
            hashes = hash_at(
                block.loads, windows["anchor"] - windows["far"], self.sampling.length
            )
            yield windows, self._bucket(hashes)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _to_byte_planes(numbers: np.ndarray) -> bytes:
    """Byte-shuffle 64-bit integers (all first bytes, then all second bytes, and so on) to improve compression."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.int64)


def _union_ranges(ranges: list[Ranges]) -> Ranges:
    return merge_ranges(*np.concatenate([np.empty((2, 0), np.int64), *ranges], axis=1))


def _cuts_by_block(ranges: list[Ranges]) -> pa.RecordBatch:
    starts, ends = _union_ranges(ranges)
    offsets = run_boundaries(starts >> OFFSET_BITS)
    return pa.record_batch(
        {
            "block": starts[offsets[:-1]] >> OFFSET_BITS,
            "starts": to_list_array(offsets, starts & (2**OFFSET_BITS - 1)),
            "sizes": to_list_array(offsets, (ends - starts).astype(np.int32)),
        }
    )
