"""Detect benchmark contamination in documents with word-level Wu-Manber search.

Documents and benchmark items are normalized to lowercase words delimited by single spaces, so a pattern can
only match whole words. The benchmark search tables are broadcast, and the documents are never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    length,
    lit,
    octet_length,
    size,
    struct,
    xxhash64,
)

from closebell.llm.arrays import to_span_array, merge_ranges
from closebell.llm.columns import (
    SPANS_TYPE,
    to_utf8_bytes,
    unique_column_name,
    with_computed_columns,
)
from closebell.llm.wu_manber import SearchTable, build_tables, find_patterns
from closebell.operators.ranking import with_rank
from closebell.workspace import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 16 * 2**20
# Per-item overhead on top of the text and id, so that many tiny items cannot overfill a shard.
ITEM_BYTES = 16

# Word characters are ASCII letters, ASCII digits and all non-ASCII bytes.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
SPACE, TEXT_BORDER = b" \n"


class WordBuffer(NamedTuple):
    """The words of several texts in one buffer. A line feed, stored as its own word, precedes and follows each text."""

    joined: bytes
    spaces: np.ndarray
    first_words: np.ndarray
    counts: np.ndarray


def with_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to documents, given a benchmark with ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
    ``hit_words`` holds the merged spans of document words covered by a matching window (zero-based,
    end-exclusive). ``item_ids`` holds the distinct ids of the matching items, as sorted strings.

    Null and empty texts have no words in either input, and long texts are not truncated. An item with a null
    id contributes to ``hit_words`` but not to ``item_ids``. All rows, including duplicates, and all other columns
    are preserved; existing columns with the output names are replaced. An empty benchmark produces no hits.

    Each broadcast covers ``shard_bytes`` of items, plus at most one more item. Each additional shard requires
    another pass over the documents.
    """
    hits_col = unique_column_name(documents, "hits")
    output_cols = ["n_words", "hit_words", "item_ids"]
    hits_df = _with_hits(documents, benchmark, hits_col, window_words, shard_bytes)
    return hits_df.drop(*output_cols).select("*", f"{hits_col}.*").drop(hits_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the documents for which ``with_benchmark_hits`` finds no hits, with their columns unchanged."""
    hits_col = unique_column_name(documents, "hits")
    hits_df = _with_hits(documents, benchmark, hits_col, window_words, shard_bytes)
    return hits_df.filter(size(f"{hits_col}.hit_words") == 0).drop(hits_col)


def _with_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    hits_col: str,
    window_words: int,
    shard_bytes: int,
) -> DataFrame:
    hit_type = (
        f"struct<n_words: long, hit_words: {SPANS_TYPE}, item_ids: array<string>>"
    )
    hits_df = documents.withColumn(hits_col, lit(None).cast(hit_type))
    for shard_number, items in enumerate(_shard_items(benchmark, shard_bytes)):
        index = documents.sparkSession.sparkContext.broadcast(
            _index_items(items, window_words)
        )

        def search_batches(batches: Iterator[pa.Array], index=index) -> Iterator[list]:
            for batch in batches:
                yield [_search_shard(*batch.flatten(), *index.value)]

        # Materialize between shards so that an executor does not hold every shard's tables at once.
        hits_df = materialize(hits_df) if shard_number else hits_df
        hits_df = with_computed_columns(
            hits_df,
            struct(to_utf8_bytes("text"), hits_col),
            search_batches,
            f"{hits_col} {hit_type}",
        )
    return hits_df


def _shard_items(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in shards of about ``shard_bytes``, or one empty shard if there are no items."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        to_utf8_bytes("text").alias("text"),
    )
    item_size = length("text") + coalesce(octet_length("item_id"), lit(0)) + ITEM_BYTES
    ranked_df = with_rank(
        items.distinct().withColumn("size", item_size),
        ["item_id", xxhash64("text")],
        weight="size",
    )
    sharded_df = materialize(
        ranked_df.withColumn("shard", floor(col("weight_before") / shard_bytes))
    )
    for shard in [
        row.shard for row in sharded_df.select("shard").distinct().collect()
    ] or [0]:
        yield sharded_df.filter(col("shard") == shard).toArrow()


def _build_word_buffer(texts: list[bytes]) -> WordBuffer:
    normalized = np.frombuffer(
        b" \n ".join(
            [b"", *(text.translate(WORD_TRANSLATION_TABLE) for text in texts), b""]
        ),
        np.uint8,
    )
    in_word = normalized != SPACE
    joined = normalized[np.r_[True, in_word[1:] | in_word[:-1]]]
    space_offsets = np.flatnonzero(joined == SPACE)
    first_words = np.searchsorted(space_offsets, np.flatnonzero(joined == TEXT_BORDER))
    return WordBuffer(
        joined.tobytes(), space_offsets, first_words[:-1], np.diff(first_words) - 1
    )


def _index_items(items: pa.Table, window_words: int) -> tuple:
    """Build the index arguments of ``_search_shard``, using types executors can deserialize without this package."""
    words = _build_word_buffer(items["text"].to_pylist())
    window_sizes = np.minimum(words.counts, window_words)
    item_windows = [np.empty((0, 3), np.int32)]
    for item_index in np.flatnonzero(window_sizes).tolist():
        space_offsets = words.spaces[words.first_words[item_index] :][
            : words.counts[item_index] + 1
        ].tolist()
        ranges = zip(
            space_offsets, space_offsets[window_sizes[item_index] :], strict=False
        )
        distinct_windows = {
            words.joined[start:last]: (start, last + 1, item_index)
            for start, last in ranges
        }
        item_windows.append(np.array(list(distinct_windows.values()), np.int32))
    windows = np.concatenate(item_windows).T.copy()
    tables = [
        tuple(table) for table in build_tables(words.joined, windows[0], windows[1])
    ]
    return words.joined, windows, tables, window_sizes, items["item_id"].to_pylist()


def _search_shard(
    texts: pa.Array,
    prior_hits: pa.StructArray,
    pattern_buffer: bytes,
    windows: np.ndarray,
    tables: list[tuple],
    window_sizes: np.ndarray,
    item_ids: list[str | None],
) -> pa.StructArray:
    """Search ``texts`` for one shard's windows and merge the hits with ``prior_hits`` from earlier shards."""
    words, (starts, ends, item_indices) = _build_word_buffer(texts.to_pylist()), windows
    hit_offsets, pattern_indices = find_patterns(
        words.joined,
        pattern_buffer,
        starts,
        ends,
        [SearchTable(*table) for table in tables],
    )
    hit_starts = np.searchsorted(words.spaces, hit_offsets)
    hit_items = item_indices[pattern_indices]
    hit_rows = np.searchsorted(words.first_words, hit_starts, "right") - 1

    _, prior_spans, prior_ids = prior_hits.flatten()
    ids_by_row = [set(ids or ()) for ids in prior_ids.to_pylist()]
    for row_index, item_index in set(
        zip(hit_rows.tolist(), hit_items.tolist(), strict=True)
    ):
        ids_by_row[row_index].add(item_ids[item_index])

    word_offsets = np.repeat(
        words.first_words, prior_spans.value_lengths().fill_null(0).to_numpy()
    )
    prior_starts, prior_ends = (
        bounds.to_numpy() + word_offsets for bounds in prior_spans.flatten().flatten()
    )
    span_starts, span_ends = merge_ranges(
        np.r_[hit_starts, prior_starts],
        np.r_[hit_starts + window_sizes[hit_items], prior_ends],
    )
    row_offsets = np.r_[
        np.searchsorted(span_starts, words.first_words), len(span_starts)
    ]
    word_offsets = np.repeat(words.first_words, np.diff(row_offsets))
    spans = to_span_array(
        row_offsets, span_starts - word_offsets, span_ends - word_offsets
    )
    ids = pa.array([sorted(ids - {None}) for ids in ids_by_row], pa.list_(pa.string()))
    return pa.StructArray.from_arrays(
        [words.counts, spans, ids], ["n_words", "hit_words", "item_ids"]
    )
