"""Pairwise comparison of all series in an exchange without materializing a row per pair.

An exchange's tickers are hash-partitioned into panels of bounded size, and each task processes a pair of panels.
It splits them into blocks, compares each pair of blocks (a tile) with a few matrix products, and returns only the
required results. Every pair is compared exactly once. A series is shuffled once per panel of its exchange, so
panels are as large as task memory allows, while tiles stay small.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

# At this size, each tile matrix takes 34 MB.
BLOCK_SIZE = 2048
# One year of data for this many series takes 100 MB, and an exchange of a million tickers has 31 panels.
PANEL_SIZE = 32_768
# Smaller exchanges are still split into up to this many panels for parallelism.
SPREAD_PANELS = 16
MIN_PANEL_SIZE = 256
ROWS_PER_STRIP = 256
# At this size, each subtile matrix takes 2 MB.
SUBTILE_SIZE = 512


@dataclass(frozen=True)
class Block:
    """Sorted ``tickers`` and their ``values``: one row per ticker, NaN where a slot is missing."""

    exchange: str
    tickers: pa.Array
    values: np.ndarray

    def centred(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the values centred on their row medians (0 where missing) and a 0/1 validity mask.

        Products of these matrices sum over the slots two rows share. Centring keeps the sums numerically stable.
        """
        is_valid = ~np.isnan(self.values)
        return np.where(
            is_valid, self.values - self._medians[:, None], 0.0
        ), is_valid.astype(float)

    def cut(self, size: int) -> list["Block"]:
        """Split into consecutive zero-copy blocks of up to ``size`` tickers."""
        return [
            Block(
                self.exchange,
                self.tickers[start : start + size],
                self.values[start : start + size],
            )
            for start in range(0, len(self.tickers), size)
        ]

    @cached_property
    def _medians(self) -> np.ndarray:
        median_indices = (~np.isnan(self.values)).sum(axis=1) // 2
        return np.sort(self.values, axis=1)[
            np.arange(len(median_indices)), median_indices
        ]


def pack_series(df: DataFrame, slot: Column, value: Column, min_size: int) -> DataFrame:
    """Collect ``slots`` and ``values`` arrays for each exchange and ticker with at least ``min_size`` rows.

    A slot is a small zero-based date index, so the array length is bounded by the calendar.
    """
    points = collect_list(
        struct(slot.cast("short").alias("slot"), value.alias("value"))
    ).alias("points")
    packed_df = (
        df.groupBy("ticker", "exchange")
        .agg(points)
        .filter(F.size("points") >= min_size)
    )
    return packed_df.select(
        "exchange",
        "ticker",
        col("points.slot").alias("slots"),
        col("points.value").alias("values"),
    )


def to_dense_matrix(
    series: pa.Table | pa.RecordBatch, width: int | None = None
) -> np.ndarray:
    """Convert packed series to a dense matrix with one column per slot and NaN for missing values."""
    slots = np.asarray(pc.list_flatten(series["slots"]))
    row_indices = np.repeat(
        np.arange(series.num_rows), np.asarray(pc.list_value_length(series["slots"]))
    )
    values = np.full((series.num_rows, width or int(slots.max()) + 1), np.nan)
    values[row_indices, slots] = np.asarray(pc.list_flatten(series["values"]))
    return values


def map_tiles(
    series: DataFrame,
    compare: Callable[[Block, Block], Iterator[dict]],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``compare`` to each tile of packed ``series``, returning ``exchange`` plus the ``schema`` columns.

    ``compare`` yields dicts of columns keyed by name. For a diagonal tile, both arguments are the same object.
    ``series`` is read twice, so it should be materialized.
    """

    def compare_panel_pair(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        exchange, low, high = (part.as_py() for part in key)
        panels = _unpack_panels(exchange, list(batches))
        low_blocks, high_blocks = (
            panels[panel].cut(block_size) if panel in panels else []
            for panel in (low, high)
        )
        for tile in (
            combinations_with_replacement(low_blocks, 2)
            if low == high
            else product(low_blocks, high_blocks)
        ):
            for result in map(pa.record_batch, compare(*tile)):
                yield result.add_column(
                    0, "exchange", pa.repeat(exchange, result.num_rows)
                )

    replicated_df = explode_panel_pairs(series, block_size * (PANEL_SIZE // BLOCK_SIZE))
    return replicated_df.groupBy("exchange", "low", "high").applyInArrow(
        compare_panel_pair, f"exchange string, {schema}"
    )


def _unpack_panels(exchange: str, batches: list[pa.RecordBatch]) -> dict[int, Block]:
    """Unpack series into one block per panel, writing directly to sorted positions to avoid an extra copy."""
    table = pa.Table.from_batches(batches)
    order = pc.sort_indices(
        table.select(["panel", "ticker"]),
        [("panel", "ascending"), ("ticker", "ascending")],
    )
    sorted_positions = np.argsort(order.to_numpy())
    width = (
        max(pc.max(pc.list_flatten(batch["slots"])).as_py() or 0 for batch in batches)
        + 1
    )
    values = np.empty((table.num_rows, width))
    for start, positions in iter_row_strips(sorted_positions):
        values[positions] = to_dense_matrix(table.slice(start, len(positions)), width)
    tickers = table["ticker"].take(order).combine_chunks()
    panels, sizes = np.unique(table["panel"].to_numpy(), return_counts=True)
    return {
        panel: Block(exchange, tickers[end - size : end], values[end - size : end])
        for panel, size, end in zip(
            panels.tolist(), sizes.tolist(), sizes.cumsum().tolist(), strict=True
        )
    }


def get_tile_tickers(left: Block, right: Block) -> pa.Array:
    """Return the distinct tickers of a tile, starting with those of ``left``."""
    return (
        left.tickers
        if left is right
        else pa.concat_arrays([left.tickers, right.tickers])
    )


def iter_subtiles(
    left: Block, right: Block
) -> Iterator[tuple[tuple[int, Block], tuple[int, Block]]]:
    """Split a tile into subtiles for memory-heavy work. Each side includes its offset in ``get_tile_tickers``."""

    def split_block(block: Block, offset: int) -> list[tuple[int, Block]]:
        return [
            (offset + i * SUBTILE_SIZE, subblock)
            for i, subblock in enumerate(block.cut(SUBTILE_SIZE))
        ]

    if left is right:
        return combinations_with_replacement(split_block(left, 0), 2)
    return product(split_block(left, 0), split_block(right, len(left.tickers)))


def explode_panel_pairs(series: DataFrame, panel_size: int = PANEL_SIZE) -> DataFrame:
    """Assign each series a ``panel`` and replicate it for every panel pair (``low``, ``high``) that includes it."""
    min_panels = least(sqrt(count("*") / MIN_PANEL_SIZE), lit(SPREAD_PANELS))
    num_panels = ceil(greatest(count("*") / panel_size, min_panels))
    # Small enough to broadcast: one row per exchange.
    panel_counts = broadcast(series.groupBy("exchange").agg(num_panels.alias("panels")))
    return (
        series.join(panel_counts, "exchange")
        .withColumn("panel", pmod(xxhash64("ticker"), "panels"))
        .withColumn("other", explode(sequence(lit(0), col("panels") - 1)))
        .withColumns(
            {"low": least("panel", "other"), "high": greatest("panel", "other")}
        )
        .drop("panels", "other")
    )


def iter_row_strips(matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(offset, rows)`` chunks sized to keep matrix products small. Always yields at least one chunk."""
    for start in range(0, max(len(matrix), 1), ROWS_PER_STRIP):
        yield start, matrix[start : start + ROWS_PER_STRIP]


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, excluding negative infinity.

    Ties are broken by the lower column index. ``scores`` is modified in place.
    """
    rows = [np.empty(0, int)]
    columns = [np.empty(0, int)]
    row_indices = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        best_columns = scores.argmax(axis=1)
        is_valid = scores[row_indices, best_columns] > -np.inf
        rows.append(row_indices[is_valid])
        columns.append(best_columns[is_valid])
        scores[row_indices, best_columns] = -np.inf
    return np.concatenate(rows), np.concatenate(columns)
