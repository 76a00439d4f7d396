"""Per-series window operations: moving averages and runs of consecutive equal values."""

import operator
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count_if, lag, lead

TICKER_KEY = ("ticker",)


def series_window(key: Sequence[str] = TICKER_KEY) -> WindowSpec:
    """Return a date-ordered window partitioned by ``key``. Windows with the same key share one shuffle and sort."""
    return Window.partitionBy(*key).orderBy("date")


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def lagged(column: str, offset: int, window: WindowSpec) -> Column:
    """Return ``column`` lagged by ``offset`` rows."""
    return lag(column, offset).over(window) if offset else col(column)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the sum of ``columns``, or null if any of them is null."""
    return reduce(operator.add, columns)


def with_trailing_means(
    df: DataFrame,
    mean_specs: Mapping[str, tuple[str, int]],
    key: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add a moving average over the last ``length`` rows for each ``name: (column, length)`` entry.

    The average is null until the series has ``length`` rows, and whenever its window contains a null.

    A sliding frame would re-sum the whole window for every row. Instead, short block sums are precomputed
    and each window combines a few of them, which takes about ``2 * sqrt(length)`` additions. Nothing is
    subtracted, so an outlier causes no floating-point error once it has left the window.
    """
    window = series_window(key)
    lengths_by_column = defaultdict(list)
    for column, length in mean_specs.values():
        if length < 1:
            raise ValueError(f"a window needs at least one row, not {length}")
        lengths_by_column[column].append(length)
    block_sizes = {
        column: _choose_block_size(lengths)
        for column, lengths in lengths_by_column.items()
    }
    block_sums = {
        f"_{column}_block": sum_columns(
            lagged(column, offset, window) for offset in range(size)
        )
        for column, size in block_sizes.items()
    }

    def build_mean(column: str, length: int) -> Column:
        size = block_sizes[column]
        covered_rows = length - length % size
        blocks = [
            lagged(f"_{column}_block", offset, window)
            for offset in range(0, covered_rows, size)
        ]
        remainder = [
            lagged(column, offset, window) for offset in range(covered_rows, length)
        ]
        return sum_columns(blocks + remainder) / length

    means_df = df.withColumns(block_sums).withColumns(
        {name: build_mean(*spec) for name, spec in mean_specs.items()}
    )
    return means_df.drop(*block_sums)


def _choose_block_size(lengths: Sequence[int]) -> int:
    """Return the block size that needs the fewest additions across all window ``lengths``."""

    def count_additions(size: int) -> int:
        return size + sum(length // size + length % size for length in lengths)

    return min(range(1, max(lengths) + 1), key=count_additions)


def with_run_numbers(df: DataFrame, column: str, order: str = "date") -> DataFrame:
    """Add ``run_no``, numbering each ticker's runs of consecutive equal ``column`` values (gaps and islands).

    ``is_last`` flags a ticker's last row. Grouping by ticker and ``run_no`` needs no further shuffle.
    """
    window = Window.partitionBy("ticker").orderBy(order)
    is_run_start = ~col(column).eqNullSafe(lag(column).over(window))
    flagged_df = df.withColumns(
        {"_starts_run": is_run_start, "is_last": lead(order).over(window).isNull()}
    )
    return flagged_df.withColumn(
        "run_no", count_if("_starts_run").over(expanding_window(window))
    ).drop("_starts_run")
