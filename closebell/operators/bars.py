"""Transform loaded bars into the price and return series used by all downstream analysis."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lag, lit, make_date

from closebell import schemas
from closebell.functions.numeric import nan_to_null
from closebell.operators.frames import conform_to_schema, keep_first_per_key
from closebell.operators.series import series_window


def deduplicate_loaded_bars(loaded_bars: DataFrame) -> DataFrame:
    """Keep the bar with the lowest ``bar_id`` per ticker and date, converting NaN to null."""
    return conform_to_schema(
        keep_first_per_key(loaded_bars, schemas.SERIES_KEY, ["bar_id"]), schemas.BARS
    )


def filter_to_universe(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep the rows whose ticker is in ``universe``.

    The universe grows with the data, so there is no broadcast hint: Spark picks the join strategy by measured size.
    """
    return df.join(universe.select("ticker"), "ticker", "left_semi").select(*df.columns)


def filter_to_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Keep the rows from the earliest through the latest of ``years``, using a predicate that can be pushed down."""
    start_date = make_date(lit(min(years)), lit(1), lit(1))
    end_date = make_date(lit(max(years)), lit(12), lit(31))
    return df.filter(col("date").between(start_date, end_date))


def effective_price() -> Column:
    """Return the price used by indicators: the adjusted close, falling back to the close."""
    return coalesce(nan_to_null(col("adjusted_close")), nan_to_null(col("close")))


def select_prices(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``ticker``, ``exchange``, ``date``, the effective price ``px`` and any ``extra_cols``."""
    return bars.select(
        "ticker", "exchange", "date", effective_price().alias("px"), *extra_cols
    )


def select_positive_prices(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Select only positive prices, which are safe to use in ratios."""
    return select_prices(bars, *extra_cols).filter(col("px") > 0)


def compute_daily_returns(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute ``daily_return`` between consecutive positive prices, dropping each ticker's first price."""
    price_ratio = col("px") / lag("px").over(series_window())
    returns = select_positive_prices(bars, *extra_cols).withColumn(
        "daily_return", price_ratio - 1
    )
    return returns.filter(col("daily_return").isNotNull())


def compute_daily_returns_for_year(
    bars: DataFrame, year: int, *extra_cols: str
) -> DataFrame:
    """Compute the daily returns in ``year``. The lookback for a ticker's previous price is unbounded."""
    return filter_to_years(
        compute_daily_returns(
            bars.filter(col("date") <= dt.date(year, 12, 31)), *extra_cols
        ),
        [year],
    )
