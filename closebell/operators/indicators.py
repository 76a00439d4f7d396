"""Technical indicators and signal flags over a price column ``px``.

Every function adds columns to series identified by ``key`` and ordered by ``date``. Windows count
rows, not days. However many are chained, they share one shuffle and one sort.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from closebell.functions.numeric import TOLERANCE, at_most, exceeds
from closebell.operators.recurrences import Smoother, span_alpha, with_recursive_means
from closebell.operators.series import (
    TICKER_KEY,
    series_window,
    expanding_window,
    with_trailing_means,
)

# The window lengths, spans and thresholds of the stored features.
FAST_SMA = 20
SLOW_SMA = 50
EMA_SPAN = 20
RSI_LENGTH = 14
MACD_SPANS = (12, 26, 9)
OVERBOUGHT = 70.0
OVERSOLD = 30.0

MACD_COLUMNS = ("macd", "macd_signal", "macd_hist")
EXPONENTIAL_COLUMNS = (f"ema{EMA_SPAN}", *MACD_COLUMNS)
BREAKOUT_MARGIN = 1e-6


def with_sma(
    prices: DataFrame,
    lengths: Sequence[int] = (FAST_SMA, SLOW_SMA),
    key: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add a simple moving average ``sma<n>`` per length; null unless the window is full of prices."""
    return with_trailing_means(
        prices, {f"sma{length}": ("px", length) for length in lengths}, key
    )


def with_crossovers(
    prices: DataFrame,
    fast: int = FAST_SMA,
    slow: int = SLOW_SMA,
    key: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add both averages and ``bull_cross`` or ``bear_cross`` where the fast one passes the slow one.

    Equal averages arm a cross but do not fire it. The flags are never null.
    """
    lead = col(f"sma{fast}") - col(f"sma{slow}")
    lead_before = col("_lead_before")
    crosses = {
        "bull_cross": exceeds(lead, 0) & at_most(lead_before, 0),
        "bear_cross": exceeds(0, lead) & at_most(0, lead_before),
    }
    averaged = with_sma(prices, (fast, slow), key).withColumn(
        "_lead_before", lag(lead).over(series_window(key))
    )
    return averaged.withColumns(crosses).drop("_lead_before")


def with_gain_loss(prices: DataFrame, key: Sequence[str] = TICKER_KEY) -> DataFrame:
    """Split the change from the previous row into ``gain`` and ``loss``; both are 0 if it is unknown."""
    change = col("_change")
    return (
        prices.withColumn("_change", col("px") - lag("px").over(series_window(key)))
        .withColumn("gain", when(change > 0, change).otherwise(0.0))
        .withColumn("loss", when(change < 0, -change).otherwise(0.0))
        .drop("_change")
    )


def build_rsi_flags(
    rsi: Column,
    overbought: float = OVERBOUGHT,
    oversold: float = OVERSOLD,
    tolerance: float = TOLERANCE,
) -> dict[str, Column]:
    """The overbought and oversold flags by name. Both limits are strict, and null gives false."""
    return {
        "rsi_overbought": exceeds(rsi, overbought, tolerance),
        "rsi_oversold": exceeds(oversold, rsi, tolerance),
    }


def with_rsi(
    prices: DataFrame,
    length: int = RSI_LENGTH,
    overbought: float = OVERBOUGHT,
    oversold: float = OVERSOLD,
    key: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add ``gain``, ``loss``, the simple-mean relative strength index ``rsi<n>`` and its two flags.

    The index is null where the window holds no loss, so a series that only rises is never overbought.
    """
    means = {"_mean_gain": ("gain", length), "_mean_loss": ("loss", length)}
    name = f"rsi{length}"
    return (
        with_trailing_means(with_gain_loss(prices, key), means, key)
        .withColumn(name, 100 - 100 / (1 + try_divide("_mean_gain", "_mean_loss")))
        .withColumns(build_rsi_flags(col(name), overbought, oversold))
        .drop(*means)
    )


def with_signals(prices: DataFrame, key: Sequence[str] = TICKER_KEY) -> DataFrame:
    """Add ``sma20``, ``sma50``, ``rsi14`` and the four signal flags, without leaving the JVM."""
    return with_crossovers(with_rsi(prices, key=key).drop("gain", "loss"), key=key)


def with_ema(
    prices: DataFrame, span: int = EMA_SPAN, key: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add the exponential moving average ``ema<span>``, which starts at the first price."""
    return with_recursive_means(
        prices,
        key,
        ["px"],
        [f"ema{span}"],
        lambda smooth, px: [smooth(px, span_alpha(span))],
    )


def compute_macd_lines(
    smooth: Smoother, px: np.ndarray, spans: Sequence[int] = MACD_SPANS
) -> list[np.ndarray]:
    """The MACD line, its signal line and their difference, for a fast, a slow and a signal span."""
    fast_alpha, slow_alpha, signal_alpha = map(span_alpha, spans)
    spread = smooth(px, fast_alpha) - smooth(px, slow_alpha)
    trigger = smooth(spread, signal_alpha)
    return [spread, trigger, spread - trigger]


def with_macd(
    prices: DataFrame,
    spans: Sequence[int] = MACD_SPANS,
    key: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add ``macd``, ``macd_signal`` and ``macd_hist``. All three are 0 on the first price."""
    return with_recursive_means(
        prices,
        key,
        ["px"],
        MACD_COLUMNS,
        lambda smooth, px: compute_macd_lines(smooth, px, spans),
    )


def exponential_features(smooth: Smoother, px: np.ndarray) -> list[np.ndarray]:
    """The values of ``EXPONENTIAL_COLUMNS``."""
    return [smooth(px, span_alpha(EMA_SPAN)), *compute_macd_lines(smooth, px)]


def with_features(prices: DataFrame, key: Sequence[str] = TICKER_KEY) -> DataFrame:
    """Add every stored indicator and flag. The four recursive means share one pass through Python."""
    return with_recursive_means(
        with_signals(prices, key),
        key,
        ["px"],
        EXPONENTIAL_COLUMNS,
        exponential_features,
    )


def with_smoothed_rsi(
    prices: DataFrame, length: int = RSI_LENGTH, key: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add Wilder's RSI as ``smoothed_rsi<n>``, with ``avg_gain`` and ``avg_loss``, to the priced rows.

    Both averages start as the simple mean of the first ``length`` changes and are recursive from then on.
    """
    series = series_window(key)
    changes_seen = row_number().over(series) - 1

    def seeded(column: str) -> Column:
        first_mean = F.sum(column).over(expanding_window(series)) / length
        return when(changes_seen == length, first_mean).when(
            changes_seen > length, col(column)
        )

    moves = with_gain_loss(prices.filter(col("px").isNotNull()), key)
    averaged = with_recursive_means(
        moves.withColumns({"gain": seeded("gain"), "loss": seeded("loss")}),
        key,
        ["gain", "loss"],
        ["avg_gain", "avg_loss"],
        lambda smooth, *sides: [smooth(side, 1 / length) for side in sides],
    )
    gain_share = try_divide("avg_gain", col("avg_gain") + col("avg_loss"))
    return averaged.withColumn(f"smoothed_rsi{length}", 100 * gain_share).drop(
        "gain", "loss"
    )


def with_bands(
    prices: DataFrame,
    length: int = FAST_SMA,
    deviations: float = 2.0,
    key: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add Bollinger bands and ``breakout``: 1 above ``upper_band``, -1 below ``lower_band``, else 0."""
    spread = deviations * stddev_pop("px").over(
        series_window(key).rowsBetween(1 - length, 0)
    )
    px = col("px")
    upper = col("upper_band")
    lower = col("lower_band")
    breakout = (
        when(exceeds(px, upper, BREAKOUT_MARGIN), 1)
        .when(exceeds(lower, px, BREAKOUT_MARGIN), -1)
        .otherwise(0)
    )
    return (
        with_trailing_means(
            prices.withColumn("_spread", spread), {"_middle": ("px", length)}, key
        )
        .withColumn("upper_band", col("_middle") + col("_spread"))
        .withColumn("lower_band", col("_middle") - col("_spread"))
        .withColumn("breakout", breakout)
        .drop("_middle", "_spread")
    )


def with_average_true_range(
    bars: DataFrame, length: int = 14, key: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add ``atr<n>``, the simple mean of the true range of unadjusted ``high``, ``low`` and ``close``."""
    high = col("high")
    low = col("low")
    close_before = lag("close").over(series_window(key))
    widest = greatest(high - low, F.abs(high - close_before), F.abs(low - close_before))
    ranged = bars.withColumn(
        "_true_range", when(high.isNotNull() & low.isNotNull(), widest)
    )
    return with_trailing_means(
        ranged, {f"atr{length}": ("_true_range", length)}, key
    ).drop("_true_range")
