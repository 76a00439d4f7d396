"""Backtests of the reported signals, with one portfolio per exchange and strategy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lag,
    last,
    lit,
    product,
    struct,
    when,
)

from closebell.analytics.market import MAX_MOVE
from closebell.functions.numeric import round_half_up
from closebell.operators.bars import select_prices
from closebell.operators.indicators import with_signals
from closebell.operators.series import series_window, expanding_window

# The (buy, sell) signal flags for each strategy.
STRATEGIES = {
    "crossover": ("bull_cross", "bear_cross"),
    "rsi": ("rsi_oversold", "rsi_overbought"),
}
# An order fills at the next price, so its first return comes two rows after the signal.
FILL_ROWS = 2


def portfolio_backtest(bars: DataFrame, max_move: float = MAX_MOVE) -> DataFrame:
    """Compute ``positions``, daily return, ``equity`` and ``drawdown`` per strategy, exchange and date.

    Positions are equally weighted, there are no transaction costs, and days without positions return zero.
    Absolute returns above ``max_move`` are excluded as bad prints. ``market_equity`` is the equity curve
    of a portfolio that holds every ticker.
    """
    window = series_window()
    fill_window = window.rowsBetween(Window.unboundedPreceding, -FILL_ROWS)
    position_flags = {
        name: last(when(col(buy), True).when(col(sell), False), ignorenulls=True).over(
            fill_window
        )
        for name, (buy, sell) in STRATEGIES.items()
    }
    returns = (
        with_signals(select_prices(bars))
        .filter(col("px") > 0)
        .withColumns(
            {"change": col("px") / lag("px").over(window) - 1, **position_flags}
        )
        .filter(round_half_up(F.abs("change")) <= max_move)
    )

    def aggregate_strategy(name: str) -> Column:
        avg_return = coalesce(avg(when(col(name), col("change"))), lit(0.0))
        return struct(
            lit(name).alias("strategy"),
            count_if(name).alias("positions"),
            avg_return.alias("earned"),
        )

    daily = returns.groupBy("exchange", "date").agg(
        avg("change").alias("market"),
        array(*map(aggregate_strategy, STRATEGIES)).alias("books"),
    )
    cumulative = expanding_window(series_window(["exchange", "strategy"]))
    equity = daily.select("*", inline("books")).withColumn(
        "equity", product(1 + col("earned")).over(cumulative)
    )
    return equity.select(
        "strategy",
        "exchange",
        "date",
        "positions",
        col("earned").alias("daily_return"),
        "equity",
        (
            1 - col("equity") / greatest(F.max("equity").over(cumulative), lit(1.0))
        ).alias("drawdown"),
        product(1 + col("market")).over(cumulative).alias("market_equity"),
    )
