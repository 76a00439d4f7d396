"""Per-ticker risk metrics."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    least,
    log,
    max_by,
    min_by,
    sqrt,
    stddev_samp,
    when,
    year,
)

from closebell.functions.numeric import MIN_VARIANCE, at_most, clip, exceeds
from closebell.operators.bars import select_positive_prices
from closebell.operators.series import (
    series_window,
    expanding_window,
    with_trailing_means,
)

SESSIONS_PER_YEAR = 252


def risk_summary(bars: DataFrame) -> DataFrame:
    """Compute total return, annualised volatility and maximum drawdown per ticker and calendar year."""
    key = ("ticker", "year")
    px = col("px")
    drawdown = col("drawdown")
    max_drawdown = col("deepest")
    daily = (
        select_positive_prices(bars)
        .withColumn("year", year("date"))
        .withColumns(
            {
                "log_return": log(px / lag(px).over(series_window(key))),
                "drawdown": 1
                - px / F.max(px).over(expanding_window(series_window(key))),
            }
        )
        .withColumn("deepest", F.max(drawdown).over(Window.partitionBy(*key)))
    )
    return daily.groupBy(*key).agg(
        count("*").alias("bar_count"),
        (max_by(px, "date") / min_by(px, "date") - 1).alias("total_return"),
        (stddev_samp("log_return") * math.sqrt(SESSIONS_PER_YEAR)).alias("volatility"),
        F.max(drawdown).alias("max_drawdown"),
        F.min(
            when(
                exceeds(max_drawdown, 0) & at_most(max_drawdown, drawdown), col("date")
            )
        ).alias("trough_date"),
    )


def benchmark_beta(bars: DataFrame, benchmark: str, length: int = 60) -> DataFrame:
    """Compute every other ticker's rolling beta and correlation against ``benchmark`` on their common dates."""
    prices = select_positive_prices(bars)
    # Safe to broadcast: a single series has one row per date, so its size is bounded by the calendar.
    index = broadcast(
        prices.filter(col("ticker") == benchmark).select(
            "date", col("px").alias("index_px")
        )
    )
    joined = prices.filter(col("ticker") != benchmark).join(index, "date")

    def compute_return(column: str) -> Column:
        return col(column) / lag(column).over(series_window()) - 1

    x, y = col("x"), col("y")
    returns = joined.select(
        "ticker",
        "date",
        compute_return("index_px").alias("x"),
        compute_return("px").alias("y"),
    )
    terms = returns.withColumns({"xx": x * x, "xy": x * y, "yy": y * y})
    means = with_trailing_means(
        terms, {f"mean_{term}": (term, length) for term in ("x", "y", "xx", "xy", "yy")}
    )

    def covariance(a: str, b: str) -> Column:
        return (col(f"mean_{a}{b}") - col(f"mean_{a}") * col(f"mean_{b}")) * (
            length / (length - 1)
        )

    index_variance = covariance("x", "x")
    ticker_variance = covariance("y", "y")
    cov_xy = covariance("x", "y")
    both_have_variance = least(index_variance, ticker_variance) >= MIN_VARIANCE
    return means.filter(col("mean_x").isNotNull()).select(
        "ticker",
        "date",
        when(index_variance >= MIN_VARIANCE, cov_xy / index_variance).alias("beta"),
        when(
            both_have_variance,
            clip(cov_xy / sqrt(index_variance * ticker_variance), 1.0),
        ).alias("correlation"),
    )
