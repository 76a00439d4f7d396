"""Per-ticker AR(1) models of daily returns, to measure momentum or mean reversion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    lag,
    max_by,
    try_divide,
    var_samp,
)

from closebell.functions.numeric import MIN_VARIANCE, clip
from closebell.operators.bars import compute_daily_returns
from closebell.operators.series import series_window


def return_autoregression(
    bars: DataFrame, max_abs_return: float = 0.1, min_pairs: int = 60
) -> DataFrame:
    """Fit a least-squares AR(1) model to each ticker's returns and compute a one-step-ahead ``forecast``.

    A positive ``slope`` indicates momentum. Returns are clipped to ``max_abs_return`` to limit the effect of
    bad prints. All tickers are fitted in one aggregation that reuses the existing partitioning of the returns.
    """
    returns = compute_daily_returns(bars).withColumn(
        "y", clip(col("daily_return"), max_abs_return)
    )
    lagged_returns = returns.withColumn("x", lag("y").over(series_window())).filter(
        col("x").isNotNull()
    )
    slope = try_divide(covar_samp("x", "y"), var_samp("x"))
    intercept = avg("y") - slope * avg("x")
    fits = lagged_returns.groupBy("ticker").agg(
        count("*").alias("pairs"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        (intercept + slope * max_by("y", "date")).alias("forecast"),
        var_samp("x").alias("variance"),
    )
    return fits.filter(
        (col("pairs") >= min_pairs) & (col("variance") >= MIN_VARIANCE)
    ).drop("variance")
