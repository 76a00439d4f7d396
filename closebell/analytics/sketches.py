"""Approximate aggregations using fixed-size sketches, where exact results would require a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_format,
    expr,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from closebell.operators.bars import compute_daily_returns
from closebell.operators.frames import union_by_name, with_merge_group

TAIL_PROBABILITIES = (0.01, 0.05, 0.5, 0.95, 0.99)
# An activity sketch is exact up to 2 ** 14 tickers and has a standard error of 0.8% above that.
SKETCH_LOG2_SIZE = 14
TOTAL_LABEL = "ALL"


def return_quantiles(
    bars: DataFrame,
    probabilities: Sequence[float] = TAIL_PROBABILITIES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate daily return quantiles per exchange and month, with a relative rank error of at most ``rank_error``."""
    estimates = percentile_approx(
        "daily_return", list(probabilities), int(1 / rank_error)
    )
    by_month = compute_daily_returns(bars).groupBy(
        "exchange", trunc("date", "month").alias("month_start")
    )
    aggregated = by_month.agg(
        count("*").alias("return_count"), estimates.alias("estimate")
    )
    quantiles = arrays_zip(lit(list(probabilities)).alias("probability"), "estimate")
    return aggregated.select(
        "exchange", "month_start", "return_count", inline(quantiles)
    ).select("exchange", "month_start", "probability", "return_count", "estimate")


def activity_sketches(loaded_bars: DataFrame) -> DataFrame:
    """Count bars with positive volume and build a ``sketch`` of their tickers, per exchange and month.

    A theta sketch keeps the smallest hashes, so it is unaffected by duplicates and row order.
    """
    traded = with_merge_group(loaded_bars.filter(col("volume") > 0))
    partial_sketches = traded.groupBy(
        "exchange", trunc("date", "month").alias("month"), "merge_group"
    ).agg(
        count("*").alias("bar_rows"),
        theta_sketch_agg("ticker", SKETCH_LOG2_SIZE).alias("sketch"),
    )
    return _merge_sketches(
        partial_sketches.groupBy(
            "exchange", date_format("month", "yyyy-MM").alias("month")
        )
    )


def store_activity(loaded_bars: DataFrame, path: str) -> DataFrame:
    """Write the activity sketches as a new table and return it. Any rollup can be computed from this table alone."""
    sketches = activity_sketches(loaded_bars)
    sketches.write.parquet(path)
    return loaded_bars.sparkSession.read.schema(sketches.schema).parquet(path)


def active_tickers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active tickers per exchange and month, including subtotals and the grand total."""
    totals = _merge_sketches(sketches.cube("exchange", "month")).fillna(
        TOTAL_LABEL, ["exchange", "month"]
    )
    return totals.withColumn("active_tickers", theta_sketch_estimate("sketch")).drop(
        "sketch"
    )


def heavy_hitter_tickers(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every ticker with more than ``share`` of all rows, and none with less than half that share.

    Each task keeps a frequent-items sketch with an error below a tenth of ``share``, and only those
    sketches are merged. The filter threshold is midway between the two bounds.
    """
    top_k = int(2 / share)
    max_items_tracked = int(40 / share)
    partial_sketches = (
        with_merge_group(df)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(ticker, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant key so that empty input produces no rows instead of an empty sketch.
    summary = partial_sketches.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    counts = summary.select(
        inline("top").alias("ticker", "estimated_rows"), "total_rows"
    )
    return counts.filter(col("estimated_rows") > 0.75 * share * col("total_rows"))


def heavy_hitter_tickers_by_source(**sources: DataFrame) -> DataFrame:
    """Union the heavy-hitter tickers of several tables, with each table's name in a ``source`` column."""
    return union_by_name(
        heavy_hitter_tickers(df).select(lit(name).alias("source"), "*")
        for name, df in sources.items()
    )


def _merge_sketches(sketches: GroupedData) -> DataFrame:
    return sketches.agg(
        F.sum("bar_rows").alias("bar_rows"),
        theta_union_agg("sketch", SKETCH_LOG2_SIZE).alias("sketch"),
    )
