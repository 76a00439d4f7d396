"""Cross-sectional statistics per exchange.

The data can be heavily skewed by exchange, so nothing here puts all of an exchange's rows in one window
partition. Rows are aggregated or pruned to the top k before the shuffle, or ranked across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    median,
    month,
    pmod,
    product,
    row_number,
    trunc,
    when,
    xxhash64,
    year,
)

from closebell.functions.numeric import exceeds, round_half_up
from closebell.operators.bars import (
    compute_daily_returns,
    select_positive_prices,
    select_prices,
)
from closebell.operators.frames import top_rows
from closebell.operators.indicators import with_signals
from closebell.operators.ranking import with_rank
from closebell.operators.series import series_window, expanding_window
from closebell.workspace import materialize

EXCHANGE_MONTH = ("exchange", "month_start")

# Absolute daily returns above this are treated as bad prints.
MAX_MOVE = 0.4


def market_breadth(bars: DataFrame) -> DataFrame:
    """Count advancers, decliners and signals per exchange and date, and add the advance-decline line."""
    px, prev_px = col("px"), col("px_before")
    signals = with_signals(
        select_prices(bars).withColumn("px_before", lag(px).over(series_window()))
    )
    daily_counts = signals.groupBy("exchange", "date").agg(
        count("*").alias("tickers"),
        count_if(exceeds(px, prev_px)).alias("advancers"),
        count_if(exceeds(prev_px, px)).alias("decliners"),
        count_if(exceeds(px, col("sma50"))).alias("above_sma50"),
        count_if("bull_cross").alias("bull_crosses"),
        count_if("bear_cross").alias("bear_crosses"),
        count_if("rsi_overbought").alias("overbought"),
        count_if("rsi_oversold").alias("oversold"),
    )
    net_advancers = col("advancers") - col("decliners")
    return daily_counts.withColumn(
        "ad_line",
        F.sum(net_advancers).over(expanding_window(series_window(["exchange"]))),
    )


def exchange_index(
    bars: DataFrame, max_move: float = MAX_MOVE, base: float = 100.0
) -> DataFrame:
    """Compute an equal-weighted index per exchange, excluding absolute returns above ``max_move`` as bad prints."""
    valid_returns = compute_daily_returns(bars).filter(
        round_half_up(F.abs("daily_return")) <= max_move
    )
    daily_means = valid_returns.groupBy("exchange", "date").agg(
        count("*").alias("members"), avg("daily_return").alias("mean_return")
    )
    growth = product(1 + col("mean_return")).over(
        expanding_window(series_window(["exchange"]))
    )
    return daily_means.withColumn("index_level", base * growth)


def top_movers(bars: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` gainers and losers per exchange and date, breaking ties by ascending ticker."""
    daily_return = col("daily_return")
    moves = compute_daily_returns(bars).filter(daily_return != 0)
    side = when(daily_return > 0, "gainer").otherwise("loser")
    scored = moves.withColumns(
        {"side": side, "score": round_half_up(F.abs(daily_return))}
    )
    group_keys = ["date", "exchange", "side"]
    ranked = top_rows(
        _prune_top_k_candidates(scored, group_keys, k),
        group_keys,
        [desc("score"), "ticker"],
        k,
    )
    return ranked.select(
        "exchange", "date", "side", "place", "ticker", "px", "daily_return"
    )


def _prune_top_k_candidates(
    rows: DataFrame, group_keys: list[str], k: int
) -> DataFrame:
    """Drop most rows whose ``score`` cannot be in their group's top ``k``, leaving fewer to sort.

    Tickers are hashed into buckets, and a row below the maximum scores of ``k`` buckets cannot qualify. The
    cutoffs are broadcast, as there is at most one per group regardless of the number of tickers.
    """
    bucket = pmod(xxhash64("ticker"), lit(3 * max(k, 1)))
    bucket_maxima = rows.groupBy(*group_keys, bucket).agg(
        F.max("score").alias("cutoff")
    )
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(desc("cutoff")))
    cutoffs = bucket_maxima.select(*group_keys, "cutoff", rank.alias("place")).filter(
        col("place") == k
    )
    below_cutoff = (col("score") < col("cutoff")).eqNullSafe(True)
    return (
        rows.join(broadcast(cutoffs), group_keys, "left")
        .filter(~below_cutoff)
        .select(*rows.columns)
    )


def momentum_deciles(bars: DataFrame, months: int = 6) -> DataFrame:
    """Assign each ticker a monthly decile by its trailing return over ``months``, and add the next month's return."""
    month_start = trunc("date", "month")
    is_last_in_month = ~month_start.eqNullSafe(lead(month_start).over(series_window()))
    monthly = (
        select_positive_prices(bars)
        .withColumn("ends_month", is_last_in_month)
        .filter("ends_month")
    )

    month_window = Window.partitionBy("ticker").orderBy(
        year("date") * 12 + month("date")
    )
    lookback_px = F.max("px").over(month_window.rangeBetween(-months, -months))
    next_px = F.max("px").over(month_window.rangeBetween(1, 1))
    momentum = monthly.select(
        "ticker",
        month_start.alias("month_start"),
        "exchange",
        (col("px") / lookback_px - 1).alias("momentum"),
        (next_px / col("px") - 1).alias("next_return"),
    ).filter(col("momentum").isNotNull())

    ranked = with_rank(
        materialize(momentum),
        [round_half_up(col("momentum")), "ticker"],
        EXCHANGE_MONTH,
    )
    decile = expr("int(10 * (position - 1) div group_size + 1)").alias("decile")
    return ranked.select(
        "ticker", "month_start", "exchange", "momentum", decile, "next_return"
    )


def liquid_universe(
    bars: DataFrame,
    universe: DataFrame,
    excluded: Sequence[str] = (),
    turnover_share: float = 0.8,
) -> DataFrame:
    """Propose a monthly watch list by flagging the most traded tickers that cover ``turnover_share`` of turnover.

    ``excluded`` lists non-tradable tickers, such as indices.
    """
    tradable = bars.filter(
        (col("close") > 0) & (col("volume") >= 0) & ~col("ticker").isin(list(excluded))
    )
    # Partial aggregation of a median buffers the values and saves nothing, so shuffle the raw rows instead.
    medians = (
        tradable.repartition("ticker")
        .groupBy("exchange", trunc("date", "month").alias("month_start"), "ticker")
        .agg(median(col("close") * col("volume")).alias("median_turnover"))
        .filter(col("median_turnover") > 0)
    )
    flagged = medians.join(
        universe.select("ticker", lit(True).alias("listed")), "ticker", "left"
    )
    order = [round_half_up(col("median_turnover"), 4).desc(), "ticker"]
    ranked = with_rank(
        materialize(flagged), order, EXCHANGE_MONTH, weight="median_turnover"
    )
    share_before = col("weight_before") / col("group_weight")
    return ranked.select(
        *medians.columns,
        col("position").cast("int").alias("place"),
        share_before.alias("share_before"),
        (share_before < turnover_share).alias("selected"),
        col("listed").isNotNull().alias("listed"),
    )
