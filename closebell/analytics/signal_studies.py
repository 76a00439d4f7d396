"""Performance analysis of the reported signals: episodes, forward returns and simulated trades."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lag,
    last,
    lead,
    lit,
    log,
    min_by,
    size,
    struct,
    trunc,
    unix_date,
    when,
)

from closebell import schemas
from closebell.functions.labels import true_labels
from closebell.functions.numeric import exceeds
from closebell.operators.bars import select_positive_prices, select_prices
from closebell.operators.indicators import (
    with_crossovers,
    with_rsi,
    with_signals,
    with_sma,
)
from closebell.operators.ranking import compute_exact_medians
from closebell.operators.series import (
    series_window,
    expanding_window,
    with_run_numbers,
    with_trailing_means,
)
from closebell.workspace import materialize

HORIZONS = (1, 5, 20)


def _active_flag_names(**extra_flags: Column) -> Column:
    """Return the names of the signal flags and ``extra_flags`` that are true for a row."""
    return true_labels({flag: col(flag) for flag in schemas.SIGNAL_FLAGS} | extra_flags)


def rsi_episodes(bars: DataFrame) -> DataFrame:
    """Return each run of consecutive overbought or oversold rows, with its length and most extreme RSI."""
    zone = when(col("rsi_overbought"), "overbought").when(
        col("rsi_oversold"), "oversold"
    )
    labelled = with_rsi(select_prices(bars)).select(
        "ticker", "date", "rsi14", zone.alias("zone")
    )
    episodes = (
        with_run_numbers(labelled, "zone")
        .filter(col("zone").isNotNull())
        .groupBy("ticker", "run_no", "zone")
    )
    return episodes.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("bar_count"),
        when(col("zone") == "overbought", F.max("rsi14"))
        .otherwise(F.min("rsi14"))
        .alias("extreme_rsi"),
        bool_or("is_last").alias("ongoing"),
    ).select(
        "ticker",
        "start_date",
        "end_date",
        "zone",
        "bar_count",
        "extreme_rsi",
        "ongoing",
    )


def signal_forward_returns(
    bars: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Summarise forward returns per exchange, signal and horizon (in rows), with ``all`` bars as a baseline."""
    events = _explode_signal_events(
        materialize(_compute_forward_returns(bars, horizons).drop("date")), horizons
    )
    group_cols = ["exchange", "signal_name", "horizon"]
    return (
        _aggregate_events(events, group_cols)
        .join(compute_exact_medians(events, group_cols, "change"), group_cols)
        .select(
            *group_cols,
            "events",
            "mean_return",
            col("median").alias("median_return"),
            "share_up",
        )
    )


def signals_by_regime(
    bars: DataFrame, regimes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Summarise each signal's forward returns by the exchange's estimated regime on the signal date.

    ``regimes`` has one ``live_probability`` of turbulence per exchange and date, so it is small enough to broadcast.
    """
    regime = (
        when(col("live_probability") > 0.5, "turbulent")
        .otherwise("calm")
        .alias("regime")
    )
    labelled = _compute_forward_returns(bars, horizons).join(
        broadcast(regimes.select("exchange", "date", regime)), ["exchange", "date"]
    )
    return _aggregate_events(
        _explode_signal_events(labelled, horizons),
        ["exchange", "regime", "signal_name", "horizon"],
    )


def _compute_forward_returns(bars: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute each bar's signal flags and forward returns. A return is null unless both prices are positive."""
    valid_px = when(col("px") > 0, col("px"))
    returns = [
        (lead(valid_px, h).over(series_window()) / valid_px - 1).alias(f"after_{h}")
        for h in horizons
    ]
    return with_signals(select_prices(bars)).select(
        "exchange", "date", *schemas.SIGNAL_FLAGS, *returns
    )


def _explode_signal_events(
    forward_returns: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Explode to one row per bar, ``signal_name`` and ``horizon``, dropping rows with a null ``change``."""
    by_horizon = [
        struct(lit(h).alias("horizon"), col(f"after_{h}").alias("change"))
        for h in horizons
    ]
    exploded = forward_returns.withColumn(
        "signal_name", explode(_active_flag_names(all=lit(True)))
    )
    return exploded.select("*", inline(array(*by_horizon))).filter(
        col("change").isNotNull()
    )


def _aggregate_events(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return events.groupBy(*group_cols).agg(
        count("*").alias("events"),
        avg("change").alias("mean_return"),
        avg(exceeds(col("change"), 0).cast("double")).alias("share_up"),
    )


def crossover_trades(bars: DataFrame) -> DataFrame:
    """Simulate trades that buy on a bull cross and sell on the next bear cross, without transaction costs."""
    window = series_window()
    target_position = when(col("bull_cross"), True).when(col("bear_cross"), False)
    was_held = last(target_position, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_entry = col("bull_cross") & ~col("held")
    is_exit = col("bear_cross")
    trade_bars = (
        with_crossovers(select_prices(bars))
        .filter(col("px") > 0)
        .withColumn("held", coalesce(was_held, lit(False)))
        .filter(col("held") | is_entry)
        .withColumn("trade_no", count_if(is_entry).over(expanding_window(window)))
    )
    entry_px = min_by("px", "date")
    exit_px = F.max(when(is_exit, col("px")))
    trades = trade_bars.groupBy("ticker", "trade_no").agg(
        F.min("date").alias("entry_date"),
        entry_px.alias("entry_px"),
        F.max(when(is_exit, col("date"))).alias("exit_date"),
        exit_px.alias("exit_px"),
        (exit_px / entry_px - 1).alias("trade_return"),
        (F.min("px") / entry_px - 1).alias("worst_return"),
    )
    return trades.drop("trade_no")


def crossover_sweep(
    bars: DataFrame,
    fast_lengths: Sequence[int] = (5, 10, 20),
    slow_lengths: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Backtest a long position while the fast SMA is above the slow SMA, per ticker and pair of lengths.

    All pairs are computed as columns in a single pass and exploded into rows only after aggregation.
    """
    length_pairs = list(product(fast_lengths, slow_lengths))
    window = series_window()
    long_flags = array(
        *[exceeds(col(f"sma{fast}"), col(f"sma{slow}")) for fast, slow in length_pairs]
    )
    daily = (
        with_sma(select_positive_prices(bars), [*fast_lengths, *slow_lengths])
        .select("ticker", "date", "px", long_flags.alias("longs"))
        .withColumns(
            {
                "longs_before": lag("longs").over(window),
                "log_return": log(col("px") / lag("px").over(window)),
            }
        )
    )

    def aggregate_pair(index: int, fast: int, slow: int) -> Column:
        is_held = coalesce(col("longs_before")[index], lit(False))
        return struct(
            lit(fast).alias("fast"),
            lit(slow).alias("slow"),
            count_if(col("longs")[index] & ~is_held).alias("entries"),
            count_if(is_held).alias("bars_held"),
            F.sum(when(is_held, col("log_return")).otherwise(0.0)).alias("log_return"),
        )

    results = array(
        *[aggregate_pair(index, *pair) for index, pair in enumerate(length_pairs)]
    )
    return (
        daily.groupBy("ticker")
        .agg(results.alias("results"))
        .select("ticker", inline("results"))
    )


def weekly_trend_signals(bars: DataFrame, weeks: int = 10) -> DataFrame:
    """Return each daily signal with the ticker's weekly trend as of the latest earlier week with a price.

    Weekly closes stay in the same DataFrame as the daily rows, so the as-of lookup uses a window instead of a join.
    """
    week = col("week_start")
    next_priced_week = expr(
        "lead(priced_week) IGNORE NULLS OVER (PARTITION BY ticker ORDER BY date)"
    )
    daily = (
        with_signals(select_prices(bars))
        .select(
            "ticker",
            "date",
            "px",
            trunc("date", "week").alias("week_start"),
            _active_flag_names().alias("signals"),
        )
        .withColumn("priced_week", when(col("px").isNotNull(), week))
        .withColumn(
            "closes_week", col("px").isNotNull() & ~week.eqNullSafe(next_priced_week)
        )
        .filter(col("closes_week") | (size("signals") > 0))
    )
    sma_col = f"week_sma{weeks}"
    averaged = with_trailing_means(
        daily, {sma_col: ("px", weeks)}, key=("ticker", "closes_week")
    )
    weekly_trend = when(
        col("closes_week"), struct(week, col("px").alias("week_px"), sma_col)
    )
    earlier_weeks = (
        Window.partitionBy("ticker")
        .orderBy(unix_date(week))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        averaged.withColumn(
            "trend", last(weekly_trend, ignorenulls=True).over(earlier_weeks)
        )
        .select("ticker", "date", explode("signals").alias("signal_name"), "trend.*")
        .withColumn("uptrend", exceeds(col("week_px"), col(sma_col)))
    )
