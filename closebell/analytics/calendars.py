"""Calendar-based resampling, forward filling, gap detection and freshness checks.

``trading_days`` has one row per exchange and session, regardless of the number of tickers. It is always
broadcast, which also avoids join skew from the largest exchange.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    element_at,
    explode,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from closebell.operators.bars import select_prices
from closebell.operators.reports import freshness_status
from closebell.operators.series import series_window

GRAINS = ("week", "month")
LISTING_KEY = ("ticker", "exchange")


def period_bars(bars: DataFrame) -> DataFrame:
    """Resample to weekly (Monday start) and monthly bars, ignoring nulls and including incomplete periods."""

    def date_if_not_null(column: str) -> Column:
        return when(col(column).isNotNull(), col("date"))

    periods = [
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("period_start"))
        for grain in GRAINS
    ]
    # Repartition before exploding to one row per grain, so the aggregation needs no further shuffle.
    exploded = bars.repartition("ticker").select("*", inline(array(*periods)))
    return exploded.groupBy("ticker", "grain", "period_start").agg(
        min_by("open", date_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", date_if_not_null("close")).alias("close"),
        max_by("adjusted_close", date_if_not_null("adjusted_close")).alias(
            "adjusted_close"
        ),
        F.sum("volume").alias("volume"),
        count("*").alias("bar_count"),
        F.max("date").alias("last_date"),
    )


def aligned_prices(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Forward-fill prices to every session between a ticker's first and last price.

    Each price is exploded over the days until the next one, which emulates an as-of join.
    """
    last_day = coalesce(
        date_sub(lead("date").over(series_window(LISTING_KEY)), 1), "date"
    )
    spans = (
        select_prices(bars)
        .filter(col("px").isNotNull())
        .withColumns({"source_date": col("date"), "until": last_day})
    )
    days = spans.withColumn("date", explode(sequence("source_date", "until")))
    sessions = days.join(broadcast(trading_days), ["exchange", "date"], "left_semi")
    is_forward_filled = (col("source_date") < col("date")).alias("carried")
    return sessions.select(
        "exchange", "ticker", "date", "px", "source_date", is_forward_filled
    )


def missing_sessions(
    loaded_bars: DataFrame, trading_days: DataFrame, run_date: dt.date
) -> DataFrame:
    """Find runs of consecutive sessions with no bar, between each ticker's first bar and the run date."""
    stored = loaded_bars.groupBy(*LISTING_KEY).agg(
        collect_set("date").alias("dates"), F.min("date").alias("first_bar")
    )
    calendar = _get_sessions_before(trading_days, run_date)
    missing = (
        stored.join(broadcast(calendar), "exchange")
        .select(
            *LISTING_KEY,
            "first_bar",
            explode(array_except("sessions", "dates")).alias("date")
        )
        .filter(col("date") > col("first_bar"))
    )
    session_index = calendar.select(
        "exchange", posexplode(reverse("sessions")).alias("sessions_left", "date")
    )
    # Gaps and islands: sessions_left falls by one as the row number rises, so the sum is constant within a run.
    gap_id = col("sessions_left") + row_number().over(series_window(LISTING_KEY))
    gaps = missing.join(broadcast(session_index), ["exchange", "date"]).withColumn(
        "gap", gap_id
    )
    return (
        gaps.groupBy("exchange", "ticker", "gap")
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            count("*").alias("sessions"),
            (F.min("sessions_left") == 0).alias("open_ended"),
        )
        .drop("gap")
    )


def calendar_health(
    manifests: DataFrame, trading_days: DataFrame, run_date: dt.date
) -> DataFrame:
    """Measure each ticker's freshness in exchange sessions, so non-trading days do not make it stale."""
    max_date = col("max_date")
    expected_date = element_at("sessions", -1)
    sessions_behind = size(F.filter("sessions", lambda session: session > max_date))
    freshness = manifests.join(
        broadcast(_get_sessions_before(trading_days, run_date)), "exchange", "left"
    ).select(
        "ticker",
        "exchange",
        max_date,
        expected_date.alias("expected_date"),
        when(max_date.isNotNull() & expected_date.isNotNull(), sessions_behind)
        .cast("long")
        .alias("sessions_behind"),
    )
    no_calendar = max_date.isNotNull() & col("expected_date").isNull()
    status = when(no_calendar, "no-calendar").otherwise(
        freshness_status(col("sessions_behind"))
    )
    return freshness.withColumn("status", status)


def _get_sessions_before(trading_days: DataFrame, run_date: dt.date) -> DataFrame:
    """Return one row per exchange with a sorted array of its ``sessions`` before the run date."""
    past_sessions = trading_days.filter(col("date") < run_date)
    return past_sessions.groupBy("exchange").agg(
        sort_array(collect_set("date")).alias("sessions")
    )
