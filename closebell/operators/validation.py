"""Data quality checks for stored bars and their manifest cursors."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
)

from closebell import schemas
from closebell.functions.labels import true_labels
from closebell.operators.date_sets import build_date_bitmaps
from closebell.operators.frames import conform_to_schema


def with_rule_violations(loaded_bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Add ``rules``, the names of the rules each bar violates. Comparisons with null are not violations."""
    bars = conform_to_schema(loaded_bars, schemas.LOADED_BARS)
    # Join on the unique id rather than ticker and date to avoid skew from heavily duplicated bars.
    first_loads = bars.groupBy(*schemas.SERIES_KEY).agg(F.min("bar_id").alias("bar_id"))
    # Broadcast the calendar: it has one row per exchange and day, regardless of the number of tickers.
    sessions = broadcast(trading_days.distinct().withColumn("is_session", lit(True)))
    flagged_df = bars.join(sessions, ["exchange", "date"], "left").join(
        first_loads.select("bar_id", lit(True).alias("is_first")), "bar_id", "left"
    )
    high, low = col("high"), col("low")
    rules = {
        "no_price": col("close").isNull() & col("adjusted_close").isNull(),
        "non_positive_price": least(*schemas.PRICE_COLUMNS) <= 0,
        "high_below_low": high < low,
        "outside_range": (high >= low)
        & ((least("open", "close") < low) | (greatest("open", "close") > high)),
        "negative_volume": col("volume") < 0,
        "closed_day": col("is_session").isNull(),
        "repeated_date": col("is_first").isNull(),
    }
    return flagged_df.select(*bars.columns, true_labels(rules).alias("rules"))


def find_cursor_mismatches(manifests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return tickers whose cursor differs from their last stored date, with the ``issue`` and stored bar stats.

    A cursor that is ``ahead`` makes ingest skip days permanently; one that is ``behind`` or ``missing``
    makes it refetch days. ``bars`` may contain duplicates.
    """
    cursors = manifests.select(
        "ticker", "state", "exchange", col("max_date").alias("cursor_date")
    )
    monthly_stats = (
        build_date_bitmaps(bars, "exchange")
        .groupBy("ticker", "month")
        .agg(
            bit_or("days").alias("days"),
            F.min("first_date").alias("first_date"),
            F.max(struct("last_date", "exchange")).alias("last_bar"),
        )
    )
    ticker_stats = monthly_stats.groupBy("ticker").agg(
        F.sum(bit_count("days")).alias("stored_dates"),
        F.min("first_date").alias("first_stored"),
        F.max("last_bar").alias("last_bar"),
    )
    cursor = col("cursor_date")
    last_stored = col("last_bar.last_date")
    issue = (
        when(col("state").isNull(), "missing")
        .when(cursor.isNull(), "no_cursor")
        .when(last_stored.isNull(), "no_bars")
        .when(cursor < last_stored, "behind")
        .otherwise("ahead")
    )
    mismatches = cursors.join(ticker_stats, "ticker", "full").filter(
        ~cursor.eqNullSafe(last_stored)
    )
    return mismatches.select(
        "ticker",
        issue.alias("issue"),
        cursor,
        last_stored.alias("last_stored"),
        datediff(cursor, last_stored).alias("days_off"),
        coalesce("last_bar.exchange", "exchange").alias("exchange"),
        "first_stored",
        coalesce("stored_dates", lit(0)).alias("stored_dates"),
    )


def rebuild_manifests(mismatches: DataFrame, run_date: dt.date) -> DataFrame:
    """Build a manifest for each mismatched ticker from all its stored bars, or an empty one if it has none."""
    return mismatches.select(
        "ticker",
        "exchange",
        col("first_stored").alias("min_date"),
        col("last_stored").alias("max_date"),
        col("stored_dates").alias("row_count"),
        lit(run_date).alias("updated_at"),
    )
