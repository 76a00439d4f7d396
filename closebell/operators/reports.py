"""Transformations that build the signals report and the health report."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from closebell import schemas
from closebell.functions.dates import days_behind
from closebell.operators.bars import filter_to_years, filter_to_universe, select_prices
from closebell.operators.features import rebuild_flags
from closebell.operators.frames import conform_to_schema, keep_first_per_key
from closebell.operators.indicators import with_signals
from closebell.operators.ingest import get_history_years
from closebell.operators.ranking import with_row_number
from closebell.operators.series import series_window
from closebell.workspace import materialize

HEALTH_ORDER = ("status", "ticker")
HEALTH_STATUSES = ("no-data", "ok", "stale-1d", "stale")


def signal_order() -> list[Column]:
    """Return the sort order of the signals report: crossovers, then RSI flags, then ticker."""
    return [*[desc(flag) for flag in schemas.SIGNAL_FLAGS], asc("ticker")]


def get_latest_features(features: DataFrame, run_date: dt.date) -> DataFrame:
    """Return each ticker's latest feature row from the run year or the previous year, even if stale."""
    return keep_first_per_key(
        filter_to_years(features, get_history_years(run_date)),
        ["ticker"],
        [desc("date")],
    )


def select_signal_columns(features: DataFrame) -> DataFrame:
    """Project features of any schema version onto the eight report columns, with non-null flags."""
    return conform_to_schema(
        rebuild_flags(conform_to_schema(features, schemas.FEATURES)),
        schemas.SIGNALS_REPORT,
    )


def get_latest_signals(
    features: DataFrame, universe: DataFrame, run_date: dt.date
) -> DataFrame:
    """Return the unranked signals report: one row per universe ticker with features, flagged or not."""
    return select_signal_columns(
        filter_to_universe(get_latest_features(features, run_date), universe)
    )


def freshness_status(lag: Column) -> Column:
    """Map a lag in days or sessions to a freshness status, or to ``no-data`` if the lag is null."""
    return (
        when(lag.isNull(), "no-data")
        .when(lag <= 0, "ok")
        .when(lag == 1, "stale-1d")
        .otherwise("stale")
    )


def with_freshness(df: DataFrame, run_date: dt.date) -> DataFrame:
    """Add ``days_behind`` and ``status`` based on each row's ``max_date``."""
    lag = days_behind(col("max_date"), lit(run_date))
    return df.withColumns({"days_behind": lag, "status": freshness_status(lag)})


def compute_manifest_health(manifests: DataFrame, run_date: dt.date) -> DataFrame:
    """Return the unranked health report: one row per manifest, including tickers outside the universe."""
    return with_freshness(manifests.select("ticker", "max_date"), run_date)


def compute_stale_totals(health: DataFrame) -> DataFrame:
    """One row: how many tickers are more than one day behind, and whether that calls for a warning."""
    stale_count = count_if(col("days_behind") > 1)
    return health.agg(
        stale_count.alias("stale_tickers"), (stale_count > 0).alias("warn")
    )


def build_signals_history(
    bars: DataFrame, universe: DataFrame, first_run: dt.date, last_run: dt.date
) -> DataFrame:
    """Build ranked point-in-time signals for each run date in a single-year range, using only earlier bars.

    A bar is the latest available from the following day through the date of the next bar. Exploding that
    validity interval avoids a range join between bars and run dates.
    """
    if first_run.year != last_run.year or first_run > last_run:
        raise ValueError(f"{first_run} to {last_run} is not a range within one year")
    history = filter_to_universe(
        select_prices(filter_to_years(bars, get_history_years(last_run))), universe
    )
    validity = {
        "shown_from": greatest(date_add("date", 1), lit(first_run)),
        "shown_until": least(lead("date").over(series_window()), lit(last_run)),
    }
    signals = (
        with_signals(history)
        .withColumns(validity)
        .filter(col("shown_from") <= col("shown_until"))
    )
    # Materialize because ranking reads its input twice, once for sampling.
    intervals = materialize(signals.select(*schemas.SIGNALS_REPORT.names, *validity))
    daily_signals = intervals.withColumn("run_date", explode(sequence(*validity))).drop(
        *validity
    )
    lag = days_behind(col("date"), col("run_date")).alias("days_behind")
    ranked_df = with_row_number(daily_signals, signal_order(), within=["run_date"])
    return ranked_df.select("run_date", "row_no", *schemas.SIGNALS_REPORT.names, lag)
