"""Build the feature rows stored in the lake, computing each year with the previous year as warm-up."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    when,
)

from closebell import schemas
from closebell.functions.numeric import differs
from closebell.operators.bars import (
    effective_price,
    filter_to_years,
    filter_to_universe,
    select_prices,
)
from closebell.operators.date_sets import compute_date_spans, with_absent_flag
from closebell.operators.frames import estimate_task_count
from closebell.operators.indicators import build_rsi_flags, with_features, with_signals
from closebell.workspace import materialize


def compute_features_for_years(
    bars: DataFrame,
    years: Sequence[int],
    universe: DataFrame | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Compute the fifteen feature columns for consecutive ``years``, optionally restricted to ``universe``.

    Indicators warm up on the previous year and ignore anything older, so daily runs and backfills
    produce identical values.

    Tickers and dates already in ``stored`` are used as history but not returned. The remaining rows are then
    range-partitioned by year and ticker into bounded partitions, ready to write. The lookup and repartitioning
    both run on the narrow price rows, since feature rows are several times larger and compress poorly.
    """
    first_year, last_year = years[0], years[-1]
    history = select_prices(filter_to_years(bars, [first_year - 1, last_year]))
    if universe is not None:
        history = filter_to_universe(history, universe)
    if stored is not None:
        history = materialize(with_absent_flag(history, stored))
    bar_year = F.year("date")
    # Emit each bar twice: for its own year and as warm-up for the next.
    exploded = history.withColumn("target_year", explode(array(bar_year, bar_year + 1)))
    prices = exploded.filter(col("target_year").between(first_year, last_year))
    is_output = bar_year == col("target_year")
    if stored is not None:
        num_partitions = max(
            estimate_task_count(prices),
            bars.sparkSession.sparkContext.defaultParallelism,
        )
        prices = prices.repartitionByRange(num_partitions, "target_year", "ticker")
        is_output = is_output & col("absent")
    features = with_features(prices, key=("ticker", "target_year"))
    return features.filter(is_output).select(*schemas.FEATURES.names)


def with_written_on(
    features: DataFrame, first_run_date: dt.date, last_run_date: dt.date
) -> DataFrame:
    """Keep the rows that daily runs over the date range would write, adding the run date as ``written_on``.

    A run reads bars before its run date and writes only that year. Each row is therefore assigned to the
    first run after its date, and dropped if that run falls in a later year.
    """
    written_on = greatest(date_add("date", 1), lit(first_run_date))
    is_written = (written_on <= last_run_date) & (F.year(written_on) == F.year("date"))
    return features.filter(is_written).withColumn("written_on", written_on)


def rebuild_flags(features: DataFrame) -> DataFrame:
    """Backfill the flags missing from older files and mark the affected rows as ``repaired``.

    RSI flags are derived from the stored ``rsi14`` with zero tolerance; other missing flags default to false.
    """
    defaults = dict.fromkeys(schemas.SIGNAL_FLAGS, lit(False)) | build_rsi_flags(
        col("rsi14"), tolerance=0.0
    )
    repaired = greatest(*[col(flag).isNull() for flag in defaults])
    filled_flags = {flag: coalesce(flag, value) for flag, value in defaults.items()}
    return features.withColumn("repaired", repaired).withColumns(filled_flags)


def feature_totals(
    universe: DataFrame, dates: DataFrame, run_date: dt.date
) -> DataFrame:
    """Return one row counting the universe's ``tickers`` and their distinct run-year dates (``feature_rows``)."""
    counts = compute_date_spans(filter_to_years(dates, [run_date.year]))
    return universe.join(counts, "ticker", "left").agg(
        count("*").alias("tickers"),
        coalesce(F.sum("date_count"), lit(0)).alias("feature_rows"),
    )


def compute_corrected_features(loaded_bars: DataFrame, year: int) -> DataFrame:
    """Recompute the features in ``year`` affected by replacing each date's first loaded bar with its latest.

    ``changed_from`` is the ticker's earliest date with a corrected price, and ``flags_changed`` marks rows
    where a signal changed. Indicators are computed only for tickers with a correction.
    """
    versions = (
        filter_to_years(loaded_bars, [year - 1, year])
        .groupBy(*schemas.SERIES_KEY)
        .agg(
            max_by("exchange", "bar_id").alias("exchange"),
            min_by(effective_price(), "bar_id").alias("px"),
            max_by(effective_price(), "bar_id").alias("new_px"),
        )
    )
    change_date = when(differs(col("px"), col("new_px")), col("date"))
    changes = versions.withColumn(
        "changed_from", F.min(change_date).over(Window.partitionBy("ticker"))
    )
    flags = array(*schemas.SIGNAL_FLAGS)
    corrected_prices = with_signals(
        changes.filter(col("changed_from").isNotNull())
    ).select(
        *schemas.SERIES_KEY,
        "exchange",
        col("new_px").alias("px"),
        "changed_from",
        flags.alias("old_flags")
    )
    recomputed = filter_to_years(with_features(corrected_prices), [year]).filter(
        col("date") >= col("changed_from")
    )
    flags_changed = (flags != col("old_flags")).alias("flags_changed")
    return recomputed.select(*schemas.FEATURES.names, "changed_from", flags_changed)
