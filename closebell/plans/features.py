"""Jobs that write the lake's feature table."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from closebell.operators.bars import filter_to_years
from closebell.operators.features import (
    compute_corrected_features,
    feature_totals,
    compute_features_for_years,
    with_written_on,
)
from closebell.operators.ingest import get_history_years
from closebell.sources.lake import Lake
from closebell.workspace import materialize

log = logging.getLogger(__name__)


def run_features(
    lake: Lake, universe: DataFrame, run_date: dt.date, bars: DataFrame | None = None
) -> dict[str, int]:
    """Insert the run year's missing feature rows for all universe tickers. Existing rows are never overwritten.

    ``bars`` defaults to the lake's bars for the run year and the previous year.
    Logs and returns summary counts: ``tickers`` processed and their ``feature_rows`` for the year.
    """
    year = run_date.year
    bars = lake.bars.read_series(get_history_years(run_date)) if bars is None else bars
    new_features = compute_features_for_years(bars, [year], universe)
    lake.features.insert_missing(
        new_features.withColumn("written_on", lit(run_date)), [year]
    )
    totals = (
        feature_totals(universe, lake.features.read([year]), run_date).first().asDict()
    )
    log.info("features of %s: %s", run_date, totals)
    return totals


def catch_up_features(
    lake: Lake,
    universe: DataFrame,
    first_run: dt.date,
    last_run: dt.date,
    bars: DataFrame | None = None,
) -> None:
    """Write the same features as one daily run per date in the range, each using only earlier bars.

    Indicators have no look-ahead, so a row is identical whichever run in its year computes it. The whole
    range is therefore processed in one pass. An interrupted run can be resumed with any overlapping range.
    """
    if first_run > last_run:
        raise ValueError(
            f"the range of run dates from {first_run} to {last_run} is empty"
        )
    years = list(range(first_run.year, last_run.year + 1))
    bars = lake.bars.read_series([first_run.year - 1, *years]) if bars is None else bars
    new_features = compute_features_for_years(
        bars.filter(col("date") < last_run), years, universe
    )
    lake.features.insert_missing(
        with_written_on(new_features, first_run, last_run), years
    )


def backfill_features(
    lake: Lake,
    universe: DataFrame,
    write_from: dt.date | None = None,
    bars: DataFrame | None = None,
) -> DataFrame:
    """Insert and return the missing feature rows for all years, or from ``write_from`` onwards.

    This also covers 31 December, whose bar arrives after the daily job has moved on to the next year.
    """
    years = range((write_from or dt.date.min).year, dt.MAXYEAR + 1)
    stored_features = filter_to_years(lake.features.read(), years)
    new_features = compute_features_for_years(
        lake.bars.read_series() if bars is None else bars,
        years,
        universe,
        stored_features,
    )
    if write_from is not None:
        new_features = new_features.filter(col("date") >= write_from)
    return lake.features.append_ranges(new_features)


def refresh_corrected_features(
    lake: Lake, loaded_bars: DataFrame, run_date: dt.date
) -> DataFrame:
    """Recompute and upsert the run year's features invalidated by bar corrections, and return the new rows."""
    corrected_features = materialize(
        compute_corrected_features(loaded_bars, run_date.year)
    )
    lake.features.upsert(corrected_features)
    return corrected_features
