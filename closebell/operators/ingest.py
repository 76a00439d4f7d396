"""Incremental ingest steps: plan the fetch, build and merge the batch, refresh manifests and report outcomes."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    lit,
    max_by,
    when,
)

from closebell import schemas
from closebell.operators.bars import filter_to_years
from closebell.operators.date_sets import anti_join_stored, compute_date_spans
from closebell.operators.frames import keep_first_per_key, union_by_name

# Lookback from the run date, in days, for tickers without a cursor.
BOOTSTRAP_DAYS = 8


def get_history_years(run_date: dt.date) -> tuple[int, int]:
    """Return the years read by the daily jobs: the previous year and the run year."""
    return run_date.year - 1, run_date.year


def lookup_cursors(universe: DataFrame, manifests: DataFrame) -> DataFrame:
    """Look up the ``cursor_date`` of each ticker in ``universe``; null if it has no readable manifest date."""
    cursors = manifests.select("ticker", col("max_date").alias("cursor_date"))
    # Force a sort-merge join: manifests compress so well that Spark would broadcast them even for a huge universe.
    return universe.select("ticker").join(cursors.hint("merge"), "ticker", "left")


def fetch_plan(
    universe: DataFrame, manifests: DataFrame, run_date: dt.date
) -> DataFrame:
    """Compute the inclusive date range to fetch for each ticker in ``universe``.

    The range ends the day before ``run_date``, because the run date's bar is not final yet.
    """
    today = lit(run_date)
    return (
        lookup_cursors(universe, manifests)
        .withColumn(
            "start_date",
            coalesce(date_add("cursor_date", 1), date_sub(today, BOOTSTRAP_DAYS)),
        )
        .withColumn("end_date", date_sub(today, 1))
        .withColumn("up_to_date", col("start_date") > col("end_date"))
    )


def drop_future_bars(bars: DataFrame, run_date: dt.date) -> DataFrame:
    """Drop bars dated after ``run_date``."""
    return bars.filter(col("date") <= run_date)


def keep_first_landed(landed: DataFrame) -> DataFrame:
    """Keep the earliest landed bar per ticker and date, ordered by payload and then by position within it."""
    return keep_first_per_key(landed, schemas.SERIES_KEY, ["payload_id", "element_no"])


def keep_last_landed(landed: DataFrame) -> DataFrame:
    """Keep the latest landed bar per ticker and date."""
    return keep_first_per_key(
        landed, schemas.SERIES_KEY, [desc("payload_id"), desc("element_no")]
    )


def filter_to_plan(bars: DataFrame, plan: DataFrame) -> DataFrame:
    """Keep the bars within their ticker's planned range. Each ticker has one range, so an equi-join suffices."""
    ranges = plan.filter(~col("up_to_date")).select("ticker", "start_date", "end_date")
    in_range = col("date").between(col("start_date"), col("end_date"))
    return bars.join(ranges, "ticker").filter(in_range).select(*bars.columns)


def build_ingest_batch(landed: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the first landed bar for each planned ticker and date. Deduplicating first prevents join skew.

    The merge hint is needed because Spark estimates size from the compressed payloads and would broadcast all bars.
    """
    return filter_to_plan(keep_first_landed(landed), plan.hint("merge"))


def merge_missing(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union ``stored`` with the ``incoming`` rows for new ticker and date pairs, flagging those as ``added``."""
    # Force a sort-merge join: the date bitmaps of an entire lake compress well enough that Spark would broadcast them.
    added = anti_join_stored(incoming, stored.hint("merge")).select(*stored.columns)
    return stored.withColumn("added", lit(False)).unionByName(
        added.withColumn("added", lit(True))
    )


def get_known_dates(
    stored: DataFrame, batch: DataFrame, run_date: dt.date
) -> DataFrame:
    """Return the tickers and dates that manifests cover: stored bars from both history years, plus the whole batch.

    The result is not deduplicated, so a date in both inputs appears twice.
    """
    return union_by_name(
        df.select(*schemas.SERIES_KEY)
        for df in (filter_to_years(stored, get_history_years(run_date)), batch)
    )


def compute_manifest_stats(dates: DataFrame, run_date: dt.date) -> DataFrame:
    """Compute the manifest statistics for each ticker in ``dates``."""
    return compute_date_spans(dates).select(
        "ticker",
        col("first_date").alias("min_date"),
        col("last_date").alias("max_date"),
        col("date_count").alias("row_count"),
        lit(run_date).alias("updated_at"),
    )


def build_refreshed_manifests(
    stored: DataFrame, batch: DataFrame, run_date: dt.date
) -> DataFrame:
    """Build a new manifest for each ticker in ``batch``, even if its rows were already stored."""
    updated_tickers = batch.groupBy("ticker").agg(
        max_by("exchange", "date").alias("exchange")
    )
    return updated_tickers.join(
        compute_manifest_stats(get_known_dates(stored, batch, run_date), run_date),
        "ticker",
    )


def ingest_outcomes(plan: DataFrame, batch: DataFrame) -> DataFrame:
    """Classify each planned ticker as ``up_to_date``, ``no_new_rows`` or ``updated``."""
    batch_stats = batch.groupBy("ticker").agg(
        count("*").alias("batch_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    outcome = (
        when(col("up_to_date"), "up_to_date")
        .when(col("batch_rows").isNull(), "no_new_rows")
        .otherwise("updated")
    )
    return plan.join(batch_stats, "ticker", "left").select(
        "ticker",
        outcome.alias("outcome"),
        coalesce("batch_rows", lit(0)).alias("batch_rows"),
        "first_date",
        "last_date",
    )


def compute_ingest_totals(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``outcomes`` into one summary row. ``rows_added`` includes batch rows that were already stored."""
    return outcomes.agg(
        count("*").alias("tickers"),
        count_if(col("outcome") == "updated").alias("updated"),
        count_if(col("outcome") != "updated").alias("skipped"),
        coalesce(F.sum("batch_rows"), lit(0)).alias("rows_added"),
    )


def find_backfill_bars(
    stored: DataFrame, landed: DataFrame, run_date: dt.date
) -> DataFrame:
    """Return the landed bars missing from ``stored``, ignoring cursors.

    ``placement`` indicates whether a bar falls ``before``, ``inside`` or ``after`` its ticker's stored
    date range, or belongs to a ``new_ticker``.
    """
    missing = anti_join_stored(
        keep_first_landed(drop_future_bars(landed, run_date)), stored
    )
    stored_ranges = stored.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    placement = (
        when(col("first_date").isNull(), "new_ticker")
        .when(col("date") < col("first_date"), "before")
        .when(col("date") > col("last_date"), "after")
        .otherwise("inside")
    )
    joined = missing.join(stored_ranges, "ticker", "left")
    return joined.select(*schemas.LAKE_BARS.names, placement.alias("placement"))
