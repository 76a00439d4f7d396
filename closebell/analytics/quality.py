"""Data quality checks for missing, frozen, anomalous and stale data."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    exists,
    inline,
    lag,
    last,
    lead,
    lit,
    median,
    struct,
    try_divide,
    when,
)

from closebell import schemas
from closebell.functions.numeric import TOLERANCE, round_half_up
from closebell.functions.text import parse_date
from closebell.operators.bars import compute_daily_returns, filter_to_years
from closebell.operators.date_sets import day_bit, month_of_date
from closebell.operators.features import compute_features_for_years
from closebell.operators.frames import (
    ensure_min_parallelism,
    union_by_name,
    with_column_evaluated_once,
)
from closebell.operators.series import series_window, expanding_window, with_run_numbers
from closebell.sources.payloads import (
    HTTP_THROTTLED,
    field_text,
    payload_elements,
    is_successful_response,
)

# Ordered best to worst: non-empty array, empty array, any other HTTP 200 body, HTTP 429, anything else.
REQUEST_OUTCOMES = ("delivered", "empty", "unusable", "throttled", "failed")


def universe_coverage(
    universe: DataFrame,
    loaded_bars: DataFrame,
    manifests: DataFrame,
    features: DataFrame,
    run_date: dt.date,
) -> DataFrame:
    """Report listing status and bar and feature coverage for every ticker in any input.

    ``features_due`` counts the run year's bar dates without features. The four tables are unioned and
    aggregated instead of joined, with dates encoded as monthly bitmasks for the shuffle.
    """

    def encode_dates(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            "ticker",
            month_of_date(),
            day_bit().alias(f"{kind}_days"),
            col("date").alias(kind),
        )

    combined = union_by_name(
        [
            encode_dates(loaded_bars, "bar"),
            encode_dates(features, "feature"),
            universe.select("ticker", lit(True).alias("listed")),
            manifests.select("ticker", lit(True).alias("has_manifest")),
        ]
    )
    monthly_coverage = combined.groupBy("ticker", "month").agg(
        *[
            F.max(name).alias(name)
            for name in ("listed", "has_manifest", "bar", "feature")
        ],
        *[
            coalesce(bit_or(name), lit(0)).alias(name)
            for name in ("bar_days", "feature_days")
        ],
    )
    missing_feature_days = bit_count(
        col("bar_days").bitwiseAND(bitwise_not("feature_days"))
    )
    return monthly_coverage.groupBy("ticker").agg(
        *[(count(name) > 0).alias(name) for name in ("listed", "has_manifest")],
        F.sum(bit_count("bar_days")).alias("bar_dates"),
        F.max("bar").alias("last_bar"),
        F.max("feature").alias("last_feature"),
        F.sum(
            when(F.year("month") == run_date.year, missing_feature_days).otherwise(0)
        ).alias("features_due"),
    )


def feature_drift(bars: DataFrame, features: DataFrame, year: int) -> DataFrame:
    """Compare the stored values for ``year`` with recomputed values, per ticker and feature."""

    def pack_features(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *schemas.SERIES_KEY, struct(*schemas.NUMERIC_FEATURE_COLUMNS).alias(alias)
        )

    def measure_drift(feature: str) -> Column:
        stored = col("stored")[feature]
        fresh = col("fresh")[feature]
        return struct(
            lit(feature).alias("feature"),
            count("*").alias("pairs"),
            count_if(stored.isNull() != fresh.isNull()).alias("null_mismatches"),
            avg(F.abs(stored - fresh)).alias("mean_gap"),
            F.max(F.abs(stored - fresh)).alias("max_gap"),
        )

    recomputed = pack_features(compute_features_for_years(bars, [year]), "fresh")
    joined = recomputed.join(
        pack_features(filter_to_years(features, [year]), "stored"),
        list(schemas.SERIES_KEY),
    )
    drifts = joined.groupBy("ticker").agg(
        array(*map(measure_drift, schemas.NUMERIC_FEATURE_COLUMNS)).alias("drifts")
    )
    return drifts.select("ticker", inline("drifts"))


def adjustment_events(bars: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Detect splits and dividends: relative changes above ``tolerance`` in the adjusted-to-raw close ratio."""
    window = series_window()
    factors = bars.filter((col("close") > 0) & (col("adjusted_close") > 0)).withColumn(
        "factor", col("adjusted_close") / col("close")
    )
    changes = factors.select(
        "ticker",
        "date",
        lag("date").over(window).alias("previous_date"),
        "factor",
        try_divide("factor", lag("factor").over(window)).alias("ratio"),
    )
    return changes.filter(F.abs(col("ratio") - 1) > tolerance)


def adjustment_gaps(bars: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find bars that lack an adjusted close although their ticker has an adjustment factor in effect.

    Indicators fall back to the raw close on these bars, which causes a spurious price jump. ``factor`` is the
    forward-filled ratio of adjusted to raw close, and ``implied_close`` is the adjusted close it implies.
    """
    known_factor = when(col("adjusted_close") > 0, col("adjusted_close") / col("close"))
    forward_filled = bars.filter(col("close") > 0).withColumn(
        "factor",
        last(known_factor, ignorenulls=True).over(expanding_window(series_window())),
    )
    gaps = forward_filled.filter(
        col("adjusted_close").isNull() & (F.abs(col("factor") - 1) > tolerance)
    )
    return gaps.select(
        "ticker",
        "date",
        "close",
        "factor",
        (col("close") * col("factor")).alias("implied_close"),
    )


def request_outcomes(payloads: DataFrame) -> DataFrame:
    """Return the number of ``attempts`` and the best outcome per ticker and requested date range.

    ``outcome`` is the first entry in ``REQUEST_OUTCOMES`` that any attempt matched; ``delivered`` requires a
    usable bar. A range that is neither ``delivered`` nor ``empty`` still has to be fetched.
    """
    has_bar = exists(
        "elements", lambda element: parse_date(field_text(element, "date")).isNotNull()
    )
    is_throttled = col("http_status") == HTTP_THROTTLED
    conditions = [
        has_bar,
        array_size("elements") == 0,
        is_successful_response(),
        is_throttled,
        lit(True),
    ]
    outcome_rank = coalesce(
        *[when(condition, rank) for rank, condition in enumerate(conditions)]
    ).alias("answer")
    request_key = ["ticker", "from_date", "to_date"]
    parsed = with_column_evaluated_once(
        ensure_min_parallelism(payloads), "elements", payload_elements()
    )
    attempts = parsed.select(
        "payload_id", *request_key, "fetched_at", outcome_rank
    ).distinct()
    return attempts.groupBy(*request_key).agg(
        count("*").alias("attempts"),
        F.min("fetched_at").alias("first_attempt"),
        F.max("fetched_at").alias("last_attempt"),
        lit(list(REQUEST_OUTCOMES))[F.min("answer")].alias("outcome"),
    )


def frozen_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` rows with an identical close, as in a trading halt or stale feed.

    Most runs are a single bar, so grouping by run would keep aggregation state for nearly every row. Instead,
    each run is summarised on its last row by subtracting the cumulative counts from before its first row.
    """
    window, run_no = series_window(), col("run_no")
    is_zero_volume = col("volume").eqNullSafe(0)
    running_counts = with_run_numbers(
        bars.select("ticker", "date", "close", "volume"), "close"
    ).withColumns(
        {
            "starts_run": ~run_no.eqNullSafe(lag(run_no).over(window)),
            "ends_run": ~run_no.eqNullSafe(lead(run_no).over(window)),
            "bars": count("*").over(expanding_window(window)),
            "zeros": count_if(is_zero_volume).over(expanding_window(window)),
        }
    )

    def get_start_value(value: Column) -> Column:
        return last(when(col("starts_run"), value), ignorenulls=True).over(
            expanding_window(window)
        )

    runs = running_counts.select(
        "ticker",
        get_start_value(col("date")).alias("start_date"),
        col("date").alias("end_date"),
        (col("bars") - get_start_value(col("bars") - 1)).alias("bar_count"),
        "close",
        (
            col("zeros") - get_start_value(col("zeros") - is_zero_volume.cast("long"))
        ).alias("zero_volume_bars"),
        col("is_last").alias("ongoing"),
        "ends_run",
    )
    is_frozen = col("close").isNotNull() & (col("bar_count") >= min_bars)
    return runs.filter(col("ends_run") & is_frozen).drop("ends_run")


def price_spikes(
    bars: DataFrame, threshold: float = 15.0, min_returns: int = 20
) -> DataFrame:
    """Find returns more than ``threshold`` median absolute deviations (MAD) from their ticker's median return."""
    ticker_window = Window.partitionBy("ticker")
    deviations = compute_daily_returns(bars).withColumns(
        {
            "distance": col("daily_return")
            - median("daily_return").over(ticker_window),
            "returns": count("*").over(ticker_window),
        }
    )
    with_mad = deviations.withColumn(
        "usual_distance", median(F.abs("distance")).over(ticker_window)
    )
    eligible = with_mad.filter(
        (col("returns") >= min_returns) & (col("usual_distance") >= TOLERANCE)
    )
    score = try_divide("distance", "usual_distance").alias("score")
    scored = eligible.select("ticker", "date", "px", "daily_return", score)
    return scored.filter(F.abs(round_half_up(col("score"), 6)) > threshold)
