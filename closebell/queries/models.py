"""Machine learning queries. Predictive models are trained on data before the run year and tested on the run year.

Model training cannot be expressed in SQL, so most reference queries here cover only the observed columns.
"""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics import signal_studies
from closebell.models import (
    anomalies,
    autoregression,
    direction,
    regimes,
    segments,
    volatility,
)
from closebell.queries.common import LAST_FULL_YEAR, RUN_YEAR_START
from closebell.queries.sql_steps import YEAR, build_statement
from closebell.sources.tables import TableCatalog
from closebell.workspace import new_scratch_path


def direction_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict, for each bar of the run year, the probability that the price is higher five bars later."""
    bars = TableCatalog(spark, sf_dir).bars()
    return direction.run_direction_classifier(
        bars, RUN_YEAR_START, new_scratch_path(spark, "direction")
    )


DIRECTION_OUTCOMES_SQL = build_statement(f"""
    SELECT ticker, date, CASE WHEN lead(px, 5) OVER w > 0 THEN lead(px, 5) OVER w > px END AS went_up
    FROM all_signals WINDOW w AS (PARTITION BY ticker ORDER BY date)
    QUALIFY px > 0 AND sma50 IS NOT NULL AND year(date) = {YEAR}""")


def volatility_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast volatility over the next 20 bars for each bar of the run year."""
    bars = TableCatalog(spark, sf_dir).bars()
    return volatility.run_volatility_forecast(
        bars, RUN_YEAR_START, new_scratch_path(spark, "volatility")
    )


OBSERVED_VOLATILITY_SQL = build_statement(f"""
    SELECT ticker, date, stddev_samp(r) OVER past AS past_vol,
        CASE WHEN count(r) OVER ahead = 20 THEN stddev_samp(r) OVER ahead END AS next_vol
    FROM (SELECT *, ln(1 + daily_return) AS r FROM daily_returns)
    WINDOW past AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
        ahead AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING)
    QUALIFY count(r) OVER past = 20 AND year(date) = {YEAR}""")


def ticker_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ticker's features for the last full year and assign it to one of six segments."""
    bars = TableCatalog(spark, sf_dir).bars()
    return segments.run_ticker_segments(
        bars, LAST_FULL_YEAR, new_scratch_path(spark, "segments")
    )


TICKER_TRAITS_SQL = build_statement(
    f"""
    SELECT ticker, median(abs(daily_return)) AS typical_move, avg((daily_return > 0)::INT) AS up_share,
        avg(ln(1 + greatest(volume, 0))) AS log_volume
    FROM daily_returns WHERE year(date) = {LAST_FULL_YEAR} GROUP BY ticker HAVING count(*) >= 60"""
)


def bar_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each bar's anomaly score and the feature that drives it."""
    return anomalies.run_anomaly_scores(
        TableCatalog(spark, sf_dir).bars(), new_scratch_path(spark, "anomalies")
    )


def market_regimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each exchange's market regime on each date as calm or turbulent."""
    return regimes.detect_market_regimes(TableCatalog(spark, sf_dir).bars())


def signals_by_regime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize forward returns by signal type and market regime."""
    return signal_studies.signals_by_regime(
        TableCatalog(spark, sf_dir).bars(), market_regimes(spark, sf_dir)
    )


LATER_PRICES_SQL = build_statement(
    "SELECT *, lead(px, 5) OVER (PARTITION BY ticker ORDER BY date) AS later FROM all_signals"
)


def return_autoregression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an AR(1) model per ticker to measure momentum or mean reversion and forecast the next return."""
    return autoregression.return_autoregression(TableCatalog(spark, sf_dir).bars())


RETURN_AUTOREGRESSION_SQL = build_statement("""
    SELECT ticker, count(x) AS pairs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
        intercept + slope * arg_max(y, date) AS forecast
    FROM (
        SELECT *, lag(y) OVER (PARTITION BY ticker ORDER BY date) AS x
        FROM (SELECT ticker, date, least(greatest(daily_return, -0.1), 0.1) AS y FROM daily_returns))
    GROUP BY ticker HAVING pairs >= 60 AND var_samp(x) >= 1e-12""")
