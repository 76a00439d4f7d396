"""Sketch-based approximate queries. The reference SQL computes the exact values used to validate the estimates."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics import sketches
from closebell.queries.sql_steps import build_statement
from closebell.sources.tables import TableCatalog
from closebell.workspace import new_scratch_path


def approx_return_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per exchange and month."""
    return sketches.return_quantiles(TableCatalog(spark, sf_dir).bars())


SORTED_RETURNS_SQL = build_statement("""
    SELECT exchange, date_trunc('month', date)::DATE AS month_start, list(daily_return ORDER BY daily_return) AS sorted
    FROM daily_returns GROUP BY ALL""")


def approx_active_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct traded ticker counts per exchange and month, with totals, from stored monthly sketches."""
    monthly_sketches = sketches.store_activity(
        TableCatalog(spark, sf_dir).read("bars"), new_scratch_path(spark, "activity")
    )
    return sketches.active_tickers(monthly_sketches)


EXACT_ACTIVE_TICKERS_SQL = """
    SELECT coalesce(exchange, 'ALL') AS exchange, coalesce(period, 'ALL') AS month, count(*) AS bar_rows,
        count(DISTINCT ticker) AS active_tickers
    FROM (SELECT *, strftime(date, '%Y-%m') AS period FROM bars WHERE volume > 0) GROUP BY CUBE (exchange, period)"""


def approx_heavy_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter tickers that account for more than 1% of all bars or of all vendor responses."""
    tables = TableCatalog(spark, sf_dir)
    return sketches.heavy_hitter_tickers_by_source(
        bars=tables.read("bars"), payloads=tables.read("payloads")
    )


TICKER_ROW_COUNTS_SQL = """
    SELECT source, ticker, count(*) AS row_count, (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS total_rows
    FROM (SELECT 'bars' AS source, ticker FROM bars UNION ALL SELECT 'payloads', ticker FROM payloads)
    GROUP BY source, ticker"""
