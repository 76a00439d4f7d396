"""Cross-ticker queries: correlation, common factors, cointegration and chart similarity."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics import charts, cointegration, correlations, factor
from closebell.operators.bars import deduplicate_loaded_bars
from closebell.queries.common import LAST_FULL_YEAR
from closebell.queries.sql_steps import build_statement
from closebell.sources.tables import TableCatalog

PAIR_CORRELATIONS_STEP = f"""
    SELECT exchange, a.ticker, b.ticker AS peer, corr(a.daily_return, b.daily_return) AS correlation,
        count(*) AS common_days
    FROM daily_returns a JOIN daily_returns b USING (exchange, date)
    WHERE year(date) = {LAST_FULL_YEAR} AND a.ticker <> b.ticker
    GROUP BY ALL HAVING common_days >= 100 AND least(var_samp(a.daily_return), var_samp(b.daily_return)) >= 1e-12"""


def correlated_peers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ticker's five most correlated peers on its exchange in the last full year."""
    return correlations.correlated_peers(
        TableCatalog(spark, sf_dir).bars(), LAST_FULL_YEAR
    )


CORRELATED_PEERS_SQL = build_statement(
    """
    SELECT exchange, ticker,
        (row_number() OVER (PARTITION BY exchange, ticker ORDER BY round(correlation, 9) DESC, peer))::INT AS place,
        peer, correlation, common_days
    FROM pairs QUALIFY place <= 5""",
    pairs=PAIR_CORRELATIONS_STEP,
)


def correlation_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster tickers by the correlation of their returns in the last full year."""
    return correlations.correlation_clusters(
        TableCatalog(spark, sf_dir).bars(), LAST_FULL_YEAR
    )


CORRELATION_CLUSTERS_SQL = build_statement(
    "SELECT exchange, ticker, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL",
    pairs=PAIR_CORRELATIONS_STEP,
    reachable=f"""
        WITH RECURSIVE walk(exchange, ticker, reached) AS (
            SELECT exchange, ticker, ticker FROM daily_returns WHERE year(date) = {LAST_FULL_YEAR}
            GROUP BY exchange, ticker HAVING count(*) >= 100
            UNION
            SELECT w.exchange, w.ticker, p.peer FROM walk w
            JOIN pairs p ON p.exchange = w.exchange AND p.ticker = w.reached AND p.correlation >= 0.8)
        FROM walk""",
)


def market_factor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ticker's loading on its exchange's leading factor in the last full year."""
    return factor.market_factor(TableCatalog(spark, sf_dir).bars(), LAST_FULL_YEAR)


YEAR_RETURNS_SQL = build_statement(
    f"SELECT exchange, ticker, date, daily_return FROM daily_returns WHERE year(date) = {LAST_FULL_YEAR}"
)


def cointegrated_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all cointegrated pairs within each exchange, with their hedge ratio and half-life."""
    return cointegration.cointegrated_pairs(TableCatalog(spark, sf_dir).bars())


def share_class_anchors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each share class to its ordinary ticker and estimate whether and how fast their spread mean-reverts."""
    tables = TableCatalog(spark, sf_dir)
    return cointegration.share_class_anchors(
        tables.bars(), deduplicate_loaded_bars(tables.read("share_class_bars"))
    )


def similar_charts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each ticker's ten nearest neighbors by the shape of its last 60 prices."""
    return charts.find_nearest_shapes(
        charts.build_chart_shapes(TableCatalog(spark, sf_dir).bars())
    )


CHART_SHAPES_SQL = build_statement(
    "SELECT ticker, list_transform(levels, lambda level: (level - middle) / deviation) AS shape FROM charts",
    charts="""
        SELECT ticker, list(px ORDER BY date) AS levels, avg(px) AS middle, stddev_pop(px) AS deviation
        FROM (FROM positive_prices QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 60)
        GROUP BY ticker HAVING count(*) = 60 AND count(DISTINCT px) > 1""",
)
