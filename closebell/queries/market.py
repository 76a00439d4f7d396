"""Queries for resampled bars, cross-sectional exchange statistics and risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics import calendars, market, risk
from closebell.queries.common import BENCHMARK
from closebell.queries.sql_steps import build_statement
from closebell.sources.tables import TableCatalog


def period_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample daily bars into weekly and monthly bars."""
    return calendars.period_bars(TableCatalog(spark, sf_dir).bars())


PERIOD_BARS_SQL = build_statement(
    """
    SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start,
        arg_min(open, date) AS "open", max(high) AS high, min(low) AS low, arg_max(close, date) AS "close",
        arg_max(adjusted_close, date) AS adjusted_close, sum(volume)::BIGINT AS volume,
        count(*) AS bar_count, max(date) AS last_date
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM first_loads) GROUP BY ALL"""
)


def aligned_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each ticker's prices to its exchange's trading calendar, forward-filling missing sessions."""
    tables = TableCatalog(spark, sf_dir)
    return calendars.aligned_prices(tables.bars(), tables.read("trading_days"))


ALIGNED_PRICES_SQL = build_statement(
    """
    SELECT g.exchange, g.ticker, g.date, px, p.date AS source_date, p.date < g.date AS carried
    FROM grid g ASOF JOIN priced p ON g.exchange = p.exchange AND g.ticker = p.ticker AND g.date >= p.date""",
    priced="FROM first_loads WHERE px IS NOT NULL",
    grid="""
        SELECT exchange, ticker, date
        FROM (SELECT exchange, ticker, min(date) AS first_date, max(date) AS last_date FROM priced GROUP BY ALL)
        JOIN open_days USING (exchange) WHERE date BETWEEN first_date AND last_date""",
)


def market_breadth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count advancers, decliners and signals per exchange and date."""
    return market.market_breadth(TableCatalog(spark, sf_dir).bars())


MARKET_BREADTH_SQL = build_statement("""
    SELECT *, (sum(advancers - decliners) OVER (PARTITION BY exchange ORDER BY date))::BIGINT AS ad_line
    FROM (
        SELECT exchange, date, count(*) AS tickers,
            count(*) FILTER (gain > 1e-9) AS advancers, count(*) FILTER (loss > 1e-9) AS decliners,
            count(*) FILTER (px - sma50 > 1e-9) AS above_sma50,
            count(*) FILTER (bull_cross) AS bull_crosses, count(*) FILTER (bear_cross) AS bear_crosses,
            count(*) FILTER (rsi_overbought) AS overbought, count(*) FILTER (rsi_oversold) AS oversold
        FROM all_signals GROUP BY exchange, date)""")


def top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers per exchange and date."""
    return market.top_movers(TableCatalog(spark, sf_dir).bars())


TOP_MOVERS_SQL = build_statement("""
    SELECT exchange, date, side,
        (row_number() OVER (PARTITION BY exchange, date, side ORDER BY abs(round(daily_return, 9)) DESC, ticker))::INT
            AS place,
        ticker, px, daily_return
    FROM (SELECT *, if(daily_return > 0, 'gainer', 'loser') AS side FROM daily_returns WHERE daily_return <> 0)
    QUALIFY place <= 10""")


def momentum_deciles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank tickers into deciles by six-month momentum within each exchange and month."""
    return market.momentum_deciles(TableCatalog(spark, sf_dir).bars())


MOMENTUM_DECILES_SQL = build_statement(
    """
    SELECT ticker, month_start, exchange, momentum,
        (10 * (row_number() OVER (w ORDER BY round(momentum, 9), ticker) - 1) // count(*) OVER w + 1)::INT AS decile,
        next_return
    FROM momenta WINDOW w AS (PARTITION BY exchange, month_start)""",
    monthly="""
        SELECT ticker, date_trunc('month', date)::DATE AS month_start, arg_max(px, date) AS px,
            arg_max(exchange, date) AS exchange
        FROM positive_prices GROUP BY ALL""",
    momenta="""
        SELECT m.ticker, m.month_start, m.exchange, m.px / e.px - 1 AS momentum, n.px / m.px - 1 AS next_return
        FROM monthly m JOIN monthly e ON e.ticker = m.ticker AND e.month_start = m.month_start - INTERVAL 6 MONTH
        LEFT JOIN monthly n ON n.ticker = m.ticker AND n.month_start = m.month_start + INTERVAL 1 MONTH""",
)


def exchange_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an equal-weighted index for each exchange."""
    return market.exchange_index(TableCatalog(spark, sf_dir).bars())


EXCHANGE_INDEX_SQL = build_statement(
    """
    SELECT exchange, date, count(*) AS members, avg(daily_return) AS mean_return,
        100 * product(1 + avg(daily_return)) OVER (PARTITION BY exchange ORDER BY date) AS index_level
    FROM daily_returns WHERE round(abs(daily_return), 9) <= 0.4 GROUP BY exchange, date"""
)


def liquid_universe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propose a ticker universe for each month based on median turnover."""
    tables = TableCatalog(spark, sf_dir)
    return market.liquid_universe(
        tables.bars(), tables.universe(), excluded=[BENCHMARK]
    )


LIQUID_UNIVERSE_SQL = build_statement(
    """
    SELECT *, (row_number() OVER w)::INT AS place,
        coalesce(sum(median_turnover) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            / sum(median_turnover) OVER (PARTITION BY exchange, month_start) AS share_before,
        share_before < 0.8 AS selected, ticker IN (SELECT ticker FROM listed_tickers) AS listed
    FROM medians WINDOW w AS (PARTITION BY exchange, month_start ORDER BY round(median_turnover, 4) DESC, ticker)""",
    medians=f"""
        SELECT exchange, date_trunc('month', date)::DATE AS month_start, ticker,
            median(close * volume) AS median_turnover
        FROM first_loads WHERE close > 0 AND volume >= 0 AND ticker <> '{BENCHMARK}'
        GROUP BY ALL HAVING median_turnover > 0""",
)


def risk_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute total return, volatility and maximum drawdown per ticker and year."""
    return risk.risk_summary(TableCatalog(spark, sf_dir).bars())


RISK_SUMMARY_SQL = build_statement(
    """
    SELECT ticker, year, count(*) AS bar_count, arg_max(px, date) / arg_min(px, date) - 1 AS total_return,
        stddev_samp(log_return) * sqrt(252) AS volatility, deepest AS max_drawdown,
        min(date) FILTER (deepest > 1e-9 AND deepest - drawdown <= 1e-9) AS trough_date
    FROM (SELECT *, max(drawdown) OVER (PARTITION BY ticker, year) AS deepest FROM drawdowns)
    GROUP BY ticker, year, deepest""",
    drawdowns="""
        SELECT ticker, date, year(date)::INT AS year, px, ln(px / lag(px) OVER w) AS log_return,
            1 - px / max(px) OVER w AS drawdown
        FROM positive_prices WINDOW w AS (PARTITION BY ticker, year(date) ORDER BY date)""",
)


def benchmark_beta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling 60-day beta and correlation against the benchmark index."""
    return risk.benchmark_beta(TableCatalog(spark, sf_dir).bars(), BENCHMARK)


BENCHMARK_BETA_SQL = build_statement(
    """
    SELECT ticker, date,
        CASE WHEN var_samp(x) OVER w >= 1e-12 THEN covar_samp(x, y) OVER w / var_samp(x) OVER w END AS beta,
        CASE WHEN least(var_samp(x) OVER w, var_samp(y) OVER w) >= 1e-12 THEN corr(x, y) OVER w END AS correlation
    FROM pairs WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING) QUALIFY count(x) OVER w = 60""",
    pairs=f"""
        SELECT t.ticker, date, b.px / lag(b.px) OVER w - 1 AS x, t.px / lag(t.px) OVER w - 1 AS y
        FROM positive_prices t JOIN positive_prices b USING (date)
        WHERE b.ticker = '{BENCHMARK}' AND t.ticker <> b.ticker WINDOW w AS (PARTITION BY t.ticker ORDER BY date)""",
)
