"""Signal analyses and backtests across all tickers and years."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from closebell import schemas
from closebell.analytics import portfolios, signal_studies
from closebell.queries.sql_steps import FLAG_COLUMNS, build_statement
from closebell.sources.tables import TableCatalog


def rsi_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of consecutive bars with an overbought or oversold RSI."""
    return signal_studies.rsi_episodes(TableCatalog(spark, sf_dir).bars())


RSI_EPISODES_SQL = build_statement("""
    SELECT ticker, min(date) AS start_date, max(date) AS end_date,
        if(rsi_overbought, 'overbought', 'oversold') AS zone, count(*) AS bar_count,
        if(rsi_overbought, max(rsi14), min(rsi14)) AS extreme_rsi, bool_or(is_last) AS ongoing
    FROM (
        SELECT *, n = max(n) OVER (PARTITION BY ticker) AS is_last,
            n - row_number() OVER (PARTITION BY ticker, rsi_overbought, rsi_oversold ORDER BY date) AS run
        FROM all_signals)
    WHERE rsi_overbought OR rsi_oversold GROUP BY ticker, rsi_overbought, run""")


def signal_forward_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize forward returns by signal type at horizons of 1, 5 and 20 bars."""
    return signal_studies.signal_forward_returns(TableCatalog(spark, sf_dir).bars())


SIGNAL_FORWARD_RETURNS_SQL = build_statement(
    f"""
    SELECT exchange, signal_name, horizon, count(*) AS events, avg(change) AS mean_return,
        median(change) AS median_return, avg((change > 1e-9)::INT) AS share_up
    FROM (
        SELECT exchange, horizon, later / px - 1 AS change,
            unnest({[*schemas.SIGNAL_FLAGS, "all"]}) AS signal_name, unnest([{FLAG_COLUMNS}, true]) AS raised
        FROM (SELECT *, unnest([1, 5, 20]) AS horizon, unnest(laters) AS later FROM outlooks)
        WHERE px > 0 AND later > 0)
    WHERE raised GROUP BY ALL""",
    outlooks="""
        SELECT *, [lead(px, 1) OVER w, lead(px, 5) OVER w, lead(px, 20) OVER w] AS laters
        FROM all_signals WINDOW w AS (PARTITION BY ticker ORDER BY date)""",
)


def crossover_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate trades that enter on a bull cross and exit on the next bear cross."""
    return signal_studies.crossover_trades(TableCatalog(spark, sf_dir).bars())


CROSSOVER_TRADES_SQL = build_statement(
    """
    SELECT ticker, entry_date, entry_px, exit_date, exit_px, exit_px / entry_px - 1 AS trade_return,
        min(px) / entry_px - 1 AS worst_return
    FROM trades JOIN tradable USING (ticker) WHERE date BETWEEN entry_date AND coalesce(exit_date, date)
    GROUP BY ticker, entry_date, entry_px, exit_date, exit_px""",
    tradable="FROM all_signals WHERE px > 0",
    trades="""
        SELECT buy.ticker, min(buy.date) AS entry_date, arg_min(buy.px, buy.date) AS entry_px,
            sell.date AS exit_date, sell.px AS exit_px
        FROM (FROM tradable WHERE bull_cross) buy
        ASOF LEFT JOIN (FROM tradable WHERE bear_cross) sell ON buy.ticker = sell.ticker AND buy.date < sell.date
        GROUP BY ALL""",
)


def crossover_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest nine combinations of fast and slow moving-average windows on every ticker."""
    return signal_studies.crossover_sweep(TableCatalog(spark, sf_dir).bars())


CROSSOVER_SWEEP_SQL = build_statement(
    """
    SELECT ticker, fast, slow, count(*) FILTER (is_long AND NOT held) AS entries, count(*) FILTER (held) AS bars_held,
        coalesce(sum(ln(1 + daily_return)) FILTER (held), 0) AS log_return
    FROM (
        SELECT *, lag(is_long, 1, false) OVER (PARTITION BY ticker, fast, slow ORDER BY date) AS held FROM positions)
    GROUP BY ALL""",
    positions=" UNION ALL ".join(f"""
        SELECT ticker, date, daily_return, {fast} AS fast, {slow} AS slow,
            row_number() OVER (PARTITION BY ticker ORDER BY date) >= {slow}
                AND avg(px) OVER (PARTITION BY ticker ORDER BY date ROWS {fast - 1} PRECEDING)
                    - avg(px) OVER (PARTITION BY ticker ORDER BY date ROWS {slow - 1} PRECEDING) > 1e-9 AS is_long
        FROM positive_prices""" for fast, slow in product((5, 10, 20), (50, 100, 200))),
)


def weekly_trend_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each daily signal to the weekly trend known as of the signal date."""
    return signal_studies.weekly_trend_signals(TableCatalog(spark, sf_dir).bars())


WEEKLY_TREND_SIGNALS_SQL = build_statement(
    """
    SELECT s.ticker, date, signal_name, week_start, week_px, week_sma10,
        coalesce(week_px - week_sma10 > 1e-9, false) AS uptrend
    FROM (FROM flags WHERE raised) s ASOF LEFT JOIN trends t ON s.ticker = t.ticker AND s.own_week > t.week_start""",
    flags=f"""
        SELECT ticker, date, date_trunc('week', date)::DATE AS own_week,
            unnest({list(schemas.SIGNAL_FLAGS)}) AS signal_name, unnest([{FLAG_COLUMNS}]) AS raised
        FROM all_signals""",
    trends="""
        SELECT *, CASE WHEN count(*) OVER w = 10 THEN avg(week_px) OVER w END AS week_sma10
        FROM (
            SELECT ticker, date_trunc('week', date)::DATE AS week_start, arg_max(px, date) AS week_px
            FROM first_loads WHERE px IS NOT NULL GROUP BY ALL)
        WINDOW w AS (PARTITION BY ticker ORDER BY week_start ROWS 9 PRECEDING)""",
)


def portfolio_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the crossover and RSI strategies as per-exchange portfolios against a market benchmark."""
    return portfolios.portfolio_backtest(TableCatalog(spark, sf_dir).bars())


PORTFOLIO_BACKTEST_SQL = build_statement(
    """
    SELECT strategy, exchange, date, positions, earned AS daily_return, equity,
        1 - equity / greatest(max(equity) OVER (PARTITION BY strategy, exchange ORDER BY date), 1) AS drawdown,
        market_equity
    FROM (
        SELECT *, product(1 + earned) OVER w AS equity, product(1 + market) OVER w AS market_equity
        FROM books WINDOW w AS (PARTITION BY strategy, exchange ORDER BY date))""",
    orders="""
        SELECT ticker, exchange, date, row_no, change, unnest(['crossover', 'rsi']) AS strategy,
            unnest([bull_cross, rsi_oversold]) AS buys, unnest([bear_cross, rsi_overbought]) AS sells
        FROM (
            SELECT *, row_number() OVER w AS row_no, px / lag(px) OVER w - 1 AS change
            FROM all_signals WHERE px > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date))""",
    books="""
        SELECT o.strategy, o.exchange, o.date, count(*) FILTER (placed.buys) AS positions,
            coalesce(avg(o.change) FILTER (placed.buys), 0) AS earned, avg(o.change) AS market
        FROM orders o ASOF LEFT JOIN (FROM orders WHERE buys OR sells) placed
            ON o.ticker = placed.ticker AND o.strategy = placed.strategy AND o.row_no >= placed.row_no + 2
        WHERE round(abs(o.change), 9) <= 0.4 GROUP BY ALL""",
)
