"""Technical indicators computed over each ticker's full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebell.operators import indicators
from closebell.operators.bars import select_prices
from closebell.queries.sql_steps import build_statement
from closebell.sources.tables import TableCatalog


def _load_prices(spark: SparkSession, sf_dir: str, *extra: str) -> DataFrame:
    return select_prices(TableCatalog(spark, sf_dir).bars(), *extra).drop("exchange")


def effective_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the price used to compute indicators for each ticker and date."""
    return _load_prices(spark, sf_dir)


EFFECTIVE_PRICE_SQL = build_statement("SELECT ticker, date, px FROM first_loads")


def sma(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 20-bar and 50-bar simple moving averages."""
    return indicators.with_sma(_load_prices(spark, sf_dir))


SMA_SQL = build_statement("SELECT ticker, date, px, sma20, sma50 FROM all_signals")


def ema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exponential moving average with a span of 20."""
    return indicators.with_ema(_load_prices(spark, sf_dir))


EMA_SQL = build_statement("SELECT ticker, date, px, ema20 FROM all_features")


def gain_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each bar's price change into gain and loss columns."""
    return indicators.with_gain_loss(_load_prices(spark, sf_dir))


GAIN_LOSS_SQL = build_statement("SELECT ticker, date, px, gain, loss FROM all_signals")


def rsi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index with overbought and oversold flags."""
    return indicators.with_rsi(_load_prices(spark, sf_dir))


RSI_SQL = build_statement(
    "SELECT ticker, date, px, gain, loss, rsi14, rsi_overbought, rsi_oversold FROM all_signals"
)


def rsi_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive overbought and oversold flags from stored RSI values, ignoring any stored flags."""
    stored_rsi = (
        TableCatalog(spark, sf_dir).features().select("ticker", "date", "rsi14")
    )
    return stored_rsi.withColumns(
        indicators.build_rsi_flags(col("rsi14"), tolerance=0.0)
    )


RSI_FLAGS_SQL = build_statement("""
    SELECT ticker, date, rsi14,
        coalesce(rsi14 > 70, false) AS rsi_overbought, coalesce(rsi14 < 30, false) AS rsi_oversold
    FROM kept_features""")


def macd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram."""
    return indicators.with_macd(_load_prices(spark, sf_dir))


MACD_SQL = build_statement(
    "SELECT ticker, date, px, macd, macd_signal, macd_hist FROM all_features"
)


def sma_crossovers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fast and slow SMAs and flag bullish and bearish crossovers."""
    return indicators.with_crossovers(_load_prices(spark, sf_dir)).drop("px")


SMA_CROSSOVERS_SQL = build_statement(
    "SELECT ticker, date, sma20, sma50, bull_cross, bear_cross FROM all_signals"
)


def smoothed_rsi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute RSI using Wilder's recursive smoothing."""
    return indicators.with_smoothed_rsi(_load_prices(spark, sf_dir)).drop("px")


SMOOTHED_RSI_SQL = build_statement(
    """
    SELECT ticker, date, avg_gain, avg_loss, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS smoothed_rsi14
    FROM moves LEFT JOIN averages USING (ticker, n)""",
    moves="""
        SELECT ticker, date, row_number() OVER w AS n,
            greatest(px - lag(px) OVER w, 0) AS gain, greatest(lag(px) OVER w - px, 0) AS loss
        FROM first_loads WHERE px IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY date)""",
    averages="""
        WITH RECURSIVE walk(ticker, n, avg_gain, avg_loss) AS (
            SELECT ticker, 15, avg(gain), avg(loss) FROM moves WHERE n BETWEEN 2 AND 15 GROUP BY ticker
            UNION ALL
            SELECT w.ticker, w.n + 1, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
            FROM walk w JOIN moves m ON m.ticker = w.ticker AND m.n = w.n + 1)
        FROM walk""",
)


def volatility_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20 bars, two standard deviations), breakouts and the average true range."""
    bands_df = indicators.with_bands(
        _load_prices(spark, sf_dir, "high", "low", "close")
    )
    atr_df = indicators.with_average_true_range(bands_df)
    return atr_df.select(
        "ticker", "date", "upper_band", "lower_band", "breakout", "atr14"
    )


VOLATILITY_BANDS_SQL = build_statement(
    """
    SELECT ticker, date, middle + width AS upper_band, middle - width AS lower_band,
        CASE WHEN px - upper_band > 1e-6 THEN 1 WHEN lower_band - px > 1e-6 THEN -1 ELSE 0 END AS breakout, atr14
    FROM windowed""",
    ranges="""
        SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS earlier,
            CASE WHEN high - low IS NOT NULL
                THEN greatest(high - low, abs(high - earlier), abs(low - earlier)) END AS true_range
        FROM first_loads""",
    windowed="""
        SELECT ticker, date, px, 2 * stddev_pop(px) OVER w20 AS width,
            CASE WHEN count(px) OVER w20 = 20 THEN avg(px) OVER w20 END AS middle,
            CASE WHEN count(true_range) OVER w14 = 14 THEN avg(true_range) OVER w14 END AS atr14
        FROM ranges
        WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
            w14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)""",
)
