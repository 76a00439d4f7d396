"""Explicit schemas for all inputs and stored tables. Readers never use schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

SERIES_KEY = ("ticker", "date")
PRICE_COLUMNS = ("open", "high", "low", "close", "adjusted_close")
BAR_VALUES = (*PRICE_COLUMNS, "volume")
NUMERIC_FEATURE_COLUMNS = (
    "px",
    "sma20",
    "sma50",
    "ema20",
    "rsi14",
    "macd",
    "macd_signal",
    "macd_hist",
)
SIGNAL_FLAGS = ("bull_cross", "bear_cross", "rsi_overbought", "rsi_oversold")


def struct(*parents: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``parents`` followed by nullable ``fields``."""
    inherited = [field for parent in parents for field in parent.fields]
    return StructType(
        inherited + [StructField(name, data_type) for name, data_type in fields.items()]
    )


BARS = struct(
    date=DATE,
    **dict.fromkeys(PRICE_COLUMNS, DOUBLE),
    volume=LONG,
    ticker=STRING,
    exchange=STRING,
)

# Bars as appended by loaders. Duplicate (ticker, date) keys are possible; ``bar_id`` increases in load order.
LOADED_BARS = struct(struct(bar_id=LONG), BARS)

# ``payload_id`` identifies the vendor response a stored bar came from. It is null for imported bars.
LAKE_BARS = struct(BARS, payload_id=LONG)

# Bars as received from the vendor. ``element_no`` is the bar's position in its response.
LANDED_BARS = struct(LAKE_BARS, element_no=INT)

FEATURES = struct(
    date=DATE,
    ticker=STRING,
    exchange=STRING,
    **dict.fromkeys(NUMERIC_FEATURE_COLUMNS, DOUBLE),
    **dict.fromkeys(SIGNAL_FLAGS, BOOLEAN),
)

# ``written_on`` is the date of the daily run that stored a feature row, null for all other rows.
LAKE_FEATURES = struct(FEATURES, written_on=DATE)

# One landed vendor response per request attempt. ``payload_id`` increases in arrival order.
PAYLOADS = struct(
    payload_id=LONG,
    ticker=STRING,
    exchange=STRING,
    from_date=DATE,
    to_date=DATE,
    attempt=INT,
    http_status=INT,
    fetched_at=TIMESTAMP,
    payload=STRING,
)

MANIFEST = struct(
    ticker=STRING,
    exchange=STRING,
    min_date=DATE,
    max_date=DATE,
    rows=LONG,
    updated_at=DATE,
)
MANIFEST_TEXTS = struct(ticker=STRING, body=STRING)

SIGNALS_REPORT = struct(
    ticker=STRING,
    date=STRING,
    px=DOUBLE,
    bull_cross=BOOLEAN,
    bear_cross=BOOLEAN,
    rsi14=DOUBLE,
    rsi_overbought=BOOLEAN,
    rsi_oversold=BOOLEAN,
)
HEALTH_REPORT = struct(ticker=STRING, max_date=DATE, days_behind=INT, status=STRING)
INGEST_REPORT = struct(
    ticker=STRING, outcome=STRING, batch_rows=LONG, first_date=DATE, last_date=DATE
)

UNIVERSE_LINES = struct(line_id=LONG, line=STRING)
REPORT_LINES = struct(line_id=LONG, path=STRING, line=STRING)
TRADING_DAYS = struct(exchange=STRING, date=DATE)

PAYLOAD_REJECTS = struct(
    payload_id=LONG, element_no=INT, ticker=STRING, reason=STRING, raw_text=STRING
)
MANIFEST_REJECTS = struct(ticker=STRING, reason=STRING, raw_text=STRING)
BAR_REJECTS = struct(LOADED_BARS, rules=ArrayType(STRING))
