"""Named steps that the DuckDB statements beside the queries have in common.

They say the same as the operators in the plainest way, with no regard for scale, and share no code
with them. ``statement`` puts the steps that a query mentions in front of it.
"""

import re
from collections.abc import Iterable

from closebell.queries.common import RUN_DATE

TODAY = f"DATE '{RUN_DATE}'"
YEAR = RUN_DATE.year
BAR_COLUMNS = "date, open, high, low, close, adjusted_close, volume, ticker, exchange"
FLAG_COLUMNS = "bull_cross, bear_cross, rsi_overbought, rsi_oversold"
NUMERIC_COLUMNS = "px, sma20, sma50, ema20, rsi14, macd, macd_signal, macd_hist"
FEATURE_COLUMNS = f"date, ticker, exchange, {NUMERIC_COLUMNS}, {FLAG_COLUMNS}"
SIGNAL_COLUMNS = "px, bull_cross, bear_cross, rsi14, rsi_overbought, rsi_oversold"
SIGNAL_ORDER = (
    "bull_cross DESC, bear_cross DESC, rsi_overbought DESC, rsi_oversold DESC, ticker"
)
PRICE_COLUMNS = ("open", "high", "low", "close", "adjusted_close")


def date_prefix_sql(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^\d{{4}}-\d\d-\d\d') AS DATE)"


def business_day_sql(day: str) -> str:
    return f"({day} - CASE isodow({day}) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END)"


def health_sql(source: str) -> str:
    """``source`` with the lag and status of its ``max_date``."""
    return f"""
        SELECT *, ({business_day_sql(f"({TODAY} - 1)")} - max_date)::INT AS days_behind,
            CASE WHEN days_behind IS NULL THEN 'no-data' WHEN days_behind <= 0 THEN 'ok'
                WHEN days_behind = 1 THEN 'stale-1d' ELSE 'stale' END AS status
        FROM {source}"""


def _nan_to_null_sql(columns: Iterable[str]) -> str:
    return ", ".join(
        f'CASE WHEN NOT isnan({name}) THEN {name} END AS "{name}"' for name in columns
    )


def _strict_json_sql(text: str) -> str:
    """``text`` if it is valid JSON. DuckDB alone would also accept NaN, infinities and trailing commas."""
    unquoted = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"CASE WHEN json_valid({text}) AND NOT regexp_matches({unquoted}, '(?i)nan|inf|,\s*[\]}}]') THEN {text} END"


def _json_number_sql(field: str) -> str:
    number = f"try_cast(element ->> '{field}' AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def signals_sql(source: str, key: str = "ticker") -> str:
    """``source`` with the window indicators and flags of each ``key``."""
    series = f"PARTITION BY {key} ORDER BY date"
    return f"""
        SELECT *,
            coalesce(sma20 - sma50 > 1e-9 AND lag(sma20 - sma50) OVER w <= 1e-9, false) AS bull_cross,
            coalesce(sma50 - sma20 > 1e-9 AND lag(sma50 - sma20) OVER w <= 1e-9, false) AS bear_cross,
            coalesce(rsi14 > 70 + 1e-9, false) AS rsi_overbought,
            coalesce(rsi14 < 30 - 1e-9, false) AS rsi_oversold
        FROM (
            SELECT *,
                CASE WHEN count(px) OVER w20 = 20 THEN avg(px) OVER w20 END AS sma20,
                CASE WHEN count(px) OVER w50 = 50 THEN avg(px) OVER w50 END AS sma50,
                CASE WHEN n >= 14
                    THEN 100 - 100 / (1 + avg(gain) OVER w14 / nullif(avg(loss) OVER w14, 0)) END AS rsi14
            FROM (
                SELECT *, row_number() OVER w AS n,
                    greatest(px - lag(px) OVER w, 0) AS gain, greatest(lag(px) OVER w - px, 0) AS loss
                FROM {source} WINDOW w AS ({series}))
            WINDOW w14 AS ({series} ROWS 13 PRECEDING), w20 AS ({series} ROWS 19 PRECEDING),
                w50 AS ({series} ROWS 49 PRECEDING))
        WINDOW w AS ({series})"""


def features_sql(signals: str, key: str = "ticker") -> str:
    """The step ``signals`` with the exponential means, walked row by row."""

    def step(mean: str, span: int) -> str:
        alpha = f"(2 / {span + 1})"
        old = f"pow(1 - {alpha}, gap + 1)"
        return (
            f"coalesce(({old} * {mean} + {alpha} * px) / ({old} + {alpha}), {mean}, px)"
        )

    line = f"({step('fast', 12)} - {step('slow', 26)})"
    return f"""
        WITH RECURSIVE walk({key}, n, gap, ema20, fast, slow, macd_signal) AS (
            SELECT {key}, n, 0, px, px, px, px - px FROM {signals} WHERE n = 1
            UNION ALL
            SELECT {key}, n + 1, CASE WHEN px IS NULL THEN gap + 1 ELSE 0 END,
                {step("ema20", 20)}, {step("fast", 12)}, {step("slow", 26)},
                coalesce(0.8 * macd_signal + 0.2 * {line}, {line})
            FROM walk JOIN (SELECT {key}, n - 1 AS n, px FROM {signals}) USING ({key}, n))
        SELECT *, fast - slow AS macd, fast - slow - macd_signal AS macd_hist
        FROM {signals} JOIN walk USING ({key}, n)"""


def _report_fields_sql(folder: str, suffix: str) -> str:
    return rf"""
        SELECT line_id, string_split(line, ',') AS f,
            try_cast(regexp_extract(path, '^{folder}/(\d{{4}}-\d\d-\d\d){suffix}\.csv$', 1) AS DATE) AS run_date
        FROM report_lines WHERE run_date IS NOT NULL"""


# A step may only use the steps above it.
SHARED_CTES = {
    "listed_tickers": r"""
        SELECT regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS ticker,
            count(*) AS line_count, min(line_id) AS first_line_id
        FROM universe_lines WHERE ticker <> '' GROUP BY ticker""",
    "open_days": "SELECT DISTINCT exchange, date FROM trading_days",
    "all_loads": f"SELECT * REPLACE ({_nan_to_null_sql(PRICE_COLUMNS)}) FROM bars",
    "first_loads": """
        SELECT *, coalesce(adjusted_close, close) AS px FROM all_loads
        QUALIFY bar_id = min(bar_id) OVER (PARTITION BY ticker, date)""",
    "positive_prices": """
        SELECT *, px / lag(px) OVER (PARTITION BY ticker ORDER BY date) - 1 AS daily_return
        FROM first_loads WHERE px > 0""",
    "daily_returns": "SELECT * FROM positive_prices WHERE daily_return IS NOT NULL",
    "all_signals": signals_sql("first_loads"),
    "all_features": features_sql("all_signals"),
    "recent_signals": signals_sql(
        f"(FROM first_loads WHERE year(date) IN ({YEAR - 1}, {YEAR}))"
    ),
    "recent_features": features_sql("recent_signals"),
    "yearly_signals": signals_sql(
        "(SELECT *, unnest([year(date), year(date) + 1]) AS target FROM first_loads)",
        "ticker, target",
    ),
    "yearly_features": f"FROM ({features_sql('yearly_signals', 'ticker, target')}) WHERE target = year(date)",
    "kept_features": f"SELECT * REPLACE ({_nan_to_null_sql(NUMERIC_COLUMNS.split(', '))}) FROM stored_features",
    "flagged_features": f"""
        SELECT date, ticker, exchange, {NUMERIC_COLUMNS},
            coalesce(k.bull_cross, false) AS bull_cross, coalesce(k.bear_cross, false) AS bear_cross,
            coalesce(k.rsi_overbought, rsi14 > 70, false) AS rsi_overbought,
            coalesce(k.rsi_oversold, rsi14 < 30, false) AS rsi_oversold,
            list_count([k.bull_cross, k.bear_cross, k.rsi_overbought, k.rsi_oversold]) < 4 AS repaired
        FROM kept_features k""",
    "typed_manifests": f"""
        SELECT ticker, CASE WHEN json_type(doc, 'exchange') = 'VARCHAR' THEN doc ->> 'exchange' END AS exchange,
            try_cast(doc ->> 'rows' AS BIGINT) AS row_count,
            {date_prefix_sql("doc ->> 'min_date'")} AS min_date,
            {date_prefix_sql("doc ->> 'max_date'")} AS max_date,
            {date_prefix_sql("doc ->> 'updated_at'")} AS updated_at,
            CASE WHEN max_date IS NOT NULL THEN 'ok'
                WHEN json_type(doc) = 'OBJECT' AND coalesce(doc ->> 'max_date', '') = '' THEN 'no_date'
                ELSE 'unreadable' END AS state
        FROM (SELECT ticker, {_strict_json_sql("body")} AS doc FROM manifests)""",
    "manifest_health": health_sql("(SELECT ticker, max_date FROM typed_manifests)"),
    "distinct_payloads": f"""
        SELECT *, CASE WHEN http_status = 200 AND json_type(doc) = 'ARRAY' THEN doc -> '$[*]' END AS elements
        FROM (SELECT DISTINCT *, {_strict_json_sql("payload")} AS doc FROM payloads)""",
    "payload_elements": f"""
        SELECT *, {date_prefix_sql("element ->> 'date'")} AS date,
            {", ".join(f'{_json_number_sql(name)} AS "{name}"' for name in PRICE_COLUMNS)},
            try_cast(trunc({_json_number_sql("volume")}) AS BIGINT) AS volume
        FROM (
            SELECT payload_id, ticker, exchange, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
                unnest(elements) AS element, unnest(range(len(elements)))::INT AS element_no
            FROM distinct_payloads)""",
    "landed_bars": "FROM payload_elements WHERE date IS NOT NULL",
    "first_landed": """
        FROM landed_bars
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY payload_id, element_no) = 1""",
    "last_landed": """
        FROM landed_bars
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY payload_id DESC, element_no DESC) = 1""",
    "planned_ranges": f"""
        SELECT ticker, max_date AS cursor_date, coalesce(max_date + 1, {TODAY} - 8) AS start_date,
            {TODAY} - 1 AS end_date, start_date > end_date AS up_to_date
        FROM listed_tickers LEFT JOIN typed_manifests USING (ticker)""",
    "batch_bars": f"""
        SELECT {BAR_COLUMNS} FROM first_landed JOIN planned_ranges USING (ticker)
        WHERE date BETWEEN start_date AND end_date""",
    "ticker_outcomes": """
        SELECT ticker,
            CASE WHEN up_to_date THEN 'up_to_date' WHEN count(date) = 0 THEN 'no_new_rows'
                ELSE 'updated' END AS outcome,
            count(date) AS batch_rows, min(date) AS first_date, max(date) AS last_date
        FROM planned_ranges LEFT JOIN batch_bars USING (ticker) GROUP BY ticker, up_to_date""",
    "merged_bars": f"""
        SELECT {BAR_COLUMNS}, false AS added FROM first_loads
        UNION ALL
        SELECT {BAR_COLUMNS}, true FROM batch_bars ANTI JOIN bars USING (ticker, date)""",
    "known_dates": f"""
        SELECT ticker, date FROM bars WHERE year(date) IN ({YEAR - 1}, {YEAR})
        UNION
        SELECT ticker, date FROM batch_bars""",
    "merged_manifests": f"""
        SELECT ticker, exchange, min(date) AS min_date, max(date) AS max_date, count(*) AS row_count,
            {TODAY} AS updated_at, true AS refreshed
        FROM known_dates
        JOIN (SELECT ticker, arg_max(exchange, date) AS exchange FROM batch_bars GROUP BY ticker) USING (ticker)
        GROUP BY ticker, exchange
        UNION ALL
        SELECT ticker, exchange, min_date, max_date, row_count, updated_at, false
        FROM typed_manifests ANTI JOIN batch_bars USING (ticker)""",
    "signal_lines": _report_fields_sql("meta/reports", "_signals"),
    "health_lines": _report_fields_sql("meta/runs", "_health"),
}


def build_statement(query: str, **own_steps: str) -> str:
    """``query`` behind a WITH clause of its ``own_steps`` and the common steps that it needs."""
    needed, text = [], query
    for name, body in reversed((SHARED_CTES | own_steps).items()):
        if re.search(rf"\b{name}\b", text):
            needed.insert(0, f"{name} AS MATERIALIZED ({body})")
            text += f" {body}"
    return "WITH " + ",\n".join(needed) + "\n" + query if needed else query
