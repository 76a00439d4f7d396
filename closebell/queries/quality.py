"""Data quality checks for the lake, trading calendars and report archive."""

from pyspark.sql import DataFrame, SparkSession

from closebell import schemas
from closebell.analytics import archive, calendars, quality
from closebell.operators.corrections import find_restatements
from closebell.queries.common import RUN_DATE
from closebell.queries.sql_steps import TODAY, YEAR, build_statement
from closebell.sources.reports import (
    HEALTH,
    SIGNALS,
    ReportKind,
    extract_dated_lines,
    parse_report_lines,
    drop_header_rows,
)
from closebell.sources.tables import TableCatalog


def universe_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the ticker universe against stored bars, manifests and features."""
    tables = TableCatalog(spark, sf_dir)
    stored_dfs = [
        tables.read(name) for name in ("bars", "manifests", "stored_features")
    ]
    return quality.universe_coverage(tables.universe(), *stored_dfs, RUN_DATE)


UNIVERSE_COVERAGE_SQL = build_statement(
    """
    SELECT ticker, line_count IS NOT NULL AS listed, body IS NOT NULL AS has_manifest,
        coalesce(dates, 0) AS bar_dates, last_bar, last_feature, coalesce(due, 0) AS features_due
    FROM listed_tickers FULL JOIN manifests USING (ticker) FULL JOIN bar_side USING (ticker)
    FULL JOIN (SELECT ticker, max(date) AS last_feature FROM stored_features GROUP BY ticker) USING (ticker)""",
    bar_side=f"""
        SELECT ticker, count(*) AS dates, max(date) AS last_bar,
            count(*) FILTER (year(date) = {YEAR} AND s.exchange IS NULL) AS due
        FROM first_loads LEFT JOIN stored_features s USING (ticker, date) GROUP BY ticker""",
)


def missing_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ranges of trading days that are missing from the lake and need a backfill."""
    tables = TableCatalog(spark, sf_dir)
    return calendars.missing_sessions(
        tables.read("bars"), tables.read("trading_days"), RUN_DATE
    )


MISSING_SESSIONS_SQL = build_statement(
    """
    SELECT exchange, ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS sessions,
        bool_or(is_last) AS open_ended
    FROM counted WHERE bar_id IS NULL GROUP BY exchange, ticker, bars_so_far""",
    expected=f"""
        SELECT exchange, ticker, date
        FROM (SELECT exchange, ticker, min(date) AS first_bar FROM bars GROUP BY ALL)
        JOIN open_days USING (exchange) WHERE date >= first_bar AND date < {TODAY}""",
    counted="""
        SELECT *, count(bar_id) OVER w AS bars_so_far, lead(date) OVER w IS NULL AS is_last
        FROM expected
        LEFT JOIN (SELECT exchange, ticker, date, min(bar_id) AS bar_id FROM bars GROUP BY ALL)
            USING (exchange, ticker, date)
        WINDOW w AS (PARTITION BY exchange, ticker ORDER BY date)""",
)


def calendar_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each manifest's freshness in trading sessions, using its exchange's calendar."""
    tables = TableCatalog(spark, sf_dir)
    return calendars.calendar_health(
        tables.manifests(), tables.read("trading_days"), RUN_DATE
    )


CALENDAR_HEALTH_SQL = build_statement(f"""
    SELECT ticker, exchange, max_date, max(date) AS expected_date,
        sum((date > max_date)::INT)::BIGINT AS sessions_behind,
        CASE WHEN max_date IS NULL THEN 'no-data' WHEN expected_date IS NULL THEN 'no-calendar'
            WHEN sessions_behind = 0 THEN 'ok' WHEN sessions_behind = 1 THEN 'stale-1d' ELSE 'stale' END AS status
    FROM typed_manifests LEFT JOIN (FROM open_days WHERE date < {TODAY}) USING (exchange)
    GROUP BY ticker, exchange, max_date""")


def vendor_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored values that differ from the vendor's latest data."""
    tables = TableCatalog(spark, sf_dir)
    return find_restatements(tables.bars(), tables.landed())


VENDOR_RESTATEMENTS_SQL = build_statement(
    " UNION ALL ".join(
        f"""
        SELECT ticker, date, '{name}' AS field_name, s.{name}::DOUBLE AS stored_value,
            v.{name}::DOUBLE AS vendor_value, payload_id
        FROM first_loads s JOIN last_landed v USING (ticker, date)
        WHERE vendor_value IS NOT NULL AND coalesce(abs(vendor_value - stored_value) > 1e-9, true)"""
        for name in schemas.BAR_VALUES
    )
)


def feature_drift_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift between stored and recomputed features for the run year."""
    tables = TableCatalog(spark, sf_dir)
    return quality.feature_drift(tables.bars(), tables.features(), RUN_DATE.year)


FEATURE_DRIFT_AUDIT_SQL = build_statement(
    " UNION ALL ".join(
        f"""
        SELECT ticker, '{name}' AS feature, count(*) AS pairs,
            count(*) FILTER ((s.{name} IS NULL) <> (f.{name} IS NULL)) AS null_mismatches,
            avg(abs(s.{name} - f.{name})) AS mean_gap, max(abs(s.{name} - f.{name})) AS max_gap
        FROM kept_features s JOIN recent_features f USING (ticker, date) WHERE year(date) = {YEAR} GROUP BY ticker"""
        for name in schemas.NUMERIC_FEATURE_COLUMNS
    )
)


def adjustment_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer splits and dividends from adjusted closes."""
    return quality.adjustment_events(TableCatalog(spark, sf_dir).bars())


ADJUSTMENT_EVENTS_SQL = build_statement("""
    SELECT ticker, date, lag(date) OVER w AS previous_date, factor, factor / lag(factor) OVER w AS ratio
    FROM (SELECT *, adjusted_close / close AS factor FROM first_loads WHERE close > 0 AND adjusted_close > 0)
    WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY abs(ratio - 1) > 0.001""")


def adjustment_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find bars where a missing adjusted close makes the indicators fall back to the unadjusted price."""
    return quality.adjustment_gaps(TableCatalog(spark, sf_dir).bars())


ADJUSTMENT_GAPS_SQL = build_statement("""
    SELECT g.ticker, g.date, g.close, k.adjusted_close / k.close AS factor, g.close * factor AS implied_close
    FROM (FROM first_loads WHERE close > 0 AND adjusted_close IS NULL) g
    ASOF JOIN (FROM first_loads WHERE close > 0 AND adjusted_close > 0) k ON g.ticker = k.ticker AND g.date > k.date
    WHERE abs(factor - 1) > 0.001""")


def request_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the overall outcome of each requested date range across all attempts."""
    return quality.request_outcomes(TableCatalog(spark, sf_dir).read("payloads"))


REQUEST_OUTCOMES_SQL = build_statement("""
    SELECT ticker, from_date, to_date, count(*) AS attempts,
        min(fetched_at) AS first_attempt, max(fetched_at) AS last_attempt,
        CASE WHEN bool_or(payload_id IN (SELECT payload_id FROM landed_bars)) THEN 'delivered'
            WHEN min(len(elements)) = 0 THEN 'empty'
            WHEN bool_or(http_status = 200) THEN 'unusable' WHEN bool_or(http_status = 429) THEN 'throttled'
            ELSE 'failed' END AS outcome
    FROM distinct_payloads GROUP BY ticker, from_date, to_date""")


def frozen_price_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of five or more consecutive bars with the same close."""
    return quality.frozen_price_runs(TableCatalog(spark, sf_dir).bars())


FROZEN_PRICE_RUNS_SQL = build_statement("""
    SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS bar_count, close,
        count(*) FILTER (volume = 0) AS zero_volume_bars, bool_or(is_last) AS ongoing
    FROM (
        SELECT *, date = max(date) OVER (PARTITION BY ticker) AS is_last,
            row_number() OVER (PARTITION BY ticker ORDER BY date)
                - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
        FROM first_loads)
    WHERE close IS NOT NULL GROUP BY ticker, close, run HAVING bar_count >= 5""")


def price_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find extreme outliers in each ticker's daily returns."""
    return quality.price_spikes(TableCatalog(spark, sf_dir).bars())


PRICE_SPIKES_SQL = build_statement(
    """
    SELECT ticker, date, px, daily_return, (daily_return - m) / d AS score
    FROM daily_returns JOIN spreads USING (ticker) WHERE abs(round(score, 6)) > 15""",
    centres="SELECT ticker, median(daily_return) AS m FROM daily_returns GROUP BY ticker HAVING count(*) >= 20",
    spreads="""
        SELECT ticker, m, median(abs(daily_return - m)) AS d FROM daily_returns JOIN centres USING (ticker)
        GROUP BY ticker, m HAVING d >= 1e-9""",
)


def _read_archived_reports(
    spark: SparkSession, sf_dir: str, kind: ReportKind
) -> DataFrame:
    return parse_report_lines(
        extract_dated_lines(TableCatalog(spark, sf_dir).read("report_lines"), kind),
        kind,
    )


def stale_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each ticker's periods of continuous staleness in the archived health reports."""
    return archive.stale_episodes(_read_archived_reports(spark, sf_dir, HEALTH))


STALE_EPISODES_SQL = build_statement(
    """
    SELECT s.ticker, min(s.run_date) AS first_run, max(s.run_date) AS last_run, count(*) AS reports,
        e.run_date AS ended_on, e.status AS next_status
    FROM (FROM statuses WHERE status = 'stale') s
    ASOF LEFT JOIN (FROM statuses WHERE status <> 'stale') e ON s.ticker = e.ticker AND s.run_date < e.run_date
    GROUP BY s.ticker, e.run_date, e.status""",
    statuses="""
        SELECT f[1] AS ticker, run_date, arg_min(f[4], line_id) AS status FROM health_lines
        WHERE len(f) = 4 AND f[4] IN ('ok', 'stale-1d', 'stale', 'no-data') GROUP BY ALL""",
)


def signal_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the flags that turned on or off between archived signals reports."""
    return archive.signal_changes(
        drop_header_rows(_read_archived_reports(spark, sf_dir, SIGNALS))
    )


SIGNAL_CHANGES_SQL = build_statement(
    """
    SELECT ticker, run_date, signal_name, turned_on, lag(run_date) OVER w AS previous_run FROM flags
    WINDOW w AS (PARTITION BY ticker, signal_name ORDER BY run_date)
    QUALIFY turned_on <> lag(turned_on, 1, false) OVER w""",
    flags=f"""
        SELECT ticker, run_date, unnest({list(schemas.SIGNAL_FLAGS)}) AS signal_name,
            lower(unnest([kept[4], kept[5], kept[7], kept[8]])) = 'true' AS turned_on
        FROM (
            SELECT f[1] AS ticker, run_date, arg_min(f, line_id) AS kept FROM signal_lines
            WHERE len(f) = 8 AND f[1] <> 'ticker' GROUP BY ALL)""",
)
