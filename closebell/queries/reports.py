"""Queries for the signals and health reports, their archive, and the nightly pipeline that produces them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closebell import schemas
from closebell.functions import dates
from closebell.operators import reports
from closebell.operators.frames import union_by_name
from closebell.plans.nightly import run_nightly_pipeline
from closebell.plans.reports import (
    Report,
    rebuild_signal_reports,
    run_health_report,
    run_signals_report,
)
from closebell.queries.common import RUN_DATE, RUN_YEAR_START, create_scratch_lake
from closebell.queries.features import FEATURE_RUN_SUMMARY_SQL, feature_run_summary
from closebell.queries.ingest import INGEST_RUN_SUMMARY_SQL, ingest_run_summary
from closebell.queries.sql_steps import (
    SIGNAL_COLUMNS,
    SIGNAL_ORDER,
    TODAY,
    YEAR,
    business_day_sql,
    health_sql,
    signals_sql,
    build_statement,
)
from closebell.sources.reports import SIGNALS, parse_latest_report
from closebell.sources.tables import TableCatalog


def _run_signals_report(spark: SparkSession, sf_dir: str) -> Report:
    tables = TableCatalog(spark, sf_dir)
    return run_signals_report(
        create_scratch_lake(spark),
        tables.universe(),
        RUN_DATE,
        tables.read("stored_features"),
    )


def _run_health_report(spark: SparkSession, sf_dir: str) -> Report:
    return run_health_report(
        create_scratch_lake(spark), RUN_DATE, TableCatalog(spark, sf_dir).manifests()
    )


def _ranked_signals_sql(features: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {SIGNAL_ORDER}) AS row_no, ticker, date::TEXT AS date, {SIGNAL_COLUMNS}
        FROM (
            FROM {features} SEMI JOIN listed_tickers USING (ticker) WHERE year(date) IN ({YEAR - 1}, {YEAR})
            QUALIFY date = max(date) OVER (PARTITION BY ticker))"""


def latest_feature_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ticker's latest stored feature row from the run year or the previous year."""
    return reports.get_latest_features(TableCatalog(spark, sf_dir).features(), RUN_DATE)


LATEST_FEATURE_ROW_SQL = build_statement(f"""
    SELECT * FROM kept_features WHERE year(date) IN ({YEAR - 1}, {YEAR})
    QUALIFY date = max(date) OVER (PARTITION BY ticker)""")


def signal_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project every stored feature row onto the signals report schema."""
    return reports.select_signal_columns(
        TableCatalog(spark, sf_dir).read("stored_features")
    )


SIGNAL_PROJECTION_SQL = build_statement(
    f"SELECT ticker, date::TEXT AS date, {SIGNAL_COLUMNS} FROM flagged_features"
)


def signals_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the day's signals report and return all its rows."""
    return _run_signals_report(spark, sf_dir).rows


SIGNALS_REPORT_SQL = build_statement(_ranked_signals_sql("flagged_features"))


def signals_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 30 rows of the signals report as a preview."""
    return _run_signals_report(spark, sf_dir).preview()


SIGNALS_RANKED_SQL = f"SELECT * FROM ({SIGNALS_REPORT_SQL}) WHERE row_no <= 30"


def last_business_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each loaded bar to its business day, rolling weekend dates back to the preceding Friday."""
    business_day = dates.last_business_day(col("date")).alias("business_day")
    return (
        TableCatalog(spark, sf_dir)
        .read("bars")
        .select("bar_id", "ticker", "date", business_day)
    )


LAST_BUSINESS_DAY_SQL = (
    f"SELECT bar_id, ticker, date, {business_day_sql('date')} AS business_day FROM bars"
)


def days_behind(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each manifest's lag behind the expected date, in calendar days."""
    return reports.compute_manifest_health(
        TableCatalog(spark, sf_dir).manifests(), RUN_DATE
    ).drop("status")


DAYS_BEHIND_SQL = build_statement(
    "SELECT ticker, max_date, days_behind FROM manifest_health"
)


def freshness_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each manifest's freshness status from its lag."""
    return reports.compute_manifest_health(
        TableCatalog(spark, sf_dir).manifests(), RUN_DATE
    ).drop("max_date")


FRESHNESS_STATUS_SQL = build_statement(
    "SELECT ticker, days_behind, status FROM manifest_health"
)


def stale_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of tickers more than one day behind, and whether to warn."""
    return reports.compute_stale_totals(days_behind(spark, sf_dir))


STALE_COUNT_SQL = build_statement(
    "SELECT count(*) AS stale_tickers, count(*) > 0 AS warn FROM manifest_health WHERE days_behind > 1"
)


def health_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the day's health report and return all its rows."""
    return _run_health_report(spark, sf_dir).rows


HEALTH_REPORT_SQL = build_statement(
    "SELECT row_number() OVER (ORDER BY status, ticker) AS row_no, * FROM manifest_health"
)


def health_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 rows of the health report as a preview."""
    return _run_health_report(spark, sf_dir).preview()


HEALTH_RANKED_SQL = f"SELECT * FROM ({HEALTH_REPORT_SQL}) WHERE row_no <= 20"


def report_csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the day's health report to CSV and read it back."""
    lake = create_scratch_lake(spark)
    run_health_report(lake, RUN_DATE, TableCatalog(spark, sf_dir).manifests())
    return lake.health_reports.latest().rows.drop("line_id")


REPORT_CSV_SINK_SQL = build_statement(
    f"SELECT {TODAY} AS run_date, * FROM manifest_health"
)


def latest_report_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the latest archived signals report into typed rows and add the number of archived reports."""
    latest_report = parse_latest_report(
        TableCatalog(spark, sf_dir).read("report_lines"), SIGNALS
    )
    report_count = lit(latest_report.report_count).cast("long").alias("report_count")
    return latest_report.rows.select(
        "line_id", "run_date", report_count, *schemas.SIGNALS_REPORT.names
    )


LATEST_REPORT_SCAN_SQL = build_statement(
    """
    SELECT line_id, run_date, (SELECT count(DISTINCT run_date) FROM signal_lines) AS report_count,
        f[1] AS ticker, f[2] AS date, nullif(try_cast(f[3] AS DOUBLE), 'NaN'::DOUBLE) AS px,
        lower(f[4]) = 'true' AS bull_cross, lower(f[5]) = 'true' AS bear_cross,
        nullif(try_cast(f[6] AS DOUBLE), 'NaN'::DOUBLE) AS rsi14,
        lower(f[7]) = 'true' AS rsi_overbought, lower(f[8]) = 'true' AS rsi_oversold
    FROM signal_lines
    WHERE run_date = (SELECT max(run_date) FROM signal_lines) AND len(f) = 8 AND f[1] <> 'ticker'"""
)


def signals_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the daily signals reports for the run year to date and return all their rows."""
    tables = TableCatalog(spark, sf_dir)
    return rebuild_signal_reports(
        create_scratch_lake(spark),
        tables.universe(),
        RUN_YEAR_START,
        RUN_DATE,
        tables.bars(),
    )


SIGNALS_HISTORY_SQL = build_statement(
    f"""
    SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY {SIGNAL_ORDER}) AS row_no,
        ticker, date, {SIGNAL_COLUMNS}, ({business_day_sql("(run_date - 1)")} - date)::INT AS days_behind
    FROM wanted ASOF JOIN recent_signals ON listed = ticker AND run_date > date""",
    wanted=f"""
        SELECT ticker AS listed,
            unnest(generate_series(DATE '{RUN_YEAR_START}', {TODAY}, INTERVAL 1 DAY))::DATE AS run_date
        FROM listed_tickers""",
)


def run_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine the summary metrics of the ingest, feature and health jobs into one row."""
    metrics = union_by_name(
        [
            ingest_run_summary(spark, sf_dir),
            feature_run_summary(spark, sf_dir).drop("tickers"),
            stale_count(spark, sf_dir),
        ]
    )
    return metrics.agg(*[F.max(name).alias(name) for name in metrics.columns])


RUN_TOTALS_SQL = f"""
    SELECT i.*, feature_rows, h.*
    FROM ({INGEST_RUN_SUMMARY_SQL}) i
    POSITIONAL JOIN ({FEATURE_RUN_SUMMARY_SQL}) f
    POSITIONAL JOIN ({STALE_COUNT_SQL}) h"""


def nightly_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly pipeline on a scratch lake and return the signals and health reports joined on ticker."""
    tables = TableCatalog(spark, sf_dir)
    lake = create_scratch_lake(spark).import_tables(
        tables.bars(), tables.features(), tables.read("manifests")
    )
    result = run_nightly_pipeline(
        lake, tables.universe(), RUN_DATE, tables.read("payloads")
    )
    return result.signals.rows.join(
        result.health.rows.drop("row_no"), "ticker", "full"
    ).select(
        "row_no", *schemas.SIGNALS_REPORT.names, "max_date", "days_behind", "status"
    )


NIGHTLY_RUN_SQL = build_statement(
    f"""
    SELECT row_no, ticker, date, {SIGNAL_COLUMNS}, max_date, days_behind, status
    FROM night_report FULL JOIN night_health USING (ticker)""",
    night_prices=f"""
        SELECT *, coalesce(adjusted_close, close) AS px FROM merged_bars WHERE year(date) IN ({YEAR - 1}, {YEAR})""",
    night_signals=signals_sql("night_prices"),
    night_features=f"""
        SELECT ticker, date, {SIGNAL_COLUMNS} FROM flagged_features
        UNION ALL
        SELECT ticker, date, {SIGNAL_COLUMNS} FROM night_signals ANTI JOIN stored_features USING (ticker, date)
        WHERE year(date) = {YEAR}""",
    night_report=_ranked_signals_sql("night_features"),
    night_health=health_sql("(SELECT ticker, max_date FROM merged_manifests)"),
)
