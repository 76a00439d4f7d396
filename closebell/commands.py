"""CLI entry points. Each takes a Spark session, paths and dates, and prints a summary."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell import schemas
from closebell.plans import features as feature_jobs
from closebell.plans import ingest as ingest_jobs
from closebell.plans import maintenance, reports
from closebell.plans.analyses import ANALYSES, AnalysisInputs
from closebell.plans.nightly import run_nightly_pipeline
from closebell.plans.retirement import retire_tickers
from closebell.queries.catalog import all_queries
from closebell.sources.lake import Lake
from closebell.sources.lake_table import (
    PARTITION_BY_TICKER,
    PARTITION_BY_YEAR,
    LakeTable,
)
from closebell.sources.reports import CSV_OPTIONS
from closebell.sources.tables import TableCatalog
from closebell.sources.universe import read_universe
from closebell.sources.untyped_files import read_untyped_files
from closebell.streaming.feed import FetchMonitor, FreshnessMonitor, OutageMonitor
from closebell.streaming.indicators import FeatureStream, LatestSignalStream
from closebell.streaming.ingest import start_ingest
from closebell.streaming.runner import read_file_stream

LIVE_TABLES = {
    "features": (FeatureStream, schemas.LOADED_BARS),
    "signal-board": (LatestSignalStream, schemas.LOADED_BARS),
    "freshness": (FreshnessMonitor, schemas.PAYLOADS),
    "fetch-windows": (FetchMonitor, schemas.PAYLOADS),
    "outages": (OutageMonitor, schemas.PAYLOADS),
}


def nightly(spark: SparkSession, root: str, universe: str, run_date: dt.date) -> None:
    """Run ingest, features, signals and health, in that order."""
    result = run_nightly_pipeline(
        Lake.open(spark, root), read_universe(spark, universe), run_date
    )
    _print_summary("ingest", result.ingest.totals)
    _print_summary("features", result.feature_totals)
    _print_preview("signals", result.signals)
    _print_preview("health", result.health)


def ingest(spark: SparkSession, root: str, universe: str, run_date: dt.date) -> None:
    """Update bars and manifests through yesterday from the landed vendor responses."""
    result = ingest_jobs.run_ingest(
        Lake.open(spark, root), read_universe(spark, universe), run_date
    )
    _print_summary("ingest", result.totals)


def features(spark: SparkSession, root: str, universe: str, run_date: dt.date) -> None:
    """Add the run year's missing indicator rows."""
    totals = feature_jobs.run_features(
        Lake.open(spark, root), read_universe(spark, universe), run_date
    )
    _print_summary("features", totals)


def signals(spark: SparkSession, root: str, universe: str, run_date: dt.date) -> None:
    """Publish the ranked signals report."""
    _print_preview(
        "signals",
        reports.run_signals_report(
            Lake.open(spark, root), read_universe(spark, universe), run_date
        ),
    )


def health(spark: SparkSession, root: str, run_date: dt.date) -> None:
    """Publish the freshness report, and warn about stale tickers."""
    _print_preview(
        "health", reports.run_health_report(Lake.open(spark, root), run_date)
    )


def latest_report(spark: SparkSession, root: str, out: str | None = None) -> None:
    """Show the latest signals report or export it as CSV."""
    latest = Lake(spark, root).signal_reports.latest()
    _print_summary(
        "archive", {"reports": latest.report_count, "newest": latest.run_date}
    )
    report_df = latest.rows.orderBy("line_id").select(*schemas.SIGNALS_REPORT.names)
    if out is None:
        report_df.show(reports.SIGNALS_PREVIEW_ROWS, truncate=False)
    else:
        report_df.write.options(**CSV_OPTIONS).csv(out)


def backfill_history(spark: SparkSession, root: str, run_date: dt.date) -> None:
    """Insert all landed bars that are missing from the lake, ignoring the cursors."""
    _print_counts(
        "backfill",
        ingest_jobs.backfill_history(Lake.open(spark, root), run_date),
        "placement",
    )


def apply_corrections(spark: SparkSession, root: str, run_date: dt.date) -> None:
    """Overwrite stored bars with the vendor's latest values."""
    _print_counts(
        "corrections",
        ingest_jobs.apply_corrections(Lake.open(spark, root), run_date),
        "outcome",
    )


def catch_up_features(
    spark: SparkSession, root: str, universe: str, since: dt.date, run_date: dt.date
) -> None:
    """Catch up on missed daily feature runs for a date range."""
    feature_jobs.catch_up_features(
        Lake.open(spark, root), read_universe(spark, universe), since, run_date
    )
    _print_summary("features", {"first_run": since, "last_run": run_date})


def backfill_features(
    spark: SparkSession, root: str, universe: str, since: dt.date | None = None
) -> None:
    """Backfill missing indicator rows for all years."""
    added = feature_jobs.backfill_features(
        Lake.open(spark, root), read_universe(spark, universe), since
    )
    _print_summary("features", {"rows_added": added.count()})


def refresh_features(
    spark: SparkSession, root: str, source: str, run_date: dt.date
) -> None:
    """Recompute features made stale by later loads in a table of loaded bars."""
    loaded_bars = spark.read.schema(schemas.LOADED_BARS).parquet(source)
    refreshed = feature_jobs.refresh_corrected_features(
        Lake.open(spark, root), loaded_bars, run_date
    )
    _print_summary("features", {"rows_written": refreshed.count()})


def rebuild_signals(
    spark: SparkSession, root: str, universe: str, since: dt.date, run_date: dt.date
) -> None:
    """Republish the signals reports for a date range within one year."""
    history = reports.rebuild_signal_reports(
        Lake.open(spark, root), read_universe(spark, universe), since, run_date
    )
    _print_summary(
        "signals", {"reports": (run_date - since).days + 1, "rows": history.count()}
    )


def repair_manifests(spark: SparkSession, root: str, run_date: dt.date) -> None:
    """Reset cursors that are inconsistent with the stored bars."""
    _print_counts(
        "repaired",
        maintenance.repair_manifests(Lake.open(spark, root), run_date),
        "issue",
    )


def export_manifests(spark: SparkSession, root: str) -> None:
    """Export updated cursors to their per-ticker JSON files."""
    _print_summary(
        "export", {"manifests": Lake.open(spark, root).manifests.export_files().count()}
    )


def retire(spark: SparkSession, root: str, archive: str, universe: str) -> None:
    """Move the bars, features and manifests of unlisted tickers to an archive lake."""
    statuses = retire_tickers(
        Lake.open(spark, root),
        Lake.open(spark, archive),
        read_universe(spark, universe),
    )
    _print_counts("retired", statuses, "retired")


def compact(
    spark: SparkSession,
    root: str,
    out: str,
    by_ticker: bool = False,
    untyped: bool = False,
) -> None:
    """Deduplicate the bars and compact them into a few sorted files in a new lake."""
    target = Lake(spark, out, PARTITION_BY_TICKER if by_ticker else PARTITION_BY_YEAR)
    row_counts = maintenance.compact_bars(
        _read_stored_rows(Lake.open(spark, root).bars, untyped), target, "load_order"
    )
    totals = row_counts.agg(
        F.sum("rows_in").alias("rows_in"), F.sum("rows_out").alias("rows_out")
    )
    _print_summary("compaction", totals.first().asDict())


def upgrade_features(
    spark: SparkSession, root: str, out: str, untyped: bool = False
) -> None:
    """Copy the features to a new lake with the current schema, rebuilding missing flags."""
    upgraded = maintenance.upgrade_features(
        [_read_stored_rows(Lake.open(spark, root).features, untyped)], Lake(spark, out)
    )
    _print_counts("repaired", upgraded, "repaired")


def validate_bars(
    spark: SparkSession, source: str, calendar: str, out: str, run_date: dt.date
) -> None:
    """Validate a table of loaded bars, writing valid rows to a new lake and quarantining the rest."""
    loaded_bars = spark.read.schema(schemas.LOADED_BARS).parquet(source)
    trading_days = spark.read.schema(schemas.TRADING_DAYS).parquet(calendar)
    _print_counts(
        "broken rules",
        maintenance.validate_bars(
            loaded_bars, trading_days, Lake(spark, out), run_date
        ),
        "rule",
    )


def bar_history(spark: SparkSession, source: str, out: str) -> None:
    """Write the version history of every bar in a table of loaded bars."""
    versions = maintenance.write_bar_history(
        spark.read.schema(schemas.LOADED_BARS).parquet(source), out
    )
    _print_summary("history", {"versions": versions.count()})


def import_tables(spark: SparkSession, source: str, out: str) -> None:
    """Create a new lake from a flat export of bars, features and manifests."""
    tables = TableCatalog(spark, source)
    Lake(spark, out).import_tables(
        tables.bars(), tables.features(), tables.read("manifests")
    )


def stream_ingest(
    spark: SparkSession, root: str, universe: str, every: str | None = None
) -> None:
    """Load vendor responses into the lake as they land."""
    lake = Lake.open(spark, root)
    payloads = read_file_stream(spark, lake.landing_path, schemas.PAYLOADS)
    checkpoint = f"{lake.checkpoints_path}/ingest"
    start_ingest(
        payloads, lake, read_universe(spark, universe), checkpoint, every
    ).awaitTermination()


def stream(
    spark: SparkSession, table: str, source: str, out: str, every: str | None = None
) -> None:
    """Update a live table by streaming loaded bars or vendor responses from a landing directory."""
    job_class, schema = LIVE_TABLES[table]
    job_class(spark, out).start(
        read_file_stream(spark, source, schema), every
    ).awaitTermination()


def analyze(
    spark: SparkSession,
    analysis: str,
    root: str,
    run_date: dt.date,
    out: str,
    universe: str | None = None,
    calendar: str | None = None,
    benchmark: str | None = None,
) -> None:
    """Run an analysis on a lake, and write its results and any model to a new directory."""
    inputs = AnalysisInputs(
        Lake(spark, root), run_date, f"{out}/learned", universe, calendar, benchmark
    )
    _show_or_write(ANALYSES[analysis](inputs), f"{out}/rows")


def query(spark: SparkSession, name: str, source: str, out: str | None = None) -> None:
    """Run a predefined query over a flat export."""
    _show_or_write(all_queries()[name](spark, source), out)


def _read_stored_rows(table: LakeTable, untyped: bool) -> DataFrame:
    return (
        read_untyped_files(table.spark, table.path, table.schema)
        if untyped
        else table.read_in_load_order()
    )


def _print_summary(title: str, metrics: Mapping[str, object]) -> None:
    print(f"{title}:", *[f"{name}={value}" for name, value in metrics.items()])


def _print_counts(title: str, df: DataFrame, group_col: str) -> None:
    """Print the row count for each value of the low-cardinality column ``group_col``."""
    _print_summary(title, dict(sorted(df.groupBy(group_col).count().collect())))


def _print_preview(title: str, report: reports.Report) -> None:
    _print_summary(title, {"rows": report.row_count()})
    report.preview().show(report.preview_rows, truncate=False)


def _show_or_write(df: DataFrame, out: str | None) -> None:
    if out is None:
        df.show(truncate=False)
    else:
        df.write.parquet(out)
