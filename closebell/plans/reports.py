"""Jobs that publish reports by run date."""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from closebell.operators import reports
from closebell.operators.ingest import get_history_years
from closebell.operators.ranking import with_row_number
from closebell.sources.lake import Lake
from closebell.sources.manifests import get_manifest_rejects
from closebell.sources.reports import ReportArchive
from closebell.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

# Row limits for report previews. The published files contain all rows.
SIGNALS_PREVIEW_ROWS = 30
HEALTH_PREVIEW_ROWS = 20


@dataclass(frozen=True)
class Report:
    """A published report with all its ``rows``, numbered by ``row_no``."""

    rows: DataFrame
    preview_rows: int

    def row_count(self) -> int:
        return self.rows.count()

    def preview(self) -> DataFrame:
        """Return the first ``preview_rows`` rows in report order."""
        return self.rows.orderBy("row_no").limit(self.preview_rows)


def run_signals_report(
    lake: Lake,
    universe: DataFrame,
    run_date: dt.date,
    features: DataFrame | None = None,
) -> Report:
    """Publish each universe ticker's latest signals, flagged rows first. ``features`` defaults to the lake's."""
    features = (
        lake.features.read(get_history_years(run_date))
        if features is None
        else features
    )
    signals = reports.get_latest_signals(features, universe, run_date)
    return Report(
        _publish(lake.signal_reports, signals, reports.signal_order(), run_date),
        SIGNALS_PREVIEW_ROWS,
    )


def run_health_report(
    lake: Lake, run_date: dt.date, manifests: DataFrame | None = None
) -> Report:
    """Publish the freshness of each manifest. ``manifests`` defaults to the lake's.

    Stale tickers trigger a logged warning and unreadable manifests are quarantined; neither fails the job.
    """
    manifests = materialize(lake.manifests.read() if manifests is None else manifests)
    health = reports.compute_manifest_health(manifests, run_date)
    published_df, totals, _ = run_concurrently(
        lake.spark,
        lambda: _publish(lake.health_reports, health, reports.HEALTH_ORDER, run_date),
        lambda: reports.compute_stale_totals(health).first(),
        lambda: lake.rejected_manifests.add(
            get_manifest_rejects(manifests), run=str(run_date)
        ),
    )
    if totals.warn:
        log.warning(
            "%d tickers are more than one day behind on %s",
            totals.stale_tickers,
            run_date,
        )
    return Report(published_df, HEALTH_PREVIEW_ROWS)


def rebuild_signal_reports(
    lake: Lake,
    universe: DataFrame,
    first_run: dt.date,
    last_run: dt.date,
    bars: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the signals report from bars and republish it for each date in a single-year range."""
    bars = lake.bars.read_series(get_history_years(last_run)) if bars is None else bars
    history = reports.build_signals_history(bars, universe, first_run, last_run)
    run_dates = [
        first_run + dt.timedelta(days)
        for days in range((last_run - first_run).days + 1)
    ]
    lake.signal_reports.publish(history, run_dates)
    return history


def _publish(
    archive: ReportArchive,
    df: DataFrame,
    order: Sequence[Column | str],
    run_date: dt.date,
) -> DataFrame:
    ranked_df = with_row_number(df, order)
    archive.publish(ranked_df.withColumn("run_date", lit(run_date)), [run_date])
    return ranked_df
