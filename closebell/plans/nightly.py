"""Nightly pipeline for a single lake: ingest, features, signals report and health report."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from closebell.plans.features import run_features
from closebell.plans.ingest import IngestRun, run_ingest
from closebell.plans.reports import Report, run_health_report, run_signals_report
from closebell.sources.lake import Lake
from closebell.workspace import run_concurrently


@dataclass(frozen=True)
class NightlyRun:
    """Results of one nightly pipeline run."""

    ingest: IngestRun
    feature_totals: dict[str, int]
    signals: Report
    health: Report


def run_nightly_pipeline(
    lake: Lake,
    universe: DataFrame,
    run_date: dt.date,
    payloads: DataFrame | None = None,
) -> NightlyRun:
    """Write bars, then manifests, then features, then both reports.

    Each job reads only the persisted output of upstream jobs and adds only what is missing.
    A run interrupted at any point can be completed by rerunning it.
    """
    ingest = run_ingest(lake, universe, run_date, payloads)
    feature_totals = run_features(lake, universe, run_date)
    signals, health = run_concurrently(
        lake.spark,
        lambda: run_signals_report(lake, universe, run_date),
        lambda: run_health_report(lake, run_date),
    )
    return NightlyRun(ingest, feature_totals, signals, health)
