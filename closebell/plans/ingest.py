"""Jobs that ingest vendor responses into the lake's bar table."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from closebell import schemas
from closebell.operators import ingest
from closebell.operators.corrections import corrections
from closebell.sources.files import Folder
from closebell.sources.lake import Lake
from closebell.sources.lake_table import collect_years
from closebell.sources.manifests import get_manifest_rejects
from closebell.sources.payloads import landed_bars, parse_payloads, get_payload_rejects
from closebell.streaming.runner import read_file_stream, start
from closebell.workspace import materialize, measured, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestRun:
    """Per-ticker ingest outcomes and summary counts: ``tickers``, ``updated``, ``skipped`` and ``rows_added``."""

    outcomes: DataFrame
    totals: dict[str, int]


def run_ingest(
    lake: Lake,
    universe: DataFrame,
    run_date: dt.date,
    payloads: DataFrame | None = None,
) -> IngestRun:
    """Ingest each universe ticker from its cursor through the day before ``run_date``, and report the outcomes.

    ``payloads`` is passed to ``parse_landing``. Cursors advance only after their bars are stored, so a
    run interrupted at any point can be completed by rerunning it.
    """
    plan, batch = plan_batch(lake, universe, run_date, payloads)
    # The union of stored and batch dates is the same before and after the insert, so concurrent reads are safe.
    stored_bars = lake.bars.read(ingest.get_history_years(run_date))
    _, manifests, outcomes = run_concurrently(
        lake.spark,
        lambda: lake.bars.insert_missing(batch),
        lambda: materialize(
            ingest.build_refreshed_manifests(stored_bars, batch, run_date)
        ),
        lambda: materialize(ingest.ingest_outcomes(plan, batch).orderBy("ticker")),
    )
    report = outcomes.withColumns(
        {"run_date": lit(run_date), "row_no": monotonically_increasing_id()}
    )
    _, _, totals = run_concurrently(
        lake.spark,
        lambda: lake.manifests.replace(manifests),
        lambda: lake.ingest_reports.publish(report, [run_date]),
        lambda: ingest.compute_ingest_totals(outcomes).first().asDict(),
    )
    log.info("ingest of %s: %s", run_date, totals)
    return IngestRun(outcomes, totals)


def plan_batch(
    lake: Lake,
    universe: DataFrame,
    run_date: dt.date,
    payloads: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the fetch plan and the landed bars that match it.

    Only dates from the oldest cursor onwards are read. Bars older than the bootstrap window are filtered
    to the lagging tickers before any shuffle.
    """
    manifests = lake.manifests.read()
    default_start = run_date - dt.timedelta(days=ingest.BOOTSTRAP_DAYS)

    def build_plan() -> tuple[DataFrame, DataFrame, dt.date]:
        plan = materialize(ingest.fetch_plan(universe, manifests, run_date))
        lagging_plan = measured(plan.filter(col("start_date") < default_start))
        return (
            plan,
            lagging_plan,
            lagging_plan.agg(F.min("start_date")).first()[0] or default_start,
        )

    (plan, lagging_plan, earliest_start), _, _ = run_concurrently(
        lake.spark,
        build_plan,
        lambda: parse_landing(lake, run_date, payloads),
        lambda: lake.rejected_manifests.add(
            get_manifest_rejects(manifests), run=str(run_date)
        ),
    )
    older_bars = ingest.filter_to_plan(
        lake.landed_bars.read(earliest_start).filter(col("date") < default_start),
        lagging_plan,
    )
    batch = ingest.build_ingest_batch(
        lake.landed_bars.read(default_start).unionByName(older_bars), plan
    )
    return plan, materialize(batch.select(*schemas.LAKE_BARS.names))


def parse_landing(
    lake: Lake, run_date: dt.date, payloads: DataFrame | None = None
) -> None:
    """Parse new responses into the lake's landed bars and quarantine invalid records, each only once.

    Processes ``payloads`` and any files in the landing folder that no earlier call has fully processed.
    """

    def process_batch(responses: DataFrame, _batch_id: int = 0) -> None:
        parsed_df = materialize(parse_payloads(responses, run_date))
        run_concurrently(
            lake.spark,
            lambda: lake.landed_bars.add(landed_bars(parsed_df)),
            lambda: lake.rejected_payloads.add_new(
                get_payload_rejects(parsed_df), run=str(run_date)
            ),
        )

    if payloads is not None:
        process_batch(payloads)
    if Folder(lake.spark, lake.landing_path).exists():
        writer = read_file_stream(
            lake.spark, lake.landing_path, schemas.PAYLOADS
        ).writeStream.foreachBatch(process_batch)
        start(writer, f"{lake.checkpoints_path}/landing", every=None).awaitTermination()


def backfill_history(
    lake: Lake, run_date: dt.date, payloads: DataFrame | None = None
) -> DataFrame:
    """Insert and return all landed bars missing from the lake, including those older than the cursors."""
    parse_landing(lake, run_date, payloads)
    missing_bars = materialize(
        ingest.find_backfill_bars(lake.bars.read(), lake.landed_bars.read(), run_date)
    )
    lake.bars.append(missing_bars)
    return missing_bars


def apply_corrections(
    lake: Lake, run_date: dt.date, payloads: DataFrame | None = None
) -> DataFrame:
    """Upsert the vendor's latest corrections into the stored bars, and return the bars written."""
    parse_landing(lake, run_date, payloads)
    landed_df = lake.landed_bars.read()
    changes = materialize(
        corrections(
            lake.bars.read_series(collect_years(landed_df)), landed_df, run_date
        )
    )
    lake.bars.upsert(changes)
    return changes
