"""Streaming ingestion of vendor responses into the bar lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from closebell import schemas
from closebell.functions.dates import utc_day
from closebell.operators.bars import filter_to_universe
from closebell.operators.ingest import keep_first_landed
from closebell.sources.lake import Lake
from closebell.sources.payloads import landed_bars, parse_payloads, get_payload_rejects
from closebell.streaming.ordering import BatchIdLog
from closebell.streaming.runner import start
from closebell.workspace import materialize, run_concurrently


def start_ingest(
    payloads: DataFrame,
    lake: Lake,
    universe: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Insert bars for the tickers in ``universe`` exactly once, from a stream of responses in arrival order.

    The job fails if a new, non-empty response has a lower ``payload_id`` than one from an earlier batch.
    """
    id_log = BatchIdLog(lake.spark, f"{checkpoint}/payload_ids")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_payloads(batch_df, today=utc_day(col("fetched_at"))))
        id_log.admit(parsed.select("payload_id").distinct(), batch_id)
        load_responses(parsed, lake, universe, run=f"batch-{batch_id}")

    return start(payloads.writeStream.foreachBatch(process_batch), checkpoint, every)


def load_responses(
    parsed: DataFrame, lake: Lake, universe: DataFrame, run: str
) -> None:
    """Insert the new bars from a batch of parsed responses, and quarantine its rejects under ``run``.

    Only bars dated before their UTC fetch date are loaded. Bars are deduplicated against the lake itself,
    so the stream is stateless, late bars are always accepted, and replaying a batch is idempotent.
    """
    fetch_day = utc_day(col("fetched_at"))

    def insert_bars() -> None:
        completed_bars = keep_first_landed(
            landed_bars(parsed).filter(col("date") < fetch_day)
        )
        universe_bars = materialize(
            filter_to_universe(completed_bars, universe).select(
                *schemas.LAKE_BARS.names
            )
        )
        lake.bars.insert_missing(universe_bars)

    run_concurrently(
        lake.spark,
        insert_bars,
        lambda: lake.rejected_payloads.add(get_payload_rejects(parsed), run),
    )
