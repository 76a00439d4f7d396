"""Vendor feed monitoring: per-ticker freshness, hourly metrics and outages.

Each monitor is a streaming aggregation whose updated rows are upserted into a table. Responses may
arrive out of order or more than once. There is no watermark to drop late data, so every response id is
retained in the disk-backed state store.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    octet_length,
    transform,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from closebell import schemas
from closebell.functions.dates import utc_day
from closebell.functions.text import parse_date
from closebell.operators.reports import with_freshness
from closebell.operators.series import expanding_window
from closebell.schemas import DATE, LONG, STRING, TIMESTAMP
from closebell.sources.payloads import (
    HTTP_THROTTLED,
    MAX_ATTEMPTS,
    field_text,
    payload_elements,
    is_successful_response,
)
from closebell.sources.revisions import VersionedTable
from closebell.streaming.runner import deduplicate_within_partitions, start_upserts

FRESHNESS_SCHEMA = schemas.struct(
    ticker=STRING,
    responses=LONG,
    last_fetch=TIMESTAMP,
    last_success=TIMESTAMP,
    max_date=DATE,
)
HOURLY_FETCH_SCHEMA = schemas.struct(
    exchange=STRING,
    window_start=TIMESTAMP,
    **dict.fromkeys(
        ("responses", "succeeded", "throttled", "failed", "retries", "payload_bytes"),
        LONG,
    ),
)
FAILURE_SLOTS_SCHEMA = schemas.struct(
    ticker=STRING,
    slot=TIMESTAMP,
    first_failure=TIMESTAMP,
    last_failure=TIMESTAMP,
    failures=LONG,
    gave_up=LONG,
)


def _deduplicate_responses(payloads: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate responses, selecting only the id, ``fetched_at`` and ``columns`` to avoid shuffling the bodies."""
    responses = deduplicate_within_partitions(
        payloads.select("payload_id", "fetched_at", *columns),
        ["payload_id"],
        "payload_id",
    )
    return responses.dropDuplicates(["payload_id", "fetched_at"])


def _is_throttled() -> Column:
    return col("http_status").eqNullSafe(HTTP_THROTTLED)


@dataclass(frozen=True)
class FreshnessMonitor:
    """Tracks per-ticker data freshness directly from responses, without waiting for a manifest."""

    spark: SparkSession
    path: str

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/table", FRESHNESS_SCHEMA, ["ticker"]
        )

    def start(self, payloads: DataFrame, every: str | None = None) -> StreamingQuery:
        dates = transform(
            payload_elements(), lambda element: parse_date(field_text(element, "date"))
        )
        fetch_day = utc_day(col("fetched_at"))
        responses = _deduplicate_responses(
            payloads.withColumn("dates", dates),
            "ticker",
            col("dates").isNotNull().alias("is_array"),
            array_max(F.filter("dates", lambda date: date < fetch_day)).alias(
                "last_full_day"
            ),
        )
        updates = responses.groupBy("ticker").agg(
            count("*").alias("responses"),
            F.max("fetched_at").alias("last_fetch"),
            F.max(when(col("is_array"), col("fetched_at"))).alias("last_success"),
            F.max("last_full_day").alias("max_date"),
        )
        return start_upserts(updates, self._table, f"{self.path}/checkpoint", every)

    def read(self, run_date: dt.date) -> DataFrame:
        """Return one row per ticker. Lag and status are computed on read, as they change even without new data."""
        return with_freshness(self._table.read(), run_date)


@dataclass(frozen=True)
class FetchMonitor:
    """Tracks responses, throttling, errors, retries and bytes per exchange and UTC hour."""

    spark: SparkSession
    path: str

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.path}/table",
            HOURLY_FETCH_SCHEMA,
            ["exchange", "window_start"],
        )

    def start(self, payloads: DataFrame, every: str | None = None) -> StreamingQuery:
        payload_size = coalesce(octet_length("payload"), lit(0)).alias("size")
        responses = _deduplicate_responses(
            payloads, "exchange", "http_status", "attempt", payload_size
        )
        hourly_metrics = responses.groupBy(
            "exchange", window("fetched_at", "1 hour")
        ).agg(
            count("*").alias("responses"),
            count_if(is_successful_response()).alias("succeeded"),
            count_if(_is_throttled()).alias("throttled"),
            count_if(~is_successful_response() & ~_is_throttled()).alias("failed"),
            count_if(col("attempt") > 1).alias("retries"),
            F.sum("size").alias("payload_bytes"),
        )
        updates = hourly_metrics.withColumn("window_start", col("window.start"))
        return start_upserts(updates, self._table, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return one row per exchange and hour with at least one response."""
        return self._table.read()


@dataclass(frozen=True)
class OutageMonitor:
    """Tracks per-ticker outages: sequences of failed fetches at most ``gap_hours`` apart.

    A session window emits an outage only after the watermark closes it, and then drops late failures.
    Instead, failures are aggregated in tumbling windows (slots) of ``gap_hours``, so all failures in a slot belong
    to one outage. Sessionizing a ticker's few slots on read gives exact outages at any time, including ongoing ones.
    """

    spark: SparkSession
    path: str
    gap_hours: int = 36

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/table", FAILURE_SLOTS_SCHEMA, ["ticker", "slot"]
        )

    def start(self, payloads: DataFrame, every: str | None = None) -> StreamingQuery:
        is_final_attempt = (~_is_throttled() | (col("attempt") >= MAX_ATTEMPTS)).alias(
            "ends_request"
        )
        failures = _deduplicate_responses(
            payloads.filter(~is_successful_response()), "ticker", is_final_attempt
        )
        slots = failures.groupBy(
            "ticker", window("fetched_at", f"{self.gap_hours} hours")
        ).agg(
            F.min("fetched_at").alias("first_failure"),
            F.max("fetched_at").alias("last_failure"),
            count("*").alias("failures"),
            count_if("ends_request").alias("gave_up"),
        )
        updates = slots.withColumn("slot", col("window.start"))
        return start_upserts(updates, self._table, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return one row per outage; ``gave_up`` counts the failures that were not retried."""
        ticker_window = Window.partitionBy("ticker").orderBy("slot")
        gap_micros = unix_micros("first_failure") - unix_micros(
            lag("last_failure").over(ticker_window)
        )
        max_gap_micros = dt.timedelta(hours=self.gap_hours) // dt.timedelta(
            microseconds=1
        )
        sessionized = (
            self._table.read()
            .withColumn("starts_outage", gap_micros > max_gap_micros)
            .withColumn(
                "outage_no",
                count_if("starts_outage").over(expanding_window(ticker_window)),
            )
        )
        outages = sessionized.groupBy("ticker", "outage_no").agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failures").alias("failures"),
            F.sum("gave_up").alias("gave_up"),
        )
        return outages.drop("outage_no")
