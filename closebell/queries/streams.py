"""Streaming queries, each run until it has processed its entire input table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from closebell.operators.frames import estimate_task_count
from closebell.queries.common import RUN_DATE, create_scratch_lake
from closebell.queries.sql_steps import (
    BAR_COLUMNS,
    FEATURE_COLUMNS,
    SIGNAL_COLUMNS,
    features_sql,
    health_sql,
    signals_sql,
    build_statement,
)
from closebell.sources.tables import TableCatalog
from closebell.streaming.feed import FetchMonitor, FreshnessMonitor, OutageMonitor
from closebell.streaming.indicators import FeatureStream, LatestSignalStream
from closebell.streaming.ingest import start_ingest
from closebell.streaming.ordering import stream_in_order
from closebell.workspace import query_setting, new_scratch_path

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _run_stateful_stream(
    start_query: Callable[[DataFrame], StreamingQuery],
    tables: TableCatalog,
    name: str,
    by: str | None = None,
) -> None:
    """Run a stateful streaming query over table ``name``, optionally ordered by column ``by``.

    Spark does not adapt the number of state partitions to the data, and each partition sorts its part of a
    micro-batch. Use the session's setting, or one per core if unset, and raise it as needed to bound partition size.
    """
    spark = tables.spark
    stream_df = stream_in_order(tables.read(name), by) if by else tables.stream(name)
    min_partitions = int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )
    required_partitions = max(
        tables.read(name).rdd.getNumPartitions(), estimate_task_count(tables.read(name))
    )
    with query_setting(
        spark, SHUFFLE_PARTITIONS, max(min_partitions, required_partitions)
    ):
        query = start_query(stream_df)
    query.awaitTermination()


def stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream vendor responses into the lake and return the newly ingested bars."""
    tables = TableCatalog(spark, sf_dir)
    lake = create_scratch_lake(spark).import_tables(bars=tables.bars())
    responses = stream_in_order(tables.read("payloads"), "payload_id")
    start_ingest(
        responses, lake, tables.universe(), new_scratch_path(spark, "ingest")
    ).awaitTermination()
    return lake.bars.read().filter(col("payload_id").isNotNull())


STREAM_INGEST_SQL = build_statement(
    f"""
    SELECT {BAR_COLUMNS}, payload_id
    FROM landed_bars SEMI JOIN listed_tickers USING (ticker) ANTI JOIN bars USING (ticker, date)
    WHERE date < fetch_day
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY payload_id, element_no) = 1"""
)


def stream_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return features for each bar dated later than all previous bars for its ticker."""
    feature_stream = FeatureStream(spark, new_scratch_path(spark, "features"))
    _run_stateful_stream(
        feature_stream.start, TableCatalog(spark, sf_dir), "bars", by="bar_id"
    )
    return feature_stream.read()


STREAM_FEATURES_SQL = build_statement(
    f"SELECT {FEATURE_COLUMNS} FROM accepted_features",
    accepted="""
        SELECT *, coalesce(adjusted_close, close) AS px FROM all_loads
        QUALIFY coalesce(date > max(date) OVER (
            PARTITION BY ticker ORDER BY bar_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)""",
    accepted_signals=signals_sql("accepted"),
    accepted_features=features_sql("accepted_signals"),
)


def stream_signal_board(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the signals for each ticker's latest date."""
    signal_stream = LatestSignalStream(spark, new_scratch_path(spark, "board"))
    _run_stateful_stream(signal_stream.start, TableCatalog(spark, sf_dir), "bars")
    return signal_stream.read()


STREAM_SIGNAL_BOARD_SQL = build_statement(
    f"SELECT ticker, date, {SIGNAL_COLUMNS} FROM all_signals QUALIFY date = max(date) OVER (PARTITION BY ticker)"
)


def stream_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return data freshness per ticker, based on vendor responses."""
    monitor = FreshnessMonitor(spark, new_scratch_path(spark, "freshness"))
    _run_stateful_stream(monitor.start, TableCatalog(spark, sf_dir), "payloads")
    return monitor.read(RUN_DATE)


STREAM_FRESHNESS_SQL = build_statement(
    health_sql("seen"),
    seen="""
        FROM (
            SELECT ticker, count(*) AS responses, max(fetched_at) AS last_fetch,
                max(fetched_at) FILTER (elements IS NOT NULL) AS last_success
            FROM distinct_payloads GROUP BY ticker)
        LEFT JOIN (SELECT ticker, max(date) AS max_date FROM landed_bars WHERE date < fetch_day GROUP BY ticker)
            USING (ticker)""",
)


def stream_fetch_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly vendor fetch metrics per exchange."""
    monitor = FetchMonitor(spark, new_scratch_path(spark, "fetches"))
    _run_stateful_stream(monitor.start, TableCatalog(spark, sf_dir), "payloads")
    return monitor.read()


STREAM_FETCH_WINDOWS_SQL = """
    SELECT exchange, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, count(*) AS responses,
        count(*) FILTER (http_status = 200) AS succeeded, count(*) FILTER (http_status = 429) AS throttled,
        responses - succeeded - throttled AS failed, count(*) FILTER (attempt > 1) AS retries,
        sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
    FROM (SELECT DISTINCT * FROM payloads) GROUP BY exchange, window_start"""


def stream_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each ticker's failed fetches into outages."""
    monitor = OutageMonitor(spark, new_scratch_path(spark, "outages"))
    _run_stateful_stream(monitor.start, TableCatalog(spark, sf_dir), "payloads")
    return monitor.read()


STREAM_OUTAGES_SQL = build_statement(
    """
    SELECT ticker, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure, count(*) AS failures,
        count(*) FILTER (http_status IS DISTINCT FROM 429 OR attempt >= 4) AS gave_up
    FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY ticker ORDER BY fetched_at) AS outage FROM failed)
    GROUP BY ticker, outage""",
    failed="""
        SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY ticker ORDER BY fetched_at)
            > 36 * 3600e6 AS is_new
        FROM (SELECT DISTINCT * FROM payloads WHERE http_status IS DISTINCT FROM 200)""",
)
