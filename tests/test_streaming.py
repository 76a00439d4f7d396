"""Streaming results match batch results regardless of micro-batch boundaries, input order and restarts."""

import datetime as dt
import os
import random
import weakref
from itertools import count
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from closebell import schemas
from closebell.queries import streams
from closebell.queries.common import RUN_DATE
from closebell.sources.revisions import VersionedTable
from closebell.sources.tables import TableCatalog
from closebell.streaming import indicators, ingest
from closebell.streaming.feed import FetchMonitor, FreshnessMonitor, OutageMonitor
from closebell.streaming.indicators import (
    RECENT_ROWS,
    FeatureStream,
    LatestSignalStream,
)
from closebell.streaming.ordering import stream_in_order
from closebell.streaming.runner import (
    read_file_stream,
    deduplicate_within_partitions,
    deduplicate_across_partitions,
)
from tests.awkward import build_edge_case_tables
from tests.builders import (
    LARGE_DATA_CONF,
    with_load_ids,
    make_response,
    make_bar_series,
    settings,
    collect_sorted_tuples,
    make_universe,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql
from tests.stops import crash_after_call

TABLES = build_edge_case_tables()


class LandingZone:
    """A source directory where files are written in sequence and each is read as its own micro-batch."""

    def __init__(self, spark, base_dir, schema):
        self.spark = spark
        self.folder = base_dir / "landing"
        self.schema = schema
        self.clock = count(1_700_000_000)

    def land(self, *batches):
        for rows in batches:
            mtime = next(self.clock)
            write_table(self.folder / f"{mtime}.parquet", rows, self.schema)
            os.utime(self.folder / f"{mtime}.parquet", (mtime, mtime))
        return read_file_stream(
            self.spark, str(self.folder), self.schema, bytes_per_batch=1
        )


def split_into_thirds(rows):
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def count_input_rows(query):
    query.awaitTermination()
    return sum(progress["numInputRows"] for progress in query.recentProgress)


@pytest.mark.parametrize(
    ("job", "table", "schema", "sql"),
    [
        (
            LatestSignalStream,
            "bars",
            schemas.LOADED_BARS,
            streams.STREAM_SIGNAL_BOARD_SQL,
        ),
        (FreshnessMonitor, "payloads", schemas.PAYLOADS, streams.STREAM_FRESHNESS_SQL),
        (FetchMonitor, "payloads", schemas.PAYLOADS, streams.STREAM_FETCH_WINDOWS_SQL),
        (OutageMonitor, "payloads", schemas.PAYLOADS, streams.STREAM_OUTAGES_SQL),
    ],
    ids=["board", "freshness", "fetches", "outages"],
)
def test_live_tables_handle_unordered_input_and_batch_replay(
    spark, tmp_path, awkward, job, table, schema, sql
):
    first, second, third = split_into_thirds(
        random.Random(8).sample(TABLES[table], len(TABLES[table]))
    )
    landing = LandingZone(spark, tmp_path, schema)
    stream_job = job(spark, str(tmp_path / "live"))

    with crash_after_call(VersionedTable, "upsert", call=2), pytest.raises(
        StreamingQueryException
    ):
        stream_job.start(landing.land(first, second)).awaitTermination()
    assert count_input_rows(stream_job.start(landing.land(third))) <= len(second) + len(
        third
    )

    assert_same_rows(
        stream_job.read(RUN_DATE) if job is FreshnessMonitor else stream_job.read(),
        run_sql(sql, awkward.folder),
    )


def test_late_arriving_failure_merges_two_outages(spark, tmp_path):
    def make_failed_response(hours):
        fetched_at = dt.datetime(2025, 3, 1, tzinfo=dt.UTC) + dt.timedelta(hours=hours)
        return make_response(hours, "A", None, http_status=500, fetched_at=fetched_at)

    landing = LandingZone(spark, tmp_path, schemas.PAYLOADS)
    monitor = OutageMonitor(spark, str(tmp_path / "live"))
    monitor.start(
        landing.land([make_failed_response(0), make_failed_response(72)])
    ).awaitTermination()
    assert collect_sorted_tuples(monitor.read(), "failures") == [(1,), (1,)]
    monitor.start(landing.land([make_failed_response(36)])).awaitTermination()
    assert collect_sorted_tuples(monitor.read(), "failures") == [(3,)]


def test_feature_state_persists_across_batches_and_restarts(spark, tmp_path, awkward):
    first, second, third = split_into_thirds(TABLES["bars"])
    landing = LandingZone(spark, tmp_path, schemas.LOADED_BARS)
    feature_stream = FeatureStream(spark, str(tmp_path / "live"))
    feature_stream.start(
        landing.land(first[:30], first[30:], second)
    ).awaitTermination()
    assert count_input_rows(feature_stream.start(landing.land(third))) == len(third)

    assert_same_rows(
        feature_stream.read(), run_sql(streams.STREAM_FEATURES_SQL, awkward.folder)
    )
    state_df = spark.read.format("statestore").load(f"{feature_stream.path}/checkpoint")
    assert (
        state_df.agg(F.max(size("value.groupState.recent"))).first()[0] == RECENT_ROWS
    )


def test_ema_tracks_null_price_gap_length_across_batches(spark, tmp_path):
    bars = with_load_ids(make_bar_series("A", [None, 10.0, None, None, 31.0]))
    landing = LandingZone(spark, tmp_path, schemas.LOADED_BARS)
    feature_stream = FeatureStream(spark, str(tmp_path / "live"))
    feature_stream.start(
        landing.land(bars[:1], bars[1:3], bars[3:4], bars[4:])
    ).awaitTermination()
    alpha = 2 / 21
    last_ema = ((1 - alpha) ** 3 * 10 + alpha * 31) / ((1 - alpha) ** 3 + alpha)
    assert [
        ema for _, ema in collect_sorted_tuples(feature_stream.read(), "date", "ema20")
    ] == pytest.approx([None, 10, 10, 10, last_ema])


def test_ingest_is_idempotent_on_batch_replay(spark, tmp_path, lake, awkward):
    first, second, third = split_into_thirds(
        sorted(TABLES["payloads"], key=lambda row: row["payload_id"])
    )
    landing = LandingZone(spark, tmp_path, schemas.PAYLOADS)
    lake.import_tables(awkward.bars())

    def start_query(*batches):
        return ingest.start_ingest(
            landing.land(*batches), lake, awkward.universe(), f"{tmp_path}/checkpoint"
        )

    with crash_after_call(ingest, "load_responses", call=2), pytest.raises(
        StreamingQueryException
    ):
        start_query(first, second).awaitTermination()
    assert count_input_rows(start_query(third)) == len(second) + len(third)

    ingested_df = lake.bars.read().filter("payload_id IS NOT NULL")
    assert_same_rows(ingested_df, run_sql(streams.STREAM_INGEST_SQL, awkward.folder))
    rejected_df = lake.rejected_payloads.read()
    assert 0 < rejected_df.count() == rejected_df.distinct().count()


def test_deduplicates_by_key_within_and_across_partitions(spark):
    df = spark.range(100_000, 0, -1, numPartitions=2).selectExpr("id", "id % 2 AS key")
    assert collect_sorted_tuples(
        deduplicate_within_partitions(df, ["key"], "id"), "id"
    ) == [(1,), (2,), (50_001,), (50_002,)]
    assert collect_sorted_tuples(
        deduplicate_across_partitions(df, ["key"], "id"), "id"
    ) == [(1,), (2,)]


def test_unordered_files_produce_same_features_across_multiple_batches(
    spark, tmp_path, awkward
):
    landing = LandingZone(spark, tmp_path, schemas.LOADED_BARS)
    feature_stream = FeatureStream(spark, str(tmp_path / "live"))
    landing.land(
        *split_into_thirds(random.Random(9).sample(TABLES["bars"], len(TABLES["bars"])))
    )
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": 3}):
        query = feature_stream.start(
            stream_in_order(
                spark.read.parquet(str(landing.folder)), "bar_id", bytes_per_batch=1
            )
        )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert_same_rows(
        feature_stream.read(), run_sql(streams.STREAM_FEATURES_SQL, awkward.folder)
    )


def test_feature_stream_fails_on_out_of_order_bar(spark, tmp_path):
    first, second = with_load_ids(make_bar_series("A", [1.0, 2.0]))
    landing = LandingZone(spark, tmp_path, schemas.LOADED_BARS)
    feature_stream = FeatureStream(spark, str(tmp_path / "live"))
    with pytest.raises(StreamingQueryException, match="out of order"):
        feature_stream.start(landing.land([second], [first])).awaitTermination()


def test_ingest_accepts_redelivery_but_fails_on_out_of_order_response(
    spark, tmp_path, lake
):
    first, second, third = (
        make_response(payload_id, "A", {"2025-03-03": float(payload_id)})
        for payload_id in (1, 2, 3)
    )
    responses_df = LandingZone(spark, tmp_path, schemas.PAYLOADS).land(
        [first, third], [first], [second]
    )
    with pytest.raises(StreamingQueryException, match="out of order: 2 came after 3"):
        ingest.start_ingest(
            responses_df, lake, make_universe(spark, "A"), f"{tmp_path}/checkpoint"
        ).awaitTermination()


def test_latest_signal_stream_does_not_buffer_all_ticker_dataframes_in_a_task(
    spark, tmp_path, monkeypatch
):
    original_update = indicators._revise_board
    output_refs = []

    def tracked_update(key, chunks, state):
        for pdf in original_update(key, chunks, state):
            output_refs.append(weakref.ref(pdf))
            if sum(ref() is not None for ref in output_refs) > 1100:
                raise MemoryError("the frames pile up")
            yield pdf

    monkeypatch.setattr(indicators, "_revise_board", tracked_update)
    bars = with_load_ids(
        row for i in range(1300) for row in make_bar_series(f"T{i}", [1.0])
    )
    signal_stream = LatestSignalStream(spark, str(tmp_path / "live"))
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        signal_stream.start(
            LandingZone(spark, tmp_path, schemas.LOADED_BARS).land(bars)
        ).awaitTermination()
    assert signal_stream.read().count() == 1300
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"


def test_state_partitions_scale_with_row_count_regardless_of_compression(
    spark, tmp_path
):
    spark.range(3_000_000, numPartitions=1).selectExpr("'A' AS ticker").write.parquet(
        f"{tmp_path}/bars.parquet"
    )
    partition_counts = []

    def fake_start(_df):
        partition_counts.append(spark.conf.get(streams.SHUFFLE_PARTITIONS))
        return mock.Mock()

    with settings(spark, {streams.SHUFFLE_PARTITIONS: 2}):
        streams._run_stateful_stream(
            fake_start, TableCatalog(spark, str(tmp_path)), "bars"
        )
        assert (partition_counts, spark.conf.get(streams.SHUFFLE_PARTITIONS)) == (
            ["3"],
            "2",
        )
