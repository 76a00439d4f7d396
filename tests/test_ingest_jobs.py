"""Tests for the jobs that write bars and manifests. The corrupt inputs are synthetic."""

from pathlib import Path

import pytest

from closebell import schemas
from closebell.operators.ingest import fetch_plan
from closebell.plans.ingest import apply_corrections, backfill_history, run_ingest
from closebell.plans.maintenance import compact_bars, repair_manifests, validate_bars
from closebell.sources.lake import Lake
from closebell.sources.lake_table import PARTITION_BY_TICKER, LakeTable
from closebell.sources.manifests import ManifestStore
from tests.builders import (
    make_bar,
    get_file_mtimes,
    day,
    frame,
    with_load_ids,
    make_manifest,
    make_response,
    collect_sorted_tuples,
    make_universe,
    write_table,
)
from tests.stops import SimulatedCrash, crash_before_call

RUN_DATE = day("2024-01-10")
BARS_AFTER_INGEST = [
    ("LAGS", "2022-12-30", 1.0),
    ("LAGS", "2023-06-01", 2.0),
    ("LAGS", "2024-01-08", 3.0),
    ("LAGS", "2024-01-09", 11.0),
    ("NEW", "2024-01-02", 21.0),
]
MANIFESTS_AFTER_INGEST = [
    ("FRESH", "2024-01-01", "2024-01-09", 5),
    ("LAGS", "2023-06-01", "2024-01-09", 3),
    ("NEW", "2024-01-02", "2024-01-02", 1),
]


@pytest.fixture
def stocked(spark, lake):
    bars = [
        make_bar("LAGS", "2022-12-30", 1.0),
        make_bar("LAGS", "2023-06-01", 2.0),
        make_bar("LAGS", "2024-01-08", 3.0, open=2.5),
    ]
    manifests = [
        make_manifest("LAGS", "2024-01-05"),
        make_manifest("FRESH", "2024-01-09"),
        {"ticker": "NEW", "body": "{"},
    ]
    return lake.import_tables(
        frame(spark, bars),
        manifest_texts=frame(spark, manifests, schemas.MANIFEST_TEXTS),
    )


@pytest.fixture
def universe(spark):
    return make_universe(spark, "FRESH", "LAGS", "NEW", "QUIET")


@pytest.fixture
def payloads(spark):
    responses = [
        make_response(
            2, "LAGS", {"2024-01-09": 12.0, "2024-01-10": 13.0, "2024-01-11": 14.0}
        ),
        make_response(
            1, "LAGS", {"2024-01-05": 9.0, "2024-01-08": 10.0, "2024-01-09": 11.0}
        ),
        make_response(3, "NEW", {"2024-01-01": 20.0, "2024-01-02": 21.0}),
        make_response(4, "QUIET", "slow down", http_status=429),
    ]
    return frame(spark, responses, schemas.PAYLOADS)


def read_stored_bars(lake):
    return collect_sorted_tuples(lake.bars.read(), "ticker", "date", "close")


def read_stored_manifests(lake):
    return collect_sorted_tuples(
        lake.manifests.read(), "ticker", "min_date", "max_date", "row_count"
    )


def assert_ingest_is_complete(lake):
    assert read_stored_bars(lake) == BARS_AFTER_INGEST
    assert read_stored_manifests(lake) == MANIFESTS_AFTER_INGEST
    assert collect_sorted_tuples(
        lake.rejected_payloads.read(), "payload_id", "reason"
    ) == [(2, "future_date"), (4, "http_error")]
    assert collect_sorted_tuples(
        lake.rejected_manifests.read(), "ticker", "raw_text"
    ) == [("NEW", "{")]


def test_fetch_plan_starts_after_cursor_or_uses_eight_day_lookback(stocked, universe):
    plan = fetch_plan(universe, stocked.manifests.read(), RUN_DATE)
    assert collect_sorted_tuples(
        plan, "ticker", "start_date", "end_date", "up_to_date"
    ) == [
        ("FRESH", "2024-01-10", "2024-01-09", True),
        ("LAGS", "2024-01-06", "2024-01-09", False),
        ("NEW", "2024-01-02", "2024-01-09", False),
        ("QUIET", "2024-01-02", "2024-01-09", False),
    ]


def test_ingest_writes_reports_and_is_idempotent(stocked, universe, payloads):
    result = run_ingest(stocked, universe, RUN_DATE, payloads)
    assert_ingest_is_complete(stocked)
    assert result.totals == {"tickers": 4, "updated": 2, "skipped": 2, "rows_added": 3}
    assert collect_sorted_tuples(
        stocked.ingest_reports.read(), "ticker", "outcome", "batch_rows"
    ) == [
        ("FRESH", "up_to_date", 0),
        ("LAGS", "updated", 2),
        ("NEW", "updated", 1),
        ("QUIET", "no_new_rows", 0),
    ]

    mtimes_before = get_file_mtimes(stocked.bars.path)
    assert run_ingest(stocked, universe, RUN_DATE, payloads).totals["updated"] == 0
    assert get_file_mtimes(stocked.bars.path) == mtimes_before
    assert_ingest_is_complete(stocked)


@pytest.mark.parametrize(
    ("owner", "method"), [(LakeTable, "append"), (ManifestStore, "replace")]
)
def test_crashed_ingest_preserves_cursors_and_completes_on_restart(
    stocked, universe, payloads, owner, method
):
    manifests_before = read_stored_manifests(stocked)
    with crash_before_call(owner, method), pytest.raises(SimulatedCrash):
        run_ingest(stocked, universe, RUN_DATE, payloads)
    assert read_stored_manifests(stocked) == manifests_before
    run_ingest(Lake.open(stocked.spark, stocked.root), universe, RUN_DATE, payloads)
    assert_ingest_is_complete(stocked)


def test_incremental_ingest_matches_single_run_on_empty_lake(spark, tmp_path, payloads):
    lakes = [Lake(spark, str(tmp_path / name)) for name in ("once", "twice")]
    for lake, run_date in [
        (lakes[0], RUN_DATE),
        (lakes[1], day("2024-01-09")),
        (lakes[1], RUN_DATE),
    ]:
        run_ingest(lake, make_universe(spark, "LAGS"), run_date, payloads)
    assert len(read_stored_bars(lakes[0])) == 3
    assert read_stored_bars(lakes[0]) == read_stored_bars(lakes[1])
    assert read_stored_manifests(lakes[0]) == read_stored_manifests(lakes[1])


def test_incremental_ingest_skips_processed_files_and_prunes_month_partitions(
    spark, lake
):
    error_response = make_response(1, "A", "<html>")
    old_responses = [
        error_response,
        make_response(2, "A", {"2021-01-04": 0.5, "2024-01-08": 1.0}),
        make_response(3, "LAGS", {"2023-06-01": 2.0}),
    ]
    write_table(Path(lake.landing_path, "old.parquet"), old_responses, schemas.PAYLOADS)
    lake.manifests.import_texts(
        frame(spark, [make_manifest("LAGS", "2023-05-30")], schemas.MANIFEST_TEXTS)
    )
    run_ingest(lake, make_universe(spark, "A"), day("2024-01-09"))

    # Deliberately corrupt the files that the second run must not read.
    (oldest_file,) = Path(lake.landed_bars.path, "month=2021-01-01").glob("*.parquet")
    for processed_file in (Path(lake.landing_path, "old.parquet"), oldest_file):
        processed_file.write_text("no longer Parquet")
    new_responses = [error_response, make_response(4, "A", {"2024-01-09": 3.0})]
    write_table(Path(lake.landing_path, "new.parquet"), new_responses, schemas.PAYLOADS)
    run_ingest(lake, make_universe(spark, "A", "LAGS"), RUN_DATE)

    assert read_stored_bars(lake) == [
        ("A", "2024-01-08", 1.0),
        ("A", "2024-01-09", 3.0),
        ("LAGS", "2023-06-01", 2.0),
    ]
    assert collect_sorted_tuples(
        lake.rejected_payloads.read(), "payload_id", "run"
    ) == [(1, "2024-01-09")]


def test_backfill_ignores_cursors_and_is_idempotent(stocked, payloads):
    assert collect_sorted_tuples(
        backfill_history(stocked, RUN_DATE, payloads), "close", "placement"
    ) == [
        (9.0, "inside"),
        (11.0, "after"),
        (13.0, "after"),
        (20.0, "new_ticker"),
        (21.0, "new_ticker"),
    ]
    assert backfill_history(stocked, RUN_DATE, payloads).isEmpty()
    assert stocked.bars.read().count() == 8


def test_corrections_upsert_latest_values_and_preserve_omitted_fields(
    stocked, payloads
):
    changes = apply_corrections(stocked, RUN_DATE, payloads)
    assert collect_sorted_tuples(
        changes.filter("outcome = 'updated'"), "date", "open", "close"
    ) == [("2024-01-08", 2.5, 10.0)]
    assert [close for _, _, close in read_stored_bars(stocked)] == [
        1,
        2,
        9,
        10,
        12,
        20,
        21,
    ]

    mtimes_before = get_file_mtimes(stocked.bars.path)
    assert apply_corrections(stocked, RUN_DATE, payloads).isEmpty()
    assert get_file_mtimes(stocked.bars.path) == mtimes_before


def test_repaired_cursors_match_stored_bars(stocked):
    issues = collect_sorted_tuples(
        repair_manifests(stocked, RUN_DATE), "ticker", "issue", "days_off"
    )
    assert issues == [("FRESH", "no_bars", None), ("LAGS", "behind", -3)]
    assert collect_sorted_tuples(
        stocked.manifests.read(), "ticker", "state", "max_date"
    ) == [
        ("FRESH", "no_date", None),
        ("LAGS", "ok", "2024-01-08"),
        ("NEW", "unreadable", None),
    ]
    assert repair_manifests(stocked, RUN_DATE).isEmpty()


def test_compaction_keeps_first_load_and_leaves_source_unchanged(
    spark, stocked, tmp_path
):
    stocked.bars.append(frame(spark, [make_bar("LAGS", "2024-01-08", 99.0)]))
    mtimes_before = get_file_mtimes(stocked.bars.path)
    target = Lake(spark, str(tmp_path / "compact"), PARTITION_BY_TICKER)
    compaction_stats = compact_bars(
        stocked.bars.read_in_load_order(), target, "load_order"
    )

    expected = [(2022, 1, 1, 1.0), (2023, 1, 1, 2.0), (2024, 2, 1, 3.0)]
    assert (
        collect_sorted_tuples(
            compaction_stats, "year", "rows_in", "rows_out", "close_sum"
        )
        == expected
    )
    assert get_file_mtimes(stocked.bars.path) == mtimes_before
    assert len(get_file_mtimes(target.bars.path)) == 3


def test_validation_splits_bars_into_valid_and_rejected(spark, lake):
    rows = [
        make_bar("A", "2024-01-02", 1.0),
        make_bar("A", "2024-01-02", 2.0),
        make_bar("A", "2024-01-06", -3.0, volume=-1),
    ]
    calendar = frame(
        spark, [{"exchange": "X", "date": day("2024-01-02")}], schemas.TRADING_DAYS
    )
    validate_bars(
        frame(spark, with_load_ids(rows), schemas.LOADED_BARS), calendar, lake, RUN_DATE
    )
    assert read_stored_bars(lake) == [("A", "2024-01-02", 1.0)]
    assert collect_sorted_tuples(lake.rejected_bars.read(), "close", "rules") == [
        (-3.0, ["non_positive_price", "negative_volume", "closed_day"]),
        (2.0, ["repeated_date"]),
    ]
