"""Tests for the jobs that write the features table."""

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from closebell import schemas
from closebell.operators.features import compute_features_for_years
from closebell.plans.features import (
    backfill_features,
    catch_up_features,
    refresh_corrected_features,
    run_features,
)
from closebell.plans.maintenance import upgrade_features
from closebell.sources.lake import Lake
from tests.builders import (
    get_file_mtimes,
    day,
    frame,
    with_load_ids,
    make_bar_series,
    collect_sorted_tuples,
    make_universe,
    prices_from_log_returns,
)
from tests.comparison import assert_same_rows

RUN_DATE = day("2025-01-09")
# From December 2023 through 8 January 2025.
HISTORY = make_bar_series(
    "A",
    prices_from_log_returns(np.random.default_rng(7).normal(0, 0.02, 289)),
    "2023-12-01",
)


def feature(ticker, date, **fields):
    return {"ticker": ticker, "exchange": "X", "date": day(date), **fields}


@pytest.fixture
def stocked(spark, lake):
    return lake.import_tables(
        frame(spark, HISTORY + make_bar_series("UNLISTED", [1.0], "2025-01-02"))
    )


@pytest.fixture
def universe(spark):
    return make_universe(spark, "A", "NO BARS")


def test_daily_run_appends_only_to_run_year_without_overwriting(
    spark, stocked, universe
):
    existing_rows = [
        feature("A", "2024-05-02", px=-1.0),
        feature("A", "2025-01-02", px=-2.0),
    ]
    stocked.features.create(frame(spark, existing_rows, schemas.FEATURES))
    mtimes_before = get_file_mtimes(stocked.features.path)

    assert run_features(stocked, universe, RUN_DATE) == {
        "tickers": 2,
        "feature_rows": 6,
    }
    assert collect_sorted_tuples(
        stocked.features.read().filter("written_on IS NULL"), "px"
    ) == [(-2.0,), (-1.0,)]
    mtimes_after = get_file_mtimes(stocked.features.path)
    assert all(
        "year=2025" in path for path, _ in mtimes_after.items() - mtimes_before.items()
    )

    run_features(stocked, universe, RUN_DATE)
    assert get_file_mtimes(stocked.features.path) == mtimes_after


def test_daily_run_deduplicates_bars_from_another_writer(spark, stocked, universe):
    stocked.bars.append(frame(spark, [{**HISTORY[-2], "close": 500.0}]))
    run_features(stocked, universe, RUN_DATE)
    assert_same_rows(
        stocked.features.read().drop("written_on"),
        compute_features_for_years(frame(spark, HISTORY), [2025]),
    )


def test_ignores_bars_before_warm_up_year(spark):
    recent_bars = [row for row in HISTORY if row["date"].year > 2023][-30:]
    old_bars = make_bar_series("A", [1e6] * 60, "2023-09-01")
    assert_same_rows(
        *[
            compute_features_for_years(frame(spark, rows), [2025])
            for rows in (recent_bars, old_bars + recent_bars)
        ]
    )


def test_corrupt_feature_file_fails_the_run(stocked, universe):
    corrupt_file = Path(
        stocked.features.path, "exchange=X", "year=2025", "part-0.parquet"
    )
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_features(stocked, universe, RUN_DATE)
    assert list(get_file_mtimes(stocked.features.path)) == [
        "exchange=X/year=2025/part-0.parquet"
    ]


def test_catch_up_matches_daily_runs_and_is_resumable(
    spark, stocked, universe, tmp_path
):
    run_dates = [day("2024-12-30") + dt.timedelta(days) for days in range(5)]
    daily_lake = Lake(spark, str(tmp_path / "daily"))
    for run_date in run_dates:
        run_features(
            daily_lake,
            universe,
            run_date,
            stocked.bars.read().filter(col("date") < run_date),
        )

    catch_up_features(stocked, universe, run_dates[0], run_dates[1])
    catch_up_features(stocked, universe, run_dates[0], run_dates[-1])
    assert_same_rows(stocked.features.read(), daily_lake.features.read())
    assert stocked.features.read().filter("date = '2024-12-31'").isEmpty()


def test_backfill_includes_year_end_and_is_idempotent(stocked, universe):
    run_features(stocked, universe, RUN_DATE)
    assert collect_sorted_tuples(
        backfill_features(stocked, universe, day("2024-12-31")), "date"
    ) == [("2024-12-31",)]
    backfill_features(stocked, universe)
    assert stocked.features.read().count() == len(HISTORY)
    assert backfill_features(stocked, universe).isEmpty()


def test_refresh_replaces_rows_from_corrected_date_onward(spark, stocked, universe):
    run_features(stocked, universe, RUN_DATE)
    corrected_bar = {**HISTORY[-3], "close": 500.0}
    refresh_corrected_features(
        stocked,
        frame(spark, with_load_ids([*HISTORY, corrected_bar]), schemas.LOADED_BARS),
        RUN_DATE,
    )

    expected = compute_features_for_years(
        frame(spark, [*HISTORY[:-3], corrected_bar, *HISTORY[-2:]]), [2025]
    )
    assert_same_rows(stocked.features.read().drop("written_on"), expected)
    assert stocked.features.read().filter("written_on IS NOT NULL").count() == 3


def test_upgrade_matches_columns_by_name_and_unifies_schemas(spark, lake):
    key_schema = schemas.struct(
        ticker=schemas.STRING, exchange=schemas.STRING, date=schemas.DATE
    )
    false_flags = dict.fromkeys(schemas.SIGNAL_FLAGS, False)
    source_dfs = [
        frame(spark, [feature("A", "2023-01-02")], key_schema),
        frame(
            spark,
            [feature("A", "2024-01-02", rsi14=71)],
            schemas.struct(key_schema, rsi14=schemas.INT),
        ),
        frame(
            spark,
            [feature("A", "2025-01-02", rsi14=1.0, **false_flags)],
            schemas.FEATURES,
        ),
    ]
    assert collect_sorted_tuples(
        upgrade_features(source_dfs, lake), "rsi14", "repaired"
    ) == [(None, True), (1.0, False), (71.0, True)]
    flags = collect_sorted_tuples(
        lake.features.read(), "rsi14", "rsi_overbought", "rsi_oversold", "bull_cross"
    )
    assert flags == [
        (None, False, False, False),
        (1.0, False, False, False),
        (71.0, True, False, False),
    ]
    files = Path(lake.features.path).rglob("*.parquet")
    assert len({pq.read_schema(path).to_string() for path in files}) == 1
