"""Edge-case tests for the analytics queries, using synthetic tables small enough to verify by hand."""

import json
import math
from itertools import accumulate

import pytest

from closebell.queries.catalog import all_queries
from closebell.queries.common import BENCHMARK
from closebell.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    make_bar,
    day,
    with_load_ids,
    make_manifest,
    make_response,
    make_bar_series,
    collect_sorted_tuples,
    write_table,
)

# Flat until Friday 8 March 2024. Monday is a bull cross, and Thursday a bear cross and the only oversold day.
CROSSOVER_BARS = make_bar_series("A", [100.0] * 50 + [110.0, 121.0, 99.0, 66.0, 72.6])


@pytest.fixture
def rows_of(spark, tmp_path):
    """Run a query on the given tables (all others empty) and return the selected columns as sorted rows."""

    def run_query(
        query_name: str, columns: str, condition: str = "true", **tables
    ) -> list:
        for table, schema in TABLE_SCHEMAS.items():
            rows = [
                {"line_id": i, **row}
                for i, row in enumerate(with_load_ids(tables.get(table, [])))
            ]
            write_table(tmp_path / f"{table}.parquet", rows, schema)
        actual = collect_sorted_tuples(
            all_queries()[query_name](spark, str(tmp_path)).filter(condition),
            *columns.split(),
        )
        return [pytest.approx(row, abs=1e-9) for row in actual]

    return run_query


def calendar(*dates: str) -> list[dict]:
    return [{"exchange": "X", "date": day(date)} for date in dates]


def bars_from_simple_returns(ticker: str, returns: list[float]) -> list[dict]:
    return make_bar_series(
        ticker,
        list(
            accumulate(
                returns,
                lambda price, daily_return: price * (1 + daily_return),
                initial=100.0,
            )
        ),
    )


def make_adjusted_bars(*price_pairs: tuple) -> list[dict]:
    closes, adjusted_closes = zip(*price_pairs)
    return [
        row | {"adjusted_close": value}
        for row, value in zip(make_bar_series("A", closes), adjusted_closes)
    ]


def test_coverage_counts_distinct_dates_and_is_case_sensitive(rows_of):
    assert rows_of(
        "universe_coverage",
        "ticker listed has_manifest bar_dates last_bar last_feature features_due",
        universe_lines=[{"line": line} for line in (" A ", "A", "a")],
        bars=[
            make_bar("A", date, 1.0)
            for date in ("2024-12-31", "2025-01-02", "2025-01-03", "2025-01-03")
        ],
        stored_features=[make_bar("A", "2025-01-02", None)],
        manifests=[{"ticker": "B", "body": "{"}],
    ) == [
        ("A", True, False, 3, "2025-01-03", "2025-01-02", 1),
        ("B", False, True, 0, None, None, 0),
        ("a", True, False, 0, None, None, 0),
    ]


def test_missing_sessions_ignore_non_trading_day_bars_and_count_null_prices_as_present(
    rows_of,
):
    assert rows_of(
        "missing_sessions",
        "gap_start gap_end sessions open_ended",
        trading_days=calendar(
            "2025-02-27",
            "2025-02-28",
            *(f"2025-03-{n:02d}" for n in (3, 4, 5, 6, 7, 10)),
        ),
        bars=[
            make_bar("A", date, None)
            for date in ("2025-02-27", "2025-03-01", "2025-03-04", "2025-03-06")
        ],
    ) == [
        ("2025-02-28", "2025-03-03", 2, False),
        ("2025-03-05", "2025-03-05", 1, False),
        ("2025-03-07", "2025-03-07", 1, True),
    ]


def test_sessions_behind_excludes_holidays_and_run_date(rows_of):
    cursors = {
        "A": "2025-03-06",
        "B": "2025-03-05",
        "C": "2025-03-04",
        "D": "2025-03-20",
        "E": None,
    }
    assert rows_of(
        "calendar_health",
        "ticker sessions_behind status",
        trading_days=calendar("2025-03-05", "2025-03-06", "2025-03-10"),
        manifests=[
            *(make_manifest(*cursor) for cursor in cursors.items()),
            make_manifest("F", "2025-03-06", "x"),
        ],
    ) == [
        ("A", 0, "ok"),
        ("B", 1, "stale-1d"),
        ("C", 2, "stale"),
        ("D", 0, "ok"),
        ("E", None, "no-data"),
        ("F", None, "no-calendar"),
    ]


def test_restatements_use_only_non_null_fields_of_latest_vendor_bar(rows_of):
    vendor_bars = [{"close": 11, "high": 6}, {"open": 3, "high": 5 + 1e-10}]
    assert rows_of(
        "vendor_restatements",
        "field_name stored_value vendor_value payload_id",
        bars=[make_bar("A", "2025-03-03", 10.0, high=5.0)],
        payloads=[
            make_response(i, "A", json.dumps([{"date": "2025-03-03", **bar}]))
            for i, bar in enumerate(vendor_bars, 1)
        ],
    ) == [("open", None, 3.0, 2)]


def test_drift_ignores_unmatched_rows_and_counts_null_mismatches(rows_of):
    stored_values = [
        {"px": 11.0, "sma20": 1.0},
        {"px": 17.0, "sma20": math.nan},
        {"px": 99.0},
    ]
    assert rows_of(
        "feature_drift_audit",
        "feature pairs null_mismatches mean_gap max_gap",
        "feature IN ('px', 'sma20')",
        bars=make_bar_series("A", [10.0, 20.0], "2025-01-02"),
        stored_features=[
            row | values
            for row, values in zip(
                make_bar_series("A", [None] * 3, "2025-01-02"), stored_values
            )
        ],
    ) == [("px", 2, 0, 2.0, 3.0), ("sma20", 2, 1, None, None)]


def test_adjustment_events_detect_split_across_invalid_bar_and_ignore_rounding(rows_of):
    bars = make_adjusted_bars((100.0, 50.0), (100.0, 50.04), (0.0, 50.0), (50.0, 50.04))
    actual = rows_of("adjustment_events", "date previous_date factor ratio", bars=bars)
    assert actual == [("2024-01-04", "2024-01-02", 1.0008, 2.0)]


def test_missing_adjusted_close_is_reported_only_before_split(rows_of):
    bars = make_adjusted_bars((100.0, 50.0), (110.0, None), (50.0, 50.0), (60.0, None))
    assert rows_of("adjustment_gaps", "date factor implied_close", bars=bars) == [
        ("2024-01-02", 0.5, 55.0)
    ]


def test_delivered_outcome_requires_valid_bar(rows_of):
    responses = [
        ("A", None, 429),
        ("A", {"2025-03-03": 1.0}, 200),
        ("B", "[null]", 200),
    ]
    responses += [("C", "[]", 200), ("D", "", None)]
    payloads = [
        make_response(i, ticker, body, http_status=status)
        for i, (ticker, body, status) in enumerate(responses)
    ]
    actual = rows_of(
        "request_outcomes", "ticker attempts outcome", payloads=payloads * 2
    )
    assert actual == [
        ("A", 2, "delivered"),
        ("B", 1, "unusable"),
        ("C", 1, "empty"),
        ("D", 1, "failed"),
    ]


def test_null_close_ends_frozen_price_run_and_null_volume_is_not_zero(rows_of):
    bars = make_bar_series("A", [1.0] * 4 + [None] + [1.0] * 5)
    bars[-1]["volume"] = 0
    actual = rows_of(
        "frozen_price_runs",
        "start_date end_date bar_count zero_volume_bars ongoing",
        bars=bars,
    )
    assert actual == [("2024-01-08", "2024-01-12", 5, 1, True)]


def test_price_spike_must_exceed_fifteen_deviations_and_requires_twenty_returns(
    rows_of,
):
    bars = bars_from_simple_returns(
        "A", [0.01, -0.01] * 10 + [0.2, -0.15]
    ) + bars_from_simple_returns("SHORT", [0.01, -0.01] * 9 + [0.9])
    assert rows_of("price_spikes", "ticker date daily_return score", bars=bars) == [
        ("A", "2024-01-30", 0.2, 20.0)
    ]


def test_stale_episode_spans_missing_report_and_keeps_first_duplicate_line(rows_of):
    statuses = [(3, "stale"), (5, "stale"), (5, "ok"), (6, "stale-1d"), (7, "stale")]
    lines = [
        {"path": f"meta/runs/2025-03-0{n}_health.csv", "line": f"A,,,{status}"}
        for n, status in statuses
    ]
    assert rows_of(
        "stale_episodes",
        "first_run last_run reports ended_on next_status",
        report_lines=lines,
    ) == [
        ("2025-03-03", "2025-03-05", 2, "2025-03-06", "stale-1d"),
        ("2025-03-07", "2025-03-07", 1, None, None),
    ]


def test_signal_flags_start_false_and_truncated_lines_are_ignored(rows_of):
    lines_by_day = {3: "A,,,TRUE,,,,", 4: "A,,,False", 5: "A,,,False,,,,true"}
    lines = [
        {"path": f"meta/reports/2025-03-0{n}_signals.csv", "line": line}
        for n, line in lines_by_day.items()
    ]
    assert rows_of(
        "signal_changes",
        "run_date signal_name turned_on previous_run",
        report_lines=lines,
    ) == [
        ("2025-03-03", "bull_cross", True, None),
        ("2025-03-05", "bull_cross", False, "2025-03-03"),
        ("2025-03-05", "rsi_oversold", True, "2025-03-03"),
    ]


def test_weekly_bar_spans_year_boundary_and_skips_nulls(rows_of):
    bars = [
        make_bar("A", "2024-12-31", 1.0),
        make_bar("A", "2025-01-02", 3.0, open=2.0, volume=4),
        make_bar("A", "2025-01-05", None, open=5.0, volume=6),
    ]
    assert rows_of(
        "period_bars", "grain period_start open close volume bar_count", bars=bars
    ) == [
        ("month", "2024-12-01", None, 1.0, None, 1),
        ("month", "2025-01-01", 2.0, 3.0, 10, 2),
        ("week", "2024-12-30", 2.0, 3.0, 10, 3),
    ]


def test_forward_fills_saturday_price_to_monday_but_not_past_last_price(rows_of):
    assert rows_of(
        "aligned_prices",
        "date px source_date carried",
        trading_days=calendar("2024-01-05", "2024-01-08", "2024-01-09", "2024-01-10"),
        bars=[
            *make_bar_series("A", [1.0, None, 3.0], "2024-01-05"),
            make_bar("A", "2024-01-06", 2.0),
        ],
    ) == [
        ("2024-01-05", 1.0, "2024-01-05", False),
        ("2024-01-08", 2.0, "2024-01-06", True),
        ("2024-01-09", 3.0, "2024-01-09", False),
    ]


def test_breadth_includes_null_price_bar_only_in_ticker_count(rows_of):
    assert rows_of(
        "market_breadth",
        "date tickers advancers decliners above_sma50 bull_crosses bear_crosses oversold ad_line",
        "date BETWEEN '2024-03-11' AND '2024-03-14'",
        bars=CROSSOVER_BARS + make_bar_series("B", [1.0, None, 2.0], "2024-03-11"),
    ) == [
        ("2024-03-11", 2, 1, 0, 1, 1, 0, 0, 1),
        ("2024-03-12", 2, 1, 0, 1, 0, 0, 0, 2),
        ("2024-03-13", 2, 0, 1, 0, 0, 0, 0, 1),
        ("2024-03-14", 1, 0, 1, 0, 0, 1, 1, 0),
    ]


def test_top_movers_break_ties_by_ticker_and_exclude_zero_returns(rows_of):
    returns = dict.fromkeys("ABCDEFGHIJa", 0.1) | {"FLAT": 0.0, "DOWN": -0.5}
    bars = [
        row
        for ticker, daily_return in returns.items()
        for row in bars_from_simple_returns(ticker, [daily_return])
    ]
    actual = rows_of(
        "top_movers", "side place ticker", "place > 8 OR side = 'loser'", bars=bars
    )
    assert actual == [("gainer", 9, "I"), ("gainer", 10, "J"), ("loser", 1, "DOWN")]


def test_momentum_uses_month_end_prices_exactly_six_months_apart(rows_of):
    closes = {
        "A": {"01-31": 10.0, "07-01": 99.0, "07-15": 20.0, "08-01": 30.0},
        "B": {"01-02": 10.0, "07-31": 5.0},
    }
    bars = [
        make_bar(ticker, f"2024-{date}", close)
        for ticker in closes
        for date, close in closes[ticker].items()
    ]
    bars.append(make_bar("B", "2024-09-02", 1.0))
    actual = rows_of(
        "momentum_deciles", "ticker month_start momentum decile next_return", bars=bars
    )
    assert actual == [
        ("A", "2024-07-01", 1.0, 6, 0.5),
        ("B", "2024-07-01", -0.5, 1, None),
    ]


def test_index_excludes_outlier_but_uses_it_as_previous_price(rows_of):
    bars = bars_from_simple_returns("A", [0.4, 9.0, 0.1]) + bars_from_simple_returns(
        "B", [0.0, 0.1, 0.0]
    )
    assert rows_of(
        "exchange_index", "date members mean_return index_level", bars=bars
    ) == [
        ("2024-01-02", 2, 0.2, 120.0),
        ("2024-01-03", 1, 0.1, 132.0),
        ("2024-01-04", 2, 0.05, 138.6),
    ]


def test_ticker_is_not_selected_when_preceding_turnover_share_is_exactly_eighty_percent(
    rows_of,
):
    closes = {"A": [60.0, 100.0, -1.0], "B": [20.0], BENCHMARK: [1000.0]}
    bars = [
        row | {"volume": 1}
        for ticker in closes
        for row in make_bar_series(ticker, closes[ticker])
    ]
    assert rows_of(
        "liquid_universe",
        "ticker median_turnover place share_before selected listed",
        bars=[*bars, make_bar("IDLE", "2024-01-02", 5.0, volume=0)],
        universe_lines=[{"line": "B"}],
    ) == [("A", 80.0, 1, 0.0, True, False), ("B", 20.0, 2, 0.8, False, True)]


def test_beta_requires_sixty_pairs_and_constant_price_has_null_correlation(rows_of):
    bars = (
        bars_from_simple_returns(BENCHMARK, [0.01, -0.01] * 30)
        + bars_from_simple_returns("A", [0.02, -0.02] * 30)
        + bars_from_simple_returns("FLAT", [0.0] * 60)
    )
    actual = rows_of("benchmark_beta", "ticker date beta correlation", bars=bars)
    assert actual == [("A", "2024-03-25", 2.0, 1.0), ("FLAT", "2024-03-25", 0.0, None)]


def test_rsi_episodes_allow_single_bar_and_exclude_gains_without_losses(rows_of):
    actual = rows_of(
        "rsi_episodes",
        "start_date end_date zone bar_count extreme_rsi ongoing",
        bars=CROSSOVER_BARS,
    )
    assert actual == [
        ("2024-03-14", "2024-03-14", "oversold", 1, 100 * 21 / (21 + 55), False)
    ]


def test_forward_return_requires_full_horizon(rows_of):
    assert rows_of(
        "signal_forward_returns",
        "signal_name horizon events median_return share_up",
        "horizon = 1 OR signal_name != 'all'",
        bars=CROSSOVER_BARS,
    ) == [
        ("all", 1, 54, 0.0, 3 / 54),
        ("bear_cross", 1, 1, 0.1, 1.0),
        ("bull_cross", 1, 1, 0.1, 1.0),
        ("rsi_oversold", 1, 1, 0.1, 1.0),
    ]


def test_trade_exits_on_bear_cross_or_stays_open(rows_of):
    bars = CROSSOVER_BARS + [row | {"ticker": "OPEN"} for row in CROSSOVER_BARS[:53]]
    assert rows_of(
        "crossover_trades",
        "ticker entry_date exit_date trade_return worst_return",
        bars=bars,
    ) == [
        ("A", "2024-03-11", "2024-03-14", -0.4, -0.4),
        ("OPEN", "2024-03-11", None, None, -0.1),
    ]


def test_sweep_lags_long_signal_by_one_bar_and_returns_zeros_for_insufficient_history(
    rows_of,
):
    actual = rows_of(
        "crossover_sweep",
        "slow entries bars_held log_return",
        "fast = 20",
        bars=CROSSOVER_BARS,
    )
    assert actual == [
        (50, 1, 3, math.log(66 / 110)),
        (100, 0, 0, 0.0),
        (200, 0, 0, 0.0),
    ]


def test_weekly_trend_uses_only_completed_weeks_and_requires_price_strictly_above_sma(
    rows_of,
):
    actual = rows_of(
        "weekly_trend_signals",
        "signal_name week_start week_px week_sma10 uptrend",
        bars=CROSSOVER_BARS,
    )
    assert actual == [
        (name, "2024-03-04", 100.0, 100.0, False)
        for name in ("bear_cross", "bull_cross", "rsi_oversold")
    ]


def test_backtest_accrues_returns_from_second_bar_after_buy_signal_through_bar_after_sell_signal(
    rows_of,
):
    assert rows_of(
        "portfolio_backtest",
        "date strategy positions equity drawdown market_equity",
        "date >= '2024-03-12' AND strategy = 'crossover' OR date = '2024-03-15'",
        bars=CROSSOVER_BARS,
    ) == [
        ("2024-03-12", "crossover", 0, 1.0, 0.0, 1.21),
        ("2024-03-13", "crossover", 1, 99 / 121, 22 / 121, 0.99),
        ("2024-03-14", "crossover", 1, 66 / 121, 55 / 121, 0.66),
        ("2024-03-15", "crossover", 1, 0.6, 0.4, 0.726),
        ("2024-03-15", "rsi", 0, 1.0, 0.0, 0.726),
    ]


def test_bands_require_full_window_and_true_range_includes_price_gap(rows_of):
    bars = [
        row | {"high": row["close"] + 1, "low": row["close"] - 1}
        for row in make_bar_series("A", [10.0] * 19 + [30.0])
    ]
    assert rows_of(
        "volatility_bands",
        "date upper_band breakout atr14",
        "date >= '2024-01-25'",
        bars=bars,
    ) == [
        ("2024-01-25", None, 0, 2.0),
        ("2024-01-26", 11 + 2 * math.sqrt(19), 1, (13 * 2 + 21) / 14),
    ]


def test_autoregression_clips_returns_and_requires_sixty_pairs(rows_of):
    bars = bars_from_simple_returns(
        "A", [0.5, -0.3] * 30 + [0.5]
    ) + bars_from_simple_returns("SHORT", [0.5, -0.3] * 30)
    actual = rows_of(
        "return_autoregression", "ticker pairs intercept slope forecast", bars=bars
    )
    assert actual == [("A", 60, 0.0, -1.0, -0.1)]
