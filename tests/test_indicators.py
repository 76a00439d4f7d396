"""Tests for technical indicators, using series that can be verified by hand."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from closebell.operators import indicators
from closebell.operators.bars import select_prices
from closebell.operators.recurrences import exponential_mean
from tests.builders import (
    make_bar,
    frame,
    collect_in_date_order,
    make_bar_series,
    settings,
    prices_from_log_returns,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def priced(spark):
    return lambda *closes: select_prices(
        frame(spark, make_bar_series("A", closes)[::-1])
    )


def test_select_prices_prefers_adjusted_close_per_row(spark):
    pairs = [(10.0, 5.0), (11.0, None), (12.0, math.nan), (math.nan, None)]
    rows = [
        make_bar("A", f"2024-01-0{i + 1}", raw, adjusted_close=adjusted)
        for i, (raw, adjusted) in enumerate(pairs)
    ]
    assert collect_in_date_order(select_prices(frame(spark, rows)), "px") == [
        5,
        11,
        12,
        None,
    ]


def test_sma_requires_full_window_of_prices(priced):
    sma_df = indicators.with_sma(priced(1, 2, 3, None, 5, 6, 7), [3])
    assert collect_in_date_order(sma_df, "sma3") == [None, None, 2, None, None, None, 6]


@pytest.mark.parametrize("lengths", [(1,), (7, 13), (20, 50)])
def test_sma_is_unaffected_by_outlier_outside_window(priced, lengths):
    closes = [
        1e18,
        *prices_from_log_returns(np.random.default_rng(1).normal(0, 0.01, 70)),
    ]
    sma_df = indicators.with_sma(priced(*closes), lengths)
    for length in lengths:
        expected = [
            sum(closes[end - length : end]) / length
            for end in range(length, len(closes) + 1)
        ]
        actual = collect_in_date_order(sma_df, f"sma{length}")
        assert actual[: length - 1] == [None] * (length - 1)
        assert actual[length - 1 :] == approx(expected, rel=1e-13)


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ((10, 12, 11, 14, 15, 16), [None, None, 200 / 3, 250 / 3, 80, None]),
        ((5, 4, 3), [None, None, 0]),
        ((5, 5, 5), [None, None, None]),
        ((5, 4, None, 9), [None, None, 0, 0]),
    ],
)
def test_rsi(priced, closes, expected):
    assert collect_in_date_order(
        indicators.with_rsi(priced(*closes), length=3), "rsi3"
    ) == approx(expected)


def test_ema_starts_at_the_first_price(priced):
    assert collect_in_date_order(
        indicators.with_ema(priced(10, 20, 30), span=3), "ema3"
    ) == approx([10, 15, 22.5])


def test_ema_forward_fills_and_decays_weight_over_nulls(priced):
    assert collect_in_date_order(
        indicators.with_ema(priced(None, 10, None, 31), span=9), "ema9"
    ) == approx([None, 10, 10, 15])


def test_macd_starts_at_zero(priced):
    rows = (
        indicators.with_macd(priced(10, 20))
        .orderBy("date")
        .select(*indicators.MACD_COLUMNS)
        .collect()
    )
    assert tuple(rows[0]) == (0, 0, 0)
    assert tuple(rows[1]) == approx((0.797721, 0.159544, 0.638177), abs=1e-6)


def test_crossover_triggers_only_after_equal_averages_diverge(priced):
    crossovers_df = indicators.with_crossovers(priced(3, 2, 2, 4, 4, 1), fast=1, slow=2)
    assert collect_in_date_order(crossovers_df, "bull_cross") == [
        False,
        False,
        False,
        True,
        False,
        False,
    ]
    assert collect_in_date_order(crossovers_df, "bear_cross") == [
        False,
        False,
        False,
        False,
        False,
        True,
    ]


def test_smoothed_rsi_skips_missing_prices_and_reaches_100(priced):
    rsi_df = indicators.with_smoothed_rsi(priced(1, None, 2, 4, 1), length=2)
    assert collect_in_date_order(rsi_df, "smoothed_rsi2") == approx(
        [None, None, 100, 100 / 3]
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 60])
def test_features_are_independent_of_arrow_batch_size(spark, batch_rows):
    rng = np.random.default_rng(2)
    rows = [
        row
        for size in (1, 3, 60, 61, 7)
        for row in make_bar_series(
            f"T{size}", prices_from_log_returns(rng.normal(0, 0.02, size))
        )
    ]
    expected = indicators.with_features(select_prices(frame(spark, rows))).toArrow()
    bars = frame(spark, rows[::-1])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        assert_same_rows(
            indicators.with_features(select_prices(bars)), expected, tolerance=1e-12
        )


@given(
    st.lists(
        st.lists(st.none() | st.floats(-1e4, 1e4), min_size=1, max_size=70),
        min_size=1,
        max_size=4,
    ),
    st.floats(0.01, 1),
)
def test_exponential_mean_matches_iterative_reference(all_series, alpha):
    expected = []
    for values in all_series:
        mean, weight = math.nan, 1.0
        for value in values:
            weight *= 1 - alpha
            if value is not None:
                mean = (
                    value
                    if math.isnan(mean)
                    else (weight * mean + alpha * value) / (weight + alpha)
                )
                weight = 1.0
            expected.append(mean)
    flat_values = np.array([value for values in all_series for value in values], float)
    is_series_start = np.array(
        [i == 0 for values in all_series for i in range(len(values))]
    )
    np.testing.assert_allclose(
        exponential_mean(flat_values, alpha, is_series_start),
        expected,
        rtol=0,
        atol=1e-9,
    )
