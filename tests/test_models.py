"""Tests for the models on held-out dates and synthetic data with known patterns."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closebell.models import anomalies, direction, regimes, segments, volatility
from closebell.models.parameters import load_parameters
from closebell.queries import models as queries
from tests.builders import (
    day,
    frame,
    collect_in_date_order,
    make_bar_series,
    collect_sorted_tuples,
    prices_from_log_returns,
)
from tests.comparison import assert_same_rows, run_sql

CUTOFF = day("2025-01-01")
BEFORE_FEBRUARY = "date < '2025-02-01'"


def select_january_rows(scored_df, column):
    return (
        scored_df.where(BEFORE_FEBRUARY)
        .where(col("date") >= CUTOFF)
        .select("ticker", "date", column)
    )


def test_direction_classifier_beats_chance_on_holdout_without_lookahead(
    spark, sample, tmp_path
):
    scored_df = direction.run_direction_classifier(sample.bars(), CUTOFF, str(tmp_path))
    assert_same_rows(
        scored_df.drop("probability_up"),
        run_sql(queries.DIRECTION_OUTCOMES_SQL, sample.folder),
    )

    scored_pdf = scored_df.toPandas()
    assert scored_pdf.probability_up.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna()
    went_up = labelled_pdf.went_up.astype(bool)
    auc = (
        labelled_pdf.probability_up.rank()[went_up].mean() - (went_up.sum() + 1) / 2
    ) / (~went_up).sum()
    assert auc >= 0.54
    assert load_parameters(spark, f"{tmp_path}/quality")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)

    truncated_scores = direction.score(
        direction.build_direction_examples(sample.bars().where(BEFORE_FEBRUARY)),
        f"{tmp_path}/model",
    )
    assert_same_rows(
        select_january_rows(truncated_scores, "probability_up"),
        select_january_rows(scored_df, "probability_up"),
    )


def test_direction_probability_is_half_with_single_class_training_data(spark, tmp_path):
    # Prices start falling at the cutoff, so labels whose horizon reaches it must not leak into training.
    closes = [*range(100, 166), *range(30, 10, -1)]
    scored_df = direction.run_direction_classifier(
        frame(spark, make_bar_series("A", closes, "2024-10-01")), CUTOFF, str(tmp_path)
    )
    assert collect_in_date_order(scored_df, "probability_up") == [0.5] * 20


def test_volatility_forecast_beats_both_baselines_without_lookahead(
    spark, sample, tmp_path
):
    scored_df = volatility.run_volatility_forecast(sample.bars(), CUTOFF, str(tmp_path))
    assert_same_rows(
        scored_df.drop("forecast"),
        run_sql(queries.OBSERVED_VOLATILITY_SQL, sample.folder),
    )

    scored_pdf = scored_df.toPandas()
    metrics = load_parameters(spark, f"{tmp_path}/quality")
    assert (scored_pdf.forecast >= 0).all()
    assert metrics["model_error"] == pytest.approx(
        (scored_pdf.forecast - scored_pdf.next_vol).abs().mean()
    )
    assert metrics["model_error"] < min(
        metrics["past_vol_error"], metrics["training_median_error"]
    )

    truncated_scores = volatility.score(
        volatility.build_volatility_examples(sample.bars().where(BEFORE_FEBRUARY)),
        f"{tmp_path}/model",
    )
    assert_same_rows(
        select_january_rows(truncated_scores, "forecast"),
        select_january_rows(scored_df, "forecast"),
    )


def test_volatility_forecast_falls_back_to_past_vol_without_training_rows(
    spark, tmp_path
):
    bars = frame(
        spark,
        make_bar_series(
            "A",
            prices_from_log_returns(np.random.default_rng(13).normal(0, 0.02, 60)),
            "2024-12-02",
        ),
    )
    rows = volatility.run_volatility_forecast(bars, CUTOFF, str(tmp_path)).collect()
    assert rows and all(row.forecast == row.past_vol for row in rows)


@pytest.mark.parametrize(
    "run", [direction.run_direction_classifier, volatility.run_volatility_forecast]
)
def test_only_cutoff_year_is_scored(spark, tmp_path, run):
    scored_df = run(
        frame(spark, make_bar_series("A", list(range(1, 81)), "2025-10-01")),
        CUTOFF,
        str(tmp_path),
    )
    assert scored_df.agg(F.max("date")).first()[0] == day("2025-12-31")


def test_segments_are_compact_and_saved_model_reproduces_assignment(sample, tmp_path):
    segments_df = segments.run_ticker_segments(sample.bars(), 2024, f"{tmp_path}/model")
    assert_same_rows(
        segments_df.drop("segment"), run_sql(queries.TICKER_TRAITS_SQL, sample.folder)
    )

    segments_pdf = segments_df.toPandas()
    features = segments_pdf[list(segments.FEATURE_NAMES)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert np.mean(squared_distances.argmin(axis=1) == segments_pdf.segment) >= 0.98
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= (features**2).to_numpy().sum() / 2
    )

    single_ticker_df = segments_df.orderBy("ticker").limit(1)
    assert_same_rows(
        segments.place(single_ticker_df.drop("segment"), f"{tmp_path}/model"),
        single_ticker_df,
    )


@pytest.mark.parametrize(
    ("highs", "expected"), [((2, 2, 2), [0, 0, 0]), ((3, 2, 3), [1, 0, 1])]
)
def test_tickers_with_identical_prices_share_a_segment(
    spark, tmp_path, highs, expected
):
    bars = frame(
        spark,
        [
            row
            for i, high in enumerate(highs)
            for row in make_bar_series(f"T{i}", [1.0, high] * 40)
        ],
    )
    assignments = collect_sorted_tuples(
        segments.run_ticker_segments(bars, 2024, f"{tmp_path}/model"),
        "ticker",
        "segment",
    )
    assert [segment for _, segment in assignments] == expected


def test_detects_injected_anomalies_that_pass_validation_rules(spark, tmp_path):
    rng = np.random.default_rng(14)
    rows = []
    for ticker, sigma in {"CALM": 0.005, "WILD": 0.05}.items():
        for row in make_bar_series(
            ticker, prices_from_log_returns(rng.normal(0, sigma, 300))
        ):
            close_open = row["close"], row["close"] * rng.lognormal(0, sigma)
            wick_factors = np.exp(np.abs(rng.normal(0, sigma / 2, 2)))
            row |= {
                "open": close_open[1],
                "high": max(close_open) * wick_factors[0],
                "low": min(close_open) / wick_factors[1],
            }
            rows.append(row | {"volume": int(rng.lognormal(10, 0.4))})
    rows[50] |= {
        name: rows[50][name] * 1.2 for name in ("open", "high", "low", "close")
    }
    rows[100]["volume"] *= 1000
    rows[400]["high"] *= 3
    # A zero-volume day and a ticker with null closes are unusual but must not be flagged as anomalies.
    rows[200] |= dict.fromkeys(("open", "high", "low"), rows[200]["close"]) | {
        "volume": 0
    }
    rows += [row | {"ticker": "NO CLOSE", "close": None} for row in rows[500:]]

    scored_df = anomalies.run_anomaly_scores(frame(spark, rows), f"{tmp_path}/model")
    injected_anomalies = {50: "spike", 100: "volume_surprise", 400: "upper_wick"}
    expected = [
        (rows[i]["ticker"], str(rows[i]["date"]), feature)
        for i, feature in injected_anomalies.items()
    ]
    assert (
        collect_sorted_tuples(
            scored_df.where("is_anomaly"), "ticker", "date", "main_trait"
        )
        == expected
    )
    assert scored_df.where("score >= 0").count() == len(rows)


def test_flags_10x_raw_price_errors_but_not_stock_splits(spark, tmp_path):
    rows = make_bar_series(
        "A", prices_from_log_returns(np.random.default_rng(16).normal(0, 0.01, 300))
    )
    for i, row in enumerate(rows):
        raw_price = (
            row["close"] * (10 if i < 150 else 1) * (10 if i in (60, 299) else 1)
        )
        row |= {"adjusted_close": row["close"]} | dict.fromkeys(
            ("open", "high", "low", "close"), raw_price
        )
    scored_df = anomalies.run_anomaly_scores(frame(spark, rows), f"{tmp_path}/model")
    expected = [(str(rows[i]["date"]), "raw_spike") for i in (60, 299)]
    assert (
        collect_sorted_tuples(scored_df.where("is_anomaly"), "date", "main_trait")
        == expected
    )


def test_constant_volatility_is_labelled_calm(spark):
    rng = np.random.default_rng(17)
    rows = [
        row
        for i in range(100)
        for row in make_bar_series(
            f"T{i}",
            prices_from_log_returns(rng.normal(0, 0.015, 300)),
            exchange=f"X{i % 10}",
        )
    ]
    regimes_pdf = regimes.detect_market_regimes(frame(spark, rows)).toPandas()
    assert (
        set(regimes_pdf.regime) == {"calm"} and regimes_pdf.live_probability.max() == 0
    )


def test_live_probability_has_no_lookahead(sample):
    before_cutoff = col("date") < day("2024-07-17")
    truncated_df = regimes.detect_market_regimes(sample.bars().where(before_cutoff))
    full_history_df = regimes.detect_market_regimes(sample.bars()).where(before_cutoff)
    assert_same_rows(
        *(
            df.select("exchange", "date", "live_probability")
            for df in (truncated_df, full_history_df)
        )
    )
    assert truncated_df.where("live_probability > 0.5").count()


def test_detects_injected_turbulent_periods_per_exchange(spark):
    rng = np.random.default_rng(15)
    is_turbulent = np.repeat([False, True, False, True], [100, 40, 130, 30])
    rows = [
        row
        for i in range(6)
        for row in make_bar_series(
            f"T{i}", prices_from_log_returns(rng.normal(0, 0.01 + 0.015 * is_turbulent))
        )
    ]
    regimes_pdf = regimes.detect_market_regimes(
        frame(spark, rows + make_bar_series("FLAT", [1.0] * 50, exchange="STILL"))
    ).toPandas()

    actual = regimes_pdf[regimes_pdf.exchange == "X"].sort_values("date")
    assert np.mean((actual.regime == "turbulent") == is_turbulent[1:]) >= 0.97
    assert np.mean((actual.live_probability > 0.5) == is_turbulent[1:]) >= 0.93
    assert set(regimes_pdf[regimes_pdf.exchange == "STILL"].regime) == {"calm"}


def test_signals_by_regime_matches_pandas_groupby(spark, awkward):
    prices_pdf = run_sql(queries.LATER_PRICES_SQL, awkward.folder).to_pandas()
    prices_pdf = prices_pdf.merge(
        queries.market_regimes(spark, awkward.folder).toPandas()
    )
    prices_pdf = prices_pdf[
        (prices_pdf.px > 0) & (prices_pdf.later > 0) & prices_pdf.rsi_oversold
    ]
    regime = np.where(prices_pdf.live_probability > 0.5, "turbulent", "calm")
    expected = (
        (prices_pdf.later / prices_pdf.px - 1)
        .groupby([prices_pdf.exchange, regime])
        .agg(["count", "mean"])
    )

    actual = queries.signals_by_regime(spark, awkward.folder).where(
        "signal_name = 'rsi_oversold' AND horizon = 5"
    )
    assert collect_sorted_tuples(
        actual, "exchange", "regime", "events", "mean_return"
    ) == [
        (*key, count, pytest.approx(mean)) for key, count, mean in expected.itertuples()
    ]
