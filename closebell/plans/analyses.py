"""Registry of analyses and models by name, each bound to the lake inputs it reads."""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from closebell import schemas
from closebell.analytics import (
    archive,
    calendars,
    charts,
    cointegration,
    correlations,
    factor,
    market,
    portfolios,
    quality,
    risk,
    signal_studies,
    sketches,
)
from closebell.models import (
    anomalies,
    autoregression,
    direction,
    regimes,
    segments,
    volatility,
)
from closebell.operators.corrections import find_restatements
from closebell.operators.ingest import fetch_plan
from closebell.sources.lake import Lake
from closebell.sources.payloads import landed_bars, parse_payloads
from closebell.sources.universe import read_universe


@dataclass(frozen=True)
class AnalysisInputs:
    """Inputs available to an analysis. Optional inputs are required only by the analyses that use them."""

    lake: Lake
    run_date: dt.date
    model_path: str
    universe_path: str | None = None
    calendar_path: str | None = None
    benchmark_ticker: str | None = None

    @cached_property
    def bars(self) -> DataFrame:
        return self.lake.bars.read_series()

    @property
    def universe(self) -> DataFrame:
        return read_universe(
            self.lake.spark, _require_input(self.universe_path, "a universe")
        )

    @property
    def calendar(self) -> DataFrame:
        return self.lake.spark.read.schema(schemas.TRADING_DAYS).parquet(
            _require_input(self.calendar_path, "a calendar")
        )

    @property
    def benchmark(self) -> str:
        return _require_input(self.benchmark_ticker, "a benchmark")

    @property
    def last_year(self) -> int:
        return self.run_date.year - 1

    @property
    def year_start(self) -> dt.date:
        return self.run_date.replace(month=1, day=1)


def _require_input(value: str | None, description: str) -> str:
    if value is None:
        raise ValueError(f"this analysis needs {description}")
    return value


ANALYSES: dict[str, Callable[[AnalysisInputs], DataFrame]] = {
    # Fetch planning and data quality.
    "fetch_plan": lambda inputs: fetch_plan(
        inputs.universe, inputs.lake.manifests.read(), inputs.run_date
    ),
    "request_outcomes": lambda inputs: quality.request_outcomes(
        inputs.lake.landed_payloads()
    ),
    "missing_sessions": lambda inputs: calendars.missing_sessions(
        inputs.bars, inputs.calendar, inputs.run_date
    ),
    "calendar_health": lambda inputs: calendars.calendar_health(
        inputs.lake.manifests.read(), inputs.calendar, inputs.run_date
    ),
    "universe_coverage": lambda inputs: quality.universe_coverage(
        inputs.universe,
        inputs.bars,
        inputs.lake.manifests.read(),
        inputs.lake.features.read(),
        inputs.run_date,
    ),
    "vendor_restatements": lambda inputs: find_restatements(
        inputs.bars, landed_bars(parse_payloads(inputs.lake.landed_payloads()))
    ),
    "feature_drift_audit": lambda inputs: quality.feature_drift(
        inputs.bars, inputs.lake.features.read(), inputs.run_date.year
    ),
    "adjustment_events": lambda inputs: quality.adjustment_events(inputs.bars),
    "adjustment_gaps": lambda inputs: quality.adjustment_gaps(inputs.bars),
    "frozen_price_runs": lambda inputs: quality.frozen_price_runs(inputs.bars),
    "price_spikes": lambda inputs: quality.price_spikes(inputs.bars),
    "stale_episodes": lambda inputs: archive.stale_episodes(
        inputs.lake.health_reports.read()
    ),
    "signal_changes": lambda inputs: archive.signal_changes(
        inputs.lake.signal_reports.read()
    ),
    # Markets and risk.
    "period_bars": lambda inputs: calendars.period_bars(inputs.bars),
    "aligned_prices": lambda inputs: calendars.aligned_prices(
        inputs.bars, inputs.calendar
    ),
    "market_breadth": lambda inputs: market.market_breadth(inputs.bars),
    "exchange_index": lambda inputs: market.exchange_index(inputs.bars),
    "top_movers": lambda inputs: market.top_movers(inputs.bars),
    "momentum_deciles": lambda inputs: market.momentum_deciles(inputs.bars),
    "liquid_universe": lambda inputs: market.liquid_universe(
        inputs.bars, inputs.universe, excluded=[inputs.benchmark]
    ),
    "risk_summary": lambda inputs: risk.risk_summary(inputs.bars),
    "benchmark_beta": lambda inputs: risk.benchmark_beta(inputs.bars, inputs.benchmark),
    "approx_return_quantiles": lambda inputs: sketches.return_quantiles(inputs.bars),
    "approx_active_tickers": lambda inputs: sketches.active_tickers(
        sketches.store_activity(inputs.bars, inputs.model_path)
    ),
    "approx_heavy_tickers": lambda inputs: sketches.heavy_hitter_tickers_by_source(
        bars=inputs.lake.bars.read(), payloads=inputs.lake.landed_payloads()
    ),
    # Signals.
    "rsi_episodes": lambda inputs: signal_studies.rsi_episodes(inputs.bars),
    "signal_forward_returns": lambda inputs: signal_studies.signal_forward_returns(
        inputs.bars
    ),
    "signals_by_regime": lambda inputs: signal_studies.signals_by_regime(
        inputs.bars, regimes.detect_market_regimes(inputs.bars)
    ),
    "crossover_trades": lambda inputs: signal_studies.crossover_trades(inputs.bars),
    "crossover_sweep": lambda inputs: signal_studies.crossover_sweep(inputs.bars),
    "weekly_trend_signals": lambda inputs: signal_studies.weekly_trend_signals(
        inputs.bars
    ),
    "portfolio_backtest": lambda inputs: portfolios.portfolio_backtest(inputs.bars),
    # Relationships between tickers.
    "correlated_peers": lambda inputs: correlations.correlated_peers(
        inputs.bars, inputs.last_year
    ),
    "correlation_clusters": lambda inputs: correlations.correlation_clusters(
        inputs.bars, inputs.last_year
    ),
    "market_factor": lambda inputs: factor.market_factor(inputs.bars, inputs.last_year),
    "cointegrated_pairs": lambda inputs: cointegration.cointegrated_pairs(inputs.bars),
    "similar_charts": lambda inputs: charts.find_nearest_shapes(
        charts.build_chart_shapes(inputs.bars)
    ),
    # Models.
    "direction_classifier": lambda inputs: direction.run_direction_classifier(
        inputs.bars, inputs.year_start, inputs.model_path
    ),
    "volatility_forecast": lambda inputs: volatility.run_volatility_forecast(
        inputs.bars, inputs.year_start, inputs.model_path
    ),
    "ticker_segments": lambda inputs: segments.run_ticker_segments(
        inputs.bars, inputs.last_year, inputs.model_path
    ),
    "return_autoregression": lambda inputs: autoregression.return_autoregression(
        inputs.bars
    ),
    "bar_anomaly_scores": lambda inputs: anomalies.run_anomaly_scores(
        inputs.bars, inputs.model_path
    ),
    "market_regimes": lambda inputs: regimes.detect_market_regimes(inputs.bars),
}
