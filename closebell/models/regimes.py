"""Detect each exchange's volatility regimes with a two-state hidden Markov model (HMM), where the data supports one.

Spark first aggregates each exchange to one row per date, holding the mean absolute return of its tickers.
The model is then fitted to that short series, one exchange per task.
"""

import math
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from closebell import schemas
from closebell.functions.numeric import clip
from closebell.operators.bars import compute_daily_returns

# Daily returns are clipped to this magnitude, so that a bad print does not make a day turbulent.
MAX_MOVE = 0.1
# Added before the log transform to avoid log(0) on days with no price movement.
LOG_OFFSET = 0.002
# Prior pseudocounts for the transition matrix. They discourage spurious regime switches caused by noise.
PRIOR_TRANSITIONS = ((200.0, 1.0), (1.0, 200.0))
# The gain required to accept a second state. The false positive rate on constant-volatility series is about 1 in 200.
MIN_LOG_LIKELIHOOD_GAIN = 4.0
MIN_DAYS = 20
MIN_SPREAD = 1e-4
MAX_ITERATIONS = 100


class RegimeModel(NamedTuple):
    """HMM of the log mean absolute return: two state means (``levels``), a shared ``variance`` and a ``transition`` matrix."""

    levels: np.ndarray
    variance: float
    transition: np.ndarray


def detect_market_regimes(bars: DataFrame) -> DataFrame:
    """Label every date on which an exchange has a return as ``calm`` or ``turbulent``.

    ``probability_turbulent`` is smoothed over the full history and determines the ``regime``.
    ``live_probability`` is point-in-time: it uses a model fitted on prior months and has no lookahead.
    If one state fits a history about as well as two, every date is treated as calm.
    """
    clipped_return = clip(col("daily_return"), MAX_MOVE)
    daily_stats = (
        compute_daily_returns(bars)
        .groupBy("exchange", "date")
        .agg(
            count("*").alias("members"),
            avg(clipped_return).alias("mean_return"),
            avg(F.abs(clipped_return)).alias("mean_move"),
        )
    )
    schema = schemas.struct(
        daily_stats.schema,
        probability_turbulent=schemas.DOUBLE,
        live_probability=schemas.DOUBLE,
    )
    scored = daily_stats.groupBy("exchange").applyInPandas(_label_exchange, schema)
    return scored.withColumn(
        "regime",
        when(col("probability_turbulent") > 0.5, "turbulent").otherwise("calm"),
    )


def _label_exchange(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    observations = np.log(days["mean_move"].to_numpy() + LOG_OFFSET)[:, None]
    # Downweight dates with few tickers, such as a holiday with one spurious bar, in proportion to their ticker count.
    weights = (
        (days["members"] / days["members"].expanding().median())
        .clip(upper=1)
        .to_numpy()[:, None]
    )
    month_starts = np.unique(days["date"].to_numpy("datetime64[M]"), return_index=True)[
        1
    ]

    filtered = np.zeros(len(days))
    smoothed = np.zeros(len(days))
    for start, end in zip(month_starts, [*month_starts[1:], len(days)], strict=True):
        if model := _fit(observations[:start], weights[:start]):
            filtered[start:end] = _forward_filter(
                model, observations[:end], weights[:end]
            )[0][start:, model.levels.argmax()]
    if model := _fit(observations, weights):
        smoothed = _backward_smooth(
            _forward_filter(model, observations, weights)[0], model.transition
        )[0][:, model.levels.argmax()]
    return days.assign(probability_turbulent=smoothed, live_probability=filtered)


def _fit(observations: np.ndarray, weights: np.ndarray) -> RegimeModel | None:
    """Fit a two-state model, or return None if the series is too short or one state fits nearly as well.

    Model selection uses rank-based normal scores. On the raw observations, skewness alone would favour a
    second state, regardless of the order of the days.
    """
    if len(observations) < MIN_DAYS or np.ptp(observations) < MIN_SPREAD:
        return None
    ranks = np.unique(observations.ravel(), return_inverse=True)[1]
    mass = np.bincount(ranks, weights.ravel())
    normal_scores = np.array(
        [
            NormalDist().inv_cdf(p)
            for p in (mass.cumsum() - mass / 2 + 0.5) / (mass.sum() + 1)
        ]
    )
    return (
        _baum_welch(observations, weights)[0]
        if _baum_welch(normal_scores[ranks, None], weights)[1] > MIN_LOG_LIKELIHOOD_GAIN
        else None
    )


def _baum_welch(
    observations: np.ndarray, weights: np.ndarray
) -> tuple[RegimeModel, float]:
    """Fit a two-state model and return it with its log-likelihood gain over a single-state model."""
    total_weight = weights.sum()
    mean = np.average(observations, weights=weights)
    baseline_variance = np.average((observations - mean) ** 2, weights=weights)
    model = RegimeModel(
        mean + baseline_variance**0.5 * np.array([-1.0, 1.0]),
        baseline_variance,
        _estimate_transition_matrix(np.zeros((2, 2))),
    )
    for _ in range(MAX_ITERATIONS):
        smoothed, transition_counts = _backward_smooth(
            _forward_filter(model, observations, weights)[0], model.transition
        )
        responsibilities = smoothed * weights + np.finfo(float).tiny
        state_means = (responsibilities * observations).sum(
            axis=0
        ) / responsibilities.sum(axis=0)
        variance = max(
            (responsibilities * (observations - state_means) ** 2).sum()
            / responsibilities.sum(),
            MIN_SPREAD**2,
        )
        previous_model = model
        model = RegimeModel(
            state_means, variance, _estimate_transition_matrix(transition_counts)
        )
        if np.abs(state_means - previous_model.levels).max() < MIN_SPREAD:
            break
    return (
        model,
        _forward_filter(model, observations, weights)[1]
        + total_weight * (1 + math.log(baseline_variance)) / 2,
    )


def _estimate_transition_matrix(transition_counts: np.ndarray) -> np.ndarray:
    counts = transition_counts + PRIOR_TRANSITIONS
    return counts / counts.sum(axis=1, keepdims=True)


def _forward_filter(
    model: RegimeModel, observations: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each day's state probabilities given the observations up to that day, and the total log-likelihood."""
    emission_nll = (
        weights
        * (
            (observations - model.levels) ** 2 / model.variance
            + math.log(model.variance)
        )
        / 2
    )
    min_nll = emission_nll.min(axis=1, keepdims=True)
    (_, p01), (_, p11) = model.transition.tolist()
    state1_probs = []
    predicted = 0.5
    log_likelihood = -min_nll.sum()
    for emission0, emission1 in np.exp(min_nll - emission_nll).tolist():
        normalizer = (1 - predicted) * emission0 + predicted * emission1
        state1_probs.append(predicted * emission1 / normalizer)
        predicted = p01 + (p11 - p01) * state1_probs[-1]
        log_likelihood = log_likelihood + math.log(normalizer)
    return _to_state_probabilities(state1_probs), log_likelihood


def _backward_smooth(
    filtered: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's state probabilities given all observations, and the expected transition counts."""
    (_, p01), (_, p11) = transition.tolist()
    state1_probs = filtered[:, 1].tolist()
    for day in reversed(range(len(filtered) - 1)):
        predicted = p01 + (p11 - p01) * state1_probs[day]
        next_smoothed = state1_probs[day + 1]
        state1_probs[day] *= p11 * next_smoothed / predicted + (1 - p11) * (
            1 - next_smoothed
        ) / (1 - predicted)
    smoothed = _to_state_probabilities(state1_probs)
    return smoothed, transition * (
        filtered[:-1].T @ (smoothed[1:] / (filtered[:-1] @ transition))
    )


def _to_state_probabilities(state1_probs: list[float]) -> np.ndarray:
    clipped_probs = np.clip(state1_probs, 0, 1)
    return np.column_stack([1 - clipped_probs, clipped_probs])
