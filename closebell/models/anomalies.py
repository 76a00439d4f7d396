"""Anomaly scoring for bars, to detect bad vendor data that passes rule-based validation.

Each bar is described by a few features, normalized per ticker. The model is the mean and covariance of
these features over the inlier bars of all tickers, and the score is a bar's Mahalanobis distance from that
mean. This also detects multivariate outliers, whose features are typical individually but unusual in
combination.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    median,
    sqrt,
    struct,
    when,
)

from closebell.functions.numeric import is_true, median_of_three
from closebell.models.parameters import load_parameters, save_parameters
from closebell.operators.bars import select_prices
from closebell.operators.series import sum_columns, series_window
from closebell.workspace import materialize

FEATURE_NAMES = (
    "jump",
    "spike",
    "raw_spike",
    "body",
    "upper_wick",
    "lower_wick",
    "volume_surprise",
)
# The median daily move is clamped to this range, so that a ticker that rarely moves still has a usable scale.
MEDIAN_MOVE_BOUNDS = (0.002, 0.1)
# Bars with any absolute feature value above this are excluded from training, so that bad data does not skew the model.
INLIER_LIMIT = 10.0
# Added to the covariance diagonal, so that a feature that is constant in the training data can still be scored.
RIDGE = 0.01
ANOMALY_THRESHOLD = 12.0


def compute_bar_features(bars: DataFrame) -> DataFrame:
    """Compute the features of every bar. A feature is null if its inputs are missing or not positive.

    Price features are log ratios scaled by the ticker's median move:

    - ``jump``: the move from the closer of the two previous prices, so that the reversion after a bad
      print is not flagged;
    - ``spike``: how far the price lies outside the range of the previous and next prices;
    - ``raw_spike``: the same for the ratio of close to adjusted close, which a split changes permanently
      and a misscaled bar changes for one day. The ratio is assumed to be 1 after the last bar;
    - ``body``: the move from open to close;
    - ``upper_wick`` and ``lower_wick``: how far the high and low extend beyond the body.

    ``volume_surprise`` is the log ratio of volume to the ticker's median volume. It is null on days
    without trading (zero volume and zero range), so it does not count as anomalous.
    """
    ordered_window = series_window()
    ticker_window = Window.partitionBy("ticker")
    log_px, log_px_lag1, log_px_lag2, log_px_lead1 = map(
        col, ("level", "before", "earlier", "after")
    )
    is_untraded = (col("volume") == 0) & (col("high") == col("low"))
    log_bars = select_prices(
        bars, "open", "high", "low", "close", "adjusted_close", "volume"
    ).withColumns(
        {name: log(name) for name in ("open", "high", "low", "close")}
        | {"level": log("px"), "volume": when(~is_true(is_untraded), log1p("volume"))}
        | {"factor": log("close") - log("adjusted_close")}
    )
    windowed_bars = log_bars.withColumns(
        {
            "before": lag(log_px).over(ordered_window),
            "earlier": lag(log_px, 2).over(ordered_window),
            "after": lead(log_px).over(ordered_window),
            "factor_before": lag("factor").over(ordered_window),
            "factor_after": lead("factor", default=0.0).over(ordered_window),
        }
    ).withColumns(
        {
            "usual_move": median(
                when(log_px != log_px_lag1, F.abs(log_px - log_px_lag1))
            ).over(ticker_window),
            "usual_volume": median("volume").over(ticker_window),
        }
    )
    scale = least(
        greatest("usual_move", lit(MEDIAN_MOVE_BOUNDS[0])), lit(MEDIAN_MOVE_BOUNDS[1])
    )
    body = col("close") - col("open")
    midpoint = (col("close") + col("open")) / 2
    price_features = {
        "jump": log_px
        - when(
            F.abs(log_px - log_px_lag2) < F.abs(log_px - log_px_lag1), log_px_lag2
        ).otherwise(log_px_lag1),
        "spike": log_px - median_of_three(log_px_lag1, log_px, log_px_lead1),
        "raw_spike": col("factor")
        - median_of_three(*map(col, ("factor_before", "factor", "factor_after"))),
        "body": body,
        "upper_wick": col("high") - midpoint - F.abs(body) / 2,
        "lower_wick": midpoint - F.abs(body) / 2 - col("low"),
    }
    return windowed_bars.select(
        "ticker",
        "date",
        *[(feature / scale).alias(name) for name, feature in price_features.items()],
        (col("volume") - col("usual_volume")).alias("volume_surprise"),
    )


def train(features: DataFrame, model_path: str) -> None:
    """Compute the feature means and covariance of the inlier bars in a single aggregation and save them."""
    inliers = features.filter(
        greatest(*map(F.abs, FEATURE_NAMES)) <= INLIER_LIMIT
    ).fillna(0.0, FEATURE_NAMES)
    index_pairs = list(combinations_with_replacement(range(len(FEATURE_NAMES)), 2))
    means, covariances = inliers.agg(
        array(*map(avg, FEATURE_NAMES)),
        array(*[covar_pop(FEATURE_NAMES[i], FEATURE_NAMES[j]) for i, j in index_pairs]),
    ).first()
    covariance = np.zeros((len(FEATURE_NAMES), len(FEATURE_NAMES)))
    for (i, j), value in zip(index_pairs, covariances, strict=True):
        covariance[i, j] = covariance[j, i] = value or 0.0
    model = {
        "means": [mean or 0.0 for mean in means],
        "covariance": covariance.tolist(),
    }
    save_parameters(features.sparkSession, model_path, model)


def score(
    features: DataFrame, model_path: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each bar's ``score``, ``is_anomaly`` flag and ``main_trait``, the feature with the largest absolute z-score.

    Null features are imputed with the mean. A bar with only null features has score 0 and a null ``main_trait``.
    """
    model = load_parameters(features.sparkSession, model_path)
    covariance = np.array(model["covariance"]) + RIDGE * np.eye(len(FEATURE_NAMES))
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    centred = features.withColumns(
        {
            name: coalesce(col(name) - mean, lit(0.0))
            for name, mean in zip(FEATURE_NAMES, model["means"], strict=True)
        }
    )

    def project_features(weights: list[float]) -> Column:
        return sum_columns(
            col(name) * weight
            for name, weight in zip(FEATURE_NAMES, weights, strict=True)
        )

    distance = sqrt(
        sum_columns(project_features(weights) ** 2 for weights in whitening.tolist())
    )
    stddevs = dict(
        zip(FEATURE_NAMES, np.sqrt(covariance.diagonal()).tolist(), strict=True)
    )
    abs_z_scores = [
        struct((F.abs(name) / stddev).alias("size"), lit(name).alias("name"))
        for name, stddev in stddevs.items()
    ]
    return centred.withColumn("score", distance).select(
        "ticker",
        "date",
        "score",
        (col("score") > threshold).alias("is_anomaly"),
        when(col("score") > 0, greatest(*abs_z_scores)["name"]).alias("main_trait"),
    )


def run_anomaly_scores(bars: DataFrame, model_path: str) -> DataFrame:
    """Train and save the anomaly model, then score every bar."""
    features = materialize(compute_bar_features(bars))
    train(features, model_path)
    return score(features, model_path)
