"""Forecast forward volatility from short-, medium- and long-term absolute returns.

The model is a log-scale heterogeneous autoregression (HAR; Corsi, 2009). Features are means of clipped
absolute returns, because a single bad tick dominates a standard deviation for as long as it is in the
window. Fitting on the log scale targets the median, which minimizes the mean absolute error.
"""

import datetime as dt
import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    stddev_samp,
)

from closebell.models.parameters import save_parameters
from closebell.operators.bars import filter_to_years, select_positive_prices
from closebell.operators.series import (
    series_window,
    expanding_window,
    with_trailing_means,
)
from closebell.workspace import materialize

log = logging.getLogger(__name__)

WINDOW = 20
RECENT_WINDOW = 5
# Clipping threshold for features and training labels. Larger moves are treated as bad ticks.
MAX_MOVE = 0.1
# Added before the log transform to avoid log(0) when the price is flat.
LOG_OFFSET = 0.001


def _to_log_scale(magnitude: Column) -> Column:
    return F.log(least(magnitude, lit(MAX_MOVE)) + LOG_OFFSET)


def build_volatility_examples(bars: DataFrame, window: int = WINDOW) -> DataFrame:
    """Compute ``past_vol``, ``next_vol`` and model ``inputs`` for each row with a full ``window`` of log returns."""
    ticker_window = series_window()
    returns = (
        select_positive_prices(bars)
        .select(
            "ticker",
            "date",
            F.log(col("px") / lag("px").over(ticker_window)).alias("log_return"),
        )
        .filter(col("log_return").isNotNull())
        .withColumn("move", least(F.abs("log_return"), lit(MAX_MOVE)))
        .withColumns(
            {
                "past_vol": stddev_samp("log_return").over(
                    ticker_window.rowsBetween(1 - window, 0)
                ),
                "long_run": avg("move").over(expanding_window(ticker_window)),
            }
        )
    )
    averaged = with_trailing_means(
        returns, {"recent": ("move", RECENT_WINDOW), "medium": ("move", window)}
    )
    return averaged.filter(col("medium").isNotNull()).select(
        "ticker",
        "date",
        "past_vol",
        lead("past_vol", window).over(ticker_window).alias("next_vol"),
        lead("date", window).over(ticker_window).alias("known_on"),
        array(
            *[_to_log_scale(col(name)) for name in ("recent", "medium", "long_run")]
        ).alias("inputs"),
    )


def train(train_df: DataFrame, model_path: str) -> None:
    """Fit and save a model on examples labelled with ``next_vol``. The normal equation solver needs only one pass."""
    labelled = train_df.select(
        array_to_vector("inputs").alias("features"),
        _to_log_scale(col("next_vol")).alias("label"),
    )
    LinearRegression(solver="normal", regParam=1e-4).fit(labelled).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add a finite, non-negative ``forecast`` column using the saved model."""
    model = LinearRegressionModel.load(model_path)
    scored = model.transform(examples.withColumn("features", array_to_vector("inputs")))
    forecast = greatest(exp("prediction") - LOG_OFFSET, lit(0.0))
    return scored.select(*examples.columns, forecast.alias("forecast"))


def evaluate(
    scored: DataFrame, training_median: float | None
) -> dict[str, float | None]:
    """Compute the mean absolute error of the forecast and of the ``past_vol`` and training median baselines."""
    predictions = {
        "model_error": col("forecast"),
        "past_vol_error": col("past_vol"),
        "training_median_error": lit(training_median).cast("double"),
    }
    errors = [
        avg(F.abs(prediction - col("next_vol"))).alias(name)
        for name, prediction in predictions.items()
    ]
    return scored.agg(count("next_vol").alias("rows"), *errors).first().asDict()


def run_volatility_forecast(bars: DataFrame, cutoff: dt.date, path: str) -> DataFrame:
    """Train on data before ``cutoff`` and score the rest of that year. Save the model and metrics under ``path``."""
    examples = materialize(build_volatility_examples(bars))
    train_df = examples.filter(col("known_on") < cutoff)
    holdout_df = filter_to_years(examples, [cutoff.year]).filter(col("date") >= cutoff)
    training_median = train_df.agg(percentile_approx("next_vol", 0.5)).first()[0]
    if training_median is None:
        scored = holdout_df.withColumn("forecast", col("past_vol"))
    else:
        train(train_df, f"{path}/model")
        scored = score(holdout_df, f"{path}/model")
    metrics = evaluate(scored, training_median)
    save_parameters(bars.sparkSession, f"{path}/quality", metrics)
    log.info("volatility forecast from %s on: %s", cutoff, metrics)
    return scored.select("ticker", "date", "past_vol", "next_vol", "forecast")
