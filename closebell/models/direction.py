"""Logistic regression on the stored indicators to predict whether a price will be higher a few bars later."""

import datetime as dt
import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lead,
    lit,
    rint,
    when,
)

from closebell.functions.numeric import clip, exceeds
from closebell.models.parameters import save_parameters
from closebell.operators.bars import filter_to_years, select_prices
from closebell.operators.indicators import with_features
from closebell.operators.series import series_window
from closebell.workspace import materialize

log = logging.getLogger(__name__)

HORIZON = 5
PROBABILITY_BINS = 10_000


def _build_model_inputs() -> Column:
    """Build the feature array from indicators, scaled to be comparable across tickers and clipped to limit bad prints."""
    px, rsi = col("px"), col("rsi14")
    is_rising = exceeds(px, col("sma20"))
    return array(
        clip(1 - col("sma20") / px, 0.2),
        clip(1 - col("ema20") / px, 0.2),
        clip((col("sma20") - col("sma50")) / px, 0.2),
        clip(col("macd") / px, 0.05),
        clip(col("macd_hist") / px, 0.02),
        coalesce(rsi / 50 - 1, lit(0.0)),
        # RSI is null when there are no losses, meaning the price is either rising or flat.
        (rsi.isNull() & is_rising).cast("double"),
        (rsi.isNull() & ~is_rising).cast("double"),
    )


def build_direction_examples(bars: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Build ``inputs`` and, where known, the label for each row with a positive price and complete indicators."""
    lead_columns = {
        "later_px": lead("px", horizon).over(series_window()),
        "known_on": lead("date", horizon).over(series_window()),
    }
    features = with_features(
        select_prices(bars).drop("exchange").withColumns(lead_columns)
    )
    went_up = when(col("later_px") > 0, col("later_px") > col("px")).alias("went_up")
    valid_features = features.filter((col("px") > 0) & col("sma50").isNotNull())
    return valid_features.select(
        "ticker", "date", "known_on", went_up, _build_model_inputs().alias("inputs")
    )


def train(examples: DataFrame, cutoff: dt.date, model_path: str) -> bool:
    """Fit and save a model on the labels known before ``cutoff``. Return False without fitting if a class is missing."""
    train_examples = examples.filter(
        (col("known_on") < cutoff) & col("went_up").isNotNull()
    )
    if len(train_examples.agg(collect_set("went_up")).first()[0]) < 2:
        return False
    labelled = train_examples.select(
        array_to_vector("inputs").alias("features"),
        col("went_up").cast("double").alias("label"),
    )
    LogisticRegression(regParam=0.001, maxIter=50, tol=1e-5).fit(labelled).save(
        model_path
    )
    return True


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``probability_up`` from the saved model."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(examples.withColumn("features", array_to_vector("inputs")))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability_up")
    )


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Return the row count, ROC AUC and Brier score of the scored rows that have a label.

    All three metrics are computed from a histogram of the probabilities to avoid sorting the rows.
    """
    probability_bin = (
        rint(col("probability_up") * PROBABILITY_BINS).cast("int").alias("step")
    )
    counts = np.zeros((2, PROBABILITY_BINS + 1))
    for went_up, bin_index, count in (
        scored.filter(col("went_up").isNotNull())
        .groupBy("went_up", probability_bin)
        .count()
        .collect()
    ):
        counts[int(went_up), bin_index] = count
    (negatives, positives), probability = counts, np.linspace(
        0, 1, PROBABILITY_BINS + 1
    )
    num_rows = counts.sum()
    num_pairs = negatives.sum() * positives.sum()
    return {
        "rows": int(num_rows),
        "area_under_roc": (
            float(positives @ (negatives.cumsum() - negatives / 2) / num_pairs)
            if num_pairs
            else None
        ),
        "brier_score": (
            float(
                (negatives @ probability**2 + positives @ (1 - probability) ** 2)
                / num_rows
            )
            if num_rows
            else None
        ),
    }


def run_direction_classifier(bars: DataFrame, cutoff: dt.date, path: str) -> DataFrame:
    """Train on data before ``cutoff`` and score the rest of that year.

    The model is saved to ``{path}/model`` and its evaluation metrics to ``{path}/quality``.
    """
    examples = materialize(build_direction_examples(bars))
    held_out = filter_to_years(examples, [cutoff.year]).filter(col("date") >= cutoff)
    if train(examples, cutoff, f"{path}/model"):
        scored = score(held_out, f"{path}/model")
    else:
        scored = held_out.withColumn("probability_up", lit(0.5))
    metrics = evaluate(scored)
    save_parameters(bars.sparkSession, f"{path}/quality", metrics)
    log.info("direction classifier from %s on: %s", cutoff, metrics)
    return scored.select("ticker", "date", "went_up", "probability_up")
