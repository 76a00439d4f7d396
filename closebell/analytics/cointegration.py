"""Cointegration screening of log prices for every pair of tickers on an exchange.

Uses the two-step test of Engle and Granger (1987): regress one log price on the other, then test the
spread for mean reversion with a Dickey-Fuller regression. Every sum the two regressions need is a
matrix product, so each tile tests all its pairs at once without materialising any spread.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    desc,
    lag,
    lead,
    lit,
    log,
    log2,
    nanvl,
    row_number,
    try_divide,
    when,
)

from closebell.functions.numeric import MIN_VARIANCE, is_true, median_of_three
from closebell.operators.bars import select_positive_prices
from closebell.operators.frames import keep_first_per_key, union_by_name
from closebell.operators.series import series_window
from closebell.operators.tiles import (
    BLOCK_SIZE,
    Block,
    top_k_per_row,
    map_tiles,
    pack_series,
    iter_row_strips,
)
from closebell.workspace import materialize

# From MacKinnon (1994): quadratic mapping the two-series statistic to the z-score of its lower-tail p-value.
TAIL_COEFFICIENTS = (2.92, 1.5012, 0.039796)
# From MacKinnon (2010): the 1% critical value of the Dickey-Fuller test with a constant.
SINGLE_CRITICAL_VALUE = -3.43

# A log price this far above or below both neighbours is a bad print, which would mimic mean reversion.
BAD_PRINT_THRESHOLD = 0.3

# Index of each side's level among a pair's four variables. Its first difference is at the next index.
LEFT, RIGHT = 0, 2

TEST_RESULTS_SCHEMA = (
    "ticker string, partner string, hedge_ratio double, persistence double, test_statistic double, "
    "explained_share double, spread_deviation double, common_days long"
)
METRIC_COLUMNS = (
    "hedge_ratio",
    "half_life",
    "test_statistic",
    "explained_share",
    "spread_deviation",
    "common_days",
)


def cointegrated_pairs(
    bars: DataFrame,
    significance: float = 0.05,
    min_days: int = 120,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each exchange's ``ticker`` and ``partner`` pairs cointegrated over at least ``min_days`` sessions.

    The spread is the ticker's log price minus ``hedge_ratio`` times the partner's. ``half_life`` is its
    mean-reversion half-life in sessions, and ``spread_deviation`` is its standard deviation.

    Every pair is tested in both directions, and all significant results are returned. The threshold is Bonferroni
    corrected, so ``significance`` bounds the family-wise error rate for an exchange of independent random walks.
    Constant and stationary series are excluded because they would pass with any partner.
    """
    series = _log_price_series(bars, min_days)
    sizes = series.groupBy("exchange").count().collect()
    thresholds = {
        exchange: critical_value(significance / max(size * (size - 1), 1))
        for exchange, size in sizes
    }

    def find_significant_pairs(left: Block, right: Block) -> Iterator[dict]:
        right_steps = _nonstationary_steps(right)
        for start, left_steps in iter_row_strips(_nonstationary_steps(left)):
            days, scatter = _pair_scatter_matrices(left_steps, right_steps)
            for y, x in [(LEFT, RIGHT), (RIGHT, LEFT)][: 1 if left is right else 2]:
                results = _engle_granger(scatter, days, y, x)
                testable = (days >= min_days) & (
                    results["spread_deviation"] ** 2 >= MIN_VARIANCE
                )
                rows, columns = np.nonzero(
                    testable & (results["test_statistic"] < thresholds[left.exchange])
                )
                tickers = {
                    LEFT: left.tickers.take(rows + start),
                    RIGHT: right.tickers.take(columns),
                }
                pairs = {"ticker": tickers[y], "partner": tickers[x]}
                yield pairs | {
                    name: values[rows, columns] for name, values in results.items()
                }

    pairs = _with_half_life(
        map_tiles(series, find_significant_pairs, TEST_RESULTS_SCHEMA, block_size)
    )
    return pairs.select("exchange", "ticker", "partner", *METRIC_COLUMNS)


def share_class_anchors(
    bars: DataFrame,
    class_bars: DataFrame,
    significance: float = 0.01,
    min_days: int = 120,
) -> DataFrame:
    """Match each share class or receipt to its issuer's ordinary ticker (``anchor``); ``tied`` flags cointegration.

    The anchor is the ticker in ``bars`` whose daily changes have the highest ``correlation`` with the class's.
    Only that pair is tested, which detects slow mean reversion that the stricter all-pairs threshold would miss.
    The anchor is null if no such ticker has at least ``min_days`` in common with the class.
    """
    # Prefix the tickers to distinguish share classes from ordinary shares within a tile.
    bars_by_prefix = {"+": class_bars, "-": bars}
    prefixed = [
        df.withColumn("ticker", concat(lit(prefix), "ticker"))
        for prefix, df in bars_by_prefix.items()
    ]

    def find_anchor_candidates(left: Block, right: Block) -> Iterator[dict]:
        for class_block, ordinary_block in [(left, right), (right, left)][
            : 1 if left is right else 2
        ]:
            classes = _select_by_prefix(class_block, "+")
            ordinary = _select_by_prefix(ordinary_block, "-")
            for start, steps in iter_row_strips(_build_step_arrays(classes)):
                days, scatter = _pair_scatter_matrices(
                    steps, _build_step_arrays(ordinary)
                )
                diff_scatter = scatter[1::2, 1::2]
                with np.errstate(divide="ignore", invalid="ignore"):
                    correlation = diff_scatter[0, 1] / np.sqrt(
                        diff_scatter[0, 0] * diff_scatter[1, 1]
                    )
                best = top_k_per_row(
                    np.where(
                        (days >= min_days) & np.isfinite(correlation),
                        correlation,
                        -np.inf,
                    ),
                    1,
                )
                pairs = {
                    "ticker": classes.tickers.take(best[0] + start),
                    "partner": ordinary.tickers.take(best[1]),
                }
                results = _engle_granger(scatter[:, :, *best], days[best], LEFT, RIGHT)
                yield pairs | results | {"correlation": correlation[best]}

    series = _log_price_series(union_by_name(prefixed), min_days)
    candidates = _with_half_life(
        map_tiles(
            series, find_anchor_candidates, f"{TEST_RESULTS_SCHEMA}, correlation double"
        )
    )
    anchors = keep_first_per_key(
        candidates, ["exchange", "ticker"], [desc("correlation"), "partner"]
    )
    # An exact multiple of its anchor has a constant spread, so the test statistic is undefined.
    is_constant_spread = nanvl("spread_deviation", lit(0.0)) ** 2 < MIN_VARIANCE
    is_cointegrated = is_true(
        is_constant_spread | (col("test_statistic") < critical_value(significance))
    )
    return (
        class_bars.select("exchange", "ticker")
        .distinct()
        .join(anchors, ["exchange", "ticker"], "left")
        .withColumnRenamed("partner", "anchor")
        .withColumns(
            {
                "tied": is_cointegrated,
                "half_life": when(
                    is_cointegrated & ~is_constant_spread, col("half_life")
                ),
            }
        )
        .select(
            "exchange",
            "ticker",
            "anchor",
            "correlation",
            "tied",
            "hedge_ratio",
            "half_life",
            "common_days",
        )
    )


def critical_value(significance: float) -> float:
    """Return the statistic that two independent random walks fall below with probability ``significance``."""
    constant, linear, quadratic = TAIL_COEFFICIENTS
    return (
        math.sqrt(
            linear**2 - 4 * quadratic * (constant - NormalDist().inv_cdf(significance))
        )
        - linear
    ) / (2 * quadratic)


def _with_half_life(results: DataFrame) -> DataFrame:
    persistence = col("persistence")
    half_life = when(persistence > 0, try_divide(lit(-1), log2(persistence))).otherwise(
        0.0
    )
    return results.withColumn("half_life", half_life)


def _select_by_prefix(block: Block, prefix: str) -> Block:
    """Select the series whose tickers start with the one-character ``prefix``, and strip it."""
    mask = np.array(pc.starts_with(block.tickers, prefix))
    return Block(
        block.exchange,
        pc.utf8_slice_codeunits(block.tickers.filter(mask), 1),
        block.values[mask],
    )


def _log_price_series(bars: DataFrame, min_days: int) -> DataFrame:
    """Drop bad prints and pack the log prices so that consecutive sessions have consecutive slots.

    Any date with a bar counts as a session, so a spurious bar on a non-trading day costs other tickers one step.
    """
    window, level = series_window(), col("level")
    spike = level - median_of_three(col("before"), level, col("after"))
    levels = materialize(
        select_positive_prices(bars)
        .withColumn("level", log("px"))
        .withColumns(
            {"before": lag(level).over(window), "after": lead(level).over(window)}
        )
        .filter(F.abs(spike) <= BAD_PRINT_THRESHOLD)
        .select("exchange", "ticker", "date", "level")
    )
    days = levels.select("exchange", "date").distinct()
    # Small enough to broadcast: one row per exchange and date.
    sessions = broadcast(
        days.withColumn("session", row_number().over(series_window(["exchange"])) - 1)
    )
    return materialize(
        pack_series(
            levels.join(sessions, ["exchange", "date"]), col("session"), level, min_days
        )
    )


def _build_step_arrays(block: Block) -> np.ndarray:
    """Return three rows per ticker over session-to-session steps: validity mask, lagged level and first difference.

    All three are 0 for a missing step.
    """
    level, observed = block.centred()
    step_mask = observed[:, :-1] * observed[:, 1:]
    return np.stack(
        [step_mask, level[:, :-1] * step_mask, np.diff(level, axis=1) * step_mask],
        axis=1,
    )


def _nonstationary_steps(block: Block) -> np.ndarray:
    """Return the step arrays, zeroed for tickers that are constant or stationary by the Dickey-Fuller test."""
    steps = _build_step_arrays(block)
    step_mask, lagged, diff = steps.swapaxes(0, 1)
    days = step_mask.sum(axis=1)

    def scatter(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * b).sum(axis=1) - a.sum(axis=1) * b.sum(axis=1) / days

    with np.errstate(divide="ignore", invalid="ignore"):
        _, statistic = _dickey_fuller(
            scatter(lagged, lagged), scatter(lagged, diff), scatter(diff, diff), days
        )
    return steps * (statistic > SINGLE_CRITICAL_VALUE)[:, None, None]


def _pair_scatter_matrices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's number of common steps and the 4x4 matrix of centred cross products over those steps.

    The four variables are the left level, left difference, right level and right difference.
    """
    has_left, has_right = left[:, 0], right[:, 0]
    factors = [
        (left[:, 1], has_right),
        (left[:, 2], has_right),
        (has_left, right[:, 1]),
        (has_left, right[:, 2]),
    ]
    days = has_left @ has_right.T
    scale = np.maximum(days, 1) ** -0.5
    scaled_sums = [a @ b.T * scale for a, b in factors]
    scatter = np.empty((4, 4, *days.shape))
    for i, j in combinations_with_replacement(range(4), 2):
        (a, b), (c, d) = factors[i], factors[j]
        scatter[i, j] = scatter[j, i] = (a * c) @ (b * d).T - scaled_sums[
            i
        ] * scaled_sums[j]
    return days, scatter


def _engle_granger(
    scatter: np.ndarray, days: np.ndarray, y: int, x: int
) -> dict[str, np.ndarray]:
    """Compute Engle-Granger results from ``scatter`` matrices, regressing the level at ``y`` on the one at ``x``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        hedge_ratio = scatter[y, x] / scatter[x, x]

        def spread_scatter(a: int, b: int) -> np.ndarray:
            """Return an entry of the spread's scatter matrix, where 0 is its level and 1 its first difference."""
            cross_terms = scatter[y + a, x + b] + scatter[x + a, y + b]
            return (
                scatter[y + a, y + b]
                - hedge_ratio * cross_terms
                + hedge_ratio**2 * scatter[x + a, x + b]
            )

        slope, statistic = _dickey_fuller(
            spread_scatter(0, 0), spread_scatter(0, 1), spread_scatter(1, 1), days
        )
        return {
            "hedge_ratio": hedge_ratio,
            "persistence": 1 + slope,
            "test_statistic": statistic,
            "explained_share": 1 - spread_scatter(0, 0) / scatter[y, y],
            "spread_deviation": np.sqrt(spread_scatter(0, 0) / (days - 1)),
            "common_days": days.astype(np.int64),
        }


def _dickey_fuller(
    level_sum_sq: np.ndarray,
    cross_sum: np.ndarray,
    diff_sum_sq: np.ndarray,
    days: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slope and t-statistic of difference on lagged level, from centred sums of squares and products."""
    slope = cross_sum / level_sum_sq
    return slope, slope * np.sqrt(
        level_sum_sq * (days - 2) / (diff_sum_sq - slope * cross_sum)
    )
