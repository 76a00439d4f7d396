"""Top correlated peers and correlation clusters, computed over all pairs of tickers on an exchange."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofyear,
    desc,
    greatest,
    least,
    lit,
)

from closebell.functions.numeric import MIN_VARIANCE, RANK_DECIMALS
from closebell.operators.bars import compute_daily_returns_for_year
from closebell.operators.components import find_connected_components, salted_left_join
from closebell.operators.frames import top_rows
from closebell.operators.tiles import (
    BLOCK_SIZE,
    Block,
    top_k_per_row,
    map_tiles,
    pack_series,
    iter_subtiles,
    get_tile_tickers,
)
from closebell.workspace import materialize

MIN_DAYS = 100


def correlated_peers(
    bars: DataFrame,
    year: int,
    peers: int = 5,
    min_days: int = MIN_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each ticker's most correlated ``peers`` on its exchange, using each pair's common dates in ``year``."""

    def find_subtile_peers(
        left: Block, right: Block
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for (row_offset, rows), (col_offset, columns) in iter_subtiles(left, right):
            correlation, days = _pair_correlations(rows, columns, min_days)
            directions = [
                (row_offset, col_offset, correlation, days),
                (col_offset, row_offset, correlation.T, days.T),
            ]
            for ticker_offset, peer_offset, values, counts in directions[
                : 1 if rows is columns else 2
            ]:
                best = top_k_per_row(
                    np.fmax(values.round(RANK_DECIMALS), -np.inf, order="C"), peers
                )
                yield ticker_offset + best[0], peer_offset + best[1], values[
                    best
                ], counts[best]

    def find_tile_peers(left: Block, right: Block) -> Iterator[dict]:
        ticker_idx, peer_idx, correlation, days = map(
            np.concatenate, zip(*find_subtile_peers(left, right), strict=True)
        )
        score = correlation.round(RANK_DECIMALS)
        order = np.lexsort((peer_idx, -score, ticker_idx))
        best = order[
            np.arange(len(order))
            - np.searchsorted(ticker_idx[order], ticker_idx[order])
            < peers
        ]
        tickers = get_tile_tickers(left, right)
        yield {
            "ticker": tickers.take(ticker_idx[best]),
            "peer": tickers.take(peer_idx[best]),
            "correlation": correlation[best],
            "common_days": days[best].astype(np.int64),
            "score": score[best],
        }

    schema = (
        "ticker string, peer string, correlation double, common_days long, score double"
    )
    candidates = map_tiles(
        _return_series(bars, year, min_days), find_tile_peers, schema, block_size
    )
    top_peers = top_rows(
        candidates, ["ticker", "exchange"], [desc("score"), "peer"], peers
    )
    return top_peers.select(
        "exchange", "ticker", "place", "peer", "correlation", "common_days"
    )


def correlation_clusters(
    bars: DataFrame,
    year: int,
    threshold: float = 0.8,
    min_days: int = MIN_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find connected components of tickers with correlation >= ``threshold``, labelled by their lowest ticker.

    Each tile emits at most one edge per ticker, pointing to the root of its component within
    the tile. A fully connected cluster therefore produces no more rows than a chain.
    """

    def find_subtile_edges(
        left: Block, right: Block, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for (row_offset, rows), (col_offset, columns) in iter_subtiles(left, right):
            src, dst = np.nonzero(
                _pair_correlations(rows, columns, min_days)[0] >= threshold
            )
            yield _spanning_edges(size, row_offset + src, col_offset + dst)

    def find_tile_edges(left: Block, right: Block) -> Iterator[dict]:
        tickers = get_tile_tickers(left, right)
        endpoints = map(
            np.concatenate,
            zip(*find_subtile_edges(left, right, len(tickers)), strict=True),
        )
        src, dst = _spanning_edges(len(tickers), *endpoints)
        yield {"one": tickers.take(src), "other": tickers.take(dst)}

    series = _return_series(bars, year, min_days)
    edges = map_tiles(
        series, find_tile_edges, "one string, other string", block_size
    ).withColumns({"node": greatest("one", "other"), "root": least("one", "other")})
    roots = find_connected_components(edges, ["exchange"])
    members = series.join(
        roots.withColumnRenamed("node", "ticker"), ["exchange", "ticker"], "left"
    ).select("exchange", "ticker", coalesce("root", "ticker").alias("cluster_id"))
    sizes = roots.groupBy("exchange", col("root").alias("cluster_id")).agg(
        (count("*") + 1).alias("size")
    )
    with_sizes = salted_left_join(
        members, sizes, ["exchange", "cluster_id"], spread_by="ticker"
    )
    return with_sizes.select(
        "exchange",
        "ticker",
        "cluster_id",
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _return_series(bars: DataFrame, year: int, min_days: int) -> DataFrame:
    """Pack the daily returns in ``year`` by day of year, for tickers with at least ``min_days`` returns."""
    returns = compute_daily_returns_for_year(bars, year)
    return materialize(
        pack_series(returns, dayofyear("date") - 1, col("daily_return"), min_days)
    )


def _pair_correlations(
    left: Block, right: Block, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's Pearson correlation over its common dates, and the number of common dates.

    The correlation is NaN for self-pairs, too few common dates, or a series that is constant on those dates.
    """
    (x, has_x), (y, has_y) = left.centred(), right.centred()
    traded = has_x.any(axis=0) & has_y.any(axis=0)
    x = x[:, traded]
    has_x = has_x[:, traded]
    y = y[:, traded].T
    has_y = has_y[:, traded].T

    days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_x = (x * x) @ has_y - sum_x * sum_x / days
        sum_sq_y = has_x @ (y * y) - sum_y * sum_y / days
        correlation = np.clip(
            (x @ y - sum_x * sum_y / days) / np.sqrt(sum_sq_x * sum_sq_y), -1, 1
        )
    is_valid = (days >= min_days) & (
        np.minimum(sum_sq_x, sum_sq_y) >= MIN_VARIANCE * (days - 1)
    )
    correlation[~is_valid] = np.nan
    if left is right:
        # Mirror the upper triangle so the matrix is exactly symmetric.
        correlation = np.where(
            np.tri(len(days), dtype=bool), correlation.T, correlation
        )
        np.fill_diagonal(correlation, np.nan)
    return correlation, days


def _spanning_edges(
    size: int, one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges from ``one`` to ``other`` to at most one per node, preserving the connected components."""
    roots = _local_connected_components(size, one, other)
    non_roots = np.flatnonzero(roots != np.arange(size))
    return non_roots, roots[non_roots]


def _local_connected_components(
    size: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Label each of ``size`` nodes with the lowest node in its component, given edges from ``one`` to ``other``."""
    roots = np.arange(size)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[one] != roots[other]
        one = roots[one[unmerged]]
        other = roots[other[unmerged]]
    return roots
