"""Check the pairwise analyses against brute-force results, using small block sizes to force many tiles."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import ArrayType

from closebell import schemas
from closebell.analytics.charts import build_chart_shapes, find_nearest_shapes
from closebell.analytics.cointegration import (
    cointegrated_pairs,
    critical_value,
    share_class_anchors,
)
from closebell.analytics.correlations import correlated_peers, correlation_clusters
from closebell.analytics.factor import market_factor
from closebell.operators.tiles import explode_panel_pairs
from closebell.queries import relations
from tests.builders import (
    LARGE_DATA_CONF,
    frame,
    make_bar_series,
    settings,
    collect_sorted_tuples,
    prices_from_log_returns,
)
from tests.comparison import assert_same_rows, run_sql

SHAPES_SCHEMA = schemas.struct(ticker=schemas.STRING, shape=ArrayType(schemas.DOUBLE))


@pytest.mark.parametrize(("tables", "block_size"), [("sample", 2), ("awkward", 1)])
def test_correlated_peers_are_independent_of_block_size(request, tables, block_size):
    tables = request.getfixturevalue(tables)
    peers = correlated_peers(tables.bars(), 2024, block_size=block_size).toArrow()
    assert_same_rows(peers, run_sql(relations.CORRELATED_PEERS_SQL, tables.folder))
    correlations = {
        (row["exchange"], row["ticker"], row["peer"]): row["correlation"]
        for row in peers.to_pylist()
    }
    assert all(
        correlations.get((exchange, b, a), value) == value
        for (exchange, a, b), value in correlations.items()
    )


def test_clusters_merge_transitively_across_tiles(spark):
    # Adjacent tickers in the chain share nine of ten shocks, while the first and last share none.
    shocks = np.random.default_rng(9).normal(0, 0.004, (24, 250))
    chain_bars = [
        row
        for i in range(14)
        for row in make_bar_series(
            f"C{i * 5 % 14:02d}",
            prices_from_log_returns(shocks[i : i + 10].sum(axis=0)),
        )
    ]
    isolated_bars = make_bar_series(
        "LONER", prices_from_log_returns(shocks[23])
    ) + make_bar_series(
        "C00.Y", prices_from_log_returns(shocks[:10].sum(axis=0)), exchange="Y"
    )
    clusters = correlation_clusters(
        frame(spark, chain_bars + isolated_bars), 2024, threshold=0.85, block_size=3
    )
    expected = [("C00", 14)] * 14 + [("C00.Y", 1), ("LONER", 1)]
    assert collect_sorted_tuples(clusters, "cluster_id", "cluster_size") == expected


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_loadings_match_leading_eigenvector_of_full_matrix(request, spark, tables):
    tables = request.getfixturevalue(tables)
    with settings(spark, LARGE_DATA_CONF):
        actual = (
            market_factor(tables.bars(), 2024)
            .toPandas()
            .set_index(["exchange", "ticker"])
            .sort_index()
        )
    returns = run_sql(relations.YEAR_RETURNS_SQL, tables.folder).to_pandas()
    for exchange, exchange_returns in returns.groupby("exchange"):
        wide = exchange_returns.pivot(
            index="date", columns="ticker", values="daily_return"
        )
        wide = wide.loc[:, (wide.count() >= 100) & (wide.var() >= 1e-12)]
        z = ((wide - wide.mean()) / wide.std()).fillna(0).to_numpy()
        eigenvalues, eigenvectors = np.linalg.eigh(z.T @ z)
        assert list(actual.loc[exchange].index) == list(wide.columns)
        leading_eigenvector = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
        np.testing.assert_allclose(
            actual.loc[exchange].loading, leading_eigenvector, atol=1e-9
        )
        np.testing.assert_allclose(
            actual.loc[exchange].explained_share, eigenvalues[-1] / eigenvalues.sum()
        )


@pytest.fixture(scope="module")
def planted_pair():
    """Return synthetic log prices where FOLLOWS is 0.7 * LEADS plus a spread with a three-day half-life."""
    rng = np.random.default_rng(10)
    log_prices = {
        ticker: 4 + rng.normal(0, 0.02, 400).cumsum()
        for ticker in ("LEADS", "R1", "R2", "R3", "R4")
    }
    spread = np.convolve(rng.normal(0, 0.004, 400), 0.5 ** (np.arange(60) / 3))[:400]
    stationary = {"FLAT": np.ones(400), "PEGGED": rng.normal(0, 0.01, 400)}
    return log_prices | stationary | {"FOLLOWS": 0.7 * log_prices["LEADS"] + spread}


def bars_from_log_prices(spark, log_prices):
    return frame(
        spark,
        [
            row
            for ticker, values in log_prices.items()
            for row in make_bar_series(ticker, np.exp(values).tolist())
        ],
    )


@pytest.mark.parametrize("block_size", [2, 100])
def test_cointegration_finds_known_pair_and_matches_two_step_regression(
    spark, planted_pair, block_size
):
    pairs = (
        cointegrated_pairs(
            bars_from_log_prices(spark, planted_pair), block_size=block_size
        )
        .orderBy("ticker")
        .collect()
    )
    assert [(row.ticker, row.partner) for row in pairs] == [
        ("FOLLOWS", "LEADS"),
        ("LEADS", "FOLLOWS"),
    ]

    y = planted_pair["FOLLOWS"]
    x = planted_pair["LEADS"]
    hedge_ratio = np.polyfit(x[:-1], y[:-1], 1)[0]
    spread = y - hedge_ratio * x
    (slope, _), covariance = np.polyfit(spread[:-1], np.diff(spread), 1, cov=True)
    stats = (pairs[0].hedge_ratio, pairs[0].half_life, pairs[0].test_statistic)
    assert stats == pytest.approx(
        (hedge_ratio, -1 / np.log2(1 + slope), slope / np.sqrt(covariance[0, 0]))
    )
    assert stats[:2] == pytest.approx((0.7, 3), rel=0.25)


def test_cointegration_is_robust_to_price_outliers(spark, planted_pair):
    prices_with_outliers = {
        ticker: values.copy() for ticker, values in planted_pair.items()
    }
    for session, values in enumerate(prices_with_outliers.values(), 50):
        values[session] += np.log(10)
    assert collect_sorted_tuples(
        cointegrated_pairs(bars_from_log_prices(spark, prices_with_outliers)), "ticker"
    ) == [("FOLLOWS",), ("LEADS",)]


def test_finds_all_pairs_among_six_cointegrated_tickers(spark, planted_pair):
    rng = np.random.default_rng(11)
    cointegrated = {
        f"F{i}": planted_pair["R1"] + rng.normal(0, 0.01, 400) for i in range(6)
    }
    unrelated = {f"S{i}": rng.normal(0, 0.02, 400).cumsum() for i in range(40)}
    pairs = cointegrated_pairs(
        bars_from_log_prices(spark, cointegrated | unrelated), block_size=2
    )
    assert collect_sorted_tuples(pairs, "ticker", "partner") == list(
        permutations(cointegrated, 2)
    )


def test_share_class_is_anchored_only_to_its_issuers_ordinary_share(
    spark, planted_pair
):
    ordinary_shares = {ticker: planted_pair[ticker] for ticker in ("LEADS", "R1", "R2")}
    sibling_prices = planted_pair["FOLLOWS"] + np.random.default_rng(14).normal(
        0, 0.001, 400
    )
    drifting_prices = ordinary_shares["R1"] + planted_pair["R3"] / 2
    share_classes = {
        "FOLLOWS": planted_pair["FOLLOWS"],
        "SIBLING": sibling_prices,
        "DRIFTS": drifting_prices,
    }
    share_classes |= {
        "DOUBLE": ordinary_shares["R2"] + np.log(2),
        "SHORT": ordinary_shares["R2"][:50],
    }
    anchors = share_class_anchors(
        bars_from_log_prices(spark, ordinary_shares),
        bars_from_log_prices(spark, share_classes),
    )
    assert collect_sorted_tuples(anchors, "ticker", "anchor", "tied") == [
        ("DOUBLE", "R2", True),
        ("DRIFTS", "R1", False),
        ("FOLLOWS", "LEADS", True),
        ("SHORT", None, False),
        ("SIBLING", "LEADS", True),
    ]


def test_critical_values_match_published_values():
    assert [critical_value(level) for level in (0.01, 0.05)] == pytest.approx(
        [-3.90, -3.34], abs=0.01
    )


@pytest.mark.parametrize(
    ("tickers", "copies"), [(100, 1), (10_000, 7), (1_000_000, 31)]
)
def test_series_replication_factor_stays_low(spark, tickers, copies):
    tickers_df = spark.range(tickers).selectExpr(
        "'X' AS exchange", "string(id) AS ticker"
    )
    assert explode_panel_pairs(tickers_df).where("ticker = '0'").count() == copies


def test_shapes_are_scale_invariant_and_exclude_short_or_constant_series(spark):
    closes = {
        "A": [9, 1, None, 2, -1, 3],
        "SCALED": [50, 100, 150],
        "FLAT": [0.1] * 3,
        "SHORT": [1, 2],
    }
    shapes = build_chart_shapes(
        frame(
            spark,
            [
                row
                for ticker in closes
                for row in make_bar_series(ticker, closes[ticker])
            ],
        ),
        length=3,
    )
    expected = pytest.approx([-(1.5**0.5), 0, 1.5**0.5])
    assert collect_sorted_tuples(shapes, "ticker", "shape") == [
        ("A", expected),
        ("SCALED", expected),
    ]


def validate_and_compute_recall(
    neighbours: pd.DataFrame, shapes: dict[str, np.ndarray]
) -> float:
    """Validate the rows and distances of a nearest-neighbour search and return its recall@10."""
    ticker_to_index = {ticker: index for index, ticker in enumerate(shapes)}
    points = np.array(list(shapes.values()))
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    k = min(10, len(points) - 1)

    neighbours = neighbours.sort_values(["ticker", "distance", "neighbour"])
    assert neighbours.place.tolist() == list(range(1, k + 1)) * len(points)
    assert not neighbours.duplicated(["ticker", "neighbour"]).any()
    query_indices = neighbours.ticker.map(ticker_to_index).to_numpy()
    np.testing.assert_allclose(
        neighbours.distance,
        distances[query_indices, neighbours.neighbour.map(ticker_to_index)],
        atol=1e-12,
    )
    return np.mean(
        neighbours.distance <= np.sort(distances)[query_indices, k - 1] + 1e-9
    )


@pytest.mark.parametrize(
    ("tables", "size"), [("sample", "sf0.01"), ("sample", "sf0.1"), ("awkward", "")]
)
def test_similar_charts_meets_recall_target(request, spark, tables, size):
    folder = request.getfixturevalue(tables).folder.replace("sf0.01", size)
    shapes = {
        row["ticker"]: row["shape"]
        for row in run_sql(relations.CHART_SHAPES_SQL, folder).to_pylist()
    }
    assert (
        validate_and_compute_recall(
            relations.similar_charts(spark, folder).toPandas(), shapes
        )
        >= 0.95
    )


@pytest.mark.parametrize(("distinct", "copies"), [(1400, 700), (1, 40), (6, 0)])
def test_cell_based_search_maintains_recall_with_many_duplicate_shapes(
    spark, distinct, copies
):
    walks = np.random.default_rng(12).normal(size=(distinct, 60)).cumsum(axis=1)
    points = (walks - walks.mean(axis=1, keepdims=True)) / walks.std(
        axis=1, keepdims=True
    )
    shapes = {
        f"T{i}": point for i, point in enumerate([*points, *[points[0]] * copies])
    }
    shapes_df = frame(
        spark,
        [{"ticker": ticker, "shape": shape} for ticker, shape in shapes.items()],
        SHAPES_SCHEMA,
    )
    assert (
        validate_and_compute_recall(
            find_nearest_shapes(shapes_df, block_size=200).toPandas(), shapes
        )
        >= 0.95
    )


def test_search_with_full_reach_has_perfect_recall(spark):
    shapes = {
        f"T{i}": point
        for i, point in enumerate(np.random.default_rng(13).normal(size=(900, 12)))
    }
    shapes_df = frame(
        spark,
        [{"ticker": ticker, "shape": shape} for ticker, shape in shapes.items()],
        SHAPES_SCHEMA,
    )
    assert (
        validate_and_compute_recall(
            find_nearest_shapes(shapes_df, reach=1.0).toPandas(), shapes
        )
        == 1
    )
