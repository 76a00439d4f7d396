"""Check that sketch estimates stay within their error bounds, including on inputs too large for exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, trunc, when

from closebell.analytics import sketches
from closebell.operators.bars import compute_daily_returns
from closebell.queries import sketches as queries
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_same_rows, run_sql


def test_quantiles_are_observed_returns_within_rank_error(spark):
    bars = spark.range(200_000).selectExpr(
        "string(id div 20) AS ticker",
        "if(id < 40, 'SMALL', 'LARGE') AS exchange",
        "date_add(DATE '2024-01-15', int(id % 20)) AS date",
        "exp(randn(1)) AS close",
        "double(NULL) AS adjusted_close",
    )
    returns = (
        compute_daily_returns(bars)
        .withColumn("month_start", trunc("date", "month"))
        .toArrow()
        .to_pandas()
    )
    sorted_returns = {
        key: np.sort(group.daily_return)
        for key, group in returns.groupby(["exchange", "month_start"])
    }
    quantiles = sketches.return_quantiles(bars).collect()
    assert len(quantiles) == 4 * len(sketches.TAIL_PROBABILITIES)
    for row in quantiles:
        values = sorted_returns[row.exchange, row.month_start]
        (rank,) = np.flatnonzero(values == row.estimate) + 1
        assert row.return_count == len(values)
        assert abs(rank - row.probability * len(values)) <= 0.002 * len(values) + 1


def test_active_ticker_totals_are_distinct_counts_unaffected_by_duplicates(
    spark, tmp_path
):
    def make_month_bars(month_start, ticker_range, exchange="LARGE", volume="5"):
        columns = (
            f"DATE '{month_start}' AS date",
            f"'{exchange}' AS exchange",
            f"bigint({volume}) AS volume",
        )
        return spark.range(*ticker_range).selectExpr("string(id) AS ticker", *columns)

    bars = (
        make_month_bars("2024-01-01", (0, 60_000))
        .union(make_month_bars("2024-02-01", (20_000, 100_000)))
        .union(make_month_bars("2024-02-01", (-3, 0), "SMALL"))
        .union(make_month_bars("2024-03-01", (0, 9), volume="nullif(-id, -1)"))
    )
    columns = ("exchange", "month", "active_tickers")
    estimates = collect_sorted_tuples(
        sketches.active_tickers(sketches.store_activity(bars, f"{tmp_path}/once")),
        *columns,
    )
    exact = {
        ("LARGE", "2024-01"): 60_000,
        ("LARGE", "2024-02"): 80_000,
        ("LARGE", "ALL"): 100_000,
        ("SMALL", "2024-02"): 3,
        ("SMALL", "ALL"): 3,
        ("ALL", "2024-01"): 60_000,
        ("ALL", "2024-02"): 80_003,
        ("ALL", "ALL"): 100_003,
    }
    assert {row[:2] for row in estimates} == set(exact)
    assert all(abs(row[2] / exact[row[:2]] - 1) <= 0.05 for row in estimates)

    sketches_from_duplicates = sketches.activity_sketches(
        bars.union(bars).repartition(5)
    )
    assert (
        collect_sorted_tuples(
            sketches.active_tickers(sketches_from_duplicates), *columns
        )
        == estimates
    )


def test_detects_heavy_hitters_in_long_tailed_data(spark):
    # JUST has 3,002 rows, slightly above 1% of the total. LIGHT has 1,493, slightly below 0.5%.
    row_id = col("id")
    ticker = (
        when(row_id % 3 == 0, "THIRD")
        .when(row_id < 4503, "JUST")
        .when(row_id > 297_760, "LIGHT")
    )
    df = spark.range(300_000).select(
        ticker.otherwise(row_id.cast("string")).alias("ticker")
    )
    (borderline_ticker, borderline_count, total_rows), (top_ticker, top_count, _) = (
        collect_sorted_tuples(
            sketches.heavy_hitter_tickers(df), "ticker", "estimated_rows", "total_rows"
        )
    )
    assert (borderline_ticker, top_ticker, total_rows) == ("JUST", "THIRD", 300_000)
    assert abs(borderline_count - 3_002) <= 300 and abs(top_count - 100_000) <= 300


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param).folder


def test_quantile_query_stays_within_rank_error_with_tied_returns(spark, folder):
    exact = run_sql(queries.SORTED_RETURNS_SQL, folder).to_pandas()
    merged = (
        queries.approx_return_quantiles(spark, folder)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert len(merged) == len(exact) * len(sketches.TAIL_PROBABILITIES)
    for row in merged.itertuples():
        ranks = np.flatnonzero(np.abs(row.sorted - row.estimate) <= 1e-12) + 1
        assert row.return_count == len(row.sorted)
        assert (
            np.abs(ranks - row.probability * row.return_count).min()
            <= 0.002 * row.return_count + 1
        )


def test_active_ticker_query_is_exact_at_low_cardinality(spark, folder):
    assert_same_rows(
        queries.approx_active_tickers(spark, folder),
        run_sql(queries.EXACT_ACTIVE_TICKERS_SQL, folder),
    )


def test_heavy_hitter_query_stays_within_error_bounds(spark, folder):
    exact = run_sql(queries.TICKER_ROW_COUNTS_SQL, folder).to_pandas()
    merged = exact.merge(
        queries.approx_heavy_tickers(spark, folder).toPandas(), how="outer"
    )
    row_fraction = merged.row_count / merged.total_rows
    is_reported = merged.estimated_rows.notna()
    assert len(merged) == len(exact)
    assert (
        is_reported[row_fraction > 0.01].all()
        and not is_reported[row_fraction < 0.005].any()
    )
    assert (
        (merged.estimated_rows - merged.row_count).abs() / merged.total_rows
    ).max() <= 0.005
