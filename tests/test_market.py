"""Tests for cross-sectional analytics on an exchange with many tickers."""

from unittest import mock

from closebell.analytics import market
from tests.builders import frame, make_bar_series, collect_sorted_tuples


def test_top_movers_prunes_candidates_before_sorting_without_dropping_ties(spark):
    gainers = [
        row
        for i in range(2000)
        for row in make_bar_series(f"G{i:04d}", [100.0, 101.0 + i // 25])
    ]
    bars = frame(spark, gainers + make_bar_series("LOSER", [100.0, 99.0]))
    with mock.patch.object(market, "top_rows", wraps=market.top_rows) as top_rows_spy:
        movers = market.top_movers(bars)
    expected = [("gainer", i + 1, f"G{1975 + i}") for i in range(10)] + [
        ("loser", 1, "LOSER")
    ]
    assert collect_sorted_tuples(movers, "side", "place", "ticker") == expected
    assert top_rows_spy.call_args.args[0].count() < 100
