"""Physical plan properties that keep the jobs efficient and stable on large, skewed data."""

import re
from unittest import mock

import pytest

from closebell.operators.bars import select_prices
from closebell.operators.features import compute_features_for_years
from closebell.operators.indicators import with_signals
from closebell.plans.features import backfill_features
from closebell.queries.catalog import all_queries
from closebell.sources.lake_table import LakeTable
from tests.builders import (
    LARGE_DATA_CONF,
    frame,
    make_bar_series,
    settings,
    make_universe,
)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan as text, with automatic broadcasts disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings(spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": 1000}):
        yield explain


@pytest.fixture
def query_plan(spark, empty, plan_of):
    return lambda name: plan_of(all_queries()[name](spark, empty.folder))


def test_features_from_deduplicated_lake_prune_scan_and_shuffle_bars_once(
    spark, lake, plan_of
):
    lake.bars.create(frame(spark, make_bar_series("A", [1.0])))
    plan = plan_of(
        compute_features_for_years(
            lake.bars.read([2024, 2025]), [2025], make_universe(spark, "A")
        )
    )
    assert re.search(r"PartitionFilters: \[year#\d+ IN \(2024,2025\)\]", plan)
    assert (
        "ReadSchema: struct<date:date,close:double,adjusted_close:double,ticker:string>"
        in plan
    )
    # One shuffle for the bars and one for the ticker universe.
    assert plan.count("Exchange") == 2
    assert plan.count("MapInArrow") == 1


def test_signals_use_one_sort_and_no_python_udfs(spark, plan_of):
    plan = plan_of(
        with_signals(select_prices(frame(spark, make_bar_series("A", [1.0, 2.0]))))
    )
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Arrow")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize(
    "name",
    [
        "sma",
        "universe_semi_join",
        "dedup_keep_first",
        "latest_feature_row",
        "top_movers",
        "signal_changes",
    ],
)
def test_partial_deduplication_runs_before_shuffle(query_plan, name):
    plan = query_plan(name)
    limit_modes = re.findall(r"WindowGroupLimit .* (Partial|Final)", plan)
    assert limit_modes and limit_modes.count("Partial") == limit_modes.count("Final")
    assert "Join" not in plan[plan.rindex(", Partial") :].split("FileScan")[0]


@pytest.mark.parametrize(
    "name",
    ["fetch_plan", "ingest_outcomes", "merge_bars", "merge_features", "run_totals"],
)
def test_broadcast_is_not_forced_on_unbounded_tables(query_plan, name):
    assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", query_plan(name))


def test_json_is_not_reparsed_per_field(query_plan):
    # One parse validates the manifest and one extracts its fields.
    assert query_plan("cursor_lookup").count("from_json") == 2
    assert query_plan("drop_future_bars").count("parseJson(concat(") == 1


def test_frozen_price_runs_avoid_aggregation_and_sort_each_series_once(query_plan):
    plan = query_plan("frozen_price_runs")
    assert "Aggregate" not in plan
    assert plan.split("Exchange")[0].count("Sort [") == 1


def test_backfill_writes_features_without_shuffle_or_materialization(
    spark, lake, plan_of
):
    bars = frame(spark, make_bar_series("A", [1.0, 2.0, 3.0]))
    lake.features.create(compute_features_for_years(bars, [2024]).filter("px = 2"))
    with mock.patch.object(
        LakeTable, "_writer", autospec=True, side_effect=LakeTable._writer
    ) as writer_spy:
        inserted_df = backfill_features(lake, make_universe(spark, "A"), bars=bars)
    assert sorted(inserted_df.collect()) == sorted(
        compute_features_for_years(bars, [2024]).filter("px != 2").collect()
    )
    downstream_plan, arrow_node, _ = plan_of(writer_spy.call_args.args[1]).partition(
        "MapInArrow"
    )
    assert arrow_node and "Exchange" not in downstream_plan


@pytest.mark.parametrize("name", ["payload_range_join", "merge_bars"])
def test_batch_joins_avoid_broadcast_even_below_threshold(spark, query_plan, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "Broadcast" not in query_plan(name)
