"""Compare distributed operators with single-node reference implementations on skewed input."""

import statistics
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id

from closebell import schemas
from closebell.operators import corrections
from closebell.operators.components import find_connected_components
from closebell.operators.corrections import build_bar_versions
from closebell.operators.date_sets import (
    anti_join_stored,
    compute_date_spans,
    get_distinct_ticker_dates,
)
from closebell.operators.ranking import (
    compute_exact_medians,
    with_row_number,
    with_rank,
)
from closebell.queries.lake import BAR_VERSION_HISTORY_SQL
from closebell.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    LARGE_DATA_CONF,
    make_bar,
    frame,
    with_load_ids,
    settings,
    collect_sorted_tuples,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql

VALUES_SCHEMA = schemas.struct(
    id=schemas.LONG, group=schemas.STRING, value=schemas.DOUBLE
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def make_grouped_values(spark, groups):
    pairs = [(group, value) for group, values in groups.items() for value in values]
    return frame(
        spark,
        [
            {"id": i, "group": group, "value": value}
            for i, (group, value) in enumerate(pairs)
        ],
        VALUES_SCHEMA,
    )


def test_with_rank_matches_window_functions(spark):
    rng = np.random.default_rng(3)
    df = make_grouped_values(
        spark,
        {
            "a": [1.0],
            "hot": rng.integers(1, 40, 900).tolist(),
            "z": rng.random(50).tolist(),
        },
    )
    order_by = [desc("value"), "id"]
    group_window = Window.partitionBy("group")
    expected = df.withColumns(
        {
            "position": row_number().over(group_window.orderBy(*order_by)).cast("long"),
            "group_size": count("*").over(group_window),
            "weight_before": F.sum("value").over(group_window.orderBy(*order_by))
            - col("value"),
            "group_weight": F.sum("value").over(group_window),
        }
    )
    assert_same_rows(with_rank(df, order_by, ["group"], weight="value"), expected)


def test_with_row_number_orders_globally_across_partitions(spark):
    rows = (
        with_row_number(spark.range(1000), [desc("id")])
        .withColumn("part", spark_partition_id())
        .collect()
    )
    assert [(row.row_no, row.id) for row in rows] == [
        (i + 1, 999 - i) for i in range(1000)
    ]
    assert max(np.bincount([row.part for row in rows])) < 250


def test_exact_medians(spark):
    groups = {
        "hot": np.random.default_rng(4).normal(0.3, 0.01, 2000).tolist(),
        "one": [4.0],
        "far apart": [-1e300, 1e-300],
        "mostly zero": [0.0] * 50 + [-0.0, -1.0, 2.0],
        "two blocks": [1.0] * 10 + [3.0] * 10,
        "negative": [-1.0, -1.01, -1.02, -8.0, -9.0],
    }
    medians = dict(
        compute_exact_medians(
            make_grouped_values(spark, groups), ["group"], "value"
        ).collect()
    )
    assert medians == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_date_sets_handle_month_boundaries(spark):
    stored_dates = ["2023-01-31", "2024-01-01", "2024-01-31", "2024-02-29"]
    stored_df = frame(spark, [make_bar("A", date, 1.0) for date in stored_dates * 3])
    incoming_df = frame(
        spark,
        [
            make_bar(ticker, date, 1.0)
            for ticker in "AB"
            for date in ("2024-01-31", "2024-02-01")
        ],
    )
    assert collect_sorted_tuples(get_distinct_ticker_dates(stored_df), "date") == [
        (date,) for date in stored_dates
    ]
    assert collect_sorted_tuples(
        compute_date_spans(stored_df), "first_date", "last_date", "date_count"
    ) == [("2023-01-31", "2024-02-29", 4)]
    missing_keys = [("A", "2024-02-01"), ("B", "2024-01-31"), ("B", "2024-02-01")]
    assert (
        collect_sorted_tuples(
            anti_join_stored(incoming_df, stored_df), "ticker", "date"
        )
        == missing_keys
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = np.random.default_rng(5).permutation(40).tolist()
    node_pairs = [
        *zip(chain, chain[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
        (301, 300),
    ]
    edges = [("g", max(pair), min(pair)) for pair in node_pairs] + [("h", 300, 5)]
    roots = find_connected_components(
        spark.createDataFrame(edges, "graph string, node long, root long"), ["graph"]
    )
    expected = [("g", node, 0) for node in range(1, 40)] + [
        ("g", node, 100) for node in range(101, 200)
    ]
    assert collect_sorted_tuples(roots, "graph", "node", "root") == [
        *expected,
        ("g", 301, 300),
        ("h", 300, 5),
    ]


def test_reverting_to_earlier_values_creates_new_version(spark):
    closes = [1.0, 1.0, None, float("nan"), 1.0]
    loaded_bars = frame(
        spark,
        with_load_ids(make_bar("A", "2024-01-02", close) for close in closes),
        schemas.LOADED_BARS,
    )
    assert collect_sorted_tuples(
        build_bar_versions(loaded_bars), "version_no", "close", "copies"
    ) == [(1, 1.0, 2), (2, None, 2), (3, 1.0, 1)]


@pytest.mark.parametrize("run_length", [1, 40, 300])
def test_bar_versions_split_skewed_key_and_match_reference_sql(
    spark, tmp_path, run_length
):
    rng = np.random.default_rng(6)
    dates = rng.choice(
        ["2024-01-02", "2024-01-03", "2024-01-04"], 600, p=[0.8, 0.18, 0.02]
    )
    closes = rng.choice([1.0, 1.0, 2.0, None], 600).repeat(run_length)
    rows = with_load_ids(
        make_bar("A", date, close) for date, close in zip(dates, closes)
    )
    for name, schema in TABLE_SCHEMAS.items():
        write_table(tmp_path / f"{name}.parquet", rows * (name == "bars"), schema)
    with mock.patch.object(
        corrections, "materialize", wraps=corrections.materialize
    ) as materialize_spy:
        versions = build_bar_versions(frame(spark, rows, schemas.LOADED_BARS))
    assert_same_rows(versions, run_sql(BAR_VERSION_HISTORY_SQL, str(tmp_path)))
    assert (
        materialize_spy.call_args.args[0]
        .filter("date = '2024-01-02'")
        .select("slice")
        .distinct()
        .count()
        > 4
    )
