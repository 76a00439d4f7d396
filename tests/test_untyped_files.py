"""Tests for reading Parquet files with inconsistent column types, using synthetic bars."""

from datetime import date

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebell import schemas
from closebell.sources.untyped_files import read_untyped_files
from tests.builders import settings

DAY = date(2025, 1, 2)


def write(path, columns, **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    num_rows = len(next(iter(columns.values())))
    key_columns = {
        "date": [DAY] * num_rows,
        "ticker": ["007"] * num_rows,
        "exchange": ["X"] * num_rows,
    }
    pq.write_table(pa.table(key_columns | columns), path, **options)


def test_large_file_is_split_across_tasks_and_preserves_row_order(spark, tmp_path):
    write(
        tmp_path / "large.parquet",
        {"volume": [n + 0.5 for n in range(20_000)]},
        row_group_size=1000,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        df = read_untyped_files(spark, str(tmp_path), schemas.BARS)
        rows = df.selectExpr(
            "volume", "load_order.row", "spark_partition_id() AS task"
        ).collect()
    assert sorted(row[:2] for row in rows) == [(n, n) for n in range(20_000)]
    assert len({row.task for row in rows}) > 1


def test_casts_all_source_types_regardless_of_file_path(spark, tmp_path):
    late_naive_ts = pd.Timestamp("2025-01-02 23:59:59")
    early_tokyo_ts = pd.Timestamp("2025-01-02 00:30", tz="Asia/Tokyo")
    variants = [
        {"date": ["2025-01-02"], "volume": ["7"], "open": [None]},
        {
            "date": pa.array([late_naive_ts], pa.timestamp("ns")),
            "volume": pa.array([7], pa.uint64()),
            "open": [float("nan")],
        },
        {
            "date": pa.array([late_naive_ts], pa.timestamp("ms")),
            "volume": pa.array([7], pa.uint32()),
            "open": [-float("inf")],
        },
        {
            "date": pa.array([early_tokyo_ts], pa.timestamp("ns", "Asia/Tokyo")),
            "volume": [7.9],
            "extra": [late_naive_ts.time()],
        },
        {
            "date": pa.array([early_tokyo_ts], pa.timestamp("us", "Asia/Tokyo")),
            "volume": [7],
        },
        {
            "ticker": pa.array(["007"]).dictionary_encode(),
            "volume": pa.array([7], pa.uint8()),
        },
    ]
    for i, columns in enumerate(variants):
        write(tmp_path / "a lake" / f"ticker=B&B %3A[{i}]é+" / "part.parquet", columns)
    write(
        tmp_path / "a lake" / "old.parquet",
        {"date": [late_naive_ts], "volume": [7]},
        use_deprecated_int96_timestamps=True,
    )
    with settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "false"}):
        df = read_untyped_files(spark, str(tmp_path / "a lake"), schemas.BARS)
        assert (
            df.select("date", "ticker", "volume", "open").collect()
            == [(DAY, "007", 7, None)] * 7
        )


def test_key_columns_are_required_unless_file_is_empty(spark, tmp_path):
    pq.write_table(pa.table({"close": []}), tmp_path / "empty.parquet")
    assert not read_untyped_files(spark, str(tmp_path), schemas.BARS).collect()
    pq.write_table(pa.table({"close": [1.0]}), tmp_path / "keyless.parquet")
    with pytest.raises(Exception, match="does not hold its own ticker"):
        read_untyped_files(spark, str(tmp_path), schemas.BARS).collect()
