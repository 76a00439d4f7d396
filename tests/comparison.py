"""Helpers for comparing query results against DuckDB reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebell.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal schemas and rows, ignoring row order. Null differs from NaN; floats match within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        is_equal = left.is_null().to_numpy() == right.is_null().to_numpy()
        if pa.types.is_floating(left.type):
            values = [column.fill_null(0.0).to_numpy() for column in (left, right)]
            is_equal &= np.isclose(*values, rtol=tolerance, atol=tolerance)
        elif not left.equals(right):
            is_equal &= [
                a == b for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)
            ]
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()} instead of\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types, strict=True)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
