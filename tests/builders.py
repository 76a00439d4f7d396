"""Builders for small test inputs. All tickers, prices and vendor responses are synthetic."""

import datetime as dt
import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from closebell import schemas

day = dt.date.fromisoformat


def weekdays(start_date: str, count: int) -> list[dt.date]:
    return np.busday_offset(start_date, np.arange(count), roll="forward").tolist()


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.BARS
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_bar(
    ticker: str, date: str | dt.date, close: float | None, exchange: str = "X", **fields
) -> dict:
    return {
        "ticker": ticker,
        "exchange": exchange,
        "date": day(str(date)),
        "close": close,
        **fields,
    }


def make_bar_series(
    ticker: str,
    closes: Sequence[float | None],
    start_date: str = "2024-01-01",
    exchange: str = "X",
) -> list[dict]:
    """Build one bar per weekday, starting at ``start_date``."""
    dates = weekdays(start_date, len(closes))
    return [
        make_bar(ticker, date, close, exchange)
        for date, close in zip(dates, closes, strict=True)
    ]


def prices_from_log_returns(log_returns: np.ndarray) -> list[float]:
    """Convert log returns to a price series with a base price of 100."""
    return (100 * np.exp(np.cumsum(log_returns))).tolist()


def with_load_ids(rows: Iterable[dict]) -> list[dict]:
    """Return ``rows`` with sparse 64-bit load ids assigned in input order."""
    return [{**row, "bar_id": 2**40 + 10 * i} for i, row in enumerate(rows)]


def make_response(
    payload_id: int, ticker: str, body: str | dict[str, float] | None, **fields
) -> dict:
    """Build a vendor response. A ``body`` that maps dates to closes is serialized as a valid JSON array."""
    if isinstance(body, dict):
        body = json.dumps(
            [{"date": date, "close": close} for date, close in body.items()]
        )
    return {
        "payload_id": payload_id,
        "ticker": ticker,
        "exchange": "X",
        "from_date": day("2025-03-01"),
        "to_date": day("2025-03-09"),
        "attempt": 1,
        "http_status": 200,
        "fetched_at": dt.datetime(2025, 3, 10, 2, tzinfo=dt.UTC),
        "payload": body,
        **fields,
    }


def make_manifest(ticker: str, max_date: str | None, exchange: str = "X") -> dict:
    fields = {
        "ticker": ticker,
        "exchange": exchange,
        "min_date": "2024-01-01",
        "max_date": max_date,
        "rows": 5,
    }
    return {
        "ticker": ticker,
        "body": json.dumps(fields | {"updated_at": "2024-01-02"}, indent=2),
    }


def make_universe(spark: SparkSession, *tickers: str) -> DataFrame:
    return frame(
        spark,
        [{"ticker": ticker} for ticker in tickers],
        schemas.struct(ticker=schemas.STRING),
    )


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, converting dates to strings."""
    sorted_rows = rows.select(*columns).orderBy(*columns).collect()
    return [
        tuple(str(value) if isinstance(value, dt.date) else value for value in row)
        for row in sorted_rows
    ]


def collect_in_date_order(rows: DataFrame, column: str) -> list:
    return [row[column] for row in rows.orderBy("date").collect()]


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of each non-hidden file under ``directory``, keyed by relative path."""
    files = {
        path.relative_to(directory): path
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in sorted(files.items())
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


@contextmanager
def settings(spark: SparkSession, changed: dict[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


# Disable partition coalescing and automatic broadcast joins, so that small inputs are processed like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
