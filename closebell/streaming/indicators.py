"""Compute indicators incrementally from a stream of loaded bars, with bounded state per ticker."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import date_from_unix_date, unix_date, year
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from closebell import schemas
from closebell.functions.numeric import TOLERANCE
from closebell.operators import indicators
from closebell.operators.bars import select_prices
from closebell.operators.frames import create_empty_df
from closebell.operators.recurrences import exponential_mean
from closebell.sources.files import Folder
from closebell.sources.revisions import VersionedTable
from closebell.streaming.runner import (
    deduplicate_across_partitions,
    start,
    start_upserts,
)
from closebell.workspace import query_setting

# Lookback for window indicators: the slow SMA window, plus one row for its previous value.
RECENT_ROWS = indicators.SLOW_SMA + 1

# A worker buffers each ticker's output and state as pandas DataFrames until their rows fill an Arrow batch.
# The latest-signal table has only one row per ticker, so its batches must be small to limit memory use.
BOARD_BATCH_ROWS = 1000

BOARD = schemas.struct(
    **{name: schemas.FEATURES[name].dataType for name in schemas.SIGNALS_REPORT.names}
)


@dataclass(frozen=True)
class FeatureStream:
    """An append-only table with the features of every bar that advances its ticker's latest date.

    Batches must arrive in ``bar_id`` order; the job fails if a bar arrives after a later load of its ticker.
    Duplicates and late bars are dropped using a per-ticker high-water mark, because Spark's global watermark
    would also drop a lagging ticker's backfill. The exponential moving averages are never reset.
    """

    spark: SparkSession
    path: str

    def start(self, loaded_bars: DataFrame, every: str | None = None) -> StreamingQuery:
        df = _deduplicate_and_group_by_ticker(
            loaded_bars, "exchange"
        ).applyInPandasWithState(
            _update_features,
            _with_day_number(schemas.FEATURES),
            "last_day int, last_id long, recent array<double>, means array<double>, gaps array<int>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        features = df.withColumn("date", date_from_unix_date("date")).withColumn(
            "year", year("date")
        )
        writer = (
            features.writeStream.format("parquet")
            .partitionBy("year")
            .option("path", f"{self.path}/table")
        )
        return start(writer, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Read the features from all committed batches."""
        if not Folder(self.spark, self.path).exists("table"):
            return create_empty_df(self.spark, schemas.FEATURES)
        return (
            self.spark.read.schema(schemas.FEATURES)
            .parquet(f"{self.path}/table")
            .select(*schemas.FEATURES.names)
        )


@dataclass(frozen=True)
class LatestSignalStream:
    """A table with every ticker's signals on its latest date. Bars may arrive in any order.

    Only a ticker's last 51 dates can affect that row, so only those are kept in state. Late bars
    within that window are merged in date order; older bars have no effect.
    """

    spark: SparkSession
    path: str

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/table", BOARD, ["ticker"])

    def start(self, loaded_bars: DataFrame, every: str | None = None) -> StreamingQuery:
        df = _deduplicate_and_group_by_ticker(loaded_bars).applyInPandasWithState(
            _revise_board,
            _with_day_number(BOARD),
            "date array<int>, bar_id array<long>, px array<double>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        updates = df.withColumn("date", date_from_unix_date("date"))
        with query_setting(
            self.spark, "spark.sql.execution.arrow.maxRecordsPerBatch", BOARD_BATCH_ROWS
        ):
            return start_upserts(updates, self._table, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return the latest signals, one row per ticker."""
        return self._table.read()


def _with_day_number(schema: StructType) -> StructType:
    """Return ``schema`` with ``date`` as integer epoch days, which avoids a Python date object per row."""
    return schemas.struct(
        **{field.name: field.dataType for field in schema.fields}
        | {"date": schemas.INT}
    )


def _deduplicate_and_group_by_ticker(
    loaded_bars: DataFrame, *extra: str
) -> GroupedData:
    prices = select_prices(loaded_bars, "bar_id").select(
        "ticker", unix_date("date").alias("date"), "bar_id", "px", *extra
    )
    return deduplicate_across_partitions(prices, schemas.SERIES_KEY, "bar_id").groupBy(
        "ticker"
    )


def _merge_first_loads(
    chunks: Iterable[pd.DataFrame], columns: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Merge one ticker's ``chunks`` into ``columns``, sorting by date and keeping the lowest ``bar_id`` per date."""
    for chunk in chunks:
        columns = {
            name: np.concatenate([values, chunk[name].to_numpy()])
            for name, values in columns.items()
        }
        sort_order = np.lexsort((columns["bar_id"], columns["date"]))
        first_indices = sort_order[
            np.unique(columns["date"][sort_order], return_index=True)[1]
        ]
        columns = {name: values[first_indices] for name, values in columns.items()}
    return columns


def _to_column_arrays(
    date: Iterable = (), bar_id: Iterable = (), px: Iterable = ()
) -> dict[str, np.ndarray]:
    return {
        "date": np.array(date, np.int32),
        "bar_id": np.array(bar_id, np.int64),
        "px": np.array(px, float),
    }


def _update_features(
    key: tuple[str], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit features for one ticker's accepted bars and update its state for the next batch."""
    initial_state = (
        np.iinfo(np.int32).min,
        np.iinfo(np.int64).min,
        [],
        repeat(np.nan),
        repeat(0),
    )
    last_day, last_id, recent_prices, means, gaps = state.getOption or initial_state
    bars = _merge_first_loads(
        chunks, _to_column_arrays() | {"exchange": np.array([], object)}
    )
    if bars["bar_id"].min() < last_id:
        raise ValueError(
            f"the stream is out of order: bar {bars['bar_id'].min()} of {key[0]} came after {last_id}"
        )
    # With bars sorted by date, a bar advances the high-water mark if it was loaded before all later-dated bars.
    suffix_min_id = np.minimum.accumulate(bars["bar_id"][::-1])[::-1]
    is_accepted = (bars["bar_id"] == suffix_min_id) & (bars["date"] > last_day)
    if not is_accepted.any():
        return
    columns = {name: bars[name][is_accepted] for name in ("date", "exchange", "px")}
    history = np.concatenate([recent_prices, columns["px"]])
    columns |= {
        name: values[len(recent_prices) :]
        for name, values in compute_window_signals(history).items()
    }

    ema_states = zip(means, gaps, strict=False)
    new_means = []
    new_gaps = []

    def resume_ema(values: np.ndarray, alpha: float) -> np.ndarray:
        """Resume the next stored EMA by prepending its last value and trailing NaN gap to ``values``."""
        mean, gap = next(ema_states)
        series = np.concatenate([[mean], np.full(gap, np.nan), values])
        smoothed = exponential_mean(series, alpha)
        new_means.append(float(smoothed[-1]))
        new_gaps.append(int(np.isnan(series[::-1]).argmin()))
        return smoothed[gap + 1 :]

    ema_features = indicators.exponential_features(resume_ema, columns["px"])
    columns |= dict(zip(indicators.EXPONENTIAL_COLUMNS, ema_features, strict=True))
    high_water_mark = int(bars["date"][-1]), int(bars["bar_id"][-1])
    state.update(
        (*high_water_mark, history[-RECENT_ROWS:].tolist(), new_means, new_gaps)
    )
    yield pd.DataFrame({"ticker": key[0], **columns})


def _revise_board(
    key: tuple[str], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge one ticker's new bars into its state, and emit its latest signals if the state changed."""
    previous_bars = _to_column_arrays(*state.getOption or ())
    recent_bars = {
        name: values[-RECENT_ROWS:]
        for name, values in _merge_first_loads(chunks, previous_bars).items()
    }
    if np.array_equal(recent_bars["bar_id"], previous_bars["bar_id"]):
        return
    state.update(tuple(values.tolist() for values in recent_bars.values()))
    columns = {
        "ticker": np.array(key, object),
        **recent_bars,
        **compute_window_signals(recent_bars["px"]),
    }
    yield pd.DataFrame({name: columns[name][-1:] for name in BOARD.names})


def compute_window_signals(px: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the columns added by ``indicators.with_signals`` for one short, in-memory price series."""

    def rolling_mean(values: np.ndarray, window_size: int) -> np.ndarray:
        padded = np.concatenate([np.full(window_size - 1, np.nan), values])
        return np.convolve(padded, np.ones(window_size), "valid") / window_size

    fast_sma = rolling_mean(px, indicators.FAST_SMA)
    slow_sma = rolling_mean(px, indicators.SLOW_SMA)
    spread = fast_sma - slow_sma
    previous_spread = np.concatenate([[np.nan], spread[:-1]])
    change = np.diff(px, prepend=np.nan)
    avg_gain, avg_loss = (
        rolling_mean(np.fmax(delta, 0.0), indicators.RSI_LENGTH)
        for delta in (change, -change)
    )
    rsi = 100 - 100 / (1 + avg_gain / np.where(avg_loss > 0, avg_loss, np.nan))
    return {
        "sma20": fast_sma,
        "sma50": slow_sma,
        "rsi14": rsi,
        "bull_cross": (spread > TOLERANCE) & (previous_spread <= TOLERANCE),
        "bear_cross": (-spread > TOLERANCE) & (-previous_spread <= TOLERANCE),
        "rsi_overbought": rsi - indicators.OVERBOUGHT > TOLERANCE,
        "rsi_oversold": indicators.OVERSOLD - rsi > TOLERANCE,
    }
