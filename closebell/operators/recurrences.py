"""Recursive moving averages, which depend on their previous value and cannot use a window frame.

Spark partitions and sorts the series; each Arrow batch is then processed in one vectorised call that
covers all the series in it.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import row_number

from closebell import schemas
from closebell.operators.series import series_window

# ``smooth(values, alpha)`` returns the exponential moving average of every series in ``values``.
Smoother = Callable[[np.ndarray, float], np.ndarray]


def span_alpha(span: int) -> float:
    """Return the smoothing factor for an exponential moving average with the given span."""
    return 2 / (span + 1)


def exponential_mean(
    values: np.ndarray, alpha: float, starts_series: np.ndarray | None = None
) -> np.ndarray:
    """Compute the exponential moving average of one series, or of several delimited by ``starts_series``.

    The average is seeded with the first value of its series and forward-filled over NaNs. Its weight
    keeps decaying during a gap, so the first value after a long gap is weighted more heavily.

    Each row is ``decay * previous + (1 - decay) * value``. Two such steps compose into one of the same
    form, so a prefix scan with strides 1, 2, 4, ... needs only a logarithmic number of array operations.
    """
    row_idx = np.arange(len(values))
    is_valid = ~np.isnan(values)
    start_idx = (
        0 if starts_series is None else np.maximum.accumulate(row_idx * starts_series)
    )
    last_valid_idx = np.maximum.accumulate(np.where(is_valid, row_idx, -1))
    prev_valid_idx = np.concatenate([[-1], last_valid_idx])[:-1]

    prev_weight = (1 - alpha) ** (row_idx - prev_valid_idx)
    decay = np.where(is_valid, prev_weight / (prev_weight + alpha), 1.0) * (
        prev_valid_idx >= start_idx
    )
    mean = np.where(is_valid, (1 - decay) * values, 0.0)
    stride = 1
    while decay[stride:].any():
        mean[stride:] += decay[stride:] * mean[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return np.where(last_valid_idx >= start_idx, mean, np.nan)


def with_recursive_means(
    df: DataFrame,
    key: Sequence[str],
    input_cols: Sequence[str],
    output_cols: Sequence[str],
    formula: Callable[..., Sequence[np.ndarray]],
) -> DataFrame:
    """Add ``output_cols``, computed as ``formula(smooth, *input_cols)`` with nulls represented as NaN."""
    # The window also ensures that each series arrives in a single partition, sorted by date.
    flagged_df = df.withColumn(
        "_starts_series", row_number().over(series_window(key)) == 1
    )

    def append_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_series(batches):
            smooth = partial(
                exponential_mean, starts_series=table["_starts_series"].to_numpy()
            )
            results = formula(smooth, *[table[name].to_numpy() for name in input_cols])
            table = table.drop_columns("_starts_series")
            for name, values in zip(output_cols, results, strict=True):
                table = table.append_column(
                    name, pa.array(values, pa.float64(), from_pandas=True)
                )
            yield from table.to_batches()

    return flagged_df.mapInArrow(
        append_outputs,
        schemas.struct(df.schema, **dict.fromkeys(output_cols, schemas.DOUBLE)),
    )


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup a sorted stream of batches so that no series is split across two tables."""
    buffered = []
    for batch in batches:
        starts = np.flatnonzero(batch["_starts_series"].to_numpy(zero_copy_only=False))
        if len(starts) and (buffered or starts[-1] > 0):
            yield pa.Table.from_batches(
                [*buffered, batch.slice(0, starts[-1])]
            ).combine_chunks()
            buffered, batch = [], batch.slice(starts[-1])
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()
