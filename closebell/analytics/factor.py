"""The market factor (first principal component) of each exchange's returns.

The loadings are an eigenvector of a ticker-by-ticker matrix that is too large to fit in memory. With the
standardised returns in Z, that matrix is Z Z', which has the same leading eigenvalue as the much smaller
day-by-day Gram matrix Z' Z. Tasks compute partial sums of Z' Z, whose leading eigenvector is the factor's
daily time series. Each loading is the dot product of one ticker's returns with that series.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    dayofyear,
    lit,
    sqrt,
    var_samp,
    zip_with,
)

from closebell.analytics.correlations import MIN_DAYS
from closebell.functions.numeric import MIN_VARIANCE
from closebell.operators.bars import compute_daily_returns_for_year
from closebell.operators.frames import with_merge_group
from closebell.operators.tiles import to_dense_matrix, pack_series
from closebell.workspace import materialize

DAYS_IN_YEAR = 366
PARTIAL_SUMS_SCHEMA = "exchange string, sums binary"


def market_factor(bars: DataFrame, year: int, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute each ticker's ``loading`` on its exchange's factor in ``year``, and the factor's ``explained_share``.

    Each exchange's loadings have unit norm and a non-negative sum.
    """
    window = Window.partitionBy("ticker", "exchange")
    daily_return = col("daily_return")
    non_constant = (
        compute_daily_returns_for_year(bars, year)
        .withColumns(
            {
                "mean": avg(daily_return).over(window),
                "variance": var_samp(daily_return).over(window),
            }
        )
        .filter(col("variance") >= MIN_VARIANCE)
    )
    standardised = (daily_return - col("mean")) / sqrt("variance")
    series = materialize(
        pack_series(non_constant, dayofyear("date") - 1, standardised, min_days)
    )

    factors = (
        with_merge_group(series.mapInArrow(_sum_partition, PARTIAL_SUMS_SCHEMA))
        .groupBy("exchange", "merge_group")
        .applyInArrow(_merge_sums, PARTIAL_SUMS_SCHEMA)
        .groupBy("exchange")
        .applyInArrow(
            _leading_factor,
            "exchange string, path array<double>, explained_share double",
        )
    )
    terms = zip_with("slots", "values", lambda slot, value: value * col("path")[slot])
    loading = aggregate(terms, lit(0.0), lambda acc, term: acc + term).alias("loading")
    # Small enough to broadcast: one row per exchange.
    return series.join(broadcast(factors), "exchange").select(
        "exchange", "ticker", loading, "explained_share"
    )


def _sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute Z' Z per exchange for one partition, appending the column sums of Z as the last row."""
    sums = defaultdict(float)
    for batch in batches:
        for exchange in pc.unique(batch["exchange"]):
            z = np.nan_to_num(
                to_dense_matrix(
                    batch.filter(pc.equal(batch["exchange"], exchange)), DAYS_IN_YEAR
                )
            )
            sums[exchange.as_py()] += np.vstack([z.T @ z, z.sum(axis=0)])
    for exchange, total in sums.items():
        yield pa.record_batch({"exchange": [exchange], "sums": [total.tobytes()]})


def _sum_partials(parts: pa.Table) -> np.ndarray:
    return sum(np.frombuffer(part.as_buffer()) for part in parts["sums"]).reshape(
        -1, DAYS_IN_YEAR
    )


def _merge_sums(parts: pa.Table) -> pa.Table:
    return pa.table(
        {"exchange": parts["exchange"][:1], "sums": [_sum_partials(parts).tobytes()]}
    )


def _leading_factor(parts: pa.Table) -> pa.Table:
    """Compute the factor's daily series, scaled and signed so that dot products with it give the loadings."""
    total = _sum_partials(parts)
    gram_matrix, day_sums = total[:-1], total[-1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    factor_series = eigenvectors[:, -1] / np.sqrt(eigenvalues[-1])
    return pa.table(
        {
            "exchange": parts["exchange"][:1],
            "path": [
                factor_series if day_sums @ factor_series >= 0 else -factor_series
            ],
            "explained_share": [eigenvalues[-1] / np.trace(gram_matrix)],
        }
    )
