"""Distributed ranks, running totals and medians for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    when,
)

from closebell.workspace import materialize

BINS_PER_DOUBLING = 16
# Exceeds the magnitude of any double's binary exponent, so each bin index has the same sign as its values.
EXPONENT_SHIFT = 1100


def with_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` by ``order`` and its ``group_size``.

    If a ``weight`` column is given, also add ``weight_before`` (its sum over preceding rows) and
    ``group_weight``. Otherwise, the output is globally sorted across partitions.

    A window function would send each whole group to one task. Instead, rows are range-partitioned,
    ranked within each partition and offset by the totals of the preceding partitions. Those offsets
    are broadcast: there is at most one per partition plus one per group, so ``within`` must name
    low-cardinality columns, such as exchange or date, whose cardinality does not grow with the data.
    """
    sort_key = [*within, *order]
    # Range boundaries are sampled, so materialize to give both downstream plans the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_key = [*within, "_slice"]
    totals = partitioned.groupBy(*partition_key).agg(
        F.min("_row").alias("first_row"),
        count("*").alias("size"),
        F.sum(weight or lit(0)).alias("weight"),
    )
    group_window = Window.partitionBy(*within).orderBy("_slice")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = totals.select(
        *partition_key,
        (_sum_preceding("size", group_window) - col("first_row") + 1).alias("_shift"),
        F.sum("size").over(unbounded_window).alias("group_size"),
        _sum_preceding("weight", group_window).alias("_earlier_weight"),
        F.sum("weight").over(unbounded_window).alias("group_weight"),
    )
    rank_cols = [(col("_row") + col("_shift")).alias("position"), "group_size"]
    if weight:
        local_weight_before = _sum_preceding(
            weight, Window.partitionBy(*partition_key).orderBy("_row")
        )
        rank_cols += [
            (col("_earlier_weight") + local_weight_before).alias("weight_before"),
            "group_weight",
        ]
    return partitioned.join(broadcast(offsets), partition_key).select(
        *df.columns, *rank_cols
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Sort each group by ``order`` and prepend a 1-based ``row_no`` within the group."""
    return with_rank(df, order, within).select(
        col("position").alias("row_no"), *df.columns
    )


def compute_exact_medians(
    df: DataFrame, within: Sequence[str], column: str
) -> DataFrame:
    """Compute the exact ``median`` of a finite, non-null ``column``, grouped by low-cardinality ``within`` columns.

    Spark's built-in ``median`` collects a group's values in one task. Instead, a first pass builds a
    histogram with a bounded number of logarithmic bins per group. A second pass ranks only the
    distinct values in the one or two bins that contain the middle positions.
    """
    value = col(column)
    magnitude = floor((log2(F.abs(value)) + EXPONENT_SHIFT) * BINS_PER_DOUBLING)
    value_bin = when(value == 0, 0).otherwise(signum(value).cast("long") * magnitude)
    binned = df.select(*within, column, value_bin.alias("bin"))

    group_window = Window.partitionBy(*within)
    group_size = F.sum("count").over(group_window)
    histogram = binned.groupBy(*within, "bin").count()
    median_bins = histogram.withColumns(
        {
            "skipped": _sum_preceding("count", group_window.orderBy("bin")),
            "lower_middle": floor((group_size + 1) / 2),
            "upper_middle": floor(group_size / 2) + 1,
        }
    ).filter(_contains_median(col("skipped")))
    median_bins = median_bins.withColumn(
        "skipped", F.min("skipped").over(group_window)
    ).drop("count")

    candidates = binned.join(broadcast(median_bins), [*within, "bin"])
    value_counts = candidates.groupBy(
        *within, column, "skipped", "lower_middle", "upper_middle"
    ).count()
    ranked = with_rank(value_counts, [column], within, weight="count")
    middle_values = ranked.filter(
        _contains_median(col("skipped") + col("weight_before"))
    )
    return middle_values.groupBy(*within).agg(avg(column).alias("median"))


def _contains_median(row_offset: Column) -> Column:
    """Return whether the ``count`` rows after the first ``row_offset`` rows include a median position."""
    return (row_offset < col("upper_middle")) & (
        row_offset + col("count") >= col("lower_middle")
    )


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    """Sum ``column`` over the preceding rows of an ordered ``window``, returning 0 for the first row."""
    return coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
