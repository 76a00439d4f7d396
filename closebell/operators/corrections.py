"""Corrections, restatements and version history for redelivered bars."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from closebell import schemas
from closebell.functions.numeric import differs
from closebell.operators.date_sets import split_join_candidates
from closebell.operators.frames import conform_to_schema
from closebell.operators.ingest import keep_last_landed
from closebell.operators.series import expanding_window
from closebell.workspace import materialize

KEY = list(schemas.SERIES_KEY)


def corrections(stored: DataFrame, landed: DataFrame, run_date: dt.date) -> DataFrame:
    """Return the bars to upsert so that ``stored`` matches the latest vendor values for dates before ``run_date``.

    Null vendor values fall back to the stored values, and the stored exchange is preserved. ``outcome`` is
    ``inserted`` or ``updated``; unchanged bars are omitted.
    """
    incoming = keep_last_landed(landed.filter(col("date") < run_date))
    candidates, _ = split_join_candidates(stored, landed)
    old = candidates.select(
        *KEY,
        struct(*schemas.BAR_VALUES).alias("old"),
        col("exchange").alias("old_exchange"),
    )
    # Force a sort-merge join: sorted bars compress so well that Spark would broadcast even a fairly large lake.
    merged = incoming.join(old.hint("merge"), KEY, "left").withColumns(
        {name: coalesce(name, f"old.{name}") for name in schemas.BAR_VALUES}
        | {"exchange": coalesce("old_exchange", "exchange")}
    )
    outcome = when(col("old").isNull(), "inserted").otherwise("updated")
    changed = merged.filter(~struct(*schemas.BAR_VALUES).eqNullSafe(col("old")))
    return changed.select(*schemas.LAKE_BARS.names, outcome.alias("outcome"))


def find_restatements(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Return one row per stored field that differs from a non-null value in the vendor's latest bar for that date."""
    old = stored.select(*KEY, struct(*schemas.BAR_VALUES).alias("old"))
    fields = [
        struct(
            lit(name).alias("field_name"),
            col("old")[name].cast("double").alias("stored_value"),
            col(name).cast("double").alias("vendor_value"),
        )
        for name in schemas.BAR_VALUES
    ]
    joined = keep_last_landed(landed).join(old.hint("merge"), KEY)
    comparisons = joined.select(*KEY, inline(array(*fields)), "payload_id")
    vendor_value = col("vendor_value")
    return comparisons.filter(
        vendor_value.isNotNull() & differs(col("stored_value"), vendor_value)
    )


def build_bar_versions(loaded_bars: DataFrame) -> DataFrame:
    """Build each bar's version history (SCD Type 2), with validity from ``from_bar_id`` until ``until_bar_id``.

    Consecutive identical loads only increment ``copies``; reverting to earlier values starts a new version.
    The result depends on every load, so rows cannot be deduplicated before the shuffle. Instead, loads are
    range-partitioned by key and load order, runs of identical loads are collapsed within each partition, and
    only a key's first and last run in each partition are merged across partition boundaries.
    """
    loads = conform_to_schema(loaded_bars, schemas.LOADED_BARS).select(
        *KEY, "bar_id", struct(*schemas.BAR_VALUES).alias("bar")
    )
    runs = materialize(
        _collapse_identical_loads(
            loads.repartitionByRange(*KEY, "bar_id").withColumn(
                "slice", spark_partition_id()
            )
        )
    )

    key_window = Window.partitionBy(*KEY).orderBy("from_bar_id")
    run_no = col("run_no")
    is_boundary = (run_no == 1) | col("until_bar_id").isNull()
    matches_previous = col("bar").eqNullSafe(lag("bar").over(key_window))
    boundary_runs = runs.filter(is_boundary).withColumns(
        {
            "new_versions": when(run_no > 1, run_no - 1)
            .when(matches_previous, 0)
            .otherwise(1),
            "until_bar_id": coalesce(
                "until_bar_id", lead("from_bar_id").over(key_window)
            ),
        }
    )
    boundary_runs = boundary_runs.withColumn(
        "version_no", F.sum("new_versions").over(expanding_window(key_window))
    )
    merged_runs = boundary_runs.groupBy(*KEY, "version_no", "bar").agg(
        F.min("from_bar_id").alias("from_bar_id"),
        max_by("until_bar_id", "from_bar_id").alias("until_bar_id"),
        F.sum("copies").alias("copies"),
    )
    first_versions = boundary_runs.filter(run_no == 1).select(
        *KEY, "slice", "version_no"
    )
    interior_runs = runs.filter(~is_boundary).join(first_versions, [*KEY, "slice"])
    interior_runs = interior_runs.withColumn(
        "version_no", col("version_no") + run_no - 1
    ).select(merged_runs.columns)
    return merged_runs.union(interior_runs).select(
        *KEY,
        col("version_no").cast("int"),
        "bar.*",
        "from_bar_id",
        "until_bar_id",
        "copies",
    )


def _collapse_identical_loads(loads: DataFrame) -> DataFrame:
    """Collapse consecutive identical loads per key and partition. The last run in each has a null ``until_bar_id``."""
    partition_window = Window.partitionBy(*KEY, "slice").orderBy("bar_id")
    starts_run = ~col("bar").eqNullSafe(lag("bar").over(partition_window))
    flagged = loads.withColumns(
        {"starts_run": starts_run, "next_bar_id": lead("bar_id").over(partition_window)}
    )
    numbered = flagged.withColumn(
        "run_no", count_if("starts_run").over(expanding_window(partition_window))
    )
    return numbered.groupBy(*KEY, "slice", "run_no", "bar").agg(
        F.min("bar_id").alias("from_bar_id"),
        max_by("next_bar_id", "bar_id").alias("until_bar_id"),
        count("*").alias("copies"),
    )
