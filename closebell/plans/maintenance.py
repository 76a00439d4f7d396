"""Ad hoc lake maintenance jobs: compaction, schema migration, repair, validation and versioning."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, size, year

from closebell import schemas
from closebell.operators.corrections import build_bar_versions
from closebell.operators.features import rebuild_flags
from closebell.operators.frames import (
    conform_to_schema,
    keep_first_per_key,
    union_by_name,
)
from closebell.operators.validation import (
    find_cursor_mismatches,
    rebuild_manifests,
    with_rule_violations,
)
from closebell.sources.lake import Lake
from closebell.workspace import materialize, run_concurrently


def compact_bars(
    loaded_bars: DataFrame, target: Lake, load_order: str = "bar_id"
) -> DataFrame:
    """Deduplicate bars into a new lake, keeping the first load of each ticker and date.

    The source is never modified, so it stays readable until readers switch to ``target``. Returns reconciliation
    stats per exchange, ticker and year; all except ``rows_in`` are read back from the new files.
    """
    target.bars.create(
        conform_to_schema(
            keep_first_per_key(loaded_bars, schemas.SERIES_KEY, [load_order]),
            schemas.BARS,
        )
    )

    group_cols = ["exchange", "ticker", year("date").alias("year")]
    source_counts = loaded_bars.groupBy(*group_cols).agg(count("*").alias("rows_in"))
    target_stats = (
        target.bars.read()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("rows_out"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("close").alias("close_sum"),
            F.sum("volume").alias("volume_sum"),
        )
    )
    return source_counts.join(
        target_stats, ["exchange", "ticker", "year"], "left"
    ).fillna({"rows_out": 0})


def upgrade_features(feature_tables: Sequence[DataFrame], target: Lake) -> DataFrame:
    """Migrate feature tables with older schemas to a new lake with the current schema.

    Returns the written rows, with ``repaired`` set where a flag had to be rebuilt.
    """
    stored_features = union_by_name(feature_tables)
    schema = (
        schemas.LAKE_FEATURES
        if "written_on" in stored_features.columns
        else schemas.FEATURES
    )
    upgraded_features = rebuild_flags(conform_to_schema(stored_features, schema))
    target.features.create(upgraded_features)
    return upgraded_features


def repair_manifests(
    lake: Lake, run_date: dt.date, bars: DataFrame | None = None
) -> DataFrame:
    """Reset each cursor that differs from its ticker's last stored date, and return the mismatches.

    ``bars`` defaults to the lake's bars. Manifests with a matching cursor are left unchanged.
    """
    bars = lake.bars.read() if bars is None else bars
    mismatches = materialize(find_cursor_mismatches(lake.manifests.read(), bars))
    lake.manifests.replace(rebuild_manifests(mismatches, run_date))
    return mismatches.select(
        "ticker", "issue", "cursor_date", "last_stored", "days_off"
    )


def validate_bars(
    loaded_bars: DataFrame, trading_days: DataFrame, target: Lake, run_date: dt.date
) -> DataFrame:
    """Write valid bars to a new lake and quarantine the rest; return one row per rule violation."""
    checked_df = materialize(with_rule_violations(loaded_bars, trading_days))
    is_valid = size("rules") == 0
    run_concurrently(
        target.spark,
        lambda: target.bars.create(checked_df.filter(is_valid)),
        lambda: target.rejected_bars.add(
            checked_df.filter(~is_valid), run=str(run_date)
        ),
    )
    return target.rejected_bars.read().select(
        "bar_id", explode("rules").alias("rule"), "ticker", "date"
    )


def write_bar_history(loaded_bars: DataFrame, path: str) -> DataFrame:
    """Write all bar versions to a new Parquet table partitioned by year, and return that table."""
    versions = build_bar_versions(loaded_bars)
    versions_with_year = versions.withColumn("year", year("date"))
    versions_with_year.write.partitionBy("year").parquet(path)
    return (
        loaded_bars.sparkSession.read.schema(versions_with_year.schema)
        .parquet(path)
        .drop("year")
    )
