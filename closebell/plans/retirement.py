"""Archive tickers that have been removed from the ticker universe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count_if, lit, when

from closebell.operators.frames import union_by_name
from closebell.sources.lake import Lake
from closebell.sources.lake_table import LakeTable
from closebell.workspace import materialize, run_concurrently


def retire_tickers(live: Lake, archive: Lake, universe: DataFrame) -> DataFrame:
    """Archive the bars, features and manifests of tickers not in the universe, and return per-ticker row counts.

    Rows are upserted into the archive before they are deleted from the live lake, so the job is idempotent
    and an interrupted run can be completed by rerunning it. An empty universe retires nothing, since it is
    more likely to come from a broken file than to be intentional.
    """
    if live.folder.uri() == archive.folder.uri():
        raise ValueError("the archive must be another lake than the live one")
    active_tickers = materialize(universe.select("ticker"))

    def archive_rows(source: LakeTable, target: LakeTable) -> None:
        retired_df = materialize(
            source.read_series().join(active_tickers, "ticker", "left_anti")
        )
        target.upsert(retired_df)
        source.remove_tickers(retired_df.select("ticker").distinct())

    def archive_manifests() -> None:
        retired_df = materialize(
            live.manifests.read_texts().join(active_tickers, "ticker", "left_anti")
        )
        if not retired_df.isEmpty():
            archive.manifests.import_texts(retired_df)
            live.manifests.remove(retired_df.select("ticker"))

    if not active_tickers.isEmpty():
        run_concurrently(
            live.spark,
            lambda: archive_rows(live.bars, archive.bars),
            lambda: archive_rows(live.features, archive.features),
            archive_manifests,
        )
    return _count_rows_per_lake(live, archive)


def _count_rows_per_lake(live: Lake, archive: Lake) -> DataFrame:
    """Count rows per ticker in both lakes, flagging tickers with no data in the live lake as ``retired``."""
    tagged_df = union_by_name(
        df.select("ticker", lit(location).alias("place"), lit(dataset).alias("part"))
        for location, lake in (("live", live), ("archived", archive))
        for dataset, df in (
            ("bars", lake.bars.read()),
            ("features", lake.features.read()),
            ("manifest", lake.manifests.read_texts()),
        )
    )

    def count_rows(location: str, dataset: str) -> Column:
        return count_if((col("place") == location) & (col("part") == dataset))

    count_keys = [
        (location, dataset)
        for dataset in ("bars", "features")
        for location in ("live", "archived")
    ]
    manifest_location = (
        when(count_rows("live", "manifest") > 0, "live")
        .when(count_rows("archived", "manifest") > 0, "archive")
        .otherwise("none")
    )
    return tagged_df.groupBy("ticker").agg(
        bool_and(col("place") != "live").alias("retired"),
        *[
            count_rows(location, dataset).alias(f"{location}_{dataset}")
            for location, dataset in count_keys
        ],
        manifest_location.alias("manifest_place"),
    )
