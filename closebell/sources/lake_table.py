"""A partitioned Parquet table with one row per ticker and date."""

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from posixpath import basename

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    year,
)
from pyspark.sql.types import StructType

from closebell import schemas
from closebell.operators.date_sets import (
    anti_join_stored,
    build_date_bitmaps,
    has_duplicate_dates,
    split_join_candidates,
)
from closebell.operators.frames import (
    conform_to_schema,
    keep_first_per_key,
    create_empty_df,
)
from closebell.sources.files import (
    Folder,
    append_parquet,
    commit_pending_replacements,
    replace_files,
    list_pending_replacements,
)
from closebell.workspace import measured, query_setting

PARTITION_BY_YEAR = ("exchange", "year")
# Produces at most 366 rows per file. Use only for small lakes or tools that read a single ticker by path.
PARTITION_BY_TICKER = ("exchange", "ticker", "year")
# Each task sorts the data it rewrites, which needs ten times the size of the input files.
BYTES_PER_REWRITE = 16 * 2**20


def collect_dates(df: DataFrame) -> list[dt.date]:
    """Collect the distinct dates in ``df``. The result size is bounded by the date range, not the ticker count."""
    return [row.date for row in df.select("date").distinct().collect()]


def collect_years(df: DataFrame) -> set[int]:
    """Collect the distinct calendar years in ``df``."""
    return {date.year for date in collect_dates(df)}


@dataclass(frozen=True)
class LakeTable:
    """A Hive-partitioned Parquet table readable by any engine, with each file sorted by ticker and date.

    A missing table reads as empty, but an unreadable one fails the job. Concurrent writers are not
    supported. ``new_layout`` applies until the table has partitions; after that, the existing layout is used.
    """

    spark: SparkSession
    path: str
    schema: StructType
    new_layout: Sequence[str] = PARTITION_BY_YEAR

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``years``. Missing columns and NaN values become null."""
        return conform_to_schema(self._files(years), self.schema)

    def read_in_load_order(self, years: Collection[int] | None = None) -> DataFrame:
        """Read rows as stored, adding a ``load_order`` column that sorts earlier files and rows first.

        A file path is larger than the row itself, so ``load_order`` uses the file's rank instead. The ranks are
        safe to broadcast: there is one per entry in the file listing, which the driver already holds.
        """
        df = self._located(years).withColumns(
            {
                "modified": self._origin("file_modification_time"),
                "row": self._origin("row_index"),
            }
        )
        files = df.select("modified", "file").distinct().orderBy("modified", "file")
        file_ranks = broadcast(
            files.select("file", monotonically_increasing_id().alias("file_no"))
        )
        return df.join(file_ranks, "file").select(
            *self.schema.names, struct("file_no", "row").alias("load_order")
        )

    def read_series(self, years: Collection[int] | None = None) -> DataFrame:
        """Like ``read``, but deduplicate by ticker and date, keeping the first row loaded.

        Other writers may have added duplicates. Keys are checked first so a clean table skips the deduplication shuffle.
        """
        df = self.read(years)
        if not has_duplicate_dates(df):
            return df
        return conform_to_schema(
            keep_first_per_key(
                self.read_in_load_order(years), schemas.SERIES_KEY, ["load_order"]
            ),
            self.schema,
        )

    def create(self, df: DataFrame) -> None:
        """Write a new table as a small number of evenly sized files. Fails if the path exists."""
        self._writer(self._clustered(df)).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new. Existing files are not modified."""
        # Rebalancing splits a skewed exchange across tasks and coalesces the small ones.
        append_parquet(
            self._writer(self._dated(df).hint("rebalance", *self.layout())), self.path
        )

    def append_ranges(self, df: DataFrame) -> DataFrame:
        """Like ``append``, but skip the shuffle. ``df`` must be partitioned into bounded year and ticker ranges.

        Returns the rows read back from the new files, so they are computed once without caching.
        """
        existing_files = set(self._files(None).inputFiles())
        append_parquet(self._writer(self._dated(df)), self.path)
        stored = self._files(None)
        new_file_names = {
            basename(path) for path in stored.inputFiles() if path not in existing_files
        }
        return stored.filter(
            self._origin("file_name").isin(sorted(new_file_names))
        ).select(*df.columns)

    def insert_missing(
        self, df: DataFrame, years: Collection[int] | None = None
    ) -> None:
        """Idempotently insert rows whose (ticker, date) key is not yet in the table.

        Existing keys are read only for ``years``, which must cover ``df``. If ``years`` is omitted, an extra
        action collects the dates from ``df``, so it should be materialized.
        """
        if years is None:
            dates = collect_dates(df)
            stored = self.read({date.year for date in dates}).filter(
                col("date") >= min(dates, default=None)
            )
        else:
            stored = self.read(years)
        self.append(anti_join_stored(df, stored))

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by ticker and date, rewriting only the files that contain a matching key.

        ``df`` is evaluated several times, so it should be materialized. Most stored rows in unaffected
        months are copied from the old files to the new ones without a shuffle.
        """
        years = collect_years(df)
        if not years:
            return
        incoming = self._dated(conform_to_schema(df, self.schema))
        stored = self._located(years)
        incoming_bitmaps = build_date_bitmaps(incoming).select(
            "ticker", "month", col("days").alias("wanted")
        )
        matches = (
            build_date_bitmaps(stored, *PARTITION_BY_YEAR, "file")
            .join(incoming_bitmaps, ["ticker", "month"])
            .filter("(days & wanted) != 0")
        )
        affected_files, rows_to_rewrite = _find_affected_files(stored, matches)
        join_candidates, passthrough_rows = split_join_candidates(
            rows_to_rewrite, incoming
        )
        merged = join_candidates.join(
            incoming.hint("merge"), list(schemas.SERIES_KEY), "left_anti"
        ).unionByName(incoming)
        with query_setting(
            self.spark, "spark.sql.files.maxPartitionBytes", BYTES_PER_REWRITE
        ):
            self._replace(
                affected_files,
                self._dated(passthrough_rows).unionByName(self._clustered(merged)),
            )

    def remove_tickers(self, tickers: DataFrame) -> None:
        """Delete all rows for ``tickers``, rewriting only the files that contain them."""
        stored = self._located(None)
        affected_files, rows_to_rewrite = _find_affected_files(
            stored, stored.join(tickers, "ticker", "left_semi")
        )
        if not affected_files.isEmpty():
            self._replace(
                affected_files,
                self._clustered(rows_to_rewrite.join(tickers, "ticker", "left_anti")),
            )

    def recover(self) -> None:
        """Complete an upsert that was interrupted while swapping files."""
        commit_pending_replacements(self._folder)

    def layout(self) -> Sequence[str]:
        """Return the table's partition columns."""
        folder = self._folder
        for exchange_dir in folder.names():
            for child in folder.names(exchange_dir, limit=1):
                return (
                    PARTITION_BY_TICKER
                    if child.startswith("ticker=")
                    else PARTITION_BY_YEAR
                )
        return self.new_layout

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _files(self, years: Collection[int] | None) -> DataFrame:
        """Read the stored columns and ``year``. The explicit schema keeps partition values like ``ticker=007`` as strings."""
        folder = self._folder
        schema = schemas.struct(self.schema, year=schemas.INT)
        if not folder.exists():
            return create_empty_df(self.spark, schema)
        if list_pending_replacements(folder):
            raise RuntimeError(
                f"{self.path} is in the middle of an upsert; if that job stopped, run it again"
            )
        reader = self.spark.read.schema(schema).options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        # ``exchange`` is never null, but Spark reads an empty-string partition value back as null.
        df = reader.parquet(self.path).withColumn(
            "exchange", coalesce("exchange", lit(""))
        )
        return df if years is None else df.filter(col("year").isin(list(years)))

    def _origin(self, field: str) -> Column:
        """Return a file metadata column for rows read by ``_files``, or null if the table is missing."""
        return col(f"_metadata.{field}") if self._folder.exists() else lit(None)

    def _located(self, years: Collection[int] | None) -> DataFrame:
        """Like ``_files``, but add a ``file`` column with each row's percent-encoded source file path."""
        return self._files(years).withColumn(
            "file", self._origin("file_path").cast("string")
        )

    def _replace(self, old_files: DataFrame, df: DataFrame) -> None:
        relative_paths = old_files.select(
            regexp_extract("file", ".*/(exchange=.*)", 1).alias("name")
        )
        replace_files(self._folder, relative_paths, self._writer(df).parquet)

    def _dated(self, df: DataFrame) -> DataFrame:
        """Select the table columns present in ``df`` and add the ``year`` partition column."""
        input_columns = set(df.columns)
        columns = [name for name in self.schema.names if name in input_columns]
        return df.select(*columns, year("date").alias("year"))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` into evenly sized, contiguous ticker ranges so that readers can skip files."""
        return self._dated(df).repartitionByRange(*PARTITION_BY_YEAR, "ticker")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_columns = self.layout()
        sort_columns = dict.fromkeys([*partition_columns, *schemas.SERIES_KEY])
        return df.sortWithinPartitions(*sort_columns).write.partitionBy(
            *partition_columns
        )


def _find_affected_files(
    stored: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct files referenced by ``matches`` and all ``stored`` rows in those files.

    Only the affected exchanges and years are collected to the driver, for partition pruning.
    """
    affected_files = measured(matches.select(*PARTITION_BY_YEAR, "file").distinct())
    partition_key = concat_ws("/", "year", "exchange")
    affected_partitions = [
        row[0] for row in affected_files.select(partition_key).distinct().collect()
    ]
    return affected_files, stored.filter(partition_key.isin(affected_partitions)).join(
        affected_files, "file", "left_semi"
    ).drop("file")
