"""Vendor bars, parsed once and partitioned by month so that jobs read only the dates they need."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from closebell import schemas
from closebell.operators.frames import create_empty_df
from closebell.sources.files import Folder, append_parquet


@dataclass(frozen=True)
class LandedBars:
    """A Parquet table of vendor bars with valid dates. Duplicates are safe: readers deduplicate by ticker and date."""

    spark: SparkSession
    path: str

    def add(self, bars: DataFrame) -> None:
        """Append bars, sorting each file by date. Rebalancing splits skewed months and coalesces small ones."""
        df = bars.select(
            *schemas.LANDED_BARS.names, trunc("date", "month").alias("month")
        )
        sorted_df = df.hint("rebalance", "month").sortWithinPartitions("month", "date")
        append_parquet(sorted_df.write.partitionBy("month"), self.path)

    def read(self, since: dt.date | None = None) -> DataFrame:
        """Read all bars, or only those dated on or after ``since``, pruning earlier month partitions."""
        if not Folder(self.spark, self.path).exists():
            return create_empty_df(self.spark, schemas.LANDED_BARS)
        df = self.spark.read.schema(
            schemas.struct(schemas.LANDED_BARS, month=schemas.DATE)
        ).parquet(self.path)
        if since is not None:
            df = df.filter(
                (col("month") >= since.replace(day=1)) & (col("date") >= since)
            )
        return df.drop("month")
