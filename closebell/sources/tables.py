"""A flat export of a lake and its inputs: one Parquet table per name in a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closebell import schemas
from closebell.operators.bars import deduplicate_loaded_bars
from closebell.operators.frames import conform_to_schema
from closebell.sources.manifests import parse_manifests
from closebell.sources.payloads import landed_bars, parse_payloads
from closebell.sources.universe import parse_universe
from closebell.streaming.runner import read_file_stream

TABLE_SCHEMAS = {
    "bars": schemas.LOADED_BARS,
    "share_class_bars": schemas.LOADED_BARS,
    "payloads": schemas.PAYLOADS,
    "manifests": schemas.MANIFEST_TEXTS,
    "universe_lines": schemas.UNIVERSE_LINES,
    "stored_features": schemas.FEATURES,
    "report_lines": schemas.REPORT_LINES,
    "trading_days": schemas.TRADING_DAYS,
}


@dataclass(frozen=True)
class TableCatalog:
    """Raw and cleaned views of the tables at ``<folder>/<name>.parquet``, each a file or a folder of files."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, with no ordering guarantee."""
        # The file stream source rejects a single-file path but accepts a glob pattern that matches it.
        return read_file_stream(
            self.spark, f"{self.folder}/{{{name}.parquet}}", TABLE_SCHEMAS[name]
        )

    def bars(self) -> DataFrame:
        """Return bars deduplicated by ticker and date, keeping the first loaded."""
        return deduplicate_loaded_bars(self.read("bars"))

    def features(self) -> DataFrame:
        """Return the stored features with NaN converted to null."""
        return conform_to_schema(self.read("stored_features"), schemas.FEATURES)

    def landed(self) -> DataFrame:
        """Return all bars with a valid date from the vendor responses."""
        return landed_bars(parse_payloads(self.read("payloads")))

    def manifests(self) -> DataFrame:
        """Return the manifests parsed into typed rows."""
        return parse_manifests(self.read("manifests"))

    def universe(self) -> DataFrame:
        """Return the ticker universe."""
        return parse_universe(self.read("universe_lines"))
