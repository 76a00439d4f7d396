"""Directory layout of a market data lake. Jobs share data only through the lake, so each can run independently."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebell import schemas
from closebell.operators.frames import create_empty_df
from closebell.sources.files import Folder
from closebell.sources.lake_table import PARTITION_BY_YEAR, LakeTable
from closebell.sources.landed import LandedBars
from closebell.sources.manifests import ManifestStore
from closebell.sources.quarantine import Quarantine
from closebell.sources.reports import HEALTH, INGEST, SIGNALS, ReportArchive
from closebell.workspace import run_concurrently


class Lake:
    """The datasets stored under ``root``. The constructor performs no I/O."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        new_layout: Sequence[str] = PARTITION_BY_YEAR,
    ):
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.landing_path = f"{root}/landing"
        self.checkpoints_path = f"{root}/meta/checkpoints"
        self.landed_bars = LandedBars(spark, f"{root}/landed_bars")
        self.bars = LakeTable(spark, f"{root}/curated", schemas.LAKE_BARS, new_layout)
        self.features = LakeTable(
            spark, f"{root}/features", schemas.LAKE_FEATURES, new_layout
        )
        self.manifests = ManifestStore(
            spark, f"{root}/meta/manifests", f"{root}/meta/manifest_revisions"
        )
        self.signal_reports = ReportArchive(spark, f"{root}/{SIGNALS.folder}", SIGNALS)
        self.health_reports = ReportArchive(spark, f"{root}/{HEALTH.folder}", HEALTH)
        self.ingest_reports = ReportArchive(spark, f"{root}/{INGEST.folder}", INGEST)
        self.rejected_payloads = Quarantine(
            spark,
            f"{root}/quarantine/payloads",
            schemas.PAYLOAD_REJECTS,
            ["payload_id", "element_no"],
        )
        self.rejected_manifests = Quarantine(
            spark, f"{root}/quarantine/manifests", schemas.MANIFEST_REJECTS, ["ticker"]
        )
        self.rejected_bars = Quarantine(
            spark, f"{root}/quarantine/bars", schemas.BAR_REJECTS, ["bar_id"]
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        new_layout: Sequence[str] = PARTITION_BY_YEAR,
    ) -> "Lake":
        """Open the lake for writing, first committing any replacements left pending by an interrupted job.

        The first job to open the lake also imports any per-ticker manifest files.
        """
        lake = cls(spark, root, new_layout)
        for dataset in (
            lake.bars,
            lake.features,
            lake.signal_reports,
            lake.health_reports,
            lake.ingest_reports,
        ):
            dataset.recover()
        lake.manifests.adopt_files()
        return lake

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.root)

    def landed_payloads(self) -> DataFrame:
        """Read vendor responses from the landing directory, or return an empty DataFrame if it is missing."""
        if not Folder(self.spark, self.landing_path).exists():
            return create_empty_df(self.spark, schemas.PAYLOADS)
        return self.spark.read.schema(schemas.PAYLOADS).parquet(
            self.landing_path, recursiveFileLookup=True
        )

    def import_tables(
        self,
        bars: DataFrame | None = None,
        features: DataFrame | None = None,
        manifest_texts: DataFrame | None = None,
    ) -> "Lake":
        """Populate a new lake from existing tables. Bars and features must be unique by ticker and date."""
        loads = [
            (self.bars.create, bars),
            (self.features.create, features),
            (self.manifests.import_texts, manifest_texts),
        ]
        run_concurrently(
            self.spark,
            *[partial(load_fn, df) for load_fn, df in loads if df is not None],
        )
        return self
