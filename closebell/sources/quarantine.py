"""Quarantine storage for invalid input, so it neither fails the job nor is silently dropped."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebell import schemas
from closebell.operators.frames import create_empty_df
from closebell.sources.files import Folder, append_parquet


@dataclass(frozen=True)
class Quarantine:
    """A Parquet table of rejected rows, partitioned by the ``run`` that rejected them."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def add(self, rejects: DataFrame, run: str) -> None:
        """Append ``rejects`` to the ``run`` partition, skipping keys already in it so reruns are idempotent."""
        partition_path = f"{self.path}/run={run}"
        if Folder(self.spark, partition_path).exists():
            existing = self.spark.read.schema(self.schema).parquet(partition_path)
            rejects = rejects.join(existing, list(self.keys), "left_anti")
        append_parquet(rejects.select(*self.schema.names).write, partition_path)

    def add_new(self, rejects: DataFrame, run: str) -> None:
        """Like ``add``, but also skip keys quarantined by any other run."""
        self.add(rejects.join(self.read(), list(self.keys), "left_anti"), run)

    def read(self) -> DataFrame:
        """Read the rejected rows from all runs."""
        schema = schemas.struct(self.schema, run=schemas.STRING)
        if not Folder(self.spark, self.path).exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)
