"""A keyed table updated through incremental revisions, for state that changes on every run."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from closebell.operators.frames import (
    conform_to_schema,
    keep_first_per_key,
    create_empty_df,
    union_by_name,
)
from closebell.sources.files import Folder

FULL_REVISION = "full"
CHANGES_REVISION = "changes"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table of ``<number>-<full|changes>-<id>`` folders; each key resolves to its highest revision.

    An upsert writes only the changed rows and commits atomically. After ``fold_after`` revisions,
    the next one is compacted into a full snapshot, so a reader never opens more than that many.
    Revisions older than the latest snapshot are no longer read and can be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    file_format: str = "parquet"
    fold_after: int = 8

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merge([self._load(name) for name in self._current_revisions()])

    def upsert(self, updates: DataFrame, revision_number: int | None = None) -> bool:
        """Upsert ``updates``, which must be unique by key, and return whether they were written.

        Streaming callers pass the batch id as ``revision_number``. Already committed numbers are
        skipped, so replaying a batch is idempotent.
        """
        revisions = self._current_revisions()
        next_number = _next_revision_number(revisions)
        revision_number = next_number if revision_number is None else revision_number
        if revision_number < next_number:
            return False
        df = conform_to_schema(updates, self.schema)
        revision_type = CHANGES_REVISION
        if len(revisions) >= self.fold_after:
            df = self._merge([df, *map(self._load, revisions)])
            revision_type = FULL_REVISION
        self._write(df, revision_number, revision_type)
        return True

    def remove(self, keys: DataFrame) -> None:
        """Delete the rows matching ``keys`` by writing a full snapshot without them."""
        remaining = self.read().join(keys, list(self.keys), "left_anti")
        self._write(
            remaining, _next_revision_number(self._current_revisions()), FULL_REVISION
        )

    def _write(self, df: DataFrame, revision_number: int, revision_type: str) -> None:
        name = f"{revision_number:012d}-{revision_type}-{uuid.uuid4().hex}"
        df.write.format(self.file_format).save(f"{self.path}/{name}")
        Folder(self.spark, self.path).mark_complete(name)

    def _current_revisions(self) -> list[str]:
        """List committed revisions, newest first, back to and including the latest full snapshot."""
        folder = Folder(self.spark, self.path)
        revisions = []
        for name in reversed(folder.names()):
            if folder.is_complete(name):
                revisions.append(name)
                if name.split("-")[1] == FULL_REVISION:
                    break
        return revisions

    def _load(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .option("mode", "FAILFAST")
        )
        return reader.load(f"{self.path}/{name}")

    def _merge(self, dfs_newest_first: Sequence[DataFrame]) -> DataFrame:
        if not dfs_newest_first:
            return create_empty_df(self.spark, self.schema)
        if len(dfs_newest_first) == 1:
            return dfs_newest_first[0]
        combined = union_by_name(
            df.withColumn("_age", lit(age)) for age, df in enumerate(dfs_newest_first)
        )
        return keep_first_per_key(combined, self.keys, ["_age"]).drop("_age")


def _next_revision_number(names_newest_first: Sequence[str]) -> int:
    return int(names_newest_first[0].split("-")[0]) + 1 if names_newest_first else 0
