"""Manifests: one small JSON object per ticker whose ``max_date`` is the ingest cursor."""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when
from pyspark.sql.types import VariantType

from closebell import schemas
from closebell.functions.json import json_string, parse_json_object
from closebell.functions.text import parse_date, parse_integer
from closebell.operators.frames import create_empty_df, with_column_evaluated_once
from closebell.sources.files import Folder
from closebell.sources.manifest_files import (
    read_manifest_files,
    archive_manifest_files,
    write_manifest_files,
)
from closebell.sources.revisions import VersionedTable

# Read fields as strings first so that one malformed value does not affect the others. Any string could be a
# valid exchange, so that field is read as a variant to preserve its JSON type.
MANIFEST_FIELDS = schemas.struct(
    **dict.fromkeys(schemas.MANIFEST.names, schemas.STRING)
    | {"exchange": VariantType()}
)

# Written to the revisions directory once the per-ticker files have been imported.
FILES_IMPORTED_MARKER = "_FILES_ADOPTED"

# An imported manifest keeps its raw text, even if malformed, until it is replaced.
STORED_MANIFEST = schemas.struct(schemas.MANIFEST, imported_text=schemas.STRING)


def parse_manifests(manifest_texts: DataFrame) -> DataFrame:
    """Parse ``ticker`` and ``body`` rows into typed columns, retaining the raw ``body``.

    ``state`` is ``ok`` if ``max_date`` is valid, ``no_date`` if it is missing, null or empty, and
    ``unreadable`` if it has any other value or the body is not a complete JSON object.
    """
    parsed = with_column_evaluated_once(
        manifest_texts, "fields", parse_json_object(col("body"), MANIFEST_FIELDS)
    )
    fields = col("fields")
    max_date = parse_date(fields["max_date"])
    state = (
        when(max_date.isNotNull(), "ok")
        .when(
            fields.isNotNull() & (coalesce(fields["max_date"], lit("")) == ""),
            "no_date",
        )
        .otherwise("unreadable")
    )
    return parsed.select(
        "ticker",
        state.alias("state"),
        json_string(fields["exchange"]).alias("exchange"),
        parse_date(fields["min_date"]).alias("min_date"),
        max_date.alias("max_date"),
        parse_integer(fields["rows"]).alias("row_count"),
        parse_date(fields["updated_at"]).alias("updated_at"),
        "body",
    )


def get_manifest_rejects(manifests: DataFrame) -> DataFrame:
    """Return a reject record, including the raw text, for each parsed manifest marked ``unreadable``."""
    unreadable = manifests.filter(col("state") == "unreadable")
    return unreadable.select(
        "ticker", col("state").alias("reason"), col("body").alias("raw_text")
    )


@dataclass(frozen=True)
class ManifestStore:
    """Manifest storage for a lake: per-ticker files, overridden by the JSON Lines revisions that jobs write.

    Per-ticker files would cost one storage request per ticker on every nightly run, so jobs write only the
    changed manifests, in bulk, under ``revisions_path``. The per-ticker files are read only until they have
    been imported, and written only on export.
    """

    spark: SparkSession
    files_path: str
    revisions_path: str

    @property
    def _revisions(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.revisions_path, STORED_MANIFEST, ["ticker"], "json"
        )

    def read(self) -> DataFrame:
        """Return the current manifest for each ticker, parsed by ``parse_manifests``."""
        return parse_manifests(self.read_texts())

    def read_texts(self) -> DataFrame:
        """Return the ``ticker`` and raw ``body`` of each current manifest."""
        # In an empty store the fields are constants. The optimizer would then constant-fold ``to_json``, and
        # concurrent jobs would corrupt its shared writer.
        stored = with_column_evaluated_once(
            self._revisions.read(), "fields", struct(*schemas.MANIFEST.names)
        )
        body = coalesce("imported_text", to_json("fields"))
        return stored.select("ticker", body.alias("body")).unionByName(
            self._unadopted_files()
        )

    def adopt_files(self) -> None:
        """Import the per-ticker files into a revision once, so that later jobs do not have to read them."""
        if self._has_unadopted_files():
            self.import_texts(self._unadopted_files())
            Folder(self.spark, self.revisions_path).write_text(
                FILES_IMPORTED_MARKER, ""
            )

    def export_files(self) -> DataFrame:
        """Export the manifests written by jobs to their per-ticker files and return those tickers."""
        self.adopt_files()
        updated_manifests = (
            self._revisions.read()
            .filter(col("imported_text").isNull())
            .select(*schemas.MANIFEST.names)
        )
        write_manifest_files(
            updated_manifests.mapInArrow(_as_indented_json, schemas.MANIFEST_TEXTS),
            self.files_path,
        )
        return updated_manifests.select("ticker")

    def remove(self, tickers: DataFrame) -> None:
        """Delete the manifests for ``tickers`` from the store and archive their files."""
        self.adopt_files()
        archive_manifest_files(tickers, self.files_path)
        self._revisions.remove(tickers)

    def replace(self, manifests: DataFrame) -> None:
        """Atomically upsert typed ``manifests`` by ticker."""
        self._revisions.upsert(manifests.withColumnRenamed("row_count", "rows"))

    def import_texts(self, manifest_texts: DataFrame) -> None:
        """Upsert raw ``ticker`` and ``body`` rows without parsing them."""
        self._revisions.upsert(
            manifest_texts.select("ticker", col("body").alias("imported_text"))
        )

    def _has_unadopted_files(self) -> bool:
        already_imported = Folder(self.spark, self.revisions_path).exists(
            FILES_IMPORTED_MARKER
        )
        return not already_imported and Folder(self.spark, self.files_path).exists()

    def _unadopted_files(self) -> DataFrame:
        if not self._has_unadopted_files():
            return create_empty_df(self.spark, schemas.MANIFEST_TEXTS)
        manifest_texts = read_manifest_files(self.spark, self.files_path).drop(
            "file_name"
        )
        return manifest_texts.join(self._revisions.read(), "ticker", "left_anti")


def _as_indented_json(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = [
            json.dumps(manifest, indent=2, default=str)
            for manifest in batch.to_pylist()
        ]
        yield pa.record_batch({"ticker": batch["ticker"], "body": bodies})
