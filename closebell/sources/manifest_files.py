"""A directory with one ``<ticker>.json`` manifest per ticker. Files are listed, read and written only on executors."""

import re
import uuid
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from closebell import schemas
from closebell.operators.frames import create_empty_df
from closebell.sources.files import (
    REPLACED_DIR,
    Folder,
    file_exists,
    run_noop_write,
    repartition_for_io,
)

MANIFEST_FILES_SCHEMA = schemas.struct(schemas.MANIFEST_TEXTS, file_name=schemas.STRING)
FILES_PER_BATCH = 1000

# Percent-encode characters that are invalid in file names, and any percent sign that would look like such an escape.
NEEDS_ESCAPE = re.compile("[/\0]|%(?=2F|00|25)")
ESCAPE_SEQUENCE = re.compile("%(?:2F|00|25)")


def read_manifest_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``ticker``, ``body`` and ``file_name`` for all manifest files, including empty ones. ``path`` need not exist."""
    manifest_dir = Folder(spark, path)
    if not manifest_dir.exists():
        return create_empty_df(spark, MANIFEST_FILES_SCHEMA)
    uri = manifest_dir.uri()

    def list_file_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        entries = fs.get_file_info(FileSelector(base_path))
        names = (
            entry.base_name
            for entry in entries
            if entry.is_file and entry.base_name.endswith(".json")
        )
        for name_batch in batched(names, FILES_PER_BATCH):
            yield pa.record_batch({"file_name": name_batch})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            names = batch["file_name"].to_pylist()
            bodies = [
                _read_bytes(fs, f"{base_path}/{name}").decode(errors="replace")
                for name in names
            ]
            yield pa.record_batch(
                [list(map(_file_name_to_ticker, names)), bodies, names],
                MANIFEST_FILES_SCHEMA.names,
            )

    listing = spark.range(1, numPartitions=1).mapInArrow(
        list_file_names, "file_name string"
    )
    return repartition_for_io(listing, "file_name").mapInArrow(
        read_files, MANIFEST_FILES_SCHEMA
    )


def write_manifest_files(manifest_texts: DataFrame, path: str) -> None:
    """Write each ``body`` to the file for its ``ticker``. Up-to-date and unrelated files are not modified.

    Each write uses a temporary file and a rename, so readers never see partial content and a retry writes the rest.
    """
    uri = Folder(manifest_texts.sparkSession, path).uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            fs.create_dir(base_path)
            for row in batch.to_pylist():
                target = f"{base_path}/{_ticker_to_file_name(row['ticker'])}"
                content = row["body"].encode()
                if not file_exists(fs, target) or _read_bytes(fs, target) != content:
                    temp_path = f"{base_path}/.{uuid.uuid4().hex}.tmp"
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(content)
                    fs.move(temp_path, target)
            yield batch

    run_noop_write(
        repartition_for_io(
            manifest_texts.select("ticker", "body"), "ticker"
        ).mapInArrow(write_files, schemas.MANIFEST_TEXTS)
    )


def archive_manifest_files(tickers: DataFrame, path: str) -> None:
    """Move the manifest files for ``tickers`` to a new directory under ``_replaced``, which readers ignore."""
    manifest_dir = Folder(tickers.sparkSession, path)
    if not manifest_dir.exists():
        return
    uri = manifest_dir.uri()
    archive_dir = f"{REPLACED_DIR}/{uuid.uuid4().hex}"

    def archive_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            fs.create_dir(f"{base_path}/{archive_dir}")
            for name in map(_ticker_to_file_name, batch["ticker"].to_pylist()):
                if file_exists(fs, f"{base_path}/{name}"):
                    fs.move(f"{base_path}/{name}", f"{base_path}/{archive_dir}/{name}")
            yield batch

    run_noop_write(
        repartition_for_io(tickers.select("ticker"), "ticker").mapInArrow(
            archive_files, "ticker string"
        )
    )


def _read_bytes(fs: FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path) as stream:
        return stream.read()


def _ticker_to_file_name(ticker: str) -> str:
    return NEEDS_ESCAPE.sub(lambda match: quote(match[0], safe=""), ticker) + ".json"


def _file_name_to_ticker(file_name: str) -> str:
    return ESCAPE_SEQUENCE.sub(
        lambda match: unquote(match[0]), file_name.removesuffix(".json")
    )
