"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory. ``bundles/`` holds the ``.warc.zst`` files, which executors write and read
directly. ``index/`` is a Parquet table that maps each record id to its bundle, frame and offset in the
frame. Only bundles referenced by the committed index belong to the archive, so a failed or duplicate task
attempt at worst leaves an orphan file that is never read.
"""

import base64
import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    length,
    lit,
    sha2,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from closebell.llm.columns import (
    to_utf8_bytes,
    limit_arrow_batch_bytes,
    get_shuffle_partitions,
    to_valid_text,
)
from closebell.llm.seekable_zstd import FrameReader, FrameWriter
from closebell.operators.components import salted_left_join
from closebell.sources.files import Folder
from closebell.workspace import materialize, measured

MIN_REVISIT_BYTES = 1000
FRAME_BYTES = 2**18
BUNDLE_BYTES = 2**30
FRAMES_PER_READ = 64

# Record constants defined by the WARC and HTTP specifications.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

INDEX = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new archive accessible to all executors.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response record and the others as revisit records. Null ids sort first. Null html is written
    as an empty payload, a null url as ``about:blank``, and invalid URI characters are percent-encoded.
    Duplicate rows produce duplicate records with the same id. Records are never split, so a large page
    produces an oversized frame. Other columns are ignored, and empty input produces an empty archive.
    """
    limit_arrow_batch_bytes(pages.sparkSession)
    payload = to_utf8_bytes("html")
    page_id = col("page_id").cast("long")
    # Compare payloads by SHA-256, because SHA-1 is vulnerable to collision attacks.
    content_hash = sha2(payload, 256)
    keyed_pages = pages.select(
        concat_ws(
            ":",
            lit("urn:page"),
            coalesce(page_id.cast("string"), lit("")),
            content_hash,
        ).alias("record_id"),
        page_id.alias("page_id"),
        to_valid_text("url").alias("url"),
        payload.alias("payload"),
    )
    records = keyed_pages.join(
        measured(_find_revisits(keyed_pages, min_revisit_bytes)), "record_id", "left"
    )
    bundles_uri = Folder(pages.sparkSession, f"{path}/bundles").uri()
    warc_date = captured_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, bundles_dir = FileSystem.from_uri(bundles_uri)
        serialized = (
            (row["record_id"], _serialize_record(row, warc_date))
            for batch in batches
            for row in batch.to_pylist()
        )
        frames = _pack_frames(serialized, frame_bytes)
        for first_frame in frames:
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            fs.create_dir(bundles_dir)
            with fs.open_output_stream(
                f"{bundles_dir}/{bundle_name}", compression=None
            ) as stream:
                writer = FrameWriter(stream)
                for ids, offsets, frame in chain([first_frame], frames):
                    frame_index = writer.add_frame(frame)
                    yield pa.record_batch(
                        [
                            ids,
                            [bundle_name] * len(ids),
                            [frame_index] * len(ids),
                            offsets,
                        ],
                        schema=INDEX,
                    )
                    if stream.tell() >= bundle_bytes:
                        break
                writer.add_seek_table()

    records.mapInArrow(write_bundles, from_arrow_schema(INDEX)).write.parquet(
        f"{path}/index"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``record_id``, ``bundle``, ``frame`` and ``offset`` within the decompressed frame."""
    return spark.read.schema(from_arrow_schema(INDEX)).parquet(f"{path}/index")


def read_records(
    spark: SparkSession, path: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read the archive's records, optionally filtered to ``record_ids`` so that only their frames are read.

    Revisit records have a null ``payload``, but ``payload_bytes`` and the hex SHA-1 ``payload_digest``
    describe the original payload. A digest mismatch fails the job.
    """
    index = read_index(spark, path)
    selected_index = (
        index
        if record_ids is None
        else index.join(record_ids, "record_id", "left_semi")
    )
    frames = (
        selected_index.withColumn("stretch", floor(col("frame") / FRAMES_PER_READ))
        .repartition(get_shuffle_partitions(spark), "bundle", "stretch")
        .groupBy("bundle", "stretch", "frame")
        .agg(collect_list("offset").alias("offsets"))
        .sortWithinPartitions("bundle", "frame")
    )
    bundles_uri = Folder(spark, f"{path}/bundles").uri()

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, bundles_dir = FileSystem.from_uri(bundles_uri)
        for bundle_name, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("bundle"),
        ):
            with fs.open_input_file(f"{bundles_dir}/{bundle_name}") as file:
                reader = FrameReader(file)
                for row in rows:
                    frame = reader.frame(row["frame"])
                    yield pa.RecordBatch.from_pylist(
                        [_parse_record(frame, offset) for offset in row["offsets"]],
                        RECORDS_SCHEMA,
                    )

    return frames.mapInArrow(read_frames, from_arrow_schema(RECORDS_SCHEMA))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived ``page_id``, ``url`` and ``html``, resolving each revisit to its response's payload."""
    records = read_records(spark, path)
    responses = records.where(col("record_type") == "response")
    revisits = records.where(col("record_type") == "revisit").drop("payload")
    payloads = responses.select(col("record_id").alias("refers_to_record"), "payload")
    resolved_revisits = salted_left_join(
        revisits,
        payloads.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "page_id",
    )
    return responses.unionByName(resolved_revisits).select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Map each revisit's ``record_id`` to its ``original`` record. Only ids and urls are shuffled."""
    large_pages = pages.where(length("payload") >= min_revisit_bytes).drop("payload")
    captures = materialize(large_pages).withColumn(
        "content", substring_index("record_id", ":", -1)
    )
    originals = (
        captures.groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    joined = salted_left_join(captures, originals, ["content"], spread_by="page_id")
    return (
        joined.where(col("original.record_id") != col("record_id"))
        .select("record_id", "original")
        .distinct()
    )


def _pack_frames(
    records: Iterable[tuple[str, bytes]], frame_bytes: int
) -> Iterator[tuple[list[str], list[int], bytes]]:
    """Pack whole records into frames of about ``frame_bytes``, yielding each frame's record ids, offsets and bytes."""
    ids, offsets, frame = [], [], bytearray()
    for record_id, record in records:
        ids.append(record_id)
        offsets.append(len(frame))
        frame += record
        if len(frame) >= frame_bytes:
            yield ids, offsets, frame
            ids, offsets, frame = [], [], bytearray()
    if ids:
        yield ids, offsets, frame


def _serialize_record(row: dict, warc_date: str) -> bytes:
    payload = row["payload"]
    original = row["original"]
    block = HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def _target_uri(url: str) -> str:
    return quote(url, URI_PUNCTUATION) or "about:blank"


def _parse_record(frame: bytes, offset: int) -> dict:
    fields, block_start = _parse_header(frame, offset)
    http_fields, payload_start = _parse_header(frame, block_start)
    record_id = fields["WARC-Record-ID"][1:-1]
    original_id = fields.get("WARC-Refers-To", "")[1:-1]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = (
        None
        if original_id
        else frame[payload_start : block_start + int(fields["Content-Length"])]
    )
    if not original_id and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of {record_id} does not match its digest")
    return {
        "record_id": record_id,
        "page_id": _parse_page_id(record_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to_record": original_id or None,
        "refers_to": _parse_page_id(original_id) if original_id else None,
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": digest.hex(),
        "payload": payload,
    }


def _parse_header(frame: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at ``start``, skipping its first line, and return its fields and end offset."""
    end = frame.index(BLANK_LINE, start)
    return dict(
        line.split(": ", 1) for line in frame[start:end].decode().split("\r\n")[1:]
    ), end + len(BLANK_LINE)


def _parse_page_id(record_id: str) -> int | None:
    raw_page_id = record_id.split(":")[2]
    return int(raw_page_id) if raw_page_id else None
