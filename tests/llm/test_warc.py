"""Tests for WARC archives of synthetic pages, read back via the index and with a standard Zstandard decoder."""

import datetime as dt
import hashlib
import struct
from collections import Counter
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from closebell.llm.warc import read_index, read_pages, read_records, write_archive
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_text,
    make_dataframe,
    with_conflicting_columns,
)

CAPTURED_AT = dt.datetime(2025, 3, 10, 1, 2, 3, tzinfo=dt.UTC)
PAGES = [
    *(
        (page_id, f"https://site.example/{page_id}", "é" * 500)
        for page_id in (5, 90, -7, None)
    ),
    *((page_id, "https://site.example/short", "x" * 999) for page_id in (1, 2)),
    *((100 + index, None, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (200 + index, "https://site.example/", generate_text(300, index % 9))
        for index in range(40)
    ),
    *[
        (200, "https://site.example/", generate_text(300, 0)),
        (239, "https://site.example/", generate_text(300, 3)),
    ],
    (
        3,
        "https://site.example/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n",
    ),
    (4, "https://site.example/long", generate_text(200_000, 4)),
]


def make_archive(spark, output_dir: Path, pages: list[tuple]) -> str:
    pages_df = with_conflicting_columns(
        make_dataframe(spark, pages, "page_id long, url string, html string")
    )
    write_archive(
        pages_df,
        str(output_dir / "an archive"),
        CAPTURED_AT,
        frame_bytes=3000,
        bundle_bytes=4000,
    )
    return str(output_dir / "an archive")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    return make_archive(spark, tmp_path_factory.mktemp("warc"), PAGES)


def test_large_duplicates_become_revisit_records_referencing_max_page_id(
    spark, archive
):
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in PAGES
            if other_html == html and other_id is not None
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        expected[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref
        ] += 1
    records_df = read_records(spark, archive)
    assert (
        collect_multiset(
            records_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_all_pages_round_trip(spark, archive):
    actual = collect_multiset(read_pages(spark, archive), "page_id", "url", "html")
    assert Counter(row[::2] for row in actual.elements()) == Counter(
        (page_id, html or "") for page_id, _, html in PAGES
    )
    assert {"about:blank", "https://site.example/a%20b%0D%0AWARC-Type:%20x"} <= {
        url for _, url, _ in actual
    }


def test_bundles_are_valid_zstandard_with_seek_table(archive):
    bundles = list(Path(archive, "bundles").iterdir())
    record_count = 0
    for bundle in bundles:
        data = bundle.read_bytes()
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        frame_count, _, magic = struct.unpack("<IBI", data[-9:])
        compressed_sizes, decompressed_sizes = zip(
            *struct.iter_unpack("<II", data[-9 - 8 * frame_count : -9])
        )
        assert (magic, sum(compressed_sizes), sum(decompressed_sizes)) == (
            0x8F92EAB1,
            len(data) - 17 - 8 * frame_count,
            len(content),
        )
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        record_count += content.count(b"\r\nWARC-Date: 2025-03-10T01:02:03Z\r\n")
    assert record_count == len(PAGES) and len(bundles) > 3


def test_reading_record_decompresses_only_its_frame(spark, tmp_path):
    path = make_archive(
        spark,
        tmp_path,
        [(page_id, None, generate_text(300, page_id)) for page_id in range(30)],
    )
    (Path(path, "bundles") / "left-by-a-lost-task.warc.zst").write_bytes(b"half")
    # Deliberately corrupt the first frame of every bundle.
    for bundle in Path(path, "bundles").iterdir():
        bundle.write_bytes(bytes(20) + bundle.read_bytes()[20:])
    intact_index_df = read_index(spark, path).filter("frame > 0 AND offset > 0")
    assert (
        collect_multiset(read_records(spark, path, intact_index_df), "record_id")
        == collect_multiset(intact_index_df, "record_id")
        != Counter()
    )
    with pytest.raises(PythonException, match="Zstd"):
        read_records(spark, path).collect()


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        make_archive(spark, Path(archive).parent, PAGES[:1])


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert not read_records(spark, make_archive(spark, tmp_path, [])).collect()
