"""Tests for reading the ticker universe, vendor responses and manifests. The corrupt inputs are synthetic."""

import json
from pathlib import Path

from closebell import schemas
from closebell.sources import manifest_files
from closebell.sources.lake import Lake
from closebell.sources.manifests import parse_manifests
from closebell.sources.payloads import landed_bars, parse_payloads, get_payload_rejects
from closebell.sources.universe import read_universe
from tests.builders import (
    get_file_mtimes,
    day,
    frame,
    make_manifest,
    make_response,
    collect_sorted_tuples,
)


def test_read_universe_trims_and_deduplicates_tickers(spark, tmp_path):
    path = tmp_path / "watch.txt"
    path.write_bytes("B&B.X \r\n\r\n007\n\tB&B.X\n# note\nb&b.x".encode())
    universe_rows = collect_sorted_tuples(
        read_universe(spark, str(path)), "first_line_id", "ticker", "line_count"
    )
    assert universe_rows == [
        (0, "B&B.X", 2),
        (2, "007", 1),
        (4, "# note", 1),
        (5, "b&b.x", 1),
    ]


def test_invalid_numbers_become_null_without_dropping_row(spark):
    body = '[{"volume": "7.0", "date": "2025-03-03 09:00", "open": "1.5", "high": true, "low": "NaN", "Close": 2}]'
    bars = landed_bars(
        parse_payloads(frame(spark, [make_response(1, "A", body)], schemas.PAYLOADS))
    )
    assert collect_sorted_tuples(bars, "date", *schemas.BAR_VALUES) == [
        ("2025-03-03", 1.5, None, None, None, None, 7)
    ]


def test_duplicate_json_key_uses_last_value(spark):
    body = '[1, {"date": "2025-03-03", "close": 1, "close": 2}]'
    bars = landed_bars(
        parse_payloads(frame(spark, [make_response(1, "A", body)], schemas.PAYLOADS))
    )
    assert collect_sorted_tuples(bars, "element_no", "close") == [(1, 2.0)]


def test_rejects_include_position_reason_and_raw_text(spark):
    quoted_bar = json.dumps({"date": "2025-03-03"})
    elements = [
        {"date": "2025-03-10"},
        {"warning": "quota"},
        quoted_bar,
        {"date": "2025-03-11"},
    ]
    responses = [
        make_response(1, "A", "[]", http_status=None),
        make_response(2, "A", "<html>"),
        make_response(2, "A", "<html>"),
        make_response(3, "A", "[]"),
        make_response(4, "A", json.dumps(elements)),
    ]
    rejects = get_payload_rejects(
        parse_payloads(frame(spark, responses, schemas.PAYLOADS), day("2025-03-10"))
    )
    assert collect_sorted_tuples(
        rejects, "payload_id", "element_no", "reason", "raw_text"
    ) == [
        (1, -1, "http_error", "[]"),
        (2, -1, "not_array", "<html>"),
        (4, 1, "bad_date", '{"warning":"quota"}'),
        (4, 2, "bad_date", quoted_bar),
        (4, 3, "future_date", '{"date":"2025-03-11"}'),
    ]


def test_malformed_responses_and_elements_are_rejected(spark):
    bodies = [
        r'[{"date":"2025-03-07","close":1,"close":2},"{\"date\":\"2025-03-06\",\"close\":5}"]',
        '[{"date":"2025-03-07","close":1}]],"x":[[2',
        '[{"date":"2025-03-07","close":NaN}]',
    ]
    parsed = parse_payloads(
        frame(
            spark,
            [make_response(i, "A", body) for i, body in enumerate(bodies)],
            schemas.PAYLOADS,
        )
    )
    expected = [
        (0, 0, None),
        (0, 1, "bad_date"),
        (1, -1, "not_array"),
        (2, -1, "not_array"),
    ]
    assert (
        collect_sorted_tuples(parsed, "payload_id", "element_no", "reason") == expected
    )


def test_manifest_parsing_requires_single_object_and_ignores_non_string_exchange(spark):
    suffixes = {
        "A": '}],"x":[1',
        "B": ',"exchange":{"a":1}}',
        "C": ',"exchange":7}',
        "D": ',"exchange":"7"}',
    }
    raw_manifests = [
        {"ticker": ticker, "body": '{"max_date":"2025-03-07"' + suffix}
        for ticker, suffix in suffixes.items()
    ]
    actual = collect_sorted_tuples(
        parse_manifests(frame(spark, raw_manifests, schemas.MANIFEST_TEXTS)),
        "ticker",
        "state",
        "exchange",
    )
    assert actual == [
        ("A", "unreadable", None),
        ("B", "ok", None),
        ("C", "ok", None),
        ("D", "ok", "7"),
    ]


def write_manifest_files(lake, raw_manifests):
    manifest_dir = Path(lake.manifests.files_path)
    manifest_dir.mkdir(parents=True)
    for manifest in raw_manifests:
        (manifest_dir / f"{manifest['ticker']}.json").write_text(manifest["body"])
    return manifest_dir


def test_manifest_reader_distinguishes_missing_date_from_corrupt_file(lake):
    raw_manifests = [
        make_manifest("A&B 100%.X", "2025-03-07 18:00"),
        make_manifest("007", None),
        make_manifest("BAD", "pending"),
        {"ticker": "CUT", "body": '{\n "max_date": "2025-03-07",\n "ro'},
        {"ticker": "ZERO", "body": ""},
    ]
    (write_manifest_files(lake, raw_manifests) / "notes.txt").write_text(
        "not a manifest"
    )
    assert collect_sorted_tuples(
        lake.manifests.read(), "ticker", "state", "max_date", "row_count"
    ) == [
        ("007", "no_date", None, 5),
        ("A&B 100%.X", "ok", "2025-03-07", 5),
        ("BAD", "unreadable", None, 5),
        ("CUT", "unreadable", None, None),
        ("ZERO", "unreadable", None, None),
    ]


def test_manifest_replace_writes_json_and_leaves_others_unchanged(spark, lake):
    manifest_dir = write_manifest_files(
        lake, [make_manifest("A", "2025-01-02"), make_manifest("B", "2025-01-03")]
    )
    mtimes_before = get_file_mtimes(manifest_dir)
    date_fields = {
        "min_date": "2024-01-01",
        "max_date": "2025-03-07",
        "updated_at": "2025-03-10",
    }
    manifest_row = {"ticker": "A", "exchange": "X", "rows": 9} | {
        name: day(value) for name, value in date_fields.items()
    }
    lake.manifests.replace(
        frame(spark, [manifest_row], schemas.MANIFEST).withColumnRenamed(
            "rows", "row_count"
        )
    )

    assert collect_sorted_tuples(lake.manifests.read(), "ticker", "max_date") == [
        ("A", "2025-03-07"),
        ("B", "2025-01-03"),
    ]
    assert get_file_mtimes(manifest_dir) == mtimes_before
    written_json = "".join(
        path.read_text()
        for path in Path(lake.manifests.revisions_path).glob("*/*.json")
    )
    assert json.loads(written_json) == {
        "ticker": "A",
        "exchange": "X",
        "rows": 9,
        **date_fields,
    }


def test_manifest_files_are_imported_only_once(spark, lake):
    manifest_dir = write_manifest_files(
        lake, [make_manifest("A", "2025-01-02"), {"ticker": "ZERO", "body": ""}]
    )
    Lake.open(spark, lake.root)
    revision_mtimes = get_file_mtimes(lake.manifests.revisions_path)
    (manifest_dir / "A.json").write_text("no longer read")
    Lake.open(spark, lake.root)
    assert collect_sorted_tuples(lake.manifests.read(), "ticker", "state") == [
        ("A", "ok"),
        ("ZERO", "unreadable"),
    ]
    assert get_file_mtimes(lake.manifests.revisions_path) == revision_mtimes


def test_export_rewrites_only_updated_manifests_and_is_idempotent(spark, lake):
    manifest_dir = write_manifest_files(
        lake, [make_manifest("É", "2025-01-02"), {"ticker": "CUT", "body": "{"}]
    )
    mtimes_before = get_file_mtimes(manifest_dir)
    date = day("2025-03-07")
    common_fields = {
        "exchange": "X",
        "min_date": date,
        "max_date": date,
        "rows": 1,
        "updated_at": date,
    }
    updated_rows = [
        common_fields | {"ticker": ticker}
        for ticker in ("É", "../A/B", "..%2FA%2FB", "_A")
    ]
    lake.manifests.replace(frame(spark, updated_rows, schemas.MANIFEST))
    lake.manifests.export_files()

    assert (manifest_dir / "É.json").read_text() == (
        '{\n  "ticker": "\\u00c9",\n  "exchange": "X",\n  "min_date": "2025-03-07",\n  "max_date": "2025-03-07",\n'
        '  "rows": 1,\n  "updated_at": "2025-03-07"\n}'
    )
    tickers = collect_sorted_tuples(
        manifest_files.read_manifest_files(spark, str(manifest_dir)), "ticker"
    )
    assert tickers == sorted([("CUT",), *((row["ticker"],) for row in updated_rows)])
    mtimes_after = get_file_mtimes(manifest_dir)
    lake.manifests.export_files()
    assert (
        get_file_mtimes(manifest_dir) == mtimes_after
        and mtimes_after["CUT.json"] == mtimes_before["CUT.json"]
    )
