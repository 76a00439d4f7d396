"""Tests for secret detection and redaction. All keys, passwords, users and hosts are fake."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm.credentials import (
    ANY_SECRET,
    BASE_KINDS,
    find_secrets,
    redact_secrets,
    with_secrets,
)
from tests.llm.brute_force import find_base_secrets
from tests.llm.corpus import make_edge_case_rows, collect_multiset, make_documents

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_SECRET = "MadeUp0/" * 5
FAKE_HEX_SECRET = "0123abcd" * 3

FRAGMENTS = [
    *(
        "token",
        "PASSWD",
        "Api_Key",
        "ſecret",
        "toKen",
        "user",
        "pwd",
        "host",
        "db://",
        "@",
    ),
    *(
        "=",
        ":",
        " ",
        '"',
        "\n",
        "\n\n",
        "😀",
        "abc",
        "AKIA",
        "A1B2C3D4",
        "0123abcd",
        FAKE_ACCESS_KEY,
        FAKE_OPAQUE_SECRET,
    ),
]


def extract_secret_matches(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in find_secrets(text)]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_findings_match_brute_force_and_prefilter_has_no_false_negatives(text):
    findings = find_secrets(text)
    assert [
        finding for finding in findings if finding.kind in BASE_KINDS
    ] == find_base_secrets(text)
    assert not findings or pc.match_substring_regex(pa.scalar(text), ANY_SECRET).as_py()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            f"{FAKE_ACCESS_KEY} and {FAKE_OPAQUE_SECRET}",
            [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_OPAQUE_SECRET)],
        ),
        ("user=ann pwd=x!9", [("identifier", "user=ann"), ("password", "pwd=x!9")]),
        (
            "host: db.example\ntoken=abc",
            [("endpoint", "host: db.example"), ("password", "token=abc")],
        ),
        (
            "db://ann:pw@db.example:5432/x",
            [
                ("identifier", "ann"),
                ("password", "pw"),
                ("endpoint", "db.example:5432"),
            ],
        ),
        (
            "https://api.example/v1 token=abcdefgh",
            [("endpoint", "api.example"), ("assign", "token=abcdefgh")],
        ),
        (
            f"user=ann{' ' * 200}pwd=x",
            [("identifier", "user=ann"), ("password", "pwd=x")],
        ),
        (
            f"user=ann{' ' * 201}pwd=x",
            [("identifier", "user=ann"), ("password", "pwd=x")],
        ),
    ],
)
def test_reports_weak_matches_when_paired(text, expected):
    assert extract_secret_matches(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        FAKE_OPAQUE_SECRET,
        "pwd=x!9 token=abc",
        "user=ann at https://www.example/",
        f"https://www.example/ {FAKE_OPAQUE_SECRET}",
        f"user={FAKE_OPAQUE_SECRET.replace('/', 'z')}",
        "user=ann\n\npwd=x!9",
        "user=ann\n[other]\npwd=x!9",
        f"user=ann{' ' * 201}\n\npwd=x",
    ],
)
def test_ignores_weak_matches_when_unpaired_or_in_different_scopes(text):
    assert extract_secret_matches(text) == []


@pytest.mark.parametrize(
    "between",
    [f"aws_session_token = {FAKE_OPAQUE_SECRET * 20}\n", "# a remark\n" * 5000],
    ids=["token", "remarks"],
)
def test_redacts_key_at_any_distance_from_its_id_only_within_scope(spark, between):
    # A fake AWS credentials file.
    secret_key = "MadeUp1+" * 5
    other_section = f"\n[other]\nchecksum = {FAKE_OPAQUE_SECRET}"
    text = f"[default]\naws_access_key_id = {FAKE_ACCESS_KEY}\n{between}aws_secret_access_key = {secret_key}{other_section}"
    assert extract_secret_matches(text)[-1] == ("opaque", secret_key)
    redacted_text = redact_secrets(make_documents(spark, [(1, text)])).first().text
    assert redacted_text.endswith(f"aws_secret_access_key = [REDACTED]{other_section}")


def test_adds_findings_with_code_point_offsets_to_every_row(spark):
    rows = make_edge_case_rows(
        [
            f"😀 token = '{FAKE_HEX_SECRET}'",
            f"user=ann {FAKE_ACCESS_KEY} {FAKE_OPAQUE_SECRET} " * 3000,
        ]
    )
    expected = Counter(
        (doc_id, tuple(find_secrets(text or "")), "extra") for doc_id, text in rows
    )
    assert (-20, (("assign", 2, 35), ("hex", 11, 35)), "extra") in expected
    assert (
        collect_multiset(
            with_secrets(make_documents(spark, rows)), "doc_id", "secrets", "masked"
        )
        == expected
    )


def test_redacts_only_detected_secrets(spark):
    input_df = make_documents(
        spark,
        make_edge_case_rows([f"{FAKE_ACCESS_KEY} é token = '{FAKE_HEX_SECRET}' end"]),
    )
    redacted_df = redact_secrets(input_df)
    expected = make_edge_case_rows(["[REDACTED] é [REDACTED]' end"])
    assert redacted_df.columns == input_df.columns
    assert collect_multiset(redacted_df, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert not with_secrets(redact_secrets(make_documents(spark, []))).collect()
