"""Tests for column expressions on hand-picked values. The malformed inputs are synthetic."""

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, lit, transform, try_variant_get

from closebell import schemas
from closebell.functions import dates, numeric, text
from closebell.functions.json import parse_json_array, parse_json_object
from tests.builders import day, frame

SINGLE_FIELD_SCHEMA = schemas.struct(a=schemas.STRING)


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, data_type=schemas.STRING):
        df = frame(
            spark,
            [{"value": value} for value in cases],
            schemas.struct(value=data_type),
        )
        results = [row[0] for row in df.select(expression(col("value"))).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_strip_space_trims_unicode_whitespace_and_keeps_inner_spaces(check):
    check(
        text.strip_space, {"　\tA B \r": "A B", " \u0085": "", "​A": "​A", "A \n": "A"}
    )


def test_parse_date_requires_valid_iso_date_prefix(check):
    valid_cases = {
        "2024-02-29": day("2024-02-29"),
        "2024-03-01T23:59:00-11:00": day("2024-03-01"),
    }
    invalid_inputs = [
        "2023-02-29",
        "2024-3-1",
        " 2024-03-01",
        "2024",
        "0000-01-01",
        "２０２４-03-01",
        "",
        None,
    ]
    check(text.parse_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_double_accepts_only_finite_decimals(check):
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,5",
        "NA",
        "",
        "true",
        None,
    ]
    check(
        text.parse_double,
        {"1.5": 1.5, " -2e2 ": -200.0, ".5": 0.5, "7.": 7.0}
        | dict.fromkeys(invalid_inputs),
    )


def test_parse_whole_part_truncates_and_preserves_64_bit_precision(check):
    cases = {
        "7.9": 7,
        "-7.9": -7,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
        "1e30": None,
        "x": None,
    }
    check(text.parse_whole_part, cases)


def test_parse_json_object_requires_entire_input_to_be_valid(check):
    invalid_inputs = [
        '{"a": "1"} x',
        '{"a": "1"},{}',
        '{"a": "1", "b"',
        '[{"a": "1"}]',
        "{'a': '1'}",
        '{"a": "1"}]}',
        "null",
        "",
    ]
    invalid_inputs += ['{"a": "1"}],"x":[1', '{"a": "1", "b": NaN}', '{"a": "1"},7]']
    check(
        lambda value: parse_json_object(value, SINGLE_FIELD_SCHEMA)["a"],
        {' {"a": "1"}\n': "1"} | dict.fromkeys(invalid_inputs),
    )


def test_parse_json_array_preserves_all_elements(check):
    valid_cases = {"[]": 0, ' [null, 1, "x", [], {}]\n': 5, '[3, {"a": 1, "a": 2}]': 2}
    invalid_inputs = [
        "[] x",
        "[],[]",
        "[],null",
        "[]]",
        "[1,]",
        "[1",
        "{}",
        '"[]"',
        "['a']",
        "null",
        "",
        None,
    ]
    invalid_inputs += ['[{"a": NaN}, null]', "[+INF]", '[{"a": 1}]],"x":[[2', "[],3]"]
    check(
        lambda value: array_size(parse_json_array(value, SINGLE_FIELD_SCHEMA)),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def check_elements_strictly(json_text: str) -> list | None:
    """Return whether each element is an object whose ``a`` is "yes", or None if the input is not a valid JSON array."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(json_text, parse_constant=reject_constant)
    except ValueError:
        return None
    return (
        [isinstance(element, dict) and element.get("a") == "yes" for element in parsed]
        if isinstance(parsed, list)
        else None
    )


@settings(max_examples=3, deadline=None, derandomize=True)
@given(chance=st.randoms(use_true_random=True))
def test_parse_json_array_matches_strict_parser_on_fuzzed_input(spark, chance):
    elements = [
        '{"a":"yes"}',
        '{"a":"no","a":"yes"}',
        r'"{\"a\":\"yes\"}"',
        '[{"a":1,"a":2}]',
    ]
    elements += ['{"b":{"a":"yes"}}', "1.5"]
    fuzz_tokens = [
        *"[]{},:\"\\'\t\n\x0c 0-.e",
        "",
        "NaN",
        "null",
        "]]",
        "/**/",
        '"x":[',
    ]
    json_texts = set()
    for _ in range(3000):
        json_text = f"[{','.join(chance.choices(elements, k=chance.randint(0, 3)))}]"
        for _ in range(chance.randint(0, 2)):
            pos = chance.randint(0, len(json_text))
            json_text = (
                json_text[:pos]
                + chance.choice(fuzz_tokens)
                + json_text[pos + chance.randint(0, 1) :]
            )
        json_texts.add(json_text)
    df = frame(
        spark, [{"a": json_text} for json_text in json_texts], SINGLE_FIELD_SCHEMA
    )
    parsed = parse_json_array(col("a"), SINGLE_FIELD_SCHEMA)
    is_yes = transform(
        parsed,
        lambda element: try_variant_get(element, "$.a", "string").eqNullSafe("yes"),
    )
    assert [
        row
        for row in df.select("a", is_yes).collect()
        if row[1] != check_elements_strictly(row[0])
    ] == []


def test_weekends_roll_back_to_friday(check):
    friday = day("2024-01-05")
    monday = day("2024-01-08")
    cases = {
        friday: friday,
        day("2024-01-06"): friday,
        day("2024-01-07"): friday,
        monday: monday,
    }
    check(dates.last_business_day, cases, schemas.DATE)


def test_days_behind_counts_calendar_days_and_may_be_negative(check):
    cases = {
        day("2024-01-09"): -1,
        day("2024-01-08"): 0,
        day("2024-01-05"): 3,
        None: None,
    }
    check(
        lambda value: dates.days_behind(value, lit(day("2024-01-09"))),
        cases,
        schemas.DATE,
    )


def test_utc_day_ignores_session_time_zone(check):
    midnight = dt.datetime(2025, 3, 10, tzinfo=dt.UTC)
    cases = {
        midnight: day("2025-03-10"),
        midnight - dt.timedelta(microseconds=1): day("2025-03-09"),
    }
    check(dates.utc_day, cases, schemas.TIMESTAMP)


def test_round_half_up_rounds_ties_away_from_zero(check):
    cases = {0.25: 0.3, -0.25: -0.3, 0.75: 0.8, 0.24: 0.2, 2.0**80: 2.0**80, None: None}
    check(lambda value: numeric.round_half_up(value, 1), cases, schemas.DOUBLE)


def test_exceeds_is_strict_with_float_tolerance_and_never_null(check):
    cases = {70.0: False, 70 + 1e-12: False, 70.01: True, None: False}
    check(lambda value: numeric.exceeds(value, 70), cases, schemas.DOUBLE)
