"""Strict JSON parsing that requires the entire input to be a single valid value.

Spark's parsers ignore trailing content after the first value, and ``from_json`` also returns partial results
for truncated input and promotes an object to an array. To detect malformed input, the text is parsed as the
first element of an array whose second element is a sentinel: the hash of the text. The text cannot contain its
own hash, so the sentinel appears at index 1 only after exactly one complete, valid value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct with ``schema``, or return null if it is not a valid JSON object."""
    return when(
        text.rlike(r"\A\s*\{") & _is_single_json_value(text),
        from_json(text, schema, JSON_OPTIONS),
    )


def parse_json_array(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into an array of variants, or return null if it is not a valid JSON array.

    Objects with duplicate keys keep only the fields in ``schema``, each with its last value.
    """

    def unwrap(parsed: Column) -> Column:
        has_sentinel = try_variant_get(parsed, "$[1]", "string") == _sentinel(text)
        return when(has_sentinel, try_variant_get(parsed, "$[0]", "array<variant>"))

    def to_variant(element: Column, masked: Column) -> Column:
        projected = when(
            masked.startswith("{"),
            to_variant_object(from_json(element, schema, JSON_OPTIONS)),
        )
        return coalesce(
            when(masked != "", try_parse_json(element)),
            projected,
            element.cast("variant"),
        )

    # The variant parser is much faster but rejects duplicate keys. The from_json fallback returns every element
    # as text, so a copy with all string literals emptied identifies which elements were strings.
    inputs = [text, regexp_replace(text, STRING_LITERAL, '""')]
    fallback = zip_with(
        *[from_json(json_text, "array<string>", JSON_OPTIONS) for json_text in inputs],
        to_variant
    )
    fast_path = _evaluate_once(try_parse_json(_wrap_with_sentinel(text)), unwrap)
    return when(
        text.rlike(r"\A\s*\["),
        coalesce(fast_path, when(_is_single_json_value(text), fallback)),
    )


def json_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(to_json(value).startswith('"'), value.try_cast("string"))


def _is_single_json_value(text: Column) -> Column:
    return get(
        from_json(_wrap_with_sentinel(text), "array<string>", JSON_OPTIONS), 1
    ) == _sentinel(text)


def _sentinel(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(","), _sentinel(text), lit("]"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]
