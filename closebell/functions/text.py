"""Strict parsers for untrusted text. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, regexp_replace, substring, when

# The look-behind keeps the search linear on lines with long runs of inner spaces.
OUTER_WHITESPACE = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
DECIMAL_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
WHOLE_NUMBER = r"\A[+-]?\d++\z"
ISO_DATE_START = r"\A(?!0000)\d{4}-\d{2}-\d{2}"


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return regexp_replace(text, OUTER_WHITESPACE, "")


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date at the start of ``text``, ignoring any trailing time or time zone."""
    return when(text.rlike(ISO_DATE_START), substring(text, 1, 10).try_cast("date"))


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number. A plain cast would also accept ``NaN``, ``1d`` and ``0x1p3``."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, accepting only an optional sign and digits."""
    return when(text.rlike(WHOLE_NUMBER), text.try_cast("long"))


def parse_whole_part(text: Column) -> Column:
    """Parse ``text`` as a number and truncate its fractional part. Plain integers keep full 64-bit precision."""
    return coalesce(parse_integer(text), parse_double(text).try_cast("long"))
