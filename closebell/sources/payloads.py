"""Parse raw vendor responses: JSON arrays of daily bars, HTTP errors and malformed payloads."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    try_variant_get,
    when,
)

from closebell import schemas
from closebell.functions.json import parse_json_array
from closebell.functions.text import parse_date, parse_double, parse_whole_part
from closebell.operators.frames import (
    keep_first_per_key,
    ensure_min_parallelism,
    with_column_evaluated_once,
)

HTTP_OK = 200
HTTP_THROTTLED = 429
MAX_ATTEMPTS = 4

# Sentinel ``element_no`` for a row that represents an entire response.
WHOLE_PAYLOAD_ELEMENT_NO = -1

# Read every field as a string first, so one malformed value does not invalidate the other fields.
ELEMENT_SCHEMA = schemas.struct(
    **dict.fromkeys(("date", *schemas.BAR_VALUES), schemas.STRING)
)


def is_successful_response() -> Column:
    """Return whether the HTTP status is 200. Timeouts have a null status and count as failures."""
    return col("http_status").eqNullSafe(HTTP_OK)


def payload_elements() -> Column:
    """Return the payload's elements, or null unless it is a successful response with one complete JSON array."""
    return when(
        is_successful_response(), parse_json_array(col("payload"), ELEMENT_SCHEMA)
    )


def field_text(element: Column | str, name: str) -> Column:
    """Extract an ``ELEMENT_SCHEMA`` field as a string; null if it is missing or the element is not an object."""
    return try_variant_get(element, f"$.{name}", "string")


def parse_payloads(
    payloads: DataFrame, today: dt.date | Column | None = None, once_each: bool = False
) -> DataFrame:
    """Parse responses into one typed row per array element and one row per non-array response.

    ``reason`` is null for a valid bar. Otherwise it is ``http_error`` or ``not_array`` for a rejected
    response, and ``bad_date`` or ``future_date`` (after ``today``) for a rejected element. Rejected rows
    include their ``raw_text``. Malformed numbers become null without rejecting the row. Redelivered
    responses produce duplicate rows unless ``once_each`` is set, which deduplicates them with a shuffle.
    """
    repartitioned = (
        keep_first_per_key(payloads, ["payload_id"], ["fetched_at"])
        if once_each
        else ensure_min_parallelism(payloads)
    )
    parsed = with_column_evaluated_once(repartitioned, "elements", payload_elements())
    is_array = col("elements").isNotNull()
    elements = parsed.withColumns(
        {"is_array": is_array, "payload": when(~is_array, col("payload"))}
    ).select(
        "*",
        posexplode(coalesce("elements", array(lit(None)))).alias("position", "element"),
    )
    fields = with_column_evaluated_once(
        elements, "date", parse_date(field_text("element", "date"))
    ).withColumns({name: field_text("element", name) for name in schemas.BAR_VALUES})
    reason = (
        when(~is_successful_response(), "http_error")
        .when(~col("is_array"), "not_array")
        .when(col("date").isNull(), "bad_date")
        .when(col("date") > lit(today), "future_date")
    )
    return fields.select(
        "payload_id",
        when(col("is_array"), col("position"))
        .otherwise(WHOLE_PAYLOAD_ELEMENT_NO)
        .alias("element_no"),
        "date",
        *[parse_double(col(name)).alias(name) for name in schemas.PRICE_COLUMNS],
        parse_whole_part(col("volume")).alias("volume"),
        "ticker",
        "exchange",
        "fetched_at",
        reason.alias("reason"),
        when(
            reason.isNotNull(), coalesce("payload", col("element").cast("string"))
        ).alias("raw_text"),
    )


def landed_bars(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows with a valid date, including future dates."""
    return parsed.filter(col("date").isNotNull()).drop("reason", "raw_text")


def get_payload_rejects(parsed: DataFrame) -> DataFrame:
    """Return the distinct rejected rows with their rejection reason and raw text."""
    rejected = parsed.filter(col("reason").isNotNull())
    return rejected.select(
        "payload_id", "element_no", "ticker", "reason", "raw_text"
    ).distinct()
