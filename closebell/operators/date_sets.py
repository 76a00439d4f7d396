"""Exact per-ticker date sets, stored as monthly bitmaps with one bit per day.

A date set has the columns ``ticker``, ``month`` and ``days``. It is built with a hash aggregate that
collapses duplicates and about twenty dates into a single row before the shuffle. Looking up which dates
a lake contains therefore shuffles a small fraction of its keys, however heavily they are duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    trunc,
    xxhash64,
)

# Bloom filter size in 64-bit words, independent of the number of tickers.
SIEVE_WORDS = 2**18


def month_of_date() -> Column:
    """Truncate ``date`` to the start of its month, aliased as ``month``."""
    return trunc("date", "month").alias("month")


def day_bit() -> Column:
    """Return the bitmask for ``date`` within its monthly bitmap."""
    return expr("shiftleft(1L, day(date))")


def build_date_bitmaps(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate dates into one bitmap per ticker and month, with that month's ``first_date`` and ``last_date``."""
    return rows.groupBy("ticker", *extra_keys, month_of_date()).agg(
        bit_or(day_bit()).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def compute_date_spans(rows: DataFrame) -> DataFrame:
    """Compute each ticker's ``first_date``, ``last_date`` and number of distinct dates, ``date_count``."""
    return (
        build_date_bitmaps(rows)
        .groupBy("ticker")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum(bit_count("days")).alias("date_count"),
        )
    )


def get_distinct_ticker_dates(rows: DataFrame) -> DataFrame:
    """Return the distinct ``ticker`` and ``date`` pairs in ``rows``."""
    candidates = build_date_bitmaps(rows).withColumn(
        "date", explode(sequence("first_date", "last_date"))
    )
    return candidates.filter(col("days").bitwiseAND(day_bit()) != 0).select(
        "ticker", "date"
    )


def has_duplicate_dates(rows: DataFrame) -> bool:
    """Return whether any ticker has more than one row for the same date."""
    num_duplicates = count("*") - bit_count(bit_or(day_bit()))
    return (
        not rows.groupBy("ticker", month_of_date())
        .agg(num_duplicates.alias("surplus"))
        .filter("surplus > 0")
        .isEmpty()
    )


def anti_join_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against the date bitmaps of ``stored`` on ticker and date."""
    return with_absent_flag(rows, stored).filter("absent").select(*rows.columns)


def with_absent_flag(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Add an ``absent`` flag that is true when the row's ticker and date are not in ``stored``."""
    stored_bitmaps = build_date_bitmaps(stored).select("ticker", "month", "days")
    joined = rows.select("*", month_of_date()).join(
        stored_bitmaps, ["ticker", "month"], "left"
    )
    return joined.select(
        *rows.columns,
        (coalesce("days", lit(0)).bitwiseAND(day_bit()) == 0).alias("absent")
    )


def split_join_candidates(
    rows: DataFrame, other_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``other_rows`` on ticker and date, and those that cannot.

    Only the candidates need to be shuffled for an exact join. Each ticker and month in ``other_rows`` sets one
    bit in a fixed-size Bloom filter, which is broadcast. False positives only add extra candidates.
    """
    bit_index = pmod(xxhash64("ticker", trunc("date", "month")), lit(64 * SIEVE_WORDS))
    word_index = shiftright(bit_index, 6).alias("_word")
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bloom_filter = other_rows.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    joined = rows.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    is_candidate = coalesce("_bits", lit(0)).bitwiseAND(bitmask) != 0
    return joined.filter(is_candidate).select(*rows.columns), joined.filter(
        ~is_candidate
    ).select(*rows.columns)
