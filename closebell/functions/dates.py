"""Date arithmetic that is independent of the session time zone and the system clock."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    datediff,
    greatest,
    lit,
    pmod,
    unix_micros,
    weekday,
)

FRIDAY = 4
MICROSECONDS_PER_DAY = 86_400_000_000


def last_business_day(day: Column) -> Column:
    """Return ``day``, or the preceding Friday if it falls on a weekend. Holidays are not considered."""
    return date_sub(day, greatest(weekday(day) - FRIDAY, lit(0)))


def days_behind(last_date: Column, run_date: Column) -> Column:
    """Count calendar days from ``last_date`` to the last business day before ``run_date``; may be negative."""
    return datediff(last_business_day(date_sub(run_date, 1)), last_date)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    midnight_micros = micros - pmod(micros, lit(MICROSECONDS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROSECONDS_PER_DAY).cast("int"))
