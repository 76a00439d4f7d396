"""Comparisons and conversions of floating-point columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    signum,
    when,
)

# Computed values within this tolerance are treated as equal, so summation order cannot change a signal.
TOLERANCE = 1e-9
# For the same reason, rankings compare computed values to this many decimal places.
RANK_DECIMALS = 9
# A series with variance below this threshold is treated as constant.
MIN_VARIANCE = 1e-12


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it must be removed before comparisons."""
    return nanvl(value, lit(None).cast("double"))


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def exceeds(
    left: Column | float, right: Column | float, tolerance: float = TOLERANCE
) -> Column:
    """Check whether ``left`` exceeds ``right`` by more than ``tolerance``; false if either is null."""
    return is_true(left - right > tolerance)


def at_most(left: Column | float, right: Column | float) -> Column:
    """Check whether ``left <= right`` within the tolerance; false if either is null."""
    return is_true(left - right <= TOLERANCE)


def differs(left: Column, right: Column) -> Column:
    """Check whether two values differ by more than the tolerance, or exactly one is null."""
    return coalesce(F.abs(left - right) > TOLERANCE, left.isNull() != right.isNull())


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def round_half_up(value: Column, decimals: int = RANK_DECIMALS) -> Column:
    """Round ``value`` to ``decimals`` places, with ties rounded away from zero.

    This uses only floating-point arithmetic, whereas Spark's ``round`` converts every value to a decimal via a string.
    """
    scaled = F.abs(value) * 10.0**decimals
    nearest = rint(scaled)
    return (
        signum(value)
        * when(scaled - nearest == 0.5, nearest + 1).otherwise(nearest)
        / 10.0**decimals
    )


def median_of_three(prev_value: Column, value: Column, next_value: Column) -> Column:
    """Return the median of ``value`` and its two neighbours, or ``value`` if either neighbour is null."""
    prev_value = coalesce(prev_value, value)
    next_value = coalesce(next_value, value)
    return greatest(
        least(prev_value, next_value), least(greatest(prev_value, next_value), value)
    )
