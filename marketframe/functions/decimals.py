"""Exact arithmetic on stored prices and returns, which have four decimal places."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TICKS_PER_UNIT = 10_000


def ticks(value: Column | str) -> Column:
    """Convert a decimal to integer ticks of 0.0001, so that sums and comparisons are exact."""
    column = F.col(value) if isinstance(value, str) else value
    return (column * TICKS_PER_UNIT).cast("long")


def from_ticks(tick_count: Column, result_type: DecimalType) -> Column:
    """Convert ticks of 0.0001 to a decimal, rounding half away from zero."""
    rounded_ticks = (tick_count + F.signum(tick_count) / 2).cast("long")
    return (rounded_ticks.cast("decimal(18,0)") * Decimal("0.0001")).cast(result_type)


def rounded_percent_change(
    new: Column, old: Column, result_type: DecimalType
) -> Column:
    """Return the percent change, rounded half away from zero; null if either is null or `old` is 0.

    Overflowing `result_type` fails the job, since a null would be mistaken for a missing price.
    """
    change = F.try_divide((new - old) * 100, old).try_cast(result_type)
    error_message = F.format_string(
        f"A move from %s to %s exceeds {result_type.simpleString()}", old, new
    )
    return F.coalesce(
        change, F.when(new.isNotNull() & (old != 0), F.raise_error(error_message))
    )


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change as an unrounded float; null if either is null or `old` is 0."""
    return F.try_divide(ticks(new - old) * 100, ticks(old))
