"""Validation and casts for OHLCV bars, whose float values may be missing or out of range.

These expressions never raise: an invalid value should reject one bar or symbol, not fail the job.
The largest expressions are cached because building them takes hundreds of JVM calls.
"""

import operator
from collections.abc import Callable, Iterable
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.schemas import PRICE, PRICE_COLUMNS

# The smallest magnitudes that overflow decimal(14,4) (after rounding) and bigint, respectively.
PRICE_LIMIT = 9_999_999_999.99995
VOLUME_LIMIT = 2.0**63


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def any_price(predicate: Callable[[Column], Column]) -> Column:
    """Check whether `predicate` is true for open, high, low or close."""
    return any_of(predicate(F.col(name)) for name in PRICE_COLUMNS)


def is_missing(number: Column) -> Column:
    """Check for null or NaN, since sources use both for missing values."""
    return number.isNull() | F.isnan(number)


def nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


def is_storable_price(number: Column) -> Column:
    """Check whether a float fits the price storage type. Never returns null."""
    return number.isNotNull() & (F.abs(number) < PRICE_LIMIT)


def is_oversized_price(number: Column) -> Column:
    return ~is_missing(number) & ~is_storable_price(number)


@cache
def is_complete() -> Column:
    """Check whether a bar has all four prices. Vendors send partial bars during trading hours."""
    return ~any_price(is_missing)


@cache
def has_storable_prices() -> Column:
    return ~any_price(lambda price: ~is_storable_price(price))


def is_valid_bar() -> Column:
    """Check whether all five OHLCV values are present and fit their storage types."""
    return has_storable_prices() & to_volume(F.col("volume")).isNotNull()


@cache
def defect() -> Column:
    """Return the rejection reason for a complete bar, or null if the bar is valid or incomplete."""
    return F.when(
        is_complete(),
        F.when(F.col("trade_date").isNull(), "no valid trade date")
        .when(any_price(is_oversized_price), "price out of range")
        .when(is_missing(F.col("volume")), "volume missing")
        .when(to_volume(F.col("volume")).isNull(), "volume out of range"),
    )


def to_price(number: Column) -> Column:
    """Cast to four decimal places, rounding half away from zero; null if missing or too large."""
    return number.try_cast(PRICE)


def to_volume(number: Column) -> Column:
    """Cast a float or integer to bigint, truncating toward zero; null if missing or too large."""
    return F.when(
        (F.typeof(number) == "bigint") | (number < VOLUME_LIMIT),
        number.try_cast("long"),
    )


def cast_to_storage_types() -> dict[str, Column]:
    """Return a `withColumns` mapping that casts the OHLCV columns to their storage types."""
    prices = {name: to_price(F.col(name)) for name in PRICE_COLUMNS}
    return {**prices, "volume": to_volume(F.col("volume"))}


def nan_prices_to_null() -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces NaN with null in the four price columns."""
    return {name: nan_to_null(F.col(name)) for name in PRICE_COLUMNS}
