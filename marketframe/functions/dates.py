"""Date and time column expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_index(value: Column, period_length: int) -> Column:
    """Return an integer's period index by floor division, which also handles negative values."""
    return F.call_function(
        "div", value - F.pmod(value, F.lit(period_length)), F.lit(period_length)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _micros_to_date(F.unix_micros(timestamp))


def local_date(
    timestamp_col: str = "bar_time", offset_minutes_col: str = "utc_offset_min"
) -> Column:
    """Return the exchange-local date, which can differ from UTC (e.g. at midnight at +05:30)."""
    offset_micros = F.col(offset_minutes_col).cast("long") * MICROS_PER_MINUTE
    return _micros_to_date(F.unix_micros(timestamp_col) + offset_micros)


def parse_date_prefix(text: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of a string; null if it is not a valid date."""
    has_date_prefix = text.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}")
    return F.when(has_date_prefix, F.substring(text, 1, 10).try_cast("date"))


def age_in_days(date_col: Column | str, as_of_date: date | Column) -> Column:
    """Return the calendar days from `date_col` to `as_of_date`; negative for future dates."""
    return F.datediff(F.lit(as_of_date), date_col)


def date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an array of all dates from `start_date` to `end_date`, inclusive."""
    epoch_days = F.sequence(F.unix_date(start_date), F.unix_date(end_date))
    return F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day))


def _micros_to_date(micros: Column) -> Column:
    return F.date_from_unix_date(period_index(micros, MICROS_PER_DAY).cast("int"))
