"""Column expressions for display labels and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.functions.decimals import TICKS_PER_UNIT


def instrument_label() -> Column:
    """Return an instrument's dashboard label: `Company (SYMBOL)`."""
    return F.concat("company_name", F.lit(" ("), "symbol", F.lit(")"))


def name_sort_keys() -> list[Column]:
    """Return the sort keys for instrument lists: case-insensitive company name, then symbol."""
    return [F.lower("company_name"), F.col("symbol")]


def format_mean_percent(total_ticks: Column, count: Column) -> Column:
    """Format a mean percentage as `-1.25%`, rounded half away from zero; a dash if undefined."""
    mean = F.try_divide(total_ticks.cast("decimal(19,0)"), count * TICKS_PER_UNIT)
    return F.coalesce(
        F.concat(mean.cast("decimal(20,2)").cast("string"), F.lit("%")), F.lit("—")
    )


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true, in argument order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
