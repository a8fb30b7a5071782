"""Box plot statistics. For integer inputs, every result is an exact float."""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maximum whisker length, as a multiple of the interquartile range (IQR).
WHISKER_IQR_MULTIPLIER = 1.5


def quantile_of_sorted(array_col: str, quantile: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array."""
    position = (F.size(array_col) - 1) * quantile
    lower, upper = (
        F.get(array_col, index.cast("int"))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position % 1)


def outlier_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, beyond which a value is an outlier."""
    margin = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    return q1 - margin, q3 + margin
