"""Per-symbol time series as arrays, for date slicing and the few operations that need NumPy."""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

ArrowColumn = pa.Array | pa.ChunkedArray
ArrowRows = pa.Table | pa.RecordBatch


def collect_history(*columns: Column | str) -> Column:
    """Aggregate one symbol's rows into an array of structs sorted by date."""
    return F.sort_array(F.collect_list(F.struct("trade_date", *columns)))


def count_leading_rows(
    history: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading rows of a sorted history whose date meets `predicate`, by binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        trade_date = F.get(history, candidate - 1)["trade_date"]
        return F.when(
            (candidate <= F.size(history)) & predicate(trade_date), candidate
        ).otherwise(count)

    exponents = F.sequence(F.ceil(F.log2(F.size(history) + 1)).cast("int"), F.lit(0))
    return F.aggregate(exponents, F.lit(0), search_step)


def smooth_exponentially(values: Column, alpha: float) -> Column:
    """Compute the exponential moving average of an array with smoothing factor `alpha`.

    Window functions cannot express this recurrence. The UDF iterates over the time steps once per
    batch, vectorized across all symbols in the batch.
    """

    def smooth(series: pa.Array) -> pa.Array:
        ema = flat(series).copy()
        lengths = get_list_lengths(series)
        for indices in islice(iter_time_step_indices(lengths), 1, None):
            ema[indices] = ema[indices - 1] + alpha * (ema[indices] - ema[indices - 1])
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), ema)

    return F.arrow_udf(smooth, ArrayType(DoubleType()))(values.cast("array<double>"))


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows`, regardless of the session's batch size."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def iter_time_step_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each time step, yield the indices of the lists' values in the flattened array.

    Lists are ordered longest first, so those with remaining values always form a prefix. No
    padding is used, so one long history does not increase memory usage for the shorter ones.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    for step in range(lengths.max(initial=0)):
        yield starts[: np.count_nonzero(lengths > step)] + step


def align_to_calendar(
    series: ArrowRows, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot the `days` and `values` lists to a matrix with one column per day of a sorted calendar.

    Return the matrix, with missing values filled with 0, and a mask that is 1 where a value exists.
    """
    lengths = get_list_lengths(series["days"])
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    col_indices = np.searchsorted(calendar, flat(series["days"]))
    values, mask = np.zeros((2, len(lengths), len(calendar)))
    values[row_indices, col_indices] = flat(series["values"])
    mask[row_indices, col_indices] = 1.0
    return values, mask


def build_calendar(*series: ArrowRows) -> np.ndarray:
    """Return the sorted distinct days on which any series has a value."""
    return np.unique(np.concatenate([flat(table["days"]) for table in series]))


def get_list_lengths(lists: ArrowColumn) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def flat(lists: ArrowColumn) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
