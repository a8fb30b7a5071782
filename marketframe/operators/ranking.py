"""Exact row numbers and ranks for groups too large to sort in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import period_index
from marketframe.operators.skew import salted_join, with_preceding_aggregate
from marketframe.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number in the given order, using a distributed sort."""
    return with_row_number(df.orderBy(*order_by), output_col)


def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a consecutive 1-based row number in the existing row order.

    Rows are numbered within each partition, and only partition sizes are collected to the driver.
    """
    indexed = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = F.lit(list(offsets)).cast("array<long>")[partition_id]
    return indexed.withColumn(
        output_col, offset + F.col("_place") % 2**_ROW_BITS
    ).drop("_place")


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    slice_width: int,
    salt_by: str,
) -> DataFrame:
    """Add `group_size` and `rank_no`, the 1-based rank in the group by descending `value_col`.

    Ties are pre-aggregated and share a rank. Each task then sorts only the distinct values of one
    group that lie within `slice_width` of each other.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_ties"))
    order_by = [F.desc(value_col)]
    slice_by = -period_index(F.col(value_col), slice_width)
    running_counts = with_preceding_aggregate(
        counts, "_above", F.sum, "_ties", group_cols, order_by, slice_by, "group_size"
    )
    rank_no = (F.coalesce("_above", F.lit(0)) + 1).alias("rank_no")
    ranks = running_counts.select(*group_cols, value_col, rank_no, "group_size")
    return salted_join(df, ranks, [*group_cols, value_col], salt_by)
