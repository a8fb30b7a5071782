"""Deduplication by key, and matching of incoming rows against stored rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITMAP_WORDS = 2048


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the smallest `order_by` for each key.

    Unlike a window, an aggregate reduces a hot key to one row per task before the shuffle.
    """
    return _deduplicate_by_key(df, key_cols, lambda values: F.min_by(values, order_by))


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the largest `order_by` for each key."""
    return _deduplicate_by_key(df, key_cols, lambda values: F.max_by(values, order_by))


def span_of(arrivals: DataFrame, column: str) -> Column:
    """Build a filter for rows whose date or numeric `column` is within its range in `arrivals`.

    The bounds are literals, so predicate pushdown can skip whole row groups of a large table.
    """
    low, high = arrivals.agg(F.min(column), F.max(column)).first()
    return F.lit(False) if low is None else F.col(column).between(low, high)


def among(arrivals: DataFrame, column: str) -> Column:
    """Build a filter for rows whose `column` value may be present in `arrivals`.

    This is a fixed-size, single-hash Bloom filter, so a scan drops nearly all other rows before any
    shuffle. False positives increase with cardinality, but there are no false negatives.
    """
    position = F.pmod(F.hash(column), F.lit(64 * _BITMAP_WORDS))
    word_idx = F.shiftright(position, 6)
    bit_idx = position % 64
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx))
    words = dict(arrivals.groupBy(word_idx).agg(bitmask).collect())
    bitmap_csv = ",".join(str(words.get(i, 0)) for i in range(_BITMAP_WORDS))
    return (
        F.bit_get(
            F.get(F.split(F.lit(bitmap_csv), ",").cast("array<long>"), word_idx),
            bit_idx,
        )
        == 1
    )


def select_rows_to_upsert(
    arrivals: DataFrame, stored: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return incoming rows whose key is new (`is_new`) or was stored from a later delivery.

    A stored row with a null delivery number in `order_col` is never overwritten.
    """
    existing = stored.select(*key_cols, F.struct(order_col).alias("_holder"))
    return (
        arrivals.join(existing, list(key_cols), "left")
        .withColumn("is_new", F.col("_holder").isNull())
        .filter(F.col("is_new") | (F.col(order_col) < F.col("_holder")[order_col]))
        .drop("_holder")
    )


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in key_cols))
    deduplicated = df.groupBy(*key_cols).agg(agg_func(values).alias("_chosen"))
    return deduplicated.select(*key_cols, "_chosen.*").select(*df.columns)
