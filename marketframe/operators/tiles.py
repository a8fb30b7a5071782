"""Tiled pairwise comparison of the symbols in a group, without materializing a row per pair."""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.functions.decimals import ticks
from marketframe.functions.series import collect_history
from marketframe.operators.skew import salted_join, repartition_for_parallelism

# Two blocks and their million-element matrices fit in any task's memory and keep a core busy.
BLOCK_SIZE = 1024

# Blocks are shuffled in buckets of this many. A series is shuffled once per bucket in its group.
BLOCKS_PER_BUCKET = 8

# Takes two blocks, each sorted by symbol, and returns the result columns in schema order. When a
# block is compared with itself, both arguments are the same object.
TileFunction = Callable[[pa.Table, pa.Table], Sequence]


def collect_series(df: DataFrame, key_col: str, value: Column) -> DataFrame:
    """Collect each key's `days` and `values` in date order. Requires one row per key and date."""
    points = collect_history(
        F.unix_date("trade_date").alias("day"), value.cast("double").alias("value")
    )
    return df.groupBy(key_col).agg(
        points["day"].alias("days"), points["value"].alias("values")
    )


def collect_return_series(returns: DataFrame, min_days: int) -> DataFrame:
    """Collect `days` and `values` (in ticks) for each symbol with at least `min_days` returns."""
    series = collect_series(returns, "symbol", ticks("daily_return_pct"))
    return series.where(F.size("days") >= min_days)


def compare_in_tiles(
    series: DataFrame,
    group_cols: Sequence[str],
    compare: TileFunction,
    result_schema: StructType,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compare a group's symbols pairwise, covering each pair in exactly one call to `compare`.

    Each group is hashed into buckets, and each pair of buckets forms a tile, so a very large group
    becomes many evenly sized tasks. Within a tile, `compare` processes two blocks at a time using
    matrix products and returns only its matches. `series` is read twice, so it should be
    materialized.
    """
    arrow_schema = to_arrow_schema(result_schema)

    def split_into_blocks(bucket: pa.Table) -> list[pa.Table]:
        return [
            bucket.slice(start, block_size)
            for start in range(0, len(bucket), block_size)
        ]

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("symbol")
        low, high = tile["_low"][0], tile["_high"][0]
        left, right = (
            split_into_blocks(tile.filter(pc.equal(tile["_crate"], x)))
            for x in (low, high)
        )
        block_pairs = (
            combinations_with_replacement(left, 2)
            if low == high
            else product(left, right)
        )
        results = (
            pa.table(list(compare(*pair)), schema=arrow_schema) for pair in block_pairs
        )
        return pa.concat_tables([arrow_schema.empty_table(), *results])

    num_buckets = F.ceil(F.count("*") / (block_size * BLOCKS_PER_BUCKET))
    bucket_counts = series.groupBy(*group_cols).agg(num_buckets.alias("_crates"))
    tile_key = [*group_cols, "_low", "_high"]
    tiles = (
        salted_join(series, bucket_counts, group_cols, "symbol")
        .withColumn("_crate", F.pmod(F.hash("symbol"), "_crates"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_crates") - 1)))
        .withColumns(
            {
                "_low": F.least("_crate", "_other"),
                "_high": F.greatest("_crate", "_other"),
            }
        )
        .drop("_crates", "_other")
    )
    return (
        repartition_for_parallelism(tiles, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(process_tile, result_schema)
    )
