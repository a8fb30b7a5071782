"""Infer each symbol's sector from its returns to find errors in the manually maintained list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.functions.series import build_calendar, align_to_calendar
from marketframe.operators.facts import symbol_date_window, join_dimension
from marketframe.operators.keys import last_per_key
from marketframe.operators.skew import salted_join
from marketframe.operators.tiles import BLOCK_SIZE, collect_series
from marketframe.schemas import BAR_KEY, DOUBLE, TEXT, struct
from marketframe.scratch import materialize

_MATCH_SCHEMA = struct(symbol=TEXT, sector=TEXT, suggested_sector=TEXT, likeness=DOUBLE)


def suggested_sectors(
    prices: DataFrame,
    dimension: DataFrame,
    min_returns: int = 60,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Match each symbol to the sector whose other members have the most similar market residuals.

    Each sector is summed into one series, so the cost is O(symbols * sectors). A symbol's residuals
    are subtracted from its own sector first (leave-one-out), so its label never affects its result.
    """
    residuals = materialize(_market_residuals(prices, dimension))
    symbols = join_dimension(
        collect_series(residuals, "symbol", F.col("move")), dimension, "sector"
    )
    sector_totals = residuals.groupBy("sector", "trade_date").agg(
        F.sum("move").alias("move")
    )
    sectors = collect_series(sector_totals, "sector", F.col("move"))

    counts = dimension.agg(F.count("*"), F.approx_count_distinct("sector")).first()
    symbol_blocks, sector_blocks = (
        max(1, math.ceil(count / block_size)) for count in counts
    )
    tile_key = ["symbol_block", "sector_block"]

    def assign_tiles(
        df: DataFrame, key: str, blocks: int, other_key: str, other_blocks: int
    ) -> DataFrame:
        other_block_ids = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        bucketed = df.withColumn(f"{key}_block", F.pmod(F.hash(key), F.lit(blocks)))
        return bucketed.withColumn(f"{other_key}_block", other_block_ids)

    eligible_symbols = symbols.where(F.size("days") >= min_returns)
    matches = (
        assign_tiles(eligible_symbols, "symbol", symbol_blocks, "sector", sector_blocks)
        .groupBy(tile_key)
        .cogroup(
            assign_tiles(
                sectors, "sector", sector_blocks, "symbol", symbol_blocks
            ).groupBy(tile_key)
        )
        .applyInArrow(_closest_sectors, _MATCH_SCHEMA)
    )
    best = last_per_key(matches, ["symbol"], F.struct("likeness", "suggested_sector"))
    return best.drop("likeness").withColumn(
        "agrees", F.col("sector") == F.col("suggested_sector")
    )


def _market_residuals(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute each day's `move`: the return's rank within its symbol, minus the market component.

    Ranking makes low- and high-volatility symbols comparable and limits the effect of bad ticks.
    Residuals are integers, so subtracting a symbol from a sum leaves no rounding error.
    """
    symbol_window = Window.partitionBy("symbol")
    gross_return = F.col("close").cast("double") / F.lag("close").over(
        symbol_date_window()
    )
    rank_window = symbol_window.orderBy("growth")
    mid_rank = (
        F.percent_rank().over(rank_window) + F.cume_dist().over(rank_window) - 1
    ) * 1000
    ranks = materialize(
        join_dimension(prices.where(F.col("close") > 0), dimension, "sector")
        .withColumn("growth", gross_return)
        .dropna(subset="growth")
        .select(*BAR_KEY, "sector", mid_rank.cast("int").alias("rank"))
    )
    market = materialize(ranks.groupBy("trade_date").agg(F.avg("rank").alias("market")))
    beta = F.try_divide(
        F.sum(F.col("rank") * F.col("market")).over(symbol_window),
        F.sum(F.col("market") ** 2).over(symbol_window),
    )
    residual = (F.col("rank") - F.coalesce(beta, F.lit(0.0)) * F.col("market")).cast(
        "long"
    )
    ranks_with_market = salted_join(ranks, market, "trade_date", "symbol")
    return ranks_with_market.select(*BAR_KEY, "sector", residual.alias("move"))


def _closest_sectors(symbols: pa.Table, sectors: pa.Table) -> pa.Table:
    """Find each symbol's best sector in one tile, by cosine similarity over the symbol's dates."""
    schema = to_arrow_schema(_MATCH_SCHEMA)
    if not (symbols.num_rows and sectors.num_rows):
        return schema.empty_table()
    sectors = sectors.sort_by([("sector", "descending")])
    calendar = build_calendar(symbols, sectors)
    (residuals, present), (sector_sums, _) = align_to_calendar(
        symbols, calendar
    ), align_to_calendar(sectors, calendar)
    is_member = symbols["sector"].to_numpy()[:, None] == sectors["sector"].to_numpy()

    sum_sq = (residuals**2).sum(axis=1, keepdims=True)
    dot_product = residuals @ sector_sums.T
    peer_sum_sq = present @ (sector_sums**2).T - is_member * (2 * dot_product - sum_sq)
    cosine = (dot_product - is_member * sum_sq) / np.sqrt(
        np.maximum(sum_sq * peer_sum_sq, 1)
    )
    similarity = np.where(peer_sum_sq > 0, cosine, -np.inf)
    best = [sectors["sector"].take(similarity.argmax(axis=1)), similarity.max(axis=1)]
    return pa.table([symbols["symbol"], symbols["sector"], *best], schema=schema)
