"""Market-wide analytics. Sectors and exchanges are large, so they are reduced before windowing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketframe.functions.decimals import (
    TICKS_PER_UNIT,
    percent_change,
    rounded_percent_change,
    ticks,
)
from marketframe.operators.facts import join_dimension
from marketframe.operators.ranking import with_ranks
from marketframe.operators.skew import salted_join
from marketframe.scratch import materialize


def compute_sector_index(returns: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute an equal-weighted index per sector, compounding mean daily returns from base 100."""
    cumulative_window = Window.partitionBy("sector").orderBy("trade_date")
    return (
        join_dimension(returns, dimension, "sector")
        .groupBy("sector", "trade_date")
        .agg(
            F.count("*").alias("symbols"),
            (F.avg(ticks("daily_return_pct")) / TICKS_PER_UNIT).alias(
                "mean_return_pct"
            ),
        )
        .withColumn(
            "index_level",
            100 * F.product(1 + F.col("mean_return_pct") / 100).over(cumulative_window),
        )
    )


def get_top_movers(facts: DataFrame, dimension: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each exchange's top daily gainers and losers. Tasks shuffle only their local top N."""
    daily_return = F.col("daily_return_pct")
    partition_keys = ["exchange", "trade_date", "side"]
    rank = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(
            F.abs(daily_return).desc(), "symbol"
        )
    )
    return (
        join_dimension(
            facts.filter(daily_return != 0), dimension, "exchange", "company_name"
        )
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
        .select(
            *partition_keys,
            rank.alias("rank_no"),
            "symbol",
            "company_name",
            daily_return,
        )
        .filter(F.col("rank_no") <= top_n)
    )


def compute_daily_breadth(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute daily market breadth counts and the advance-decline line for each exchange."""
    daily_return = F.col("daily_return_pct")
    cumulative_window = Window.partitionBy("exchange").orderBy("trade_date")
    advance_decline_line = F.sum(F.col("advancing") - F.col("declining")).over(
        cumulative_window
    )
    return (
        join_dimension(facts, dimension, "exchange")
        .groupBy("exchange", "trade_date")
        .agg(
            F.count_if(daily_return > 0).alias("advancing"),
            F.count_if(daily_return < 0).alias("declining"),
            F.count_if(daily_return == 0).alias("unchanged"),
            F.count_if(daily_return.isNull()).alias("no_return"),
            F.count_if(F.col("close") > F.col("ma_7")).alias("above_ma_7"),
        )
        .withColumn("advance_decline_line", advance_decline_line)
    )


def compute_turnover_rollup(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate the turnover of tracked symbols by exchange, sector and month, with subtotals.

    Prices are pre-aggregated to one row per symbol and month before the join and rollup. Above the
    month level, a symbol counts only in its first month, which turns the distinct count into a sum.
    """
    is_first_month = (
        F.row_number().over(Window.partitionBy("symbol").orderBy("month_start")) == 1
    )
    monthly_totals = (
        prices.filter((F.col("close") > 0) & (F.col("volume") > 0))
        .groupBy("symbol", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("volume").alias("total_volume"),
            F.sum(F.col("close") * F.col("volume")).alias("turnover"),
        )
        .withColumn("is_first", is_first_month)
    )
    group_keys = ["exchange", "sector", "month_start"]
    sum_columns = ["row_count", "total_volume", "turnover"]
    rollup_level = F.bit_count(F.grouping_id())
    return (
        join_dimension(monthly_totals, dimension, "exchange", "sector")
        .rollup(*group_keys)
        .agg(
            F.lit(["month", "sector", "exchange", "all"])[rollup_level].alias(
                "group_level"
            ),
            F.when(rollup_level == 0, F.count("*"))
            .otherwise(F.count_if("is_first"))
            .alias("symbols"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .select("group_level", *group_keys, "symbols", *sum_columns)
    )


def compute_listing_price_gaps(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """For companies with multiple listings, compute mean price gaps to the highest-volume one."""
    symbol_volumes = (
        prices.filter(F.col("volume") > 0)
        .groupBy("symbol")
        .agg(F.sum("volume").alias("total_volume"))
    )
    listing_volumes = materialize(
        dimension.select("symbol", "company_name")
        .join(symbol_volumes, "symbol", "left")
        .fillna(0)
    )
    most_traded_symbol = F.min_by("symbol", F.struct(-F.col("total_volume"), "symbol"))
    primary_listings = (
        listing_volumes.groupBy("company_name")
        .agg(F.when(F.count("*") > 1, most_traded_symbol).alias("primary_symbol"))
        .dropna()
    )
    listings = materialize(
        salted_join(listing_volumes, primary_listings, "company_name", "symbol")
    )

    closes = prices.filter(F.col("close") > 0).join(listings, "symbol")
    primary_closes = closes.filter(F.col("symbol") == F.col("primary_symbol")).select(
        "primary_symbol", "trade_date", F.col("close").alias("primary_close")
    )
    gap_pct = F.abs(percent_change(F.col("close"), F.col("primary_close")))
    price_gaps = (
        salted_join(closes, primary_closes, ["primary_symbol", "trade_date"], "symbol")
        .groupBy("symbol")
        .agg(F.count("*").alias("shared_days"), F.avg(gap_pct).alias("mean_gap_pct"))
    )
    return listings.join(price_gaps, "symbol", "left").fillna({"shared_days": 0})


def rank_monthly_returns(facts: DataFrame) -> DataFrame:
    """Compute each symbol's monthly return with its market-wide rank and decile."""
    month_window = Window.partitionBy("symbol").orderBy("month_start")
    return_pct = rounded_percent_change(
        F.col("close"), F.col("close_before"), DecimalType(22, 4)
    )
    returns = materialize(
        facts.filter(F.col("close") > 0)
        .groupBy("symbol", F.trunc("trade_date", "month").alias("month_start"))
        .agg(F.max_by("close", "trade_date").alias("close"))
        .select(
            "*",
            F.lag("close").over(month_window).alias("close_before"),
            F.lag("month_start").over(month_window).alias("month_before"),
        )
        .filter(F.col("month_before") == F.add_months("month_start", -1))
        .select("symbol", "month_start", return_pct.alias("return_pct"))
    )
    ranked = with_ranks(
        returns, ["month_start"], "return_pct", slice_width=1, salt_by="symbol"
    )
    decile_index = F.call_function(
        "div", (F.col("rank_no") - 1) * 10, F.col("group_size")
    )
    return ranked.withColumn("decile", decile_index.cast("int") + 1).drop("group_size")


def compute_market_betas(
    returns: DataFrame, dimension: DataFrame, min_days: int = 60
) -> DataFrame:
    """Regress each symbol's returns on the leave-one-out mean return of its exchange.

    The mean uses the exchange's daily total minus the symbol's return, avoiding a pairwise join.
    """
    join_keys = ["exchange", "trade_date"]
    symbol_return = ticks("daily_return_pct").alias("own")
    symbol_returns = materialize(
        join_dimension(returns, dimension, "exchange").select(
            "symbol", *join_keys, symbol_return
        )
    )
    exchange_totals = symbol_returns.groupBy(join_keys).agg(
        F.sum("own").alias("total"), (F.count("*") - 1).alias("others")
    )

    def variance_unless_constant(name: str) -> Column:
        return F.when(F.min(name) < F.max(name), F.var_pop(name))

    covariance = F.covar_pop("own", "market")
    beta = F.try_divide(covariance, variance_unless_constant("market"))
    return (
        salted_join(
            symbol_returns,
            materialize(exchange_totals.filter(F.col("others") > 0)),
            join_keys,
            "symbol",
        )
        .withColumn("market", (F.col("total") - F.col("own")) / F.col("others"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("paired_days"),
            beta.alias("beta"),
            ((F.avg("own") - beta * F.avg("market")) / TICKS_PER_UNIT).alias("alpha"),
            F.try_divide(beta * covariance, variance_unless_constant("own")).alias(
                "r_squared"
            ),
        )
        .filter(F.col("paired_days") >= min_days)
    )
