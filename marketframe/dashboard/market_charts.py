"""Data for the two market-wide charts. A company may have any number of listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.box_plot import QUARTILES, outlier_fences
from marketframe.functions.decimals import TICKS_PER_UNIT, ticks
from marketframe.operators.facts import join_dimension
from marketframe.operators.quantiles import exact_quantiles
from marketframe.operators.skew import (
    apply_by_group_size,
    salted_join,
    with_preceding_aggregate,
)
from marketframe.schemas import BAR_KEY
from marketframe.scratch import materialize

# A company with up to this many listings has its rows numbered in a single window partition.
# Larger ones are split by date to avoid skew.
_LISTING_COUNT_THRESHOLD = 16


def build_close_series(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return one series of tracked closes per company name, numbered by date, then symbol."""
    group_cols = ["company_name"]
    order_cols = ["trade_date", "symbol"]

    def get_closes(listings: DataFrame) -> DataFrame:
        return join_dimension(prices.select(*BAR_KEY, "close"), listings, *group_cols)

    def number_small_groups(listings: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(group_cols).orderBy(order_cols)
        )
        return get_closes(listings).withColumn("earlier", row_number.cast("long") - 1)

    def number_large_groups(listings: DataFrame) -> DataFrame:
        trade_date = F.col("trade_date")
        return with_preceding_aggregate(
            get_closes(listings),
            "earlier",
            F.sum,
            F.lit(1),
            group_cols,
            order_cols,
            trade_date,
        )

    numbered_closes = apply_by_group_size(
        dimension,
        group_cols,
        "symbol",
        number_small_groups,
        number_large_groups,
        _LISTING_COUNT_THRESHOLD,
    )
    point_no = F.coalesce("earlier", F.lit(0)) + 1
    return numbered_closes.select(
        *group_cols, point_no.alias("point_no"), *BAR_KEY, "close"
    )


def find_return_outliers(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find the daily returns strictly outside their company's box plot fences."""
    enriched_facts = join_dimension(facts, dimension, "company_name")
    returns = materialize(
        enriched_facts.select(*BAR_KEY, "company_name", "daily_return_pct")
    ).dropna()
    returns = returns.withColumn("ticks", ticks("daily_return_pct"))
    lower_fence, upper_fence = outlier_fences(F.col("q1"), F.col("q3"))
    fences = exact_quantiles(returns, ["company_name"], "ticks", QUARTILES).select(
        "company_name", lower_fence.alias("low"), upper_fence.alias("high")
    )
    is_low = F.col("ticks") < F.col("low")
    return (
        salted_join(returns, fences, "company_name", "symbol")
        .filter(is_low | (F.col("ticks") > F.col("high")))
        .select(
            *BAR_KEY,
            "company_name",
            "daily_return_pct",
            F.when(is_low, "low").otherwise("high").alias("side"),
            (
                F.when(is_low, F.col("low")).otherwise(F.col("high")) / TICKS_PER_UNIT
            ).alias("fence"),
        )
    )
