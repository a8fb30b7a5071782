"""Split and dividend adjustments. The vendor adjusts its prices, but stored rows never update."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import utc_date
from marketframe.functions.series import collect_history
from marketframe.operators.facts import symbol_date_window
from marketframe.schemas import BAR_KEY, PRICE_COLUMNS
from marketframe.sources.price_sources import with_trade_date


def adjust_for_splits(prices: DataFrame, feed: DataFrame) -> DataFrame:
    """Adjust stored prices for splits that occurred after both their trade and ingestion dates."""
    return (
        _with_corporate_actions(prices, feed, splits="split_ratio")
        .withColumn("split_factor", _cumulative_split_factor(F.col("known_until")))
        .select(
            *BAR_KEY,
            "split_factor",
            *(
                F.try_divide(name, "split_factor").alias(f"adj_{name}")
                for name in PRICE_COLUMNS
            ),
        )
    )


def compute_total_returns(prices: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the total return and unadjusted price return between consecutive positive closes.

    For the total return, both closes are split-adjusted to the current share basis. A dividend
    reflected only in the later close is added back. One reflected only in the earlier close,
    because that row arrived late, is subtracted.
    """

    def accumulate_dividend(acc: Column, dividend: Column) -> Column:
        dividend_date = dividend["trade_date"]
        in_current, in_previous = (
            dividend_date <= F.col(name) for name in ("known_until", "known_before")
        )
        amount = F.try_divide(
            dividend["value"], _cumulative_split_factor(dividend_date)
        )
        return acc + amount * (in_current.cast("int") - in_previous.cast("int"))

    def compute_return_pct(current: Column, previous: Column) -> Column:
        return (F.try_divide(current, previous) - 1) * 100

    close = F.col("close").cast("double")
    dividend_adjustment = F.coalesce(
        F.aggregate("dividends", F.lit(0.0), accumulate_dividend), F.lit(0.0)
    )
    return (
        _with_corporate_actions(
            prices.filter(close > 0), feed, splits="split_ratio", dividends="dividend"
        )
        .withColumn(
            "restated",
            F.try_divide(close, _cumulative_split_factor(F.col("known_until"))),
        )
        .select(
            "*",
            F.lag(close).over(symbol_date_window()).alias("close_before"),
            F.lag("restated").over(symbol_date_window()).alias("restated_before"),
            F.lag("known_until").over(symbol_date_window()).alias("known_before"),
        )
        .dropna(subset="close_before")
        .select(
            *BAR_KEY,
            compute_return_pct(close, F.col("close_before")).alias("price_return_pct"),
            compute_return_pct(
                F.col("restated") + dividend_adjustment, F.col("restated_before")
            ).alias("total_return_pct"),
        )
    )


def _with_corporate_actions(
    prices: DataFrame, feed: DataFrame, **action_columns: str
) -> DataFrame:
    """Add `known_until` and a per-symbol array of corporate actions for each given feed column.

    An action is the latest finite, positive value delivered for a symbol and date. A stored row
    reflects actions up to `known_until`, the later of its trade date and its ingestion date.
    """
    for output_name, feed_column in action_columns.items():
        value = F.col(feed_column)
        actions = (
            with_trade_date(feed.filter((value > 0) & (value < float("inf"))))
            .groupBy(*BAR_KEY)
            .agg(F.max_by(value, "bar_id").alias("value"))
            .groupBy("symbol")
            .agg(collect_history("value").alias(output_name))
        )
        prices = prices.join(actions, "symbol", "left")
    return prices.withColumn(
        "known_until", F.greatest("trade_date", utc_date("ingested_at"))
    )


def _cumulative_split_factor(after_date: Column) -> Column:
    """Return the product of all split ratios after `after_date`, or 1 if there are none."""

    def accumulate_split(acc: Column, split: Column) -> Column:
        return F.when(split["trade_date"] > after_date, acc * split["value"]).otherwise(
            acc
        )

    return F.coalesce(F.aggregate("splits", F.lit(1.0), accumulate_split), F.lit(1.0))
