"""Backtests and portfolio risk metrics. Prices are used as stored, without transaction costs."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketframe.functions.decimals import ticks
from marketframe.operators.facts import symbol_date_window, daily_returns
from marketframe.operators.keys import among
from marketframe.operators.skew import (
    salted_join,
    repartition_for_memory,
    estimate_task_count,
)
from marketframe.scratch import materialize

# Wide enough to hold the return between any two stored prices.
_WIDE_RETURN_TYPE = DecimalType(21, 4)

# Approximate upper bound on the number of basket member returns aggregated per task.
_RETURNS_PER_TASK = 1 << 20


def run_trend_backtest(facts: DataFrame) -> DataFrame:
    """Backtest holding each symbol while its close is above `ma_7`, compared with buy-and-hold.

    Only rows with a positive open and close are used. Signals execute at the next open to avoid
    look-ahead bias. The position is unchanged if `ma_7` is null or equals the close. A position
    still open at the end is sold at the last close. A growth factor of 1 is break-even.
    """
    entry_price = F.col("bought_at")
    exit_price = F.col("sold_at")
    first_open = F.min_by("open", "trade_date")
    last_close = F.max_by("close", "trade_date")
    return (
        _with_trades(facts.filter((F.col("open") > 0) & (F.col("close") > 0)))
        .groupBy("symbol")
        .agg(
            F.count(exit_price).alias("trades"),
            F.count_if(exit_price > entry_price).alias("winning_trades"),
            F.coalesce(
                F.product(_growth_factor(exit_price, entry_price)), F.lit(1.0)
            ).alias("rule_growth"),
            _growth_factor(last_close, first_open).alias("hold_growth"),
        )
    )


def compute_basket_risk(
    entries: DataFrame,
    prices: DataFrame,
    dimension: DataFrame,
    least_days: int = 60,
    days_per_bad_day: int = 20,
) -> DataFrame:
    """Compute volatility, historical VaR and expected shortfall for equal-weighted baskets.

    A basket is the set of distinct tracked symbols in `entries` that share a `file_id`. Its daily
    return is the mean of the available member returns. The tail is the worst 1 / `days_per_bad_day`
    of days, rounded up, and losses are reported as positive values. Baskets with fewer than
    `least_days` returns are excluded.

    Returns are aggregated by basket and date before `collect_list`, so the sort size is bounded by
    the number of dates regardless of basket size. The task count scales with the size of `prices`
    and with the number of members times the number of dates.
    """
    distinct_entries = materialize(
        entries.select("file_id", "symbol").dropna().distinct()
    )
    members = salted_join(
        distinct_entries, dimension.select("symbol"), "symbol", "file_id", "left_semi"
    )
    members = materialize(members)
    (num_days,) = prices.agg(F.count_distinct("trade_date")).first()
    num_tasks = max(
        math.ceil(members.count() * num_days / _RETURNS_PER_TASK),
        estimate_task_count(prices),
    )
    member_prices = repartition_for_memory(
        prices.filter(among(members, "symbol")), num_tasks, "symbol"
    )
    returns = salted_join(
        members, daily_returns(member_prices, _WIDE_RETURN_TYPE), "symbol", "file_id"
    )
    # A basket's members are spread across partitions, so map-side aggregation would save little.
    losses = (
        repartition_for_memory(returns, num_tasks, "file_id", "trade_date")
        .groupBy("file_id", "trade_date")
        .agg(((-F.sum("daily_return_pct")).cast("double") / F.count("*")).alias("loss"))
    )

    tail_days = F.ceil(F.col("return_days") / days_per_bad_day).cast("int")
    tail_loss = F.aggregate(
        F.slice("losses", 1, tail_days), F.lit(0.0), lambda acc, loss: acc + loss
    )
    risk_metrics = (
        repartition_for_memory(losses, num_tasks, "file_id")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("return_days"),
            F.stddev_samp("loss").alias("volatility_pct"),
            F.sort_array(F.collect_list("loss"), asc=False).alias("losses"),
        )
        .filter(F.col("return_days") >= least_days)
        .withColumn("value_at_risk_pct", F.element_at("losses", tail_days))
        .withColumn("expected_shortfall_pct", tail_loss / tail_days)
        .drop("losses")
    )
    return (
        members.groupBy("file_id")
        .agg(F.count("*").alias("member_count"))
        .join(risk_metrics, "file_id")
    )


def _with_trades(bars: DataFrame) -> DataFrame:
    """Add `bought_at` (latest entry price) and `sold_at` (exit price on a position's last day)."""
    close = F.col("close")
    in_position = F.col("holding")
    signal = F.when(close != F.col("ma_7"), close > F.col("ma_7"))
    preceding_window, cumulative_window = (
        symbol_date_window().rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, 0)
    )
    last_signal = F.last(signal, ignorenulls=True).over(preceding_window)

    entry_price = F.when(
        in_position & ~F.lag(in_position, default=False).over(symbol_date_window()),
        F.col("open"),
    )
    is_last_day = in_position & ~F.lead(in_position, default=False).over(
        symbol_date_window()
    )
    return bars.withColumn(
        "holding", F.coalesce(last_signal, F.lit(False))
    ).withColumns(
        {
            "bought_at": F.last(entry_price, ignorenulls=True).over(cumulative_window),
            "sold_at": F.when(
                is_last_day,
                F.coalesce(F.lead("open").over(symbol_date_window()), close),
            ),
        }
    )


def _growth_factor(new: Column, old: Column) -> Column:
    return ticks(new) / ticks(old)
