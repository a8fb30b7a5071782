"""The fact table: stored bars of tracked symbols, with daily return and moving average."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketframe.functions.decimals import from_ticks, rounded_percent_change, ticks
from marketframe.operators.keys import among
from marketframe.schemas import BAR_COLUMNS, BAR_KEY, METRIC_COLUMNS, PRICE, RETURN
from marketframe.scratch import materialize

MOVING_AVERAGE_ROWS = 7

# Enough calendar days to cover six trading days in most cases, allowing for holidays.
_LOOKBACK_DAYS = 21

# Return statistics don't persist returns, so they allow values that would overflow the fact table.
WIDE_RETURN_TYPE = DecimalType(18, 4)


def symbol_date_window() -> WindowSpec:
    """Return a per-symbol window ordered by date. One row per day bounds the partition size."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def tracked_prices(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Filter prices to the symbols present in the dimension."""
    return prices.join(dimension, "symbol", "left_semi")


def join_dimension(
    df: DataFrame, dimension: DataFrame, *dimension_cols: str
) -> DataFrame:
    """Inner join the dimension on `symbol`, adding the given dimension columns."""
    return df.join(dimension.select("symbol", *dimension_cols), "symbol")


def date_bounds(prices: DataFrame, dimension: DataFrame) -> Column:
    """Return the date range of the tracked prices (`d_min`, `d_max`) as a scalar subquery."""
    date_ranges = prices.groupBy("symbol").agg(
        F.min("trade_date").alias("first"), F.max("trade_date").alias("last")
    )
    bounds = F.struct(F.min("first").alias("d_min"), F.max("last").alias("d_max"))
    return tracked_prices(date_ranges, dimension).agg(bounds).scalar()


def with_metrics(prices: DataFrame, return_type: DecimalType = RETURN) -> DataFrame:
    """Add `daily_return_pct` and `ma_7` in one pass over each symbol's rows.

    Both use row-based windows, so holidays leave no gaps. The average ignores null closes and is
    null until the symbol has seven rows. Apply date filters after this function, never before.
    """
    # Summing seven prices in ticks is exact in floating point, and much faster than in decimal.
    mean_ticks = F.avg(ticks("close")).over(
        symbol_date_window().rowsBetween(1 - MOVING_AVERAGE_ROWS, 0)
    )
    windowed = prices.select(
        "*",
        F.lag("close").over(symbol_date_window()).alias("_previous"),
        F.when(
            F.row_number().over(symbol_date_window()) >= MOVING_AVERAGE_ROWS, mean_ticks
        ).alias("_mean"),
    )
    daily_return = rounded_percent_change(
        F.col("close"), F.col("_previous"), return_type
    )
    moving_avg = from_ticks(F.col("_mean"), PRICE)
    return windowed.select(
        *prices.columns,
        daily_return.alias("daily_return_pct"),
        moving_avg.alias("ma_7")
    )


def daily_facts(
    prices: DataFrame, dimension: DataFrame, return_type: DecimalType = RETURN
) -> DataFrame:
    """Build the full fact table. The join and the window share one shuffle on `symbol`."""
    return with_metrics(
        tracked_prices(prices.select(*BAR_COLUMNS), dimension), return_type
    )


def daily_returns(
    prices: DataFrame, return_type: DecimalType = WIDE_RETURN_TYPE
) -> DataFrame:
    """Compute `daily_return_pct` by `symbol` and `trade_date`, omitting undefined returns."""
    close = F.col("close")
    prev_close = F.col("_previous")
    daily_return = rounded_percent_change(close, prev_close, return_type)
    return (
        prices.withColumn("_previous", F.lag(close).over(symbol_date_window()))
        .filter(close.isNotNull() & (prev_close != 0))
        .select(*BAR_KEY, daily_return.alias("daily_return_pct"))
    )


def fact_changes(facts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the fact rows that `bars` insert (`is_new`) or update, with their new values.

    `bars` has one row per key and all fact table columns except the metrics. A bar that arrives
    late or replaces a stored one also affects the metrics of the next six rows.
    """
    values = F.struct(
        *(name for name in bars.columns if name not in BAR_KEY), *METRIC_COLUMNS
    )
    affected_symbols = materialize(
        bars.groupBy("symbol").agg(F.min("trade_date").alias("_earliest"))
    )
    facts = facts.filter(among(affected_symbols, "symbol"))
    stored = _read_lookback_rows(facts, affected_symbols).select(
        *bars.columns, values.alias("_stored")
    )

    # An incoming bar sorts just before the stored row it replaces. Capture that row's values for
    # change detection, then drop it.
    trade_date = F.col("trade_date")
    window = Window.partitionBy("symbol").orderBy(trade_date, F.isnotnull("_stored"))
    old_values = F.when(
        F.lead(trade_date).over(window) == trade_date, F.lead("_stored").over(window)
    )
    merged = (
        stored.unionByName(bars, allowMissingColumns=True)
        .select(
            "*",
            F.coalesce("_stored", old_values).alias("_before"),
            trade_date.eqNullSafe(F.lag(trade_date).over(window)).alias("_is_replaced"),
        )
        .filter(~F.col("_is_replaced"))
    )
    incoming_flag = F.when(F.col("_stored").isNull(), 1)
    is_affected = (
        F.count(incoming_flag).over(
            symbol_date_window().rowsBetween(1 - MOVING_AVERAGE_ROWS, 0)
        )
        > 0
    )
    return (
        with_metrics(merged.withColumn("_disturbed", is_affected))
        .filter(F.col("_disturbed") & ~F.col("_before").eqNullSafe(values))
        .select(
            *bars.columns, *METRIC_COLUMNS, F.col("_before").isNull().alias("is_new")
        )
    )


def _read_lookback_rows(facts: DataFrame, affected_symbols: DataFrame) -> DataFrame:
    """Read each symbol's facts from at least six rows before `_earliest`, or its full history.

    Nearly every symbol gets a bar every day, so reading the full history of all affected symbols
    would sort the whole table. A recent lookback window covers most symbols, and only the rest
    need older rows. The cutoff date affects performance, never the result.
    """
    median_start = affected_symbols.agg(
        F.percentile_approx("_earliest", 0.5, 100)
    ).first()[0]
    is_recent = F.col("trade_date") >= F.date_sub(F.lit(median_start), _LOOKBACK_DAYS)
    sixth_date = F.get(
        F.sort_array(F.collect_list("trade_date")), MOVING_AVERAGE_ROWS - 2
    )
    coverage = facts.filter(is_recent).groupBy("symbol").agg(sixth_date.alias("_sixth"))
    is_covered = F.coalesce(F.col("_sixth") < F.col("_earliest"), F.lit(False))
    uncovered_symbols = materialize(
        affected_symbols.join(coverage, "symbol", "left").filter(~is_covered)
    )
    recent = facts.filter(is_recent).join(affected_symbols, "symbol", "left_semi")
    older = facts.filter(~is_recent & among(uncovered_symbols, "symbol"))
    return recent.unionByName(older.join(uncovered_symbols, "symbol", "left_semi"))
