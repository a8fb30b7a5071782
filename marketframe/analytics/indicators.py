"""Technical indicators. Each shuffles once on `symbol`; the number of dates bounds group size."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import period_index
from marketframe.functions.decimals import percent_change, ticks
from marketframe.functions.series import collect_history, smooth_exponentially
from marketframe.operators.facts import symbol_date_window
from marketframe.operators.keys import first_per_key
from marketframe.operators.skew import repartition_for_memory, estimate_task_count
from marketframe.schemas import BAR_KEY

TRADING_DAYS_PER_YEAR = 252


def find_ma_crossovers(facts: DataFrame) -> DataFrame:
    """Return rows where the close crosses `ma_7`. A close equal to `ma_7` is not a crossover."""
    direction = F.when(F.col("close") > F.col("ma_7"), "up").otherwise("down")
    return (
        facts.filter(F.col("close") != F.col("ma_7"))
        .withColumn("direction", direction)
        .withColumn("before", F.lag("direction").over(symbol_date_window()))
        .filter(F.col("direction") != F.col("before"))
        .select(*BAR_KEY, "direction", "close", "ma_7")
    )


def compute_rolling_volatility(returns: DataFrame, rows: int = 20) -> DataFrame:
    """Add the annualised rolling sample standard deviation of each symbol's non-null returns."""
    daily_return = F.col("daily_return_pct").cast("double")
    stddev = F.stddev_samp(daily_return).over(
        symbol_date_window().rowsBetween(1 - rows, 0)
    )
    has_full_window = F.row_number().over(symbol_date_window()) >= rows
    volatility = F.when(has_full_window, stddev * math.sqrt(TRADING_DAYS_PER_YEAR))
    return returns.withColumn("volatility_pct", volatility)


def compute_rolling_extremes(facts: DataFrame, days: int = 364) -> DataFrame:
    """Compute the rolling high and low over a lookback of `days`, flagging new highs and lows.

    Spark recomputes a sliding frame for every row, scanning a year of data each time. To avoid
    this, dates are split into blocks of `days`. A row's lookback is then a prefix of its own block
    plus the previous block's suffix from the same offset, both of which are running aggregates.
    """
    epoch_day = F.unix_date("trade_date")
    block = F.col("block")

    def build_partial_extremes(
        agg_func: Callable[[Column], Column], price: Column
    ) -> list[Column]:
        block_window = Window.partitionBy("symbol", block).orderBy("offset")
        partials = [
            agg_func(price).over(
                block_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        ]
        # Adjacent blocks can be paired in two ways; one of them pairs a block with its predecessor.
        for shift in (0, 1):
            is_earlier_block = F.pmod(block + shift, F.lit(2)) == 0
            suffix_window = Window.partitionBy("symbol", f"pair_{shift}").orderBy(
                F.desc("offset")
            )
            partials.append(
                F.when(
                    ~is_earlier_block,
                    agg_func(F.when(is_earlier_block, price)).over(suffix_window),
                )
            )
        return partials

    high, low = F.col("high"), F.col("low")
    prior_extremes = {
        "high_before": F.greatest(*build_partial_extremes(F.max, high)),
        "low_before": F.least(*build_partial_extremes(F.min, low)),
    }
    return (
        repartition_for_memory(facts, estimate_task_count(facts), "symbol")
        .withColumns(
            {
                "block": period_index(epoch_day, days),
                "offset": F.pmod(epoch_day, F.lit(days)),
            }
        )
        .withColumns(
            {f"pair_{shift}": period_index(block + shift, 2) for shift in (0, 1)}
        )
        .withColumns(prior_extremes)
        .select(
            *BAR_KEY,
            F.greatest(high, "high_before").alias("year_high"),
            F.least(low, "low_before").alias("year_low"),
            F.coalesce(high > F.col("high_before"), F.lit(False)).alias("new_high"),
            F.coalesce(low < F.col("low_before"), F.lit(False)).alias("new_low"),
        )
    )


def compute_max_drawdowns(facts: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date, breaking ties by earliest peak.

    Each close at the running peak starts a drawdown episode and marks the previous one's recovery.
    """
    cumulative_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
    date_at_peak = F.when(F.col("close") == F.col("peak"), F.col("trade_date"))
    next_peak_date = F.lead("peak_date").over(
        Window.partitionBy("symbol").orderBy("peak_date")
    )
    drawdowns = (
        facts.filter(F.col("close") > 0)
        .withColumn("peak", F.max("close").over(cumulative_window))
        .withColumn("peak_date", F.max(date_at_peak).over(cumulative_window))
        .groupBy("symbol", "peak_date")
        .agg(
            F.max("close").alias("peak"),
            F.min(F.struct("close", "trade_date")).alias("trough"),
        )
        .select(
            "symbol",
            F.abs(percent_change(F.col("trough.close"), F.col("peak"))).alias(
                "drawdown_pct"
            ),
            "peak_date",
            F.col("trough.trade_date").alias("trough_date"),
            next_peak_date.alias("recovery_date"),
        )
    )
    max_drawdowns = first_per_key(
        drawdowns, ["symbol"], F.struct(-F.col("drawdown_pct"), "peak_date")
    )
    has_drawdown = F.col("drawdown_pct") > 0
    date_columns = ["peak_date", "trough_date", "recovery_date"]
    return max_drawdowns.withColumns(
        {name: F.when(has_drawdown, F.col(name)) for name in date_columns}
    )


def find_volume_spikes(
    facts: DataFrame, rows: int = 20, min_ratio: int = 3
) -> DataFrame:
    """Return days with at least `min_ratio` times the median of the preceding positive volumes."""
    decimal_type = "decimal(20,0)"
    volume = F.col("volume").cast(decimal_type)
    sorted_volumes = F.sort_array("earlier")
    twice_median = F.get(sorted_volumes, (rows - 1) // 2).cast(decimal_type) + F.get(
        sorted_volumes, rows // 2
    )
    median = twice_median.cast("double") / 2
    # This cheap pre-filter rejects most rows, so their arrays are never sorted.
    is_candidate = (F.size("earlier") == rows) & (
        volume >= F.array_min("earlier").cast(decimal_type) * min_ratio
    )
    return (
        facts.filter(F.col("volume") > 0)
        .select(*BAR_KEY, "volume")
        .withColumn(
            "earlier",
            F.collect_list("volume").over(symbol_date_window().rowsBetween(-rows, -1)),
        )
        .filter(is_candidate & (volume * 2 >= twice_median * min_ratio))
        .withColumns({"usual_volume": median, "volume_ratio": volume / median})
        .drop("earlier")
    )


def compute_ema(facts: DataFrame, spans: tuple[int, ...] = (12, 26)) -> DataFrame:
    """Compute `ema_<span>` for each span over each symbol's full history of non-null closes."""
    ema_columns = {
        f"ema_{span}": smooth_exponentially(F.col("rows.close"), 2 / (span + 1))
        for span in spans
    }
    return (
        facts.filter(F.col("close").isNotNull())
        .groupBy("symbol")
        .agg(collect_history("close").alias("rows"))
        .withColumns(ema_columns)
        .select("symbol", F.inline(F.arrays_zip("rows", *ema_columns)))
        .select("symbol", "rows.*", *ema_columns)
    )


def compute_rsi(facts: DataFrame, changes: int = 14) -> DataFrame:
    """Compute Wilder's RSI as `rsi_<changes>`, using 50 when there are no gains or losses."""
    change = F.col("change")
    moves = {
        "gain": F.greatest(change, F.lit(0)),
        "loss": F.greatest(-change, F.lit(0)),
    }

    def seed_with_mean(move: Column) -> Column:
        running_mean = F.avg(move).over(
            symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.when(F.col("change_no") == changes, running_mean).otherwise(move)

    gain_fraction = F.coalesce(
        F.try_divide("gain", F.col("gain") + F.col("loss")), F.lit(0.5)
    )
    return (
        facts.filter(F.col("close").isNotNull())
        .select(
            *BAR_KEY,
            ticks(F.col("close") - F.lag("close").over(symbol_date_window())).alias(
                "change"
            ),
            (F.row_number().over(symbol_date_window()) - 1).alias("change_no"),
        )
        .filter(F.col("change_no") > 0)
        .withColumns({name: seed_with_mean(move) for name, move in moves.items()})
        .filter(F.col("change_no") >= changes)
        .groupBy("symbol")
        .agg(collect_history(*moves).alias("rows"))
        .withColumns(
            {
                name: smooth_exponentially(F.col("rows")[name], 1 / changes)
                for name in moves
            }
        )
        .select("symbol", F.inline(F.arrays_zip("rows", *moves)))
        .select(
            "symbol", "rows.trade_date", (gain_fraction * 100).alias(f"rsi_{changes}")
        )
    )
