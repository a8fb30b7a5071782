"""Calendar operations on daily data: resampling, preset period returns and weekday forward fill."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import date_range
from marketframe.functions.decimals import percent_change
from marketframe.operators.facts import symbol_date_window
from marketframe.schemas import BAR_KEY, PRICE_COLUMNS


def resample_bars(
    facts: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars with no null prices to `week`, `month`, `quarter` or `year` bars."""
    period_starts = (
        F.struct(
            F.lit(period).alias("period_type"),
            F.trunc("trade_date", period).alias("period_start"),
        )
        for period in periods
    )
    return (
        facts.dropna(subset=PRICE_COLUMNS)
        .select("*", F.inline(F.array(*period_starts)))
        .groupBy("symbol", "period_type", "period_start")
        .agg(
            F.min_by("open", "trade_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "trade_date").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").cast("int").alias("trading_days"),
        )
    )


def compute_preset_period_returns(
    prices: DataFrame, dimension: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute one-month, three-month and year-to-date returns for each tracked symbol.

    Each endpoint uses the latest positive close on or before its date, with no staleness limit.
    """
    base_dates = {
        "1M": F.add_months(F.lit(as_of_date), -1),
        "3M": F.add_months(F.lit(as_of_date), -3),
        "YTD": F.lit(date(as_of_date.year - 1, 12, 31)),
    }

    def get_close_as_of(prefix: str, cutoff: Column) -> list[Column]:
        eligible_date = F.when(F.col("trade_date") <= cutoff, F.col("trade_date"))
        return [
            F.max(eligible_date).alias(f"{prefix}_date"),
            F.max_by("close", eligible_date).alias(f"{prefix}_close"),
        ]

    cutoffs = {**base_dates, "end": F.lit(as_of_date)}
    closes = (
        prices.filter(F.col("close") > 0)
        .groupBy("symbol")
        .agg(
            *(
                column
                for prefix, cutoff in cutoffs.items()
                for column in get_close_as_of(prefix, cutoff)
            )
        )
    )
    base_structs = (
        F.struct(
            F.lit(preset).alias("preset"),
            F.col(f"{preset}_date").alias("base_date"),
            F.col(f"{preset}_close").alias("base_close"),
        )
        for preset in base_dates
    )
    return (
        dimension.join(closes, "symbol", "left")
        .select("symbol", F.inline(F.array(*base_structs)), "end_date", "end_close")
        .withColumn(
            "return_pct", percent_change(F.col("end_close"), F.col("base_close"))
        )
    )


def forward_fill_closes(facts: DataFrame, end_date: Column | date) -> DataFrame:
    """Forward-fill each symbol's close over weekdays, up to and including `end_date`.

    Each close is exploded over the dates it covers, which avoids joining a calendar table.
    """
    calendar_date = F.col("calendar_date")
    return (
        facts.filter(F.col("close").isNotNull())
        .select(
            *BAR_KEY,
            "close",
            F.lead("trade_date").over(symbol_date_window()).alias("next_date"),
        )
        .withColumn("last_day", F.coalesce(F.date_sub("next_date", 1), F.lit(end_date)))
        .withColumn("calendar_date", F.explode(date_range("trade_date", "last_day")))
        .filter(F.weekday(calendar_date) < 5)
        .select(
            "symbol",
            calendar_date,
            "close",
            F.col("trade_date").alias("price_date"),
            (F.col("trade_date") < calendar_date).alias("is_filled"),
        )
    )
