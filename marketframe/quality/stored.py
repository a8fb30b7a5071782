"""Symbol-level and row-level audits of stored prices."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.bars import any_price, is_storable_price, to_price
from marketframe.functions.dates import date_range, utc_date
from marketframe.functions.decimals import ticks
from marketframe.functions.text import true_condition_names
from marketframe.operators.facts import symbol_date_window, join_dimension
from marketframe.operators.skew import salted_join
from marketframe.quality.checks import days_since_latest, inverted_rows, null_price_rows
from marketframe.schemas import BAR_KEY
from marketframe.scratch import materialize
from marketframe.settings import RunSettings
from marketframe.sources.price_sources import with_trade_date


def unmatched_symbols(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find symbols only in the dimension (`no_prices`) or only in the prices (`not_tracked`)."""
    symbol_stats = prices.groupBy("symbol").agg(
        F.count("*").alias("stored_rows"), F.max("trade_date").alias("latest_date")
    )
    problem = F.when(F.col("stored_rows").isNull(), "no_prices").when(
        F.col("company_name").isNull(), "not_tracked"
    )
    return (
        dimension.join(symbol_stats, "symbol", "full")
        .select(
            "symbol",
            problem.alias("problem"),
            "company_name",
            "stored_rows",
            "latest_date",
        )
        .dropna(subset="problem")
        .fillna({"stored_rows": 0})
    )


def health_per_symbol(
    prices: DataFrame, dimension: DataFrame, run: RunSettings
) -> DataFrame:
    """Check each tracked symbol, since one fresh symbol masks stale ones in a table-level check."""
    symbol_stats = prices.groupBy("symbol").agg(
        F.count("*").alias("row_count"),
        F.max("trade_date").alias("latest_date"),
        days_since_latest(run.run_date).alias("age_days"),
        null_price_rows().alias("null_price_rows"),
        inverted_rows().alias("inverted_rows"),
    )
    is_fresh = (F.col("row_count") > 0) & (F.col("age_days") <= run.freshness_days)
    return (
        dimension.select("symbol")
        .join(symbol_stats, "symbol", "left")
        .fillna(0, ["row_count", "null_price_rows", "inverted_rows"])
        .withColumn(
            "healthy",
            is_fresh & (F.col("null_price_rows") + F.col("inverted_rows") == 0),
        )
    )


def health_over_time(
    prices: DataFrame, dimension: DataFrame, run: RunSettings
) -> DataFrame:
    """Return daily totals of ingested, stale and invalid data per exchange, up to the run date.

    This shows when a problem began. To avoid a row per symbol per day, each symbol emits deltas
    only on the days it is ingested or becomes stale, and running sums rebuild the daily state.
    """
    day = F.col("day")
    window = Window.partitionBy("symbol").orderBy("day")
    stale_from = F.date_add(
        F.max(F.max("trade_date")).over(window), run.freshness_days + 1
    )
    daily_loads = (
        join_dimension(prices, dimension, "exchange")
        .withColumn("day", utc_date("ingested_at"))
        .groupBy("symbol", "exchange", day)
        .agg(
            F.count("*").alias("row_count"),
            null_price_rows().alias("null_price_rows"),
            inverted_rows().alias("inverted_rows"),
            (F.row_number().over(window) == 1).cast("int").alias("symbols"),
            F.greatest(day, stale_from).alias("stale_from"),
            F.coalesce(F.lead(day).over(window), F.lit(date.max)).alias("next_landing"),
        )
    )
    count_cols = ["symbols", "row_count", "null_price_rows", "inverted_rows"]
    becomes_stale = F.col("stale_from") < F.col("next_landing")

    def build_delta(event_date: Column, stale_delta: int) -> Column:
        counts = (
            F.lit(0).alias(name) if stale_delta else F.col(name) for name in count_cols
        )
        return F.struct(
            event_date.alias("day"), F.lit(stale_delta).alias("stale_symbols"), *counts
        )

    deltas = F.array(
        build_delta(day, 0),
        build_delta(F.when(becomes_stale, F.col("stale_from")), 1),
        build_delta(F.when(becomes_stale, F.col("next_landing")), -1),
    )
    return _daily_totals(daily_loads.select("exchange", F.inline(deltas)), run.run_date)


def with_rule_violations(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add a `reasons` column listing the rules each bar violates (empty for valid bars)."""
    high = F.col("high")
    low = F.col("low")
    volume = F.col("volume")
    reasons = true_condition_names(
        untracked_symbol=F.col("_tracked").isNull(),
        null_price=any_price(F.isnull),
        non_positive_price=any_price(lambda price: price <= 0),
        high_below_low=high < low,
        outside_range=(low <= high)
        & ((F.least("open", "close") < low) | (F.greatest("open", "close") > high)),
        bad_volume=volume.isNull() | (volume < 0),
    )
    tracked = dimension.select("symbol", F.lit(True).alias("_tracked"))
    return prices.join(tracked, "symbol", "left").select(
        *prices.columns, reasons.alias("reasons")
    )


def missed_sessions(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find the ranges of consecutive trading sessions missing after each symbol's first row.

    A session is any date on which a symbol of that exchange has a row, so no holiday calendar is
    needed. Gaps are computed from their boundary rows, without enumerating the dates in between.
    """
    bars = join_dimension(prices.select(*BAR_KEY), dimension, "exchange")
    calendar_window = Window.partitionBy("exchange").orderBy("trade_date")
    exchange_window = Window.partitionBy("exchange")
    sessions = materialize(
        bars.select("exchange", "trade_date")
        .distinct()
        .select(
            "*",
            F.row_number().over(calendar_window).alias("session_no"),
            F.lag("trade_date").over(calendar_window).alias("previous_session"),
            F.lead("trade_date").over(calendar_window).alias("next_session"),
            F.max("trade_date").over(exchange_window).alias("last_session"),
            F.count("*").over(exchange_window).alias("session_count"),
        )
    )
    gap_ends = sessions.select(
        "exchange",
        F.col("trade_date").alias("resumed_on"),
        F.col("previous_session").alias("gap_end"),
        (F.col("session_no") - 1).alias("gap_end_no"),
    )
    resumed_on = F.col("resumed_on")
    next_session = F.col("next_session")
    candidate_gaps = bars.withColumn(
        "resumed_on", F.lead("trade_date").over(symbol_date_window())
    ).filter(~resumed_on.eqNullSafe(F.date_add("trade_date", 1)))
    gaps = salted_join(
        candidate_gaps, sessions, ["exchange", "trade_date"], "symbol"
    ).filter(next_session.isNotNull() & ~resumed_on.eqNullSafe(next_session))
    return salted_join(
        gaps, gap_ends, ["exchange", "resumed_on"], "symbol", "left"
    ).select(
        "symbol",
        next_session.alias("first_missing"),
        F.coalesce("gap_end", "last_session").alias("last_missing"),
        "exchange",
        (F.coalesce("gap_end_no", "session_count") - F.col("session_no")).alias(
            "sessions_missed"
        ),
        resumed_on.isNull().alias("ongoing"),
    )


def restated_closes(prices: DataFrame, feed: DataFrame) -> DataFrame:
    """Summarize, per symbol, the stored closes that differ from the vendor's latest for that date.

    The vendor adjusts its history after a split or dividend, while stored rows are immutable.
    `median_ratio` (vendor close / stored close) is the adjustment factor.
    """
    latest_closes = (
        with_trade_date(feed)
        .filter(is_storable_price(F.col("close")))
        .groupBy(*BAR_KEY)
        .agg(to_price(F.max_by("close", "bar_id")).alias("vendor_close"))
    )
    is_restated = F.col("vendor_close") != F.col("close")
    ratio = ticks("vendor_close") / ticks("close")
    restated_date = F.when(is_restated, F.col("trade_date"))
    return (
        prices.filter(F.col("close") > 0)
        .join(latest_closes, BAR_KEY)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("compared_days"),
            F.count_if(is_restated).alias("restated_days"),
            F.min(restated_date).alias("first_restated"),
            F.max(restated_date).alias("last_restated"),
            F.median(F.when(is_restated, ratio)).alias("median_ratio"),
        )
    )


def _daily_totals(deltas: DataFrame, end_date: date) -> DataFrame:
    """Compute running sums of `deltas` per exchange, forward-filled daily through `end_date`."""
    count_cols = [name for name in deltas.columns if name not in ("exchange", "day")]
    window = Window.partitionBy("exchange").orderBy("day")
    valid_to = F.coalesce(F.date_sub(F.lead("day").over(window), 1), F.lit(end_date))
    return (
        deltas.filter(F.col("day") <= end_date)
        .groupBy("exchange", "day")
        .agg(
            valid_to.alias("until"),
            *(F.sum(F.sum(n)).over(window).alias(n) for n in count_cols)
        )
        .select(
            "exchange", F.explode(date_range("day", "until")).alias("day"), *count_cols
        )
    )
