"""Audits of source deliveries, which can be heavily skewed by symbol."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.bars import is_complete, nan_prices_to_null
from marketframe.functions.dates import MICROS_PER_SECOND
from marketframe.operators.ingestion import accepted_bars, rejected_batches
from marketframe.operators.keys import span_of
from marketframe.operators.quantiles import exact_quantiles
from marketframe.operators.skew import ROWS_PER_TASK, apply_by_group_size, salted_join
from marketframe.schemas import BAR_COLUMNS, BAR_KEY
from marketframe.scratch import materialize
from marketframe.sources.price_sources import with_trade_date


def repeated_keys(batches: DataFrame) -> DataFrame:
    """Return the (symbol, trade date) keys that were delivered more than once.

    `deliveries < row_count` indicates redelivered rows; `versions > 1`, conflicting values.
    """
    versions = (
        batches.withColumns(nan_prices_to_null())
        .groupBy(*BAR_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("row_id").alias("deliveries"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    key_counts = versions.groupBy(*BAR_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("versions"),
        F.min("first_row_id").alias("first_row_id"),
    )
    return key_counts.filter(F.col("row_count") > 1)


def batch_outcomes(batches: DataFrame, prices: DataFrame) -> DataFrame:
    """Dry-run a load, classifying each batch as `rejected`, `accepted` or `redundant` (no-op)."""
    rejected = materialize(rejected_batches(batches))
    new_row_counts = (
        accepted_bars(batches, rejected)
        .join(prices.filter(span_of(batches, "trade_date")), BAR_KEY, "left_anti")
        .groupBy("batch_id")
        .agg(F.count("*").alias("new_rows"))
    )
    status = (
        F.when(F.col("reasons").isNotNull(), "rejected")
        .when(F.col("new_rows") > 0, "accepted")
        .otherwise("redundant")
    )
    return (
        batches.groupBy("batch_id")
        .agg(F.min("source_name").alias("source_name"), F.count("*").alias("row_count"))
        .join(new_row_counts, "batch_id", "left")
        .join(rejected, "batch_id", "left")
        .withColumns({"reasons": F.array_join("reasons", ","), "status": status})
        .fillna({"new_rows": 0})
    )


def delivery_statistics(feed: DataFrame, task_limit: int = ROWS_PER_TASK) -> DataFrame:
    """Compute duplicate, completeness, revision and latency metrics for each symbol's deliveries.

    A bar is backdated if it arrived after a bar with a later date for the same symbol. Symbols with
    more than `task_limit` bars are never sorted in a single task.
    """
    bars = materialize(
        with_trade_date(feed)
        .groupBy(
            "bar_id",
            *BAR_KEY,
            F.when(is_complete(), F.col("close")).alias("complete_close"),
            (F.unix_micros("received_at") - F.unix_micros("bar_time")).alias("delay"),
        )
        .agg(F.count("*").alias("copies"))
    )
    counts = apply_by_group_size(
        bars, ["symbol"], "bar_id", _small_group_counts, _large_group_counts, task_limit
    )
    medians = exact_quantiles(
        bars, ["symbol"], "delay", {"micros": 0.5}, task_limit
    ).select(
        "symbol", (F.col("micros") / MICROS_PER_SECOND).alias("median_delay_seconds")
    )
    return counts.join(medians, "symbol")


def _small_group_counts(bars: DataFrame) -> DataFrame:
    running_max_date = F.max("trade_date").over(
        Window.partitionBy("symbol").orderBy("bar_id")
    )
    return _aggregate_delivery_counts(
        bars.withColumn("backdated", F.col("trade_date") < running_max_date)
    )


def _large_group_counts(bars: DataFrame) -> DataFrame:
    """Compute delivery counts for skewed symbols.

    Only the first delivery of each date is sorted, which is enough to identify backdated bars.
    """
    later_dates = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    min_later_id = F.min(F.min("bar_id")).over(
        later_dates.rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoff_ids = bars.groupBy(*BAR_KEY).agg(min_later_id.alias("overtaken_by"))
    joined = salted_join(bars, cutoff_ids, BAR_KEY, "bar_id")
    return _aggregate_delivery_counts(
        joined.withColumn("backdated", F.col("bar_id") > F.col("overtaken_by"))
    )


def _aggregate_delivery_counts(bars: DataFrame) -> DataFrame:
    close = F.col("complete_close")
    daily_counts = bars.groupBy(*BAR_KEY).agg(
        F.count("*").alias("deliveries"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(close.isNull()).alias("incomplete_bars"),
        (F.count(close) > 0).cast("int").alias("dates_covered"),
        F.when(F.min(close) < F.max(close), 1).otherwise(0).alias("dates_revised"),
        F.count_if("backdated").alias("backdated_bars"),
    )
    sums = (
        F.sum(name).alias(name) for name in daily_counts.columns if name not in BAR_KEY
    )
    return daily_counts.groupBy("symbol").agg(*sums)
