"""Incremental ingestion for all symbols: fetch planning, validation and deduplication.

Sources return *deliveries*: the seven bar columns, a `delivery_no` giving the arrival order, and a
`defect` that is null unless the bar can't be stored.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions import bars
from marketframe.functions.text import true_condition_names
from marketframe.operators.keys import first_per_key
from marketframe.operators.skew import salted_join
from marketframe.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES, PRICE_COLUMNS
from marketframe.settings import RunSettings


def missing_ranges(
    symbols: DataFrame, prices: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build the fetch plan: each symbol's `start_date` and inclusive `end_date`.

    The range starts after the symbol's `latest_date` in `prices`, or at the backfill start if it
    has none. The landing table is the only state, so there is no separate checkpoint to get out of
    sync. A symbol that is already up to date is marked `skipped`.
    """
    latest_dates = prices.groupBy("symbol").agg(
        F.max("trade_date").alias("latest_date")
    )
    backfill_start = F.lit(settings.run_date - timedelta(days=settings.backfill_days))
    return (
        symbols.join(latest_dates, "symbol", "left")
        .withColumn(
            "start_date", F.coalesce(F.date_add("latest_date", 1), backfill_start)
        )
        .withColumn("end_date", F.lit(settings.run_date))
        .withColumn("skipped", F.col("start_date") > F.col("end_date"))
    )


def with_request_bounds(plan: DataFrame) -> DataFrame:
    """Add the vendor request range as ISO date strings with an exclusive end; null if skipped."""
    should_fetch = ~F.col("skipped")
    return plan.withColumns(
        {
            "request_start": F.when(should_fetch, F.col("start_date").cast("string")),
            "request_end": F.when(
                should_fetch, F.date_add("end_date", 1).cast("string")
            ),
        }
    )


def as_deliveries(raw_bars: DataFrame, delivery_no_col: str) -> DataFrame:
    """Convert raw bars (float prices, float or integer volume) to the delivery schema."""
    return raw_bars.select(
        *BAR_KEY,
        *PRICE_COLUMNS,
        bars.to_volume(F.col("volume")).alias("volume"),
        F.col(delivery_no_col).cast("long").alias("delivery_no"),
        bars.defect().alias("defect"),
    )


def filter_to_plan(deliveries: DataFrame, plan: DataFrame) -> DataFrame:
    """Filter deliveries to the planned ranges. Null dates are kept so that their symbol fails."""
    trade_date = F.col("trade_date")
    range_filter = F.coalesce(
        trade_date.between(F.col("start_date"), F.col("end_date")), F.lit(True)
    )
    ranges = plan.select("symbol", "start_date", "end_date")
    return salted_join(
        deliveries, ranges, "symbol", "delivery_no", "left_semi", range_filter
    )


def deduplicate_bars(raw_bars: DataFrame, delivery_no_col: str) -> DataFrame:
    """Keep the first delivery for each symbol and date, cast to the storage types."""
    return first_per_key(raw_bars, BAR_KEY, delivery_no_col).withColumns(
        bars.cast_to_storage_types()
    )


def symbol_outcomes(plan: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per planned symbol: `skipped`, `failed`, `empty`, or `loaded` with its `bars`.

    The first complete delivery for each date is kept, and partial ones are dropped. Any defect
    fails the whole symbol: loading its other dates would advance its high-water mark past the
    invalid bar, which would then never be refetched.
    """
    is_complete = bars.is_complete()
    delivery_no = F.col("delivery_no")
    per_date = deliveries.groupBy(
        *BAR_KEY, F.when(~is_complete, delivery_no).alias("partial_no")
    ).agg(
        F.min_by(
            F.struct("trade_date", *BAR_VALUES), F.when(is_complete, delivery_no)
        ).alias("bar"),
        F.min("defect").alias("defect"),
    )
    error_text = F.when(
        F.col("defect").isNotNull(), F.concat_ws(": ", "trade_date", "defect")
    )
    per_symbol = per_date.groupBy("symbol").agg(
        F.count("partial_no").alias("dropped_bars"),
        F.min(error_text).alias("error_text"),
        F.when(F.count("defect") == 0, F.sort_array(F.collect_list("bar"))).alias(
            "bars"
        ),
    )
    rows_inserted = F.coalesce(F.array_size("bars"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("skipped"), "skipped")
        .when(F.col("error_text").isNotNull(), "failed")
        .when(rows_inserted > 0, "loaded")
        .otherwise("empty")
    )
    return plan.join(per_symbol, "symbol", "left").select(
        "symbol",
        "start_date",
        status.alias("status"),
        F.coalesce("dropped_bars", F.lit(0)).alias("dropped_bars"),
        rows_inserted.alias("rows_inserted"),
        "error_text",
        "bars",
    )


def explode_outcome_bars(outcomes: DataFrame) -> DataFrame:
    """Explode the bars from `symbol_outcomes` into one row each, cast to the storage types."""
    return outcomes.select("symbol", F.inline("bars")).withColumns(
        bars.cast_to_storage_types()
    )


def rejected_batches(batches: DataFrame) -> DataFrame:
    """Return the price batches that violate the landing table's schema, with the `reasons`."""
    violations = {
        "null_symbol": F.col("symbol").isNull(),
        "null_trade_date": F.col("trade_date").isNull(),
        "price_out_of_range": bars.any_price(bars.is_oversized_price),
    }
    reasons = true_condition_names(
        **{name: F.bool_or(cond) for name, cond in violations.items()}
    )
    return (
        batches.filter(bars.any_of(violations.values()))
        .groupBy("batch_id")
        .agg(reasons.alias("reasons"), F.min("row_id").alias("first_bad_row_id"))
    )


def accepted_bars(batches: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the first bar for each symbol and date, excluding rejected batches."""
    accepted = salted_join(
        batches, rejected.select("batch_id"), "batch_id", "row_id", "left_anti"
    )
    return deduplicate_bars(
        accepted.select(*BAR_COLUMNS, "batch_id", "row_id"), "row_id"
    )


def find_gap_bars(
    raw_bars: DataFrame, prices: DataFrame, delivery_no_col: str
) -> DataFrame:
    """Return the first valid bar for each missing date within a symbol's stored history.

    Incremental loads only fetch dates after the latest stored one, so they never fill these gaps.
    """
    date_ranges = prices.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )
    valid_bars = raw_bars.filter(bars.is_valid_bar()).select(
        *BAR_COLUMNS, delivery_no_col
    )
    return (
        first_per_key(valid_bars, BAR_KEY, delivery_no_col)
        .join(prices, BAR_KEY, "left_anti")
        .join(date_ranges, "symbol")
        .filter(F.col("trade_date").between(F.col("first_date"), F.col("last_date")))
        .select(*BAR_COLUMNS, delivery_no_col)
        .withColumns(bars.cast_to_storage_types())
    )
