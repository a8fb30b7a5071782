"""Single-pass approximate aggregations that shuffle only fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import local_date, utc_date
from marketframe.operators.facts import join_dimension

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def estimate_sector_quantiles(
    returns: DataFrame, dimension: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate daily return percentiles per sector and overall (the row with a null sector).

    The relative rank error is at most 1/`accuracy`.
    """
    daily_return = F.col("daily_return_pct").cast("double")
    estimates = F.percentile_approx(daily_return, list(PERCENTILES.values()), accuracy)
    return (
        join_dimension(returns, dimension, "sector")
        .rollup("sector")
        .agg(
            F.count("*").alias("return_count"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def estimate_daily_coverage(feed: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct symbols, price keys and cumulative price keys per received date.

    Uses HyperLogLog, with a standard error of 0.8% at the default precision. The cumulative count
    merges the daily sketches over a window with one row per calendar day, regardless of feed size.
    """
    symbol_sketch = F.hll_sketch_agg(F.xxhash64("symbol"), precision_bits)
    key_sketch = F.hll_sketch_agg(F.xxhash64("symbol", local_date()), precision_bits)
    cumulative_window = Window.orderBy("received_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        feed.groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("row_count"),
            symbol_sketch.alias("symbols"),
            key_sketch.alias("keys"),
        )
        .withColumn("keys_to_date", F.hll_union_agg("keys").over(cumulative_window))
        .select(
            "received_date",
            "row_count",
            F.hll_sketch_estimate("symbols").alias("approx_symbols"),
            F.hll_sketch_estimate("keys").alias("approx_keys"),
            F.hll_sketch_estimate("keys_to_date").alias("approx_keys_to_date"),
        )
    )


def find_weekly_heavy_hitters(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all symbols with at least `share` of a week's feed rows, and none below `share` / 2.

    A frequent-items sketch tracking m items has an error of at most 3.5/m of the row count, which
    here is under a tenth of `share`. The filter threshold is midway between the two bounds.
    """
    top_k = round(2 / share)
    max_items_tracked = round(40 / share)
    frequent_items = F.call_function(
        "approx_top_k", F.col("symbol"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        feed.groupBy(F.trunc(utc_date("received_at"), "week").alias("week_start"))
        .agg(F.count("*").alias("week_rows"), frequent_items.alias("frequent"))
        .select(
            "week_start",
            F.inline("frequent").alias("symbol", "approx_rows"),
            "week_rows",
        )
        .filter(F.col("approx_rows") >= F.col("week_rows") * share * 0.75)
    )
