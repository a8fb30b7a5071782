"""Compute the dashboard panels for a batch of requests.

Each panel takes a selection from `select_instruments` and the fact table. Fact metrics are computed
over full histories, so the first selected day also has a return. Each symbol's history is collected
into an array once and sliced by date range, so a request joins one row per symbol. That join is
salted because requests are skewed toward a few popular symbols.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.box_plot import QUARTILES, outlier_fences, quantile_of_sorted
from marketframe.functions.dates import age_in_days, utc_date
from marketframe.functions.decimals import TICKS_PER_UNIT, from_ticks, ticks
from marketframe.functions.series import collect_history, count_leading_rows
from marketframe.functions.text import format_mean_percent
from marketframe.operators.facts import symbol_date_window, join_dimension
from marketframe.operators.keys import among
from marketframe.operators.skew import find_hot_keys, salted_join
from marketframe.schemas import BAR_KEY, BAR_VALUES, METRIC_COLUMNS, RETURN
from marketframe.scratch import materialize
from marketframe.settings import FRESHNESS_DAYS

# Maps each snapshot column to its display heading.
SNAPSHOT_HEADINGS = {
    "symbol": "Symbol",
    "company_name": "Company",
    "sector": "Sector",
    "trade_date": "Date",
    "close": "Close",
    "daily_return_pct": "Return %",
    "ma_7": "MA (7d)",
    "volume": "Volume",
}


def get_price_history(
    selection: DataFrame, facts: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return each request's fact rows with company name and sector, numbered by symbol, then date.

    `seq_no` is the position within a slice plus an offset per request and symbol. This avoids
    sorting or shuffling the result, which is the largest DataFrame here.
    """
    hot_keys = find_hot_keys(selection, "symbol")
    length = F.col("length")
    histories = _collect_bars_by_symbol(
        facts.filter(among(selection, "symbol")), *BAR_VALUES, *METRIC_COLUMNS
    )
    histories = materialize(
        join_dimension(histories, dimension, "company_name", "sector")
    )

    calendars = histories.select("symbol", F.col("bars.trade_date").alias("trade_date"))
    calendars = calendars.select("symbol", F.arrays_zip("trade_date").alias("bars"))
    offset = (
        F.sum(length).over(Window.partitionBy("request_id").orderBy("symbol")) - length
    )
    slice_bounds = _compute_slice_bounds(selection, calendars, hot_keys).select(
        "request_id", "symbol", "skipped", length, offset.alias("offset")
    )
    instrument_cols = ["symbol", "company_name", "sector"]
    return _with_stored_return(
        salted_join(slice_bounds, histories, "symbol", "request_id", hot=hot_keys)
        .select(
            "request_id",
            "offset",
            *instrument_cols,
            F.posexplode(_selected_bars()).alias("place", "bar"),
        )
        .select(
            "request_id",
            F.expr("offset + place + 1").alias("seq_no"),
            *instrument_cols,
            "bar.*",
        )
    )


def compute_kpis(selection: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute each request's number of symbols with data, latest date and mean return.

    Requests with no matching rows are omitted. The mean is pooled over all returns, not an average
    of per-symbol means. Each slice's total is the difference of the cumulative sums at its bounds.
    """
    cumulative_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
    running_totals = facts.select(
        *BAR_KEY,
        F.sum("daily_return_pct").over(cumulative_window).alias("total"),
        F.count("daily_return_pct").over(cumulative_window).alias("returns"),
    )

    def sum_over_slices(field: str) -> Column:
        preceding_total = F.get("bars", F.col("skipped") - 1)[field]
        return F.sum(_last_bar()[field] - F.coalesce(preceding_total, F.lit(0)))

    total_ticks = ticks(sum_over_slices("total"))
    return_count = sum_over_slices("returns")
    return (
        _compute_slice_bounds(
            selection, _collect_bars_by_symbol(running_totals, "total", "returns")
        )
        .groupBy("request_id")
        .agg(
            F.count("*").alias("symbols_shown"),
            F.max(_last_bar()["trade_date"]).alias("latest_date"),
            F.try_divide(total_ticks, return_count * TICKS_PER_UNIT).alias(
                "mean_return_pct"
            ),
            format_mean_percent(total_ticks, return_count).alias("mean_return_text"),
        )
    )


def get_latest_snapshot(
    selection: DataFrame, facts: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return each selected symbol's latest row within the requested date range."""
    histories = _collect_bars_by_symbol(facts, "close", "volume", *METRIC_COLUMNS)
    histories = join_dimension(histories, dimension, "company_name", "sector")
    latest_bars = (
        _compute_slice_bounds(selection, histories)
        .withColumn("bar", _last_bar())
        .select("*", "bar.*")
    )
    return _with_stored_return(latest_bars.select("request_id", *SNAPSHOT_HEADINGS))


def with_display_headings(snapshot: DataFrame) -> DataFrame:
    """Rename the snapshot columns to their display headings."""
    return snapshot.withColumnsRenamed(SNAPSHOT_HEADINGS)


def compute_return_box_plots(
    selection: DataFrame, facts: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Compute box plot statistics of daily returns for each request and company name.

    Each group's returns are sorted in a single array. It holds at most one value per day for each
    listing selected by one request, so its size doesn't grow with the market.
    """
    histories = _collect_bars_by_symbol(facts, ticks("daily_return_pct").alias("ticks"))
    returns = F.array_compact(F.flatten(F.collect_list(_selected_bars()["ticks"])))
    lower_fence, upper_fence = outlier_fences(F.col("q1"), F.col("q3"))
    return (
        _compute_slice_bounds(
            selection, join_dimension(histories, dimension, "company_name")
        )
        .groupBy("request_id", "company_name")
        .agg(F.sort_array(returns).alias("values"))
        .filter(F.size("values") > 0)
        .withColumns(
            {name: quantile_of_sorted("values", p) for name, p in QUARTILES.items()}
        )
        .withColumns({"low": lower_fence, "high": upper_fence})
        .withColumn(
            "inside",
            F.filter("values", lambda v: v.between(F.col("low"), F.col("high"))),
        )
        .select(
            "request_id",
            "company_name",
            F.size("values").cast("long").alias("return_count"),
            *((F.col(name) / TICKS_PER_UNIT).alias(name) for name in QUARTILES),
            from_ticks(F.array_min("inside"), RETURN).alias("whisker_low"),
            from_ticks(F.array_max("inside"), RETURN).alias("whisker_high"),
        )
    )


def get_point_in_time_prices(
    requested_symbols: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the latest bar available for each requested symbol as of `requested_at`.

    A bar is current from its ingestion until a bar with a later trade date is first ingested. These
    validity intervals don't overlap, so the as-of join matches at most one row.
    """
    date_desc_window = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    superseded_at = F.min("ingested_at").over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = prices.select(
        *BAR_KEY, "close", "ingested_at", superseded_at.alias("superseded_at")
    )
    requested_at = F.col("requested_at")
    valid_to = F.col("superseded_at")
    was_current = (F.col("ingested_at") <= requested_at) & (
        valid_to.isNull() | (requested_at < valid_to)
    )
    age_days = age_in_days("trade_date", utc_date(requested_at))
    return salted_join(
        requested_symbols, intervals, "symbol", "request_id", "left", was_current
    ).select(
        "request_id",
        *BAR_KEY,
        "close",
        age_days.alias("age_days"),
        F.coalesce(age_days > FRESHNESS_DAYS, F.lit(True)).alias("stale"),
    )


def _with_stored_return(df: DataFrame) -> DataFrame:
    """Cast `daily_return_pct` to its narrower storage type.

    Apply this last, so a bad tick that no request selects can't overflow and fail the whole batch.
    """
    return df.withColumn("daily_return_pct", F.col("daily_return_pct").cast(RETURN))


def _collect_bars_by_symbol(facts: DataFrame, *value_cols: Column | str) -> DataFrame:
    return facts.groupBy("symbol").agg(collect_history(*value_cols).alias("bars"))


def _compute_slice_bounds(
    selection: DataFrame, histories: DataFrame, hot_keys: dict[int, int] | None = None
) -> DataFrame:
    """Join each selection row to its symbol's `bars` and locate the slice for its date range.

    Adds `skipped` (the zero-based start index) and `length`, and drops rows with an empty slice.
    """
    bars = F.col("bars")
    start = F.col("start_date")
    end = F.col("end_date")
    end_index = count_leading_rows(bars, lambda day: end.isNull() | (day <= end))
    return (
        salted_join(selection, histories, "symbol", "request_id", hot=hot_keys)
        .withColumn("skipped", count_leading_rows(bars, lambda day: day < start))
        .withColumn("length", end_index - F.col("skipped"))
        .filter(F.col("length") > 0)
    )


def _selected_bars() -> Column:
    return F.slice("bars", F.col("skipped") + 1, F.col("length"))


def _last_bar() -> Column:
    return F.get("bars", F.col("skipped") + F.col("length") - 1)
