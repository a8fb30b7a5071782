"""Feed monitoring: hourly volume, data quality metrics and per-symbol gap detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.bars import is_complete, nan_to_null
from marketframe.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, period_index
from marketframe.operators.keys import among, span_of
from marketframe.schemas import BIGINT, INSTANT, TEXT, struct
from marketframe.session import run_concurrently
from marketframe.settings import FRESHNESS_DAYS
from marketframe.store import Store, Table
from marketframe.streaming.runner import StreamJob, append_new_deliveries

UNTRACKED = "(untracked)"

FEED_HOURLY_STATS = struct(
    exchange=TEXT,
    window_start=INSTANT,
    bars=BIGINT,
    symbols=BIGINT,
    incomplete_bars=BIGINT,
    inverted_bars=BIGINT,
)
FEED_GAPS = struct(
    symbol=TEXT, silent_since=INSTANT, resumed_at=INSTANT, silent_hours=BIGINT
)


def feed_hours(store: Store) -> Table:
    return store.table("feed_hours", FEED_HOURLY_STATS)


def feed_silences(store: Store) -> Table:
    return store.table("feed_silences", FEED_GAPS)


def count_feed_hours(store: Store, feed: DataFrame) -> StreamJob:
    """Count bars, distinct symbols and data quality issues per exchange and arrival hour.

    Distinct counts aren't additive, so a few columns of each bar are stored in `counted_bars`, and
    the hours affected by a micro-batch are recomputed from that table.
    """
    stats_table = feed_hours(store)
    flagged_bars = feed.select(
        "bar_id",
        "symbol",
        _epoch_hour("received_at").alias("hour_no"),
        (~is_complete()).alias("incomplete"),
        (nan_to_null(F.col("high")) < nan_to_null(F.col("low"))).alias("inverted"),
    )

    def process_batch(batch: DataFrame) -> None:
        append_new_deliveries(store, "counted_bars", batch, "bar_id")
        is_affected = span_of(batch, "hour_no") & among(batch, "hour_no")
        affected_bars = store.table("counted_bars").read().filter(is_affected)
        unchanged_stats = (
            stats_table.read()
            .withColumn("hour_no", _epoch_hour("window_start"))
            .filter(~is_affected)
        )
        updated_stats = _hourly_counts(affected_bars, store.dimension.read())
        stats_table.replace(updated_stats.unionByName(unchanged_stats.drop("hour_no")))

    return StreamJob("count_feed_hours", store, flagged_bars, process_batch)


def watch_silences(
    store: Store, feed: DataFrame, days: int = FRESHNESS_DAYS
) -> StreamJob:
    """Maintain a table of gaps longer than `days` in which a symbol had no complete bar.

    The `heard_spans` state table holds each symbol's intervals of activity, usually one row.
    Gaps are derived from these, so a late bar automatically shortens, splits or removes a gap.
    """
    max_gap_micros = days * MICROS_PER_DAY
    spans_table = store.table(
        "heard_spans", struct(symbol=TEXT, first=BIGINT, last=BIGINT)
    )
    clock_table = store.table("feed_clock", struct(at=BIGINT))
    arrival_times = feed.select(
        "symbol",
        F.unix_micros("received_at").alias("at"),
        is_complete().alias("complete"),
    )

    def process_batch(batch: DataFrame) -> None:
        # A threshold-sized bucket can't contain a gap, so only its first and last arrivals matter.
        new_spans = (
            batch.filter("complete")
            .groupBy("symbol", period_index(F.col("at"), max_gap_micros))
            .agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .select(spans_table.schema.names)
        )
        latest_arrival = (
            batch.select("at")
            .unionByName(clock_table.read())
            .agg(F.max("at").alias("at"))
        )
        run_concurrently(
            store.spark,
            lambda: spans_table.replace(
                _merge_spans(new_spans.unionByName(spans_table.read()), max_gap_micros)
            ),
            lambda: clock_table.replace(latest_arrival),
        )
        feed_silences(store).replace(
            _find_feed_gaps(spans_table.read(), clock_table.read(), max_gap_micros)
        )

    return StreamJob("watch_silences", store, arrival_times, process_batch)


def _epoch_hour(timestamp_col: str) -> Column:
    return period_index(F.unix_micros(timestamp_col), MICROS_PER_HOUR)


def _hourly_counts(flagged_bars: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count per exchange and hour, pre-aggregating by symbol so hot keys don't skew the join."""
    return (
        flagged_bars.groupBy("symbol", "hour_no")
        .agg(
            F.count("*").alias("bars"),
            F.count_if("incomplete").alias("incomplete_bars"),
            F.count_if("inverted").alias("inverted_bars"),
        )
        .join(dimension, "symbol", "left")
        .groupBy(
            F.coalesce("exchange", F.lit(UNTRACKED)).alias("exchange"),
            F.timestamp_micros(F.col("hour_no") * MICROS_PER_HOUR).alias(
                "window_start"
            ),
        )
        .agg(
            F.count("*").alias("symbols"),
            *(
                F.sum(name).alias(name)
                for name in ("bars", "incomplete_bars", "inverted_bars")
            ),
        )
    )


def _merge_spans(spans: DataFrame, max_gap_micros: int) -> DataFrame:
    """Merge each symbol's intervals that overlap or are at most `max_gap_micros` apart."""
    window = Window.partitionBy("symbol").orderBy("first", "last")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "after_silence", F.col("first") - previous_end > max_gap_micros
        )
        .withColumn("span_no", F.count(F.when(F.col("after_silence"), 1)).over(window))
        .groupBy("symbol", "span_no")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _find_feed_gaps(
    spans: DataFrame, latest_arrival: DataFrame, max_gap_micros: int
) -> DataFrame:
    next_start = F.lead("first").over(Window.partitionBy("symbol").orderBy("first"))
    return (
        spans.withColumn("resumed", next_start)
        .withColumn(
            "length", F.coalesce("resumed", latest_arrival.scalar()) - F.col("last")
        )
        .filter(F.col("length") > max_gap_micros)
        .select(
            "symbol",
            F.timestamp_micros("last").alias("silent_since"),
            F.timestamp_micros("resumed").alias("resumed_at"),
            period_index(F.col("length"), MICROS_PER_HOUR).alias("silent_hours"),
        )
    )
