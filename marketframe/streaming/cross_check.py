"""Reconcile plug-in source closing prices with main feed bars delivered around the same time."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.bars import is_storable_price, to_price
from marketframe.functions.dates import MICROS_PER_DAY
from marketframe.operators.keys import among, span_of
from marketframe.operators.skew import find_hot_keys, salted_join
from marketframe.operators.time_joins import max_within_time_range
from marketframe.schemas import BAR_KEY, BIGINT, DATE, PRICE, TEXT, struct
from marketframe.scratch import materialize
from marketframe.session import run_concurrently
from marketframe.sources.price_sources import with_trade_date
from marketframe.store import Store, Table
from marketframe.streaming.runner import StreamJob

RECONCILIATION_RESULTS = struct(
    row_id=BIGINT,
    symbol=TEXT,
    trade_date=DATE,
    batch_close=PRICE,
    bar_id=BIGINT,
    feed_close=PRICE,
    verdict=TEXT,
)

# State tables holding the closing prices received from each stream.
_SIDES = ("batch_closes", "feed_closes")


def source_verdicts(store: Store) -> Table:
    return store.table("source_verdicts", RECONCILIATION_RESULTS, ["row_id"])


def cross_check_sources(
    store: Store, batches: DataFrame, feed: DataFrame, days: int = 7, percent: int = 1
) -> StreamJob:
    """Classify each source row as `match`, `mismatch` (differs by over `percent`) or `unmatched`.

    Each row is compared with the latest feed bar for its symbol and date that arrived within
    `days` of it. A stream-stream join can't update emitted results and drops late rows, so both
    sides are stored in tables. Each micro-batch reconciles its own source rows and re-evaluates
    earlier ones affected by its new feed bars.
    """
    results_table = source_verdicts(store)

    def process_batch(batch: DataFrame) -> None:
        new_rows, new_bars = (
            batch.filter(F.col("side") == side).drop("side") for side in _SIDES
        )
        source_table, feed_table = (
            store.table(side, new_rows.schema) for side in _SIDES
        )
        # Snapshot before appending, so these contain only data from earlier micro-batches.
        has_history = source_table.exists()
        old_rows = source_table.read()
        old_bars = feed_table.read()

        # Duplicate closes don't affect results, so a replayed micro-batch can safely append again.
        # The first append populates the batch cache. A concurrent job would rescan the input.
        feed_table.append(new_bars)
        # Read the rows back: they are reused often, and their files are far smaller than the cache.
        source_rows = source_table.append(new_rows).read()
        if has_history:
            affected_rows = _filter_to_time_range(
                old_rows.filter(_key_prefilter(new_bars)), new_bars, days
            )
            source_rows = source_rows.unionByName(affected_rows)

        key_filter = _key_prefilter(source_rows)
        feed_bars = _filter_to_time_range(
            old_bars.unionByName(new_bars).filter(key_filter), source_rows, days
        )
        existing_results = results_table.read().filter(key_filter)
        existing_results = existing_results.select(
            "row_id", F.struct("bar_id").alias("given")
        )
        results = _reconcile_closes(source_rows, feed_bars, days, percent).join(
            existing_results, "row_id", "left"
        )
        changed_results = results.filter(~F.col("given").eqNullSafe(F.struct("bar_id")))
        results_table.merge(changed_results, is_new=F.col("given").isNull())

    all_closes = _select_closes(
        batches, "batch_closes", "row_id", "delivered_at"
    ).unionByName(
        _select_closes(with_trade_date(feed), "feed_closes", "bar_id", "received_at")
    )
    return StreamJob("cross_check_sources", store, all_closes, process_batch)


def _select_closes(
    df: DataFrame, side: str, id_col: str, arrival_time_col: str
) -> DataFrame:
    valid_rows = df.dropna(subset=BAR_KEY).filter(is_storable_price(F.col("close")))
    return valid_rows.select(
        F.lit(side).alias("side"),
        F.col(id_col).alias("number"),
        *BAR_KEY,
        "close",
        F.unix_micros(arrival_time_col).alias("at"),
    )


def _key_prefilter(closes: DataFrame) -> Column:
    """Build a predicate that drops most symbols and dates absent from `closes` before a shuffle."""
    tasks = partial(span_of, closes, "trade_date"), partial(among, closes, "symbol")
    date_filter, symbol_filter = run_concurrently(closes.sparkSession, *tasks)
    return date_filter & symbol_filter


def _filter_to_time_range(
    closes: DataFrame, reference: DataFrame, days: int
) -> DataFrame:
    """Keep closes within `days` of the arrival range in `reference` for their symbol and date."""
    tolerance_micros = days * MICROS_PER_DAY
    arrival_ranges = reference.groupBy(BAR_KEY).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    in_range = F.col("at").between(
        F.col("first") - tolerance_micros, F.col("last") + tolerance_micros
    )
    return materialize(
        salted_join(closes, arrival_ranges, BAR_KEY, "number", "left_semi", in_range)
    )


def _reconcile_closes(
    source_rows: DataFrame, feed_bars: DataFrame, days: int, percent: int
) -> DataFrame:
    candidates = feed_bars.select(
        *BAR_KEY, "at", F.struct("number", "close").alias("partner")
    )
    matches = max_within_time_range(
        source_rows, candidates, BAR_KEY, "at", "partner", days * MICROS_PER_DAY
    )
    batch_close = F.col("batch_close")
    feed_close = F.col("feed_close")
    match_status = (
        F.when(feed_close.isNull(), "unmatched")
        .when(
            F.abs(batch_close - feed_close) * 100 > F.abs(feed_close) * percent,
            "mismatch",
        )
        .otherwise("match")
    )
    # Detect hot keys before deduplication to avoid an extra shuffle.
    join_key = [*BAR_KEY, "at"]
    return (
        salted_join(
            source_rows.distinct(),
            matches,
            join_key,
            "number",
            hot=find_hot_keys(source_rows, *join_key),
        )
        .select(
            F.col("number").alias("row_id"),
            *BAR_KEY,
            to_price(F.col("close")).alias("batch_close"),
            F.col("partner.number").alias("bar_id"),
            to_price(F.col("partner.close")).alias("feed_close"),
        )
        .withColumn("verdict", match_status)
    )
