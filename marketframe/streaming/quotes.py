"""Streaming price views: latest quotes and alerts on large price moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.bars import (
    is_storable_price,
    is_complete,
    nan_to_null,
    to_price,
)
from marketframe.functions.decimals import percent_change
from marketframe.operators.keys import (
    select_rows_to_upsert,
    first_per_key,
    last_per_key,
    span_of,
)
from marketframe.operators.skew import salted_join
from marketframe.schemas import (
    BAR_KEY,
    BIGINT,
    DATE,
    DOUBLE,
    INSTANT,
    PRICE,
    TEXT,
    struct,
)
from marketframe.sources.price_sources import with_trade_date
from marketframe.store import Store, Table
from marketframe.streaming.runner import StreamJob

LATEST_QUOTES = struct(
    symbol=TEXT,
    trade_date=DATE,
    bar_id=BIGINT,
    close=DOUBLE,
    volume=DOUBLE,
    received_at=INSTANT,
)
PRICE_ALERTS = struct(
    symbol=TEXT,
    trade_date=DATE,
    bar_id=BIGINT,
    stored_close=PRICE,
    close=PRICE,
    move_pct=DOUBLE,
)


def quote_board(store: Store) -> Table:
    return store.table("quote_board", LATEST_QUOTES, ["symbol"])


def price_alerts(store: Store) -> Table:
    return store.table("price_alerts", PRICE_ALERTS, BAR_KEY)


def update_board(store: Store, feed: DataFrame) -> StreamJob:
    """Upsert the latest complete bar for each symbol, ordered by trade date and then bar ID."""
    complete_bars = with_trade_date(feed).filter(is_complete())
    quotes = complete_bars.withColumn("volume", nan_to_null(F.col("volume"))).select(
        LATEST_QUOTES.names
    )
    latest_quotes = last_per_key(quotes, ["symbol"], F.struct("trade_date", "bar_id"))
    return StreamJob(
        "update_board", store, latest_quotes, quote_board(store).merge, rereads=False
    )


def raise_price_alerts(store: Store, feed: DataFrame, percent: int = 5) -> StreamJob:
    """Alert on the first bar per symbol and day that moves at least `percent` from its baseline.

    The baseline is the last stored close. It is snapshotted in `alert_baselines` on the first run
    so that results are consistent across restarts.
    """
    alerts_table = price_alerts(store)
    baselines_table = store.table("alert_baselines")
    if not baselines_table.exists():
        baselines_table.replace(
            store.landing.read()
            .filter(F.col("close") > 0)
            .groupBy("symbol")
            .agg(
                F.max("trade_date").alias("stored_date"),
                F.max_by("close", "trade_date").alias("stored_close"),
            )
        )

    def process_batch(batch: DataFrame) -> None:
        close = F.col("close")
        stored_close = F.col("stored_close")
        is_after_baseline = F.col("trade_date") > F.col("stored_date")
        meets_threshold = (
            F.abs(to_price(close) - stored_close) * 100 >= stored_close * percent
        )
        large_moves = salted_join(
            batch,
            baselines_table.read(),
            "symbol",
            "bar_id",
            where=is_after_baseline & meets_threshold,
        )
        candidate_alerts = (
            first_per_key(large_moves, BAR_KEY, "bar_id")
            .withColumn("close", to_price(close))
            .withColumn("move_pct", percent_change(close, stored_close))
        )
        existing_alerts = alerts_table.read().filter(span_of(batch, "trade_date"))
        alerts_table.merge(
            select_rows_to_upsert(candidate_alerts, existing_alerts, BAR_KEY, "bar_id"),
            F.col("is_new"),
        )

    closes = with_trade_date(feed).select(*BAR_KEY, "bar_id", "close")
    return StreamJob(
        "raise_price_alerts",
        store,
        closes.filter(is_storable_price(F.col("close"))),
        process_batch,
    )
