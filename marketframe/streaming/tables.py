"""Streaming jobs that write to the landing, fact and dimension tables."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions import bars
from marketframe.operators.facts import tracked_prices
from marketframe.operators.ingestion import deduplicate_bars
from marketframe.operators.instruments import complete_entries, incomplete_entries
from marketframe.operators.keys import select_rows_to_upsert
from marketframe.plans.facts import merge_bars
from marketframe.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BIGINT,
    INSTRUMENT_DETAILS,
    extend_schema,
)
from marketframe.scratch import materialize
from marketframe.session import run_concurrently
from marketframe.sources.price_sources import with_trade_date
from marketframe.store import LandingTable, Store, Table
from marketframe.streaming.runner import StreamJob, append_new_deliveries

log = logging.getLogger(__name__)


def get_streaming_landing_table(store: Store) -> LandingTable:
    """Return the landing table extended with `bar_id`, which is hidden from batch readers."""
    schema = extend_schema(schemas.RAW_PRICES, bar_id=BIGINT)
    return LandingTable(store.spark, store.landing.path, schema, BAR_KEY)


def get_streaming_fact_table(store: Store) -> Table:
    """Return the fact table extended with the `row_id` of each streamed row."""
    schema = extend_schema(schemas.FACT_DAILY_PRICES, row_id=BIGINT)
    return Table(store.spark, store.facts.path, schema, BAR_KEY)


def get_streaming_dimension_table(store: Store) -> Table:
    """Return the dimension table with each edited symbol's `last_entry_id` and `edits` count."""
    schema = extend_schema(schemas.DIM_STOCK, last_entry_id=BIGINT, edits=BIGINT)
    return Table(store.spark, store.dimension.path, schema, ["symbol"])


def land_feed(store: Store, feed: DataFrame) -> StreamJob:
    """Write the earliest valid bar for each new symbol and date to the landing table.

    If files arrive out of order, an earlier bar replaces a later one written by this stream. Other
    rows are never updated. Incomplete bars are recorded in `dropped_feed_bars`, and other invalid
    bars are stored in full in `quarantined_feed_bars`. Both tables are deduplicated on `bar_id`.
    """
    landing_table = get_streaming_landing_table(store)

    def upsert_valid_bars(batch_df: DataFrame) -> int:
        valid_df = batch_df.filter(bars.is_valid_bar()).select(*BAR_COLUMNS, "bar_id")
        existing_df = landing_table.read_near(batch_df)
        upserts_df = select_rows_to_upsert(
            deduplicate_bars(valid_df, "bar_id"), existing_df, BAR_KEY, "bar_id"
        )
        return landing_table.land(upserts_df, datetime.now(UTC), F.col("is_new")).count

    def process_batch(batch_df: DataFrame) -> None:
        # Find all invalid bars and populate the batch cache in a single pass. With a cold cache,
        # each of the concurrent jobs below would scan the input.
        validated_df = batch_df.withColumn("reason", bars.defect())
        invalid_df = materialize(
            validated_df.filter(~bars.is_complete() | F.isnotnull("reason"))
        )
        incomplete_df = invalid_df.filter(~bars.is_complete()).select(
            "bar_id", *BAR_KEY
        )
        quarantined_df = invalid_df.dropna(subset="reason")
        counts = run_concurrently(
            store.spark,
            lambda: upsert_valid_bars(batch_df),
            lambda: append_new_deliveries(
                store, "dropped_feed_bars", incomplete_df, "bar_id"
            ),
            lambda: append_new_deliveries(
                store, "quarantined_feed_bars", quarantined_df, "bar_id"
            ),
        )
        log.info("Landed %d bars, dropped %d partial ones and quarantined %d.", *counts)

    return StreamJob("land_feed", store, with_trade_date(feed), process_batch)


def maintain_facts(store: Store, batches: DataFrame) -> StreamJob:
    """Merge price batches into the fact table, recomputing metrics after late-arriving dates."""
    fact_table = get_streaming_fact_table(store)

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = tracked_prices(
            deduplicate_bars(batch_df, "row_id"), store.dimension.read()
        )
        existing_df = fact_table.read_near(batch_df)
        upserts_df = select_rows_to_upsert(incoming_df, existing_df, BAR_KEY, "row_id")
        merge_bars(fact_table, materialize(upserts_df.drop("is_new")))

    valid_df = batches.dropna(subset=BAR_KEY).filter(bars.has_storable_prices())
    return StreamJob(
        "maintain_facts", store, valid_df.select(*BAR_COLUMNS, "row_id"), process_batch
    )


def apply_edits(store: Store, entries: DataFrame) -> StreamJob:
    """Upsert each symbol's latest entry into the dimension, by `entry_id`, not arrival order."""
    latest_df = (
        complete_entries(entries)
        .groupBy("symbol")
        .agg(
            F.max_by(F.struct(*INSTRUMENT_DETAILS), "entry_id").alias("details"),
            F.max("entry_id").alias("last_entry_id"),
            F.count("*").alias("edits"),
        )
        .select("*", "details.*", F.current_timestamp().alias("updated_at"))
    )
    return StreamJob(
        "apply_edits",
        store,
        latest_df,
        get_streaming_dimension_table(store).merge,
        rereads=False,
    )


def set_edits_aside(store: Store, entries: DataFrame) -> StreamJob:
    """Quarantine the incomplete entries skipped by `apply_edits` in `set_aside_entries`."""

    def process_batch(batch_df: DataFrame) -> None:
        append_new_deliveries(store, "set_aside_entries", batch_df, "entry_id")

    return StreamJob(
        "set_edits_aside", store, incomplete_entries(entries), process_batch
    )
