"""Test incremental loads, batch inserts, backfills and the scheduled daily run."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from marketframe.dataset import DEFAULT_RUN, Dataset
from marketframe.plans import queries
from marketframe.plans.daily import run_daily, weekday_runs
from marketframe.plans.dimension import EmptyInstrumentList, sync_dimension
from marketframe.plans.loading import backfill_gaps, land_batches, load_new_prices
from marketframe.plans.recovery import simulate_interrupted_load
from marketframe.schemas import BAR_COLUMNS
from marketframe.sources.price_sources import batch_source, fallback_source, feed_source
from tests.building import (
    at,
    make_batch_row,
    day,
    exact,
    make_feed_row,
    frame,
    instrument,
    make_run_settings,
    stored,
)
from tests.comparing import SQL, assert_same_rows, to_sorted_rows, select


def make_instrument_list(spark, *symbols):
    return frame(spark, "instrument_list", [instrument(symbol) for symbol in symbols])


def make_feed_source(spark, *bars):
    return feed_source(frame(spark, "feed_bars", bars))


def new_rows(after_df, before_df):
    """Return rows added since `before_df`, asserting unique ids and unchanged old rows with lower ids."""
    is_new = F.col("id") > before_df.agg(F.max("id")).first()[0]
    assert_same_rows(after_df.filter(~is_new), before_df)
    assert after_df.select("id").distinct().count() == after_df.count()
    return after_df.filter(is_new)


def test_failed_symbol_does_not_block_others_and_is_retried(spark, store):
    store.landing.append(
        frame(spark, "raw_prices", [stored("DONE", 10, 1), stored("GOOD", 8, 1)])
    )
    symbols = make_instrument_list(spark, "DONE", "GOOD", "BAD", "QUIET").select(
        "symbol"
    )
    base_rows = [
        make_feed_row("GOOD", 8, 9.0),
        make_feed_row("GOOD", 9, math.nan, volume=math.nan),
        make_feed_row("GOOD", 9, 2.00005, volume=7.9),
        make_feed_row("GOOD", 9, 3.0),
        make_feed_row("GOOD", 11, 4.0),
        make_feed_row("BAD", 9, 5.0),
    ]
    source = make_feed_source(
        spark, *base_rows, make_feed_row("BAD", 10, 5.0, volume=None)
    )
    report = load_new_prices(
        store, symbols, source, make_run_settings(10, backfill_days=5)
    )
    assert to_sorted_rows(report.outcomes) == [
        ("BAD", day(5), "failed", 0, 0, "2024-01-10: volume missing"),
        ("DONE", day(11), "skipped", 0, 0, None),
        ("GOOD", day(9), "loaded", 1, 1, None),
        ("QUIET", day(5), "empty", 0, 0, None),
    ]
    landed = store.landing.read().filter(F.col("trade_date") == day(9))
    assert to_sorted_rows(landed["close", "volume", "ingested_at"]) == [
        (*exact(2.0001), 7, at(10, 14))
    ]

    retry = load_new_prices(
        store, symbols, make_feed_source(spark, *base_rows), make_run_settings(10)
    )
    assert (retry.symbols_failed, retry.rows_inserted) == (0, 1)


def test_load_supports_fallback_source(spark, store):
    batches = frame(
        spark,
        "price_batches",
        [make_batch_row(1, "A", 2, 7.0), make_batch_row(1, "B", 2, 8.0)],
    )
    source = fallback_source(
        feed=make_feed_source(spark, make_feed_row("A", 1, 5.0)),
        files=batch_source(batches),
    )
    load_new_prices(
        store,
        make_instrument_list(spark, "A", "B").select("symbol"),
        source,
        make_run_settings(3),
    )
    assert to_sorted_rows(store.landing.read().select("symbol", "close")) == [
        ("A", 5),
        ("B", 8),
    ]


def test_daily_run_reports_exit_code_and_rerun_inserts_no_rows(spark, store, caplog):
    bars = [
        make_feed_row("A", 1, 10.0),
        make_feed_row("A", 2, 11.0),
        make_feed_row("B", 2, math.inf),
    ]
    first = run_daily(
        store,
        make_instrument_list(spark, "A"),
        make_feed_source(spark, *bars),
        make_run_settings(2),
    )
    assert (first.exit_code, first.load.rows_inserted) == (0, 2)

    second = run_daily(
        store,
        make_instrument_list(spark, "A", "B"),
        make_feed_source(spark, *bars),
        make_run_settings(2),
    )
    assert (second.exit_code, second.load.rows_inserted, second.quality.failures) == (
        1,
        0,
        1,
    )
    assert "Symbol B failed: 2024-01-02: price out of range" in caplog.text
    assert to_sorted_rows(store.facts.read().select("close", "daily_return_pct")) == [
        (10, None),
        (11, 10),
    ]
    assert store.table("check_results").read().count() == 12


def test_empty_instrument_list_aborts_run(spark, store):
    with pytest.raises(EmptyInstrumentList):
        run_daily(
            store,
            make_instrument_list(spark),
            make_feed_source(spark, make_feed_row("A", 1, 1.0)),
            make_run_settings(1),
        )
    assert not store.table("load_outcomes").exists()


def test_dimension_sync_quarantines_invalid_entries_and_is_idempotent(spark, store):
    store.dimension.replace(
        frame(spark, "dim_stock", [instrument("KEPT"), instrument("B")])
    )
    updates = [
        instrument("B"),
        instrument("B", sector=""),
        instrument("B", sector=None),
    ]
    for _ in range(2):
        assert (
            sync_dimension(store, frame(spark, "instrument_list", updates), at(5)) == 2
        )
        dimension = store.dimension.read().select("symbol", "sector", "updated_at")
        assert to_sorted_rows(dimension) == [("B", "", at(5)), ("KEPT", "Tools", at(1))]
        (quarantined_row,) = store.table("set_aside_entries").read().collect()
        assert quarantined_row.missing_fields == ["sector"]


def test_interrupted_load_leaves_uncommitted_files_invisible_to_readers(spark, store):
    store.landing.append(frame(spark, "raw_prices", [stored("OLD", 1, 1)]))
    source = make_feed_source(
        spark,
        make_feed_row("OLD", 2, 2.0),
        make_feed_row("NEW", 1, 3.0),
        make_feed_row("NEW", 2, 4.0),
    )
    simulate_interrupted_load(
        store,
        make_instrument_list(spark, "OLD", "NEW").select("symbol"),
        source,
        make_run_settings(2),
    )
    assert to_sorted_rows(store.landing.read().select("symbol", "close")) == [
        ("OLD", 1),
        ("OLD", 2),
    ]
    assert spark.read.parquet(f"{store.landing.path}/data/*").count() == 4


def test_resumed_load_matches_uninterrupted_load(spark, awkward_dir):
    after_df = queries.resume_interrupted_run(spark, awkward_dir)
    before_df = Dataset(spark, awkward_dir).prices().drop("ingested_at")
    landed = new_rows(after_df, before_df.withColumn("is_new", F.lit(False))).filter(
        "is_new"
    )
    assert (
        assert_same_rows(landed.select(BAR_COLUMNS), select("FROM landed", awkward_dir))
        > 0
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_batches_load_atomically_and_first_write_wins(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    before_df = Dataset(spark, data_dir).prices()
    landed = new_rows(queries.land_price_batches(spark, data_dir), before_df)
    current_run_df = landed.filter(
        F.col("ingested_at") == datetime(2025, 6, 28, tzinfo=UTC)
    )
    expected = select(SQL["landed_batch_rows"], data_dir)
    assert assert_same_rows(current_run_df.select(BAR_COLUMNS), expected) > 0


def test_batch_replay_inserts_no_rows(spark, store):
    rows = [
        make_batch_row(1, "A", 1, 5.0),
        make_batch_row(1, None, 2, 1e10),
        make_batch_row(2, "A", 1, math.nan),
    ]
    batches = frame(spark, "price_batches", rows)
    assert [land_batches(store, batches, at(3)) for _ in range(2)] == [1, 0]
    assert store.landing.read().first().close is None
    rejected = store.table("rejected_batches").read().select("batch_id", "reasons")
    assert to_sorted_rows(rejected) == [(1, ["null_symbol", "price_out_of_range"])]


def test_backfill_is_idempotent(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    store = dataset.store()
    feed = dataset.table("feed_bars")
    backfilled_df = backfill_gaps(store, feed, DEFAULT_RUN.run_time).select(BAR_COLUMNS)
    assert_same_rows(
        new_rows(store.landing.read(), dataset.prices()).select(BAR_COLUMNS),
        backfilled_df,
    )
    assert backfill_gaps(store, feed, DEFAULT_RUN.run_time).isEmpty()


def test_schedule_skips_weekends():
    assert list(weekday_runs(at(5, 14), at(8, 14))) == [at(5, 14), at(8, 14)]
