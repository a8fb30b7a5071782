"""Tests for store maintenance: constraints, old versions, monthly partitions and exports."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from marketframe.operators.facts import with_metrics
from marketframe.plans.dimension import sync_dimension
from marketframe.schemas import FACT_DAILY_PRICES, FEED_BARS
from marketframe.store import queries
from marketframe.store.rules import ConstraintViolationError
from marketframe.streaming import tables
from marketframe.streaming.runner import read_parquet_stream
from tests.building import (
    make_arrow_table,
    at,
    make_batch_row,
    make_feed_row,
    frame,
    make_price_history,
    instrument,
    stored,
    write_tables,
)
from tests.comparing import to_sorted_rows


@pytest.fixture
def filled(spark, store):
    """Return a store populated with one symbol's bars from January to April 2024."""
    store.dimension.replace(frame(spark, "dim_stock", [instrument("A")]))
    store.landing.append(frame(spark, "raw_prices", make_price_history("A", [5] * 100)))
    return store


def test_constraint_violations_leave_tables_unchanged(spark, filled):
    def make_bars_df(*rows):
        return frame(spark, "raw_prices", rows)

    landing = filled.landing
    initial_version = filled.landing.version()
    with pytest.raises(
        ConstraintViolationError, match=r"not null \(1 rows\), primary key \(1 rows\)$"
    ):
        landing.land(
            make_bars_df(stored("A", 3, 1), stored(None, 1, 1), stored("B", 3, 1)),
            at(9),
        )
    with pytest.raises(ConstraintViolationError, match="primary key"):
        landing.merge(make_bars_df(stored("A", 3, 1)), is_new=True)
    with pytest.raises(ConstraintViolationError, match="foreign key"):
        filled.facts.replace(with_metrics(make_bars_df(stored("B", 1, 1))))
    assert landing.version() == initial_version and not filled.facts.exists()


def test_landing_ids_are_consecutive(spark, store):
    for symbol in "AB":
        bars_df = frame(spark, "raw_prices", make_price_history(symbol, [1] * 9))
        store.landing.land(bars_df.repartition(4), at(9))
    assert to_sorted_rows(store.landing.read().select("id")) == [
        (n,) for n in range(1, 19)
    ]


def test_guarded_writes_report_violation_counts_and_status(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        dim_stock=[instrument("A")],
        instrument_list=[
            *map(instrument, "ABB"),
            instrument("C", sector=None),
            instrument(None),
        ],
        raw_prices=[
            *make_price_history("A", [1, 2]),
            stored("B", 1, 1),
            stored("C", 1, 1),
        ],
        price_batches=[
            make_batch_row(1, symbol, day, 1.0)
            for symbol, day in [("A", 2), ("A", 3), ("A", 3), (None, 1)]
        ],
    )
    assert to_sorted_rows(queries.guarded_store_writes(spark, data_dir)) == [
        (1, "dim_stock", 2, 3, 0, "refused", 1),
        (2, "dim_stock", 0, 0, 0, "written", 2),
        (3, "fact_daily_prices", 0, 0, 0, "written", 3),
        (4, "fact_daily_prices", 0, 0, 1, "refused", 3),
        (5, "raw_prices", 1, 3, 0, "refused", 4),
        (6, "raw_prices", 0, 0, 0, "written", 5),
    ]


def test_backfill_lookup_excludes_other_symbols(spark, filled):
    filled.landing.append(frame(spark, "raw_prices", make_price_history("B", [1, 2])))
    backfill_df = frame(spark, "raw_prices", make_price_history("B", [1] * 100))
    assert to_sorted_rows(filled.landing.read_near(backfill_df).select("symbol")) == [
        ("B",),
        ("B",),
    ]


def test_earlier_delivery_takes_precedence_after_compaction(spark, store, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    job = tables.land_feed(store, read_parquet_stream(spark, str(input_dir), FEED_BARS))
    for bar_id in (9, 1):
        bars = make_arrow_table(
            "feed_bars", [make_feed_row("A", 1, float(bar_id), bar_id=bar_id)]
        )
        pq.write_table(bars, input_dir / f"{bar_id}.parquet")
        assert [
            progress.numInputRows for progress in job.catch_up().recentProgress
        ] == [1]
        store.landing.land(frame(spark, "raw_prices", [stored("B", bar_id, 7)]), at(9))
        store.landing.compact()
    assert to_sorted_rows(store.landing.read()["symbol", "close"]) == [
        ("A", 1),
        ("B", 7),
        ("B", 7),
    ]


def test_dimension_sync_preserves_streaming_metadata(spark, store):
    metadata_columns = {
        "last_entry_id": F.lit(7).cast("long"),
        "edits": F.lit(2).cast("long"),
    }
    dimension = tables.get_streaming_dimension_table(store)
    dimension.merge(
        frame(spark, "dim_stock", [instrument("A")]).withColumns(metadata_columns)
    )
    sync_dimension(
        store, frame(spark, "instrument_list", [*map(instrument, "AB")]), at(2)
    )
    assert to_sorted_rows(dimension.read().select("symbol", *metadata_columns)) == [
        ("A", 7, 2),
        ("B", None, None),
    ]
