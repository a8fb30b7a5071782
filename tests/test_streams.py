"""Streaming results must not depend on arrival order, batch boundaries, restarts or replays."""

from dataclasses import replace
from datetime import timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketframe.dataset import TABLE_SCHEMAS, Dataset
from marketframe.schemas import BAR_COLUMNS, FEED_BARS
from marketframe.store import Table
from marketframe.streaming import cross_check, monitors, quotes, tables
from marketframe.streaming.runner import read_parquet_stream
from tests.building import make_arrow_table, at, make_batch_row, make_feed_row
from tests.comparing import assert_matches_sql, assert_same_rows, to_sorted_rows, select

NUM_CHUNKS = 3


@pytest.fixture
def run_in_pieces(spark, awkward_dir, tmp_path):
    """Run a job on out-of-order chunks of its inputs, restarting it for each chunk.

    The second run fails after writing but before committing its checkpoint, forcing a replay.
    """
    dataset = Dataset(spark, awkward_dir)
    store = dataset.store()

    def deliver_chunk(name, chunk_index):
        rows = pq.read_table(dataset.path(name))
        (tmp_path / name).mkdir(exist_ok=True)
        chunk = rows.take(list(range(chunk_index, len(rows), NUM_CHUNKS)))
        pq.write_table(chunk, tmp_path / name / f"{chunk_index}.parquet")
        return read_parquet_stream(spark, str(tmp_path / name), TABLE_SCHEMAS[name])

    def run_with_failure_after_write(job):
        def apply_then_fail(batch):
            job.apply(batch)
            raise RuntimeError("made-up failure")

        with pytest.raises(StreamingQueryException, match="made-up failure"):
            replace(job, apply=apply_then_fail).catch_up()

    def run(build_job, *input_names):
        for chunk_index in range(NUM_CHUNKS):
            job = build_job(
                store, *(deliver_chunk(name, chunk_index) for name in input_names)
            )
            if chunk_index == 1:
                run_with_failure_after_write(job)
            else:
                job.catch_up()
        return store

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a new Parquet file in the named source and return that source's stream."""

    def append_rows(name, *rows):
        (tmp_path / name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), tmp_path / name / f"{uuid4().hex}.parquet"
        )
        return read_parquet_stream(spark, str(tmp_path / name), TABLE_SCHEMAS[name])

    return append_rows


def test_feed_ingestion_matches_reference_sql(run_in_pieces, awkward_dir):
    store = run_in_pieces(tables.land_feed, "feed_bars")
    landing_df = tables.get_streaming_landing_table(store).read()
    is_new = F.col("bar_id").isNotNull().alias("is_new")
    count = assert_matches_sql(
        landing_df.select(*BAR_COLUMNS, is_new), "stream_ingest_feed", awkward_dir
    )
    assert store.landing.read().select("id").distinct().count() == count
    for name, is_complete in (
        ("dropped_feed_bars", False),
        ("quarantined_feed_bars", True),
    ):
        rejected_sql = f"""
            SELECT DISTINCT bar_id FROM feed ANTI JOIN usable_feed USING (bar_id)
            WHERE complete = {is_complete}"""
        assert_same_rows(
            store.table(name).read().select("bar_id"), select(rejected_sql, awkward_dir)
        )


def test_feed_ingestion_scans_each_batch_at_most_four_times(store, deliver):
    for day in (1, 2):
        bars = (
            make_feed_row("A", day, 1.0),
            make_feed_row("B", day, None),
            make_feed_row("C", day, 1e12),
        )
        # With caching disabled, every scan of the batch adds to numInputRows.
        job = replace(
            tables.land_feed(store, deliver("feed_bars", *bars)), rereads=False
        )
        assert sum(
            progress.numInputRows for progress in job.catch_up().recentProgress
        ) <= 4 * len(bars)


def test_rejected_bars_are_recorded_once_even_with_null_keys(store, deliver):
    bars = [
        make_feed_row("A", 1, 1.0, bar_id=1),
        make_feed_row("A", 2, float("nan"), bar_id=2),
        make_feed_row(None, 2, None, bar_id=3),
        make_feed_row("A", 3, 1.0, bar_id=4, volume=None, dividend=0.5),
        make_feed_row(None, 3, 1e12, bar_id=5, bar_time=None),
    ]
    for batch in ([], bars * 2, bars):
        tables.land_feed(store, deliver("feed_bars", *batch)).catch_up()
    assert to_sorted_rows(store.landing.read()["id", "symbol", "close"]) == [
        (1, "A", 1)
    ]
    dropped_df = store.table("dropped_feed_bars").read()
    assert to_sorted_rows(dropped_df["bar_id", "symbol"]) == [(2, "A"), (3, None)]
    quarantined_df = store.table("quarantined_feed_bars").read()
    assert quarantined_df.columns == [*FEED_BARS.names, "trade_date", "reason"]
    assert to_sorted_rows(quarantined_df["bar_id", "dividend", "reason"]) == [
        (4, 0.5, "volume missing"),
        (5, None, "no valid trade date"),
    ]


def test_dimension_upsert_matches_reference_sql(run_in_pieces, awkward_dir):
    store = run_in_pieces(tables.apply_edits, "instrument_list")
    dimension_df = (
        tables.get_streaming_dimension_table(store)
        .read()
        .drop("updated_at")
        .fillna({"edits": 0})
    )
    assert_matches_sql(dimension_df, "stream_dim_upsert", awkward_dir)


def test_incomplete_edits_are_quarantined(run_in_pieces, awkward_dir):
    store = run_in_pieces(tables.set_edits_aside, "instrument_list")
    incomplete_sql = (
        "SELECT entry_id FROM instrument_list ANTI JOIN entries USING (entry_id)"
    )
    quarantined_df = store.table("set_aside_entries").read().select("entry_id")
    assert assert_same_rows(quarantined_df, select(incomplete_sql, awkward_dir)) > 0


@pytest.mark.parametrize(
    ("name", "define", "table"),
    [
        ("stream_latest_quote", quotes.update_board, quotes.quote_board),
        ("stream_price_alerts", quotes.raise_price_alerts, quotes.price_alerts),
        ("stream_feed_quality_windows", monitors.count_feed_hours, monitors.feed_hours),
        ("stream_feed_silences", monitors.watch_silences, monitors.feed_silences),
    ],
)
def test_feed_monitoring_matches_reference_sql(
    run_in_pieces, awkward_dir, name, define, table
):
    assert_matches_sql(
        table(run_in_pieces(define, "feed_bars")).read(), name, awkward_dir
    )


def test_cross_check_matches_reference_sql(run_in_pieces, awkward_dir):
    store = run_in_pieces(cross_check.cross_check_sources, "price_batches", "feed_bars")
    verdicts_df = cross_check.source_verdicts(store).read()
    assert_matches_sql(verdicts_df, "stream_source_mismatches", awkward_dir)


@pytest.fixture
def cross_checked(store, deliver):
    """Cross-check additional batch rows and feed bars, and return all verdicts so far."""

    def run(batch_rows, feed_bars):
        streams = deliver("price_batches", *batch_rows), deliver(
            "feed_bars", *feed_bars
        )
        cross_check.cross_check_sources(store, *streams).catch_up()
        return to_sorted_rows(
            cross_check.source_verdicts(store).read()["row_id", "bar_id", "verdict"]
        )

    return run


def test_cross_check_does_not_rescan_newly_written_bars(cross_checked, monkeypatch):
    scanned_folders, original_scan = [], Table.scan

    def scan_spy(table, folders):
        scanned_folders.extend(folders)
        return original_scan(table, folders)

    monkeypatch.setattr(Table, "scan", scan_spy)
    verdicts = cross_checked(
        [make_batch_row(1, "A", 1, 5.0, row_id=1)],
        [make_feed_row("A", 1, 5.0, bar_id=7)],
    )
    assert verdicts == [(1, 7, "match")]
    assert [folder for folder in scanned_folders if "/feed_closes/" in folder] == []


@pytest.mark.usefixtures("as_on_a_cluster")
def test_cross_check_handles_late_duplicate_and_null_key_rows_in_both_sources(
    cross_checked,
):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)

    def make_row(row_id, symbol, delivered_at=at(20)):
        return make_batch_row(
            1, symbol, 1, 5.0, row_id=row_id, delivered_at=delivered_at
        )

    def make_bar(bar_id, symbol, close, received_at):
        return make_feed_row(symbol, 1, close, bar_id=bar_id, received_at=received_at)

    assert cross_checked([], []) == []
    batch_rows = [
        make_row(1, "A"),
        make_row(1, "A"),
        make_row(2, "B"),
        make_row(3, "B", at(60)),
        make_row(4, None),
    ]
    assert cross_checked(batch_rows, []) == [
        (row_id, None, "unmatched") for row_id in (1, 2, 3)
    ]

    feed_bars = [
        *[make_bar(1, "A", 5.0, at(20) + week)] * 2,
        make_bar(2, "A", 9.0, at(20) + week + microsecond),
        make_bar(3, "A", None, at(20)),
        make_bar(4, "B", 9.0, at(20) - week),
        make_bar(5, "B", 5.0, at(20) - week - microsecond),
        make_bar(6, "B", 5.0, at(40)),
        make_bar(7, None, 5.0, at(20)),
    ]
    updated_verdicts = [(1, 1, "match"), (2, 4, "mismatch"), (3, None, "unmatched")]
    assert cross_checked([], feed_bars) == updated_verdicts
    assert cross_checked([make_row(1, "A"), make_row(5, "B", at(41))], []) == [
        *updated_verdicts,
        (5, 6, "match"),
    ]


def test_restart_reads_only_new_files(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = quotes.update_board(
        store, read_parquet_stream(spark, str(input_dir), FEED_BARS)
    )
    initial_bars = [make_feed_row("A", 1, 1.0), make_feed_row("B", 1, 2.0)]
    pq.write_table(make_arrow_table("feed_bars", initial_bars), input_dir / "1.parquet")
    job.catch_up()

    pq.write_table(
        make_arrow_table("feed_bars", [make_feed_row("A", 2, 3.0)]),
        input_dir / "2.parquet",
    )
    query = job.keep_running("100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    assert to_sorted_rows(quotes.quote_board(store).read()["symbol", "close"]) == [
        ("A", 3),
        ("B", 2),
    ]
