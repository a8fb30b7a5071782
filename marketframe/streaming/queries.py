"""Predefined streaming queries. Each processes all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.dataset import TABLE_SCHEMAS, Dataset
from marketframe.schemas import BAR_COLUMNS
from marketframe.session import run_concurrently
from marketframe.streaming import cross_check, monitors, quotes, tables
from marketframe.streaming.runner import read_parquet_stream


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the vendor feed into the landing table and return its rows."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store()
    tables.land_feed(store, _read_table_stream(dataset, "feed_bars")).catch_up()
    is_new = F.col("bar_id").isNotNull().alias("is_new")
    return tables.get_streaming_landing_table(store).read().select(*BAR_COLUMNS, is_new)


def stream_fact_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the fact table from late and out-of-order price batches and return its rows."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store()
    tables.maintain_facts(
        store, _read_table_stream(dataset, "price_batches")
    ).catch_up()
    return store.facts.read()


def stream_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert instrument edits and return the dimension with each symbol's last edit and edit count."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store()
    edits = _read_table_stream(dataset, "instrument_list")
    jobs = tables.apply_edits(store, edits), tables.set_edits_aside(store, edits)
    run_concurrently(spark, *(job.catch_up for job in jobs))
    return (
        tables.get_streaming_dimension_table(store)
        .read()
        .drop("updated_at")
        .fillna({"edits": 0})
    )


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete bar for each symbol."""
    dataset = Dataset(spark, data_dir)
    store = dataset.empty_store()
    quotes.update_board(store, _read_table_stream(dataset, "feed_bars")).catch_up()
    return quotes.quote_board(store).read()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per symbol and day with a move of 5% or more from the last stored close."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store()
    quotes.raise_price_alerts(
        store, _read_table_stream(dataset, "feed_bars")
    ).catch_up()
    return quotes.price_alerts(store).read()


def stream_feed_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed volume and data quality metrics per exchange and hour."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store()
    monitors.count_feed_hours(
        store, _read_table_stream(dataset, "feed_bars")
    ).catch_up()
    return monitors.feed_hours(store).read()


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's feed gaps longer than seven days."""
    dataset = Dataset(spark, data_dir)
    store = dataset.empty_store()
    monitors.watch_silences(store, _read_table_stream(dataset, "feed_bars")).catch_up()
    return monitors.feed_silences(store).read()


def stream_source_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile plug-in source closing prices with feed bars delivered around the same time."""
    dataset = Dataset(spark, data_dir)
    store = dataset.empty_store()
    streams = _read_table_stream(dataset, "price_batches"), _read_table_stream(
        dataset, "feed_bars"
    )
    cross_check.cross_check_sources(store, *streams).catch_up()
    return cross_check.source_verdicts(store).read()


def _read_table_stream(dataset: Dataset, table_name: str) -> DataFrame:
    return read_parquet_stream(
        dataset.spark, dataset.path(table_name), TABLE_SCHEMAS[table_name]
    )
