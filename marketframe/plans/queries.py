"""Predefined batch job runs. Each uses a temporary store and does not modify its input."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.dataset import DEFAULT_RUN, Dataset
from marketframe.operators.facts import daily_facts
from marketframe.operators.instruments import diff_instrument_list
from marketframe.plans import cleaning, loading
from marketframe.plans.daily import run_daily, weekday_runs
from marketframe.plans.dimension import sync_dimension
from marketframe.plans.recovery import verify_recovery
from marketframe.schemas import BAR_COLUMNS, BAR_KEY, METRIC_COLUMNS
from marketframe.settings import RunSettings
from marketframe.sources.price_sources import feed_source


def daily_run(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Run the daily pipeline (sync, load, rebuild, check, report) and return the fact table."""
    data = Dataset(spark, data_dir)
    store = data.store()
    run_daily(
        store, data.table("instrument_list"), feed_source(data.table("feed_bars")), run
    )
    return store.facts.read()


def first_run_backfill(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Run the daily pipeline on an empty store as a full backfill and return a one-row summary."""
    data = Dataset(spark, data_dir)
    store = data.empty_store()
    source = feed_source(data.table("feed_bars"))
    report = run_daily(store, data.table("instrument_list"), source, run)
    return store.facts.read().agg(
        F.lit(report.load.symbols_listed).cast("long").alias("symbols_listed"),
        F.lit(report.load.symbols_failed).cast("long").alias("symbols_failed"),
        F.lit(report.load.rows_inserted).cast("long").alias("rows_inserted"),
        F.max("trade_date").alias("latest_date"),
        F.lit(report.quality.failures).alias("checks_failed"),
        F.lit(report.exit_code).alias("exit_code"),
    )


def ingest_new_prices(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Run an incremental load from the feed and return each listed symbol's outcome."""
    data = Dataset(spark, data_dir)
    source = feed_source(data.table("feed_bars"))
    return loading.load_new_prices(
        data.store(), data.listed_symbols(), source, run
    ).outcomes


def resume_interrupted_run(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Interrupt, restart and rerun a load, then return the landing table."""
    data = Dataset(spark, data_dir)
    store = data.store()
    is_new = F.col("id") > store.landing.last_id()
    verify_recovery(
        store, data.listed_symbols(), feed_source(data.table("feed_bars")), run
    )
    return store.landing.read().select("id", *BAR_COLUMNS, is_new.alias("is_new"))


def scheduled_week_of_runs(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2025, 6, 23, 14, tzinfo=UTC),
    last_run: datetime = datetime(2025, 6, 27, 14, tzinfo=UTC),
) -> DataFrame:
    """Replay weekday loads against the feed as of each run time and return the inserted bars."""
    data = Dataset(spark, data_dir)
    store = data.store()
    symbols = data.listed_symbols()
    feed = data.table("feed_bars")
    is_new = F.col("id") > store.landing.last_id()
    for run_time in weekday_runs(first_run, last_run):
        source = feed_source(feed.filter(F.col("received_at") <= run_time))
        loading.load_new_prices(
            store, symbols, source, replace(DEFAULT_RUN, run_time=run_time)
        )
    return store.landing.read().filter(is_new).select(*BAR_COLUMNS, "ingested_at")


def sync_dim_stock(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Upsert the instrument list into the dimension and return the updated table."""
    data = Dataset(spark, data_dir)
    store = data.store()
    sync_dimension(store, data.table("instrument_list"), run.run_time)
    return store.dimension.read()


def instrument_list_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes a dimension sync would make and how much price history they affect."""
    data = Dataset(spark, data_dir)
    return diff_instrument_list(
        data.table("instrument_list"), data.dimension(), data.prices()
    )


def land_price_batches(
    spark: SparkSession,
    data_dir: str,
    ingested_at: datetime = datetime(2025, 6, 28, tzinfo=UTC),
) -> DataFrame:
    """Insert the batches from plug-in sources and return the landing table."""
    data = Dataset(spark, data_dir)
    store = data.store()
    loading.land_batches(store, data.table("price_batches"), ingested_at)
    return store.landing.read()


def repair_missed_bars(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Backfill the gaps left by incremental loads and return the inserted bars."""
    data = Dataset(spark, data_dir)
    return loading.backfill_gaps(data.store(), data.table("feed_bars"), run.run_time)


def normalize_vendor_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw vendor frames into clean bars, handling any column order and partial rows."""
    data = Dataset(spark, data_dir)
    return cleaning.normalize_responses(
        data.empty_store(), data.table("vendor_responses")
    )


def import_price_files(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Parse each vendor CSV file using its own header and return every data row."""
    data = Dataset(spark, data_dir)
    return cleaning.import_files(
        data.empty_store(), data.table("price_files"), run.run_time
    )


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bars and return one row per bar and violated rule."""
    quarantined = cleaning.quarantine_bars(Dataset(spark, data_dir).store())
    return quarantined.select("id", F.explode("reasons").alias("reason"), *BAR_KEY)
