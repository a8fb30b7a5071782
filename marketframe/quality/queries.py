"""Predefined data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.dataset import DEFAULT_RUN, Dataset
from marketframe.quality import checks, deliveries, spelling, stored
from marketframe.session import run_concurrently
from marketframe.settings import RunSettings


def quality_report(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Run the six standard checks on the fact table and return their results and overall status."""
    data = Dataset(spark, data_dir)
    report = checks.run_checks(
        data.tracked_prices(), data.dimension(), checks.standard_checks(run)
    )
    return report.to_frame(spark)


def source_quality_report(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Run the six standard checks on each plug-in source to evaluate it before use."""
    data = Dataset(spark, data_dir)
    return checks.checks_per_source(data.table("price_batches"), data.dimension(), run)


def quality_history(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return end-of-day counts of stale symbols and invalid rows per exchange."""
    data = Dataset(spark, data_dir)
    return stored.health_over_time(data.prices(), data.dimension(), run)


def instrument_list_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed symbols, sectors and exchanges that look like typos of a more common value."""
    data = Dataset(spark, data_dir)
    return spelling.misspelled_values(data.table("instrument_list"), data.dimension())


def price_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each price batch and report its rejection reasons or new row count."""
    data = Dataset(spark, data_dir)
    return deliveries.batch_outcomes(data.table("price_batches"), data.prices())


def duplicate_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (symbol, trade date) keys, whether their values match or conflict."""
    return deliveries.repeated_keys(Dataset(spark, data_dir).table("price_batches"))


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor feed's duplicate, completeness, revision and latency metrics per symbol."""
    return deliveries.delivery_statistics(Dataset(spark, data_dir).table("feed_bars"))


def symbols_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked symbols without prices and stored symbols excluded from the fact table."""
    data = Dataset(spark, data_dir)
    return stored.unmatched_symbols(data.prices(), data.dimension())


def symbol_health(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Report whether each tracked symbol's prices are present, fresh and valid."""
    data = Dataset(spark, data_dir)
    return stored.health_per_symbol(data.prices(), data.dimension(), run)


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's ranges of missing trading sessions, excluding weekends and holidays."""
    data = Dataset(spark, data_dir)
    return stored.missed_sessions(data.prices(), data.dimension())


def restated_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored closing prices against the vendor's latest adjusted history."""
    data = Dataset(spark, data_dir)
    return stored.restated_closes(data.prices(), data.table("feed_bars"))
