"""Predefined queries that read, write, transfer and compact a store's tables."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.dataset import Dataset
from marketframe.functions.bars import cast_to_storage_types
from marketframe.operators.facts import daily_facts, join_dimension, with_metrics
from marketframe.operators.ingestion import deduplicate_bars
from marketframe.operators.instruments import listed_instruments
from marketframe.schemas import BAR_KEY, DIM_STOCK, FACT_DAILY_PRICES, PRICE_BATCHES
from marketframe.session import create_report_df
from marketframe.store import database
from marketframe.store.landing import monthly_manifest
from marketframe.store.modes import TableExistsError, write_table
from marketframe.store.rules import ConstraintViolations, ConstraintViolationError

SECTOR_ACTIVITY = """
SELECT symbol, company_name, sector,
       count(*) AS row_count, max(trade_date) AS latest_date, sum(volume) AS total_volume
FROM raw_prices JOIN dim_stock USING (symbol)
WHERE trade_date BETWEEN :start AND :end AND array_contains(:sectors, sector)
GROUP BY symbol, company_name, sector
"""

# The last sector mimics SQL injection. Parameter binding treats it as a plain string literal.
FIRST_QUARTER = {
    "start": date(2025, 1, 1),
    "end": date(2025, 3, 31),
    "sectors": ["Banking", "Food & Drink", "x' OR '1'='1"],
}

WEEK_OF_REBUILDS = tuple(datetime(2025, 6, day, tzinfo=UTC) for day in (17, 18, 19, 20))

_DETAILS = ("company_name", "sector")


def parameterized_select(
    spark: SparkSession,
    data_dir: str,
    statement: str = SECTOR_ACTIVITY,
    parameters: Mapping[str, Any] = FIRST_QUARTER,
) -> DataFrame:
    """Run a SELECT with named parameters. Defaults to a quarter's activity in selected sectors."""
    return Dataset(spark, data_dir).store().select(statement, parameters)


def database_round_trip(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Export the store to a database, reimport it, and return landing rows with company names.

    A local session falls back to an embedded database if no URL is given or configured.
    """
    dataset = Dataset(spark, data_dir)
    target_db = _database(spark, url)
    imported_store = dataset.empty_store()
    database.export_store(dataset.store(), target_db)
    database.import_store(target_db, imported_store)
    prices = imported_store.landing.read()
    companies = imported_store.dimension.read().select("symbol", "company_name")
    return prices.join(companies, "symbol", "left").select(
        *prices.columns, "company_name"
    )


def write_table_modes(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Report the results of five writes to one table in append, replace and fail modes."""
    dataset = Dataset(spark, data_dir)
    table = dataset.empty_store().table("price_batches", PRICE_BATCHES)
    batches = dataset.table("price_batches")
    is_recent = F.col("delivered_at") >= cutoff
    writes = [
        ("append", batches.filter(~is_recent)),
        ("append", batches),
        ("replace", batches.filter(F.lit(False))),
        ("fail", batches),
        ("replace", batches.filter(is_recent)),
    ]
    report_rows = []
    for write_no, (mode, df) in enumerate(writes, start=1):
        try:
            rows_written = write_table(table, df, mode)
            outcome = "written" if rows_written else "skipped"
        except TableExistsError:
            rows_written, outcome = 0, "refused"
        report_rows.append(
            (write_no, mode, outcome, rows_written, table.read().count())
        )
    return create_report_df(
        spark,
        report_rows,
        "write_no int, write_mode string, outcome string, rows_written bigint, rows_after bigint",
    )


def compact_landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing table into monthly partitions and return its manifest."""
    landing = Dataset(spark, data_dir).store().landing
    landing.compact()
    return monthly_manifest(landing.read())


def guarded_store_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report constraint checks for an invalid and a valid write to each of three store tables."""
    dataset = Dataset(spark, data_dir)
    now = datetime.now(UTC)
    store = dataset.store()
    batches = dataset.table("price_batches")
    instruments = dataset.table("instrument_list").withColumn("updated_at", F.lit(now))
    new_instruments = listed_instruments(instruments).join(
        dataset.dimension(), "symbol", "left_anti"
    )
    deduplicated_bars = deduplicate_bars(batches.dropna(subset=BAR_KEY), "row_id")
    dimension = store.dimension
    facts = store.facts
    landing = store.landing
    writes = [
        (dimension, lambda: dimension.append(instruments)),
        (dimension, lambda: dimension.append(new_instruments)),
        (facts, lambda: facts.replace(daily_facts(dataset.prices(), dimension.read()))),
        (facts, lambda: facts.replace(with_metrics(dataset.prices()))),
        (
            landing,
            lambda: landing.land(batches.withColumns(cast_to_storage_types()), now),
        ),
        (landing, lambda: landing.insert_new(deduplicated_bars, now)),
    ]
    report_rows = []
    for write_no, (table, write) in enumerate(writes, start=1):
        try:
            write()
            violations, outcome = ConstraintViolations(), "written"
        except ConstraintViolationError as error:
            violations, outcome = error.breaches, "refused"
        table_name = table.path.rpartition("/")[2]
        report_rows.append(
            (write_no, table_name, *violations, outcome, table.read().count())
        )
    return create_report_df(
        spark,
        report_rows,
        "write_no int, table_name string, null_rows bigint, repeated_key_rows bigint, "
        "orphan_rows bigint, outcome string, rows_after bigint",
    )


def _database(spark: SparkSession, url: str | None) -> database.Database:
    url = (
        url
        or spark.conf.get(database.URL_SETTING, None)
        or database.embedded_database_url(spark)
    )
    return database.configured_database(spark, url)
