"""Read-only access to the folder of input tables used by the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from marketframe import schemas
from marketframe.operators.facts import (
    WIDE_RETURN_TYPE,
    daily_facts,
    daily_returns,
    tracked_prices,
)
from marketframe.operators.ingestion import missing_ranges
from marketframe.operators.instruments import listed_symbols
from marketframe.scratch import scratch_path
from marketframe.settings import RunSettings
from marketframe.store import Store

# Default run settings for the predefined queries.
DEFAULT_RUN = RunSettings(run_time=datetime(2025, 6, 26, 14, tzinfo=UTC))

TABLE_SCHEMAS = {
    "basket_files": schemas.TEXT_FILES,
    "dashboard_requests": schemas.DASHBOARD_REQUESTS,
    "dim_stock": schemas.DIM_STOCK,
    "feed_bars": schemas.FEED_BARS,
    "instrument_list": schemas.INSTRUMENT_LIST,
    "price_batches": schemas.PRICE_BATCHES,
    "price_files": schemas.TEXT_FILES,
    "raw_prices": schemas.RAW_PRICES,
    "vendor_responses": schemas.VENDOR_RESPONSES,
}


class Dataset:
    """Read-only input tables, each stored as a file or folder at `<folder>/<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def prices(self) -> DataFrame:
        """Read the landing table."""
        return self.table("raw_prices")

    def dimension(self) -> DataFrame:
        return self.table("dim_stock")

    def tracked_prices(self) -> DataFrame:
        """Return the landing rows for symbols in the dimension: the fact table without metrics."""
        return tracked_prices(self.prices(), self.dimension())

    def facts(self, return_type: DecimalType = schemas.RETURN) -> DataFrame:
        """Compute the fact table on the fly from the landing and dimension tables."""
        return daily_facts(self.prices(), self.dimension(), return_type)

    def returns(self, return_type: DecimalType = WIDE_RETURN_TYPE) -> DataFrame:
        """Compute the non-null daily returns for symbols in the dimension."""
        return daily_returns(self.tracked_prices(), return_type)

    def listed_symbols(self) -> DataFrame:
        return listed_symbols(self.table("instrument_list"))

    def fetch_plan(self, settings: RunSettings) -> DataFrame:
        """Return the missing date range to fetch for each listed symbol."""
        return missing_ranges(self.listed_symbols(), self.prices(), settings)

    def empty_store(self) -> Store:
        """Create an empty store in the shared scratch folder, kept until the application exits."""
        return Store(self.spark, scratch_path(self.spark, "store"))

    def store(self) -> Store:
        """Create a scratch store seeded with the landing and dimension tables, without copying."""
        store = self.empty_store()
        store.landing.adopt(self.path("raw_prices"))
        store.dimension.adopt(self.path("dim_stock"))
        return store
