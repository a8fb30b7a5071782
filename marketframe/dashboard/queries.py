"""Predefined dashboard queries. Per-request queries process all logged requests in one batch."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.dashboard import filters, market_charts, panels
from marketframe.dataset import Dataset
from marketframe.operators.facts import WIDE_RETURN_TYPE
from marketframe.scratch import materialize


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted sector options and the selectable date range."""
    dataset = Dataset(spark, data_dir)
    return filters.get_sector_options(dataset.prices(), dataset.dimension())


def dashboard_instrument_picker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all instruments in name order with labels, flagging the first five as defaults."""
    return filters.get_instrument_options(Dataset(spark, data_dir).dimension())


def dashboard_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's filtered, enriched and numbered price history."""
    dataset = Dataset(spark, data_dir)
    return panels.get_price_history(
        _load_selection(dataset), dataset.facts(WIDE_RETURN_TYPE), dataset.dimension()
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's KPIs: symbol count, latest date and mean daily return."""
    dataset = Dataset(spark, data_dir)
    return panels.compute_kpis(
        _load_selection(dataset), dataset.facts(WIDE_RETURN_TYPE)
    )


def dashboard_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar per symbol within each request's date range."""
    dataset = Dataset(spark, data_dir)
    return panels.get_latest_snapshot(
        _load_selection(dataset), dataset.facts(WIDE_RETURN_TYPE), dataset.dimension()
    )


def dashboard_return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily returns for each request and company."""
    dataset = Dataset(spark, data_dir)
    return panels.compute_return_box_plots(
        _load_selection(dataset), dataset.facts(WIDE_RETURN_TYPE), dataset.dimension()
    )


def dashboard_close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ordered closing price series per company for the market-wide chart."""
    dataset = Dataset(spark, data_dir)
    return market_charts.build_close_series(dataset.prices(), dataset.dimension())


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily returns outside their company's box plot whiskers, across the whole market."""
    dataset = Dataset(spark, data_dir)
    return market_charts.find_return_outliers(dataset.facts(), dataset.dimension())


def point_in_time_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested symbol's latest bar as of the request time, flagging stale prices."""
    dataset = Dataset(spark, data_dir)
    resolved_requests = filters.resolve_picked_labels(
        dataset.table("dashboard_requests"), dataset.dimension()
    )
    requested_symbols = materialize(
        resolved_requests.select("request_id", "requested_at", "symbol")
    )
    return panels.get_point_in_time_prices(requested_symbols, dataset.prices())


def _load_selection(dataset: Dataset) -> DataFrame:
    return filters.select_instruments(
        dataset.table("dashboard_requests"), dataset.dimension()
    )
