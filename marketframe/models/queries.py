"""Entry points for running the models on a stored dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketframe.dataset import Dataset
from marketframe.models import (
    anomalies,
    clusters,
    factors,
    forecasts,
    sectors,
    volatility,
)
from marketframe.operators.facts import WIDE_RETURN_TYPE

# Forecast models are trained on data before this date and scored on the rest.
HOLDOUT_START = date(2025, 4, 1)


def forecast_volume(
    spark: SparkSession, data_dir: str, score_from: date = HOLDOUT_START
) -> DataFrame:
    """Forecast each symbol's next-day trading volume over the holdout period."""
    return forecasts.volume_forecasts(
        Dataset(spark, data_dir).tracked_prices(), score_from
    )


def predict_return_direction(
    spark: SparkSession, data_dir: str, score_from: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of a positive next-day return over the holdout period."""
    facts = Dataset(spark, data_dir).facts(WIDE_RETURN_TYPE)
    return forecasts.direction_forecasts(facts, score_from)


def fit_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast its next-day volatility."""
    return volatility.fit_garch(Dataset(spark, data_dir).returns())


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the first principal component of all returns."""
    return factors.leading_factor(Dataset(spark, data_dir).returns())


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by volatility, trading volume and price level."""
    return clusters.clustered(
        clusters.trading_traits(Dataset(spark, data_dir).tracked_prices())
    )


def suggest_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each symbol's sector from its prices to flag manual data entry errors."""
    dataset = Dataset(spark, data_dir)
    return sectors.suggested_sectors(dataset.prices(), dataset.dimension())


def score_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored bar to detect corrupt prices that pass the six data quality checks."""
    dataset = Dataset(spark, data_dir)
    return anomalies.anomaly_scores(dataset.prices(), dataset.dimension())
