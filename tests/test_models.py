"""Tests for model accuracy on holdout data and for data leakage."""

import math
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.dataset import Dataset
from marketframe.models import forecasts, queries
from marketframe.models.anomalies import anomaly_scores
from marketframe.models.clusters import FEATURES, clustered
from marketframe.models.sectors import suggested_sectors
from marketframe.operators.facts import daily_facts
from marketframe.schemas import PRICE, PRICE_COLUMNS
from marketframe.session import create_report_df
from tests.building import day, frame, make_price_history, instrument
from tests.comparing import (
    SQL,
    assert_same_rows,
    build_return_matrix,
    to_sorted_rows,
    select,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.forecast_volume, SQL["held_out_log_volumes"]),
        (queries.predict_return_direction, SQL["held_out_directions"]),
        (queries.cluster_symbols, SQL["trading_traits"]),
        (queries.suggest_sector, SQL["symbols_with_long_histories"]),
        (queries.score_bar_anomalies, "SELECT id, symbol, trade_date FROM raw_prices"),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_every_row_gets_a_result(spark, awkward_dir, query, statement):
    result = query(spark, awkward_dir).toArrow()
    expected = select(statement, awkward_dir)
    assert assert_same_rows(result.select(expected.column_names), expected) > 0
    assert (
        not result[expected.num_columns]
        .to_pandas()
        .replace(math.inf, None)
        .isna()
        .any()
    )


def test_volume_forecasts_outperform_baseline(spark, sample_dir):
    predictions = queries.forecast_volume(spark, sample_dir).toPandas()
    model_error, baseline_error = (
        np.linalg.norm(predictions[name] - predictions.actual_log_volume)
        for name in ("predicted_log_volume", "baseline_log_volume")
    )
    assert model_error <= 0.95 * baseline_error


def test_direction_forecasts_outperform_random_baseline(spark, sample_dir):
    predictions = queries.predict_return_direction(spark, sample_dir).toPandas()
    is_up = predictions.went_up

    def roc_auc(score):
        return (score.astype(float).rank()[is_up].mean() - (is_up.sum() + 1) / 2) / (
            ~is_up
        ).sum()

    momentum_auc = roc_auc(predictions.previous_return_pct)
    assert roc_auc(predictions.up_probability) >= momentum_auc - 0.02
    assert -np.log(
        predictions.up_probability.where(is_up, 1 - predictions.up_probability)
    ).mean() < math.log(2)


@pytest.mark.parametrize(
    "forecast", [forecasts.volume_forecasts, forecasts.direction_forecasts]
)
def test_forecasts_have_no_lookahead_bias(spark, sample_dir, forecast):
    dataset = Dataset(spark, sample_dir)
    cutoff_date = date(2025, 5, 6)
    factor = F.when(F.col("trade_date") >= cutoff_date, 3).otherwise(1)
    scaled_columns = {
        "volume": F.col("volume") * factor,
        "close": (F.col("close") * factor).cast(PRICE),
    }

    def forecast_through_cutoff(prices):
        scored = forecast(
            daily_facts(prices, dataset.dimension()), queries.HOLDOUT_START
        )
        predictions = scored.select("symbol", "trade_date", scored.columns[-1])
        return predictions.where(F.col("trade_date") <= cutoff_date)

    prices = dataset.prices()
    assert_same_rows(
        forecast_through_cutoff(prices.withColumns(scaled_columns)),
        forecast_through_cutoff(prices),
    )


@pytest.mark.parametrize(
    "score_from", [day(1), day(28)], ids=["no examples", "all alike"]
)
def test_forecasts_are_finite_with_empty_or_constant_training_data(spark, score_from):
    prices = frame(spark, "raw_prices", make_price_history("A", [5] * 30))
    facts = daily_facts(prices, frame(spark, "dim_stock", [instrument("A")]))
    volume_forecast = forecasts.volume_forecasts(facts, score_from).first()
    assert volume_forecast.predicted_log_volume == pytest.approx(math.log(100))
    assert (
        0
        < forecasts.direction_forecasts(facts, score_from).first().up_probability
        <= 0.5
    )


def test_garch_fits_are_consistent_and_no_worse_than_grid_search(spark, data_dir):
    matrix = build_return_matrix(data_dir)
    param_grid = [
        (a / 20, b / 20) for a, b in product(range(20), repeat=2) if a + b < 20
    ]
    fits = to_sorted_rows(queries.fit_volatility_models(spark, data_dir))
    eligible_symbols = matrix.columns[(matrix.count() >= 100) & (matrix.nunique() > 1)]
    assert [fit[0] for fit in fits] == list(eligible_symbols)
    for (
        symbol,
        count,
        long_run_variance,
        alpha,
        beta,
        log_likelihood,
        next_volatility,
    ) in fits:
        squared_residuals = (matrix[symbol].dropna() - matrix[symbol].mean()) ** 2
        alphas, betas = np.array([(alpha, beta), *param_grid]).T
        variances = np.full_like(alphas, squared_residuals.mean())
        log_likelihoods = 0
        for squared_residual in squared_residuals:
            log_likelihoods -= (
                np.log(2 * np.pi * variances) + squared_residual / variances
            ) / 2
            variances = (
                (1 - alphas - betas) * squared_residuals.mean()
                + alphas * squared_residual
                + betas * variances
            )
        expected = (
            len(squared_residuals),
            squared_residuals.mean(),
            log_likelihoods[0],
            math.sqrt(variances[0]),
        )
        assert (
            count,
            long_run_variance,
            log_likelihood,
            next_volatility,
        ) == pytest.approx(expected)
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert log_likelihood >= log_likelihoods.max() - 1e-6


def test_factor_loadings_match_leading_singular_vector(spark, data_dir):
    matrix = build_return_matrix(data_dir)
    matrix = matrix.loc[:, (matrix.count() >= 60) & (matrix.nunique() > 1)]
    _, singular_values, vectors = np.linalg.svd(
        ((matrix - matrix.mean()) / matrix.std()).fillna(0)
    )
    explained_variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
    assert to_sorted_rows(queries.market_factor_loadings(spark, data_dir)) == [
        (
            symbol,
            pytest.approx(loading, abs=1e-9),
            pytest.approx(explained_variance_ratio),
        )
        for symbol, loading in zip(
            matrix, vectors[0] * np.sign(vectors[0].sum()), strict=True
        )
    ]


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, sample_dir):
    result = queries.cluster_symbols(spark, sample_dir).toPandas()
    points = (
        (result[FEATURES] - result[FEATURES].mean()) / result[FEATURES].std(ddof=0)
    ).to_numpy()

    def compute_inertia(labels):
        return sum(
            points[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        return compute_inertia(labels)

    assert set(result.cluster_no) == {1, 2, 3, 4}
    assert compute_inertia(result.cluster_no.to_numpy()) <= 1.15 * min(
        map(run_kmeans, range(200))
    )


def test_four_distinct_points_form_four_clusters(spark):
    log_prices = [0.0] * 50 + [1.0, 1.001, 9.0]
    schema = "symbol int, log_range double, log_volume double, log_price double"
    features = create_report_df(
        spark, [(i, 0.1, 7.0, p) for i, p in enumerate(log_prices)], schema
    )
    assert to_sorted_rows(clustered(features).select("cluster_no").distinct()) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_sector_suggestions_are_accurate_without_label_leakage(spark, sample_dir):
    suggestions = (
        queries.suggest_sector(spark, sample_dir).toPandas().set_index("symbol")
    )
    assert suggestions.agrees.mean() >= 0.7

    dataset = Dataset(spark, sample_dir)
    symbol = suggestions.index[suggestions.agrees].min()
    corrupted_sector = F.when(F.col("symbol") == symbol, "Mistyped").otherwise(
        F.col("sector")
    )
    corrupted_dimension = dataset.dimension().withColumn("sector", corrupted_sector)
    new_suggestions = suggested_sectors(
        dataset.prices(), corrupted_dimension, block_size=5
    )
    (row,) = new_suggestions.where(F.col("symbol") == symbol).collect()
    assert (row.suggested_sector, row.agrees) == (suggestions.sector[symbol], False)


def test_anomaly_scores_flag_bad_ticks_but_not_stock_splits(spark, sample_dir):
    # Inject a synthetic bad tick (10x prices for one day) and a later 2-for-1 stock split.
    dataset = Dataset(spark, sample_dir)
    bad_tick_date = date(2025, 2, 12)
    split_date = date(2025, 3, 12)
    trade_date = F.col("trade_date")
    factor = (
        F.when(trade_date == bad_tick_date, 10)
        .when(trade_date >= split_date, 0.5)
        .otherwise(1)
    )
    scaled_columns = {
        name: (F.col(name) * factor).cast(PRICE) for name in PRICE_COLUMNS
    }
    scores = anomaly_scores(
        dataset.prices().withColumns(scaled_columns), dataset.dimension()
    ).toPandas()
    flag_rate = scores.groupby("trade_date").is_suspect.mean()
    assert (
        flag_rate[bad_tick_date] > 0.9
        and flag_rate[split_date] < 0.05
        and flag_rate.drop(bad_tick_date).mean() < 0.005
    )
