"""Cluster symbols by volatility, trading volume and price level."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.scratch import materialize
from marketframe.session import run_concurrently

FEATURES = ["log_range", "log_volume", "log_price"]


def trading_traits(facts: DataFrame, min_rows: int = 60) -> DataFrame:
    """Compute each symbol's mean log daily range, log volume and log close over its valid bars."""
    is_positive = (F.col("low") > 0) & (F.col("close") > 0) & (F.col("volume") > 0)
    return (
        facts.filter(is_positive & (F.col("high") >= F.col("low")))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(F.log(F.col("high").cast("double") / F.col("low"))).alias(
                "log_range"
            ),
            F.avg(F.log("volume")).alias("log_volume"),
            F.avg(F.log("close")).alias("log_price"),
        )
        .filter(F.col("row_count") >= min_rows)
        .drop("row_count")
    )


def clustered(
    features: DataFrame, num_clusters: int = 4, num_restarts: int = 6
) -> DataFrame:
    """Add a 1-based `cluster_no` by running k-means on the standardised features.

    A single run can converge to a poor local optimum, so several seeds are tried and the model
    with the lowest training cost is used.
    """
    features = materialize(features)
    moments = features.agg(
        *(F.array(F.avg(c), F.stddev_pop(c)).alias(c) for c in FEATURES)
    ).first()
    if moments[0][0] is None:
        return features.withColumn("cluster_no", F.lit(1))

    # A standard deviation within rounding error means the feature is constant across symbols.
    z_scores = (
        (F.col(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in moments.asDict().items()
    )
    points = features.withColumn("features", array_to_vector(F.array(*z_scores)))
    estimators = (
        KMeans(k=num_clusters, seed=seed, tol=0.02) for seed in range(num_restarts)
    )
    models = run_concurrently(
        features.sparkSession, *(partial(e.fit, points) for e in estimators)
    )
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )
    return predictions.select(
        *features.columns, (F.col("prediction") + 1).alias("cluster_no")
    )
