"""Sigma-clipped sector return statistics, excluding outliers such as bad ticks and split jumps.

A sector's retained values always form an interval. Spark aggregates that interval into a fixed
number of bins, and one small task per sector clips whole bins using exact integer arithmetic.
Spark only re-bins, at a finer resolution, when a clipping bound falls inside a bin. Any number of
clipping iterations therefore takes a few passes, and task input size does not grow with the sector.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.decimals import TICKS_PER_UNIT, ticks
from marketframe.operators.facts import join_dimension
from marketframe.operators.quantiles import bin_no
from marketframe.operators.skew import salted_join
from marketframe.scratch import materialize

_CLIPPING_STATE_SCHEMA = (
    "sector string, return_count bigint, kept_count bigint, rounds int, "
    "mean_return_pct double, stddev_pct double, low bigint, high bigint, settled boolean"
)


def compute_sigma_clipped_stats(
    returns: DataFrame, dimension: DataFrame, num_sigmas: int = 3, bins: int = 2**18
) -> DataFrame:
    """Compute sector stats, iteratively clipping returns beyond `num_sigmas` of the mean."""
    value_counts = materialize(
        join_dimension(returns, dimension, "sector")
        .groupBy("sector", ticks("daily_return_pct").alias("value"))
        .count()
    )
    unconverged = value_counts.groupBy("sector").agg(
        F.sum("count").alias("return_count"),
        F.lit(0).alias("rounds"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )

    def clip_sector(bin_moments: pd.DataFrame) -> pd.DataFrame:
        return _clip_bins(bin_moments, num_sigmas)

    converged = None
    while True:
        updated = (
            _compute_bin_moments(value_counts, unconverged, bins)
            .groupBy("sector")
            .applyInPandas(clip_sector, _CLIPPING_STATE_SCHEMA)
        )
        state = materialize(
            updated if converged is None else updated.unionByName(converged)
        )
        converged = state.where("settled")
        unconverged = state.where(~F.col("settled"))
        if unconverged.isEmpty():
            return converged.drop("low", "high", "settled")


def _compute_bin_moments(
    value_counts: DataFrame, intervals: DataFrame, bins: int
) -> DataFrame:
    """Compute exact moments of each sector's retained values in up to `bins` equal-width bins."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    decimal_value = value.cast("decimal(19,0)")
    return (
        salted_join(value_counts, intervals, "sector", "value")
        .where(value.between(low, high))
        .groupBy(
            "sector", "return_count", "rounds", bin_no("value", bins).alias("bin_no")
        )
        .agg(
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            F.sum("count").alias("n"),
            F.sum(decimal_value * F.col("count")).alias("total"),
            F.sum(decimal_value * decimal_value * F.col("count")).alias("squares"),
        )
    )


def _clip_bins(bins: pd.DataFrame, num_sigmas: int) -> pd.DataFrame:
    """Clip one sector until no outliers remain (`settled`) or a bound falls inside a bin."""
    sector, return_count, iterations = bins.loc[0, ["sector", "return_count", "rounds"]]
    low = int(bins["least"].min())
    high = int(bins["greatest"].max())
    moments, converged = _sum_moments(bins), True
    while converged:
        n, total, sum_squares = moments
        variance_numerator = n * sum_squares - total**2
        # |x - mean| <= num_sigmas * stddev, multiplied through by n to keep integer arithmetic.
        scaled_threshold = math.isqrt(
            num_sigmas**2 * n * variance_numerator // max(n - 1, 1)
        )
        low = max(low, -((scaled_threshold - total) // n))
        high = min(high, (total + scaled_threshold) // n)
        has_outliers = (bins["least"] < low) | (bins["greatest"] > high)
        if not has_outliers.any():
            break
        clipped_bins = bins[has_outliers]
        bins = bins[~has_outliers]
        moments = moments - _sum_moments(clipped_bins)
        iterations = iterations + 1
        converged = bool(
            ((clipped_bins["greatest"] < low) | (clipped_bins["least"] > high)).all()
        )

    mean = total / (n * TICKS_PER_UNIT)
    stddev = (
        math.sqrt(variance_numerator / (n * (n - 1))) / TICKS_PER_UNIT
        if n > 1
        else None
    )
    return pd.DataFrame(
        [(sector, return_count, n, iterations, mean, stddev, low, high, converged)]
    )


def _sum_moments(bins: pd.DataFrame) -> np.ndarray:
    """Return the count, sum and sum of squares as arbitrary-precision integers."""
    return np.array(
        [sum(map(int, bins[name])) for name in ("n", "total", "squares")], object
    )
