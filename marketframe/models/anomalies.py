"""Score price bars by their deviation from each symbol's baseline.

A close that is ten times too high passes the six data quality checks. This model flags it and
distinguishes it from a stock split: a bad tick reverts the next day, while a split persists.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.bars import any_price
from marketframe.operators.facts import symbol_date_window, tracked_prices
from marketframe.schemas import BAR_KEY, PRICE_COLUMNS
from marketframe.scratch import materialize

FEATURES = ["spike", "body", "range", "volume"]

# A feature's baseline is this quantile of its values, which is robust to a few corrupt bars.
_BASELINE_QUANTILE = 0.9

# Weight of the market-wide prior, as an equivalent number of the symbol's own bars.
_PRIOR_BARS = 20

# Prices are floored at one tick, so that the log of a zero price is an outlier, not undefined.
_TICK_SIZE = 0.0001


def anomaly_scores(
    prices: DataFrame, dimension: DataFrame, threshold: float = 10
) -> DataFrame:
    """Compute each stored bar's `anomaly_score`: its largest feature-to-baseline ratio.

    `strangest_trait` names that feature. Baselines are estimated per symbol and shrunk toward the
    baseline of all tracked symbols, so that short or flat histories are also scored reliably.
    `passes_checks` indicates whether the bar passes the quality gate's row-level checks.
    """
    features = materialize(_compute_features(prices))
    market_baselines = tracked_prices(features, dimension).agg(
        *(
            F.percentile_approx(name, _BASELINE_QUANTILE, 1000).alias(name)
            for name in FEATURES
        )
    )
    priors = market_baselines.first().asDict()
    symbol_window = Window.partitionBy("symbol")

    def score_feature(name: str) -> Column:
        bar_count = F.count(name).over(symbol_window)
        symbol_baseline = F.percentile(name, _BASELINE_QUANTILE).over(symbol_window)
        prior = priors[name] or _TICK_SIZE
        baseline = (bar_count * symbol_baseline + _PRIOR_BARS * prior) / (
            bar_count + _PRIOR_BARS
        )
        return F.struct(
            (F.col(name) / baseline).alias("score"), F.lit(name).alias("trait")
        )

    score = F.coalesce("worst.score", F.lit(0.0))
    return features.withColumn(
        "worst", F.greatest(*map(score_feature, FEATURES))
    ).select(
        "id",
        *BAR_KEY,
        score.alias("anomaly_score"),
        F.when(score > 0, F.col("worst.trait")).alias("strangest_trait"),
        (score >= threshold).alias("is_suspect"),
        "passes_checks",
    )


def _compute_features(prices: DataFrame) -> DataFrame:
    """Compute each bar's features as log-scale distances, null where an input is missing.

    `spike` and `volume` measure how far the close and volume lie outside the range of the two
    adjacent days. `body` is the open-to-close distance, and `range` spans all four prices.
    """

    def clipped_log(name: str, min_value: float) -> Column:
        value = F.col(name).cast("double")
        return F.log(F.when(value < min_value, min_value).otherwise(value))

    def measure_spike(name: str) -> Column:
        lag = F.lag(name).over(symbol_date_window())
        lead = F.lead(name).over(symbol_date_window())
        excess = F.abs(F.col(name) - (lag + lead) / 2) - F.abs(lag - lead) / 2
        return F.when(excess < 0, 0.0).otherwise(excess)

    is_valid = ~any_price(F.isnull) & (F.col("high") >= F.col("low"))
    log_prices = {name: clipped_log(name, _TICK_SIZE) for name in PRICE_COLUMNS}
    log_bars = prices.withColumns(
        {"passes_checks": is_valid, "volume": clipped_log("volume", 1), **log_prices}
    )
    return log_bars.select(
        "id",
        *BAR_KEY,
        "passes_checks",
        measure_spike("close").alias("spike"),
        F.abs(F.col("close") - F.col("open")).alias("body"),
        (F.greatest(*PRICE_COLUMNS) - F.least(*PRICE_COLUMNS)).alias("range"),
        measure_spike("volume").alias("volume"),
    )
