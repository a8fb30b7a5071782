"""Next-day forecasts. Features use only preceding rows, and models train on pre-cutoff data."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.facts import symbol_date_window
from marketframe.schemas import BAR_KEY, RETURN
from marketframe.scratch import materialize

BASELINE_ROWS = 20

# Clip log-odds to this magnitude to prevent overconfident forecasts, regardless of training data.
_MAX_LOG_ODDS = 7.0


def volume_forecasts(facts: DataFrame, score_from: date) -> DataFrame:
    """Forecast log volume from `score_from` onward, alongside the actual value and a baseline.

    The baseline is the mean of the 20 preceding rows. A linear regression predicts the next value's
    deviation from it, using the deviations of shorter and longer trailing means as features.
    """

    def trailing_mean(start: int) -> Column:
        return F.avg("actual_log_volume").over(
            symbol_date_window().rowsBetween(start, -1)
        )

    window_starts = {
        "last": -1,
        "last_3": -3,
        "last_8": -8,
        "ever": Window.unboundedPreceding,
    }
    baseline = F.col("baseline_log_volume")
    examples = (
        facts.filter(F.col("volume") > 0)
        .select(*BAR_KEY, F.log("volume").alias("actual_log_volume"))
        .select(
            "*",
            F.row_number().over(symbol_date_window()).alias("row_no"),
            trailing_mean(-BASELINE_ROWS).alias("baseline_log_volume"),
            *(
                trailing_mean(start).alias(name)
                for name, start in window_starts.items()
            ),
        )
        .filter(F.col("row_no") > BASELINE_ROWS)
        .withColumns({name: F.col(name) - baseline for name in window_starts})
        .withColumn("label", F.col("actual_log_volume") - baseline)
    )
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    scored = _fit_and_score(examples, [*window_starts], estimator, score_from)
    forecast = (baseline + F.col("score")).alias("predicted_log_volume")
    return scored.select(*BAR_KEY, "actual_log_volume", baseline, forecast)


def direction_forecasts(facts: DataFrame, score_from: date) -> DataFrame:
    """Predict the probability of a positive return from `score_from` onward by logistic regression.

    Returns are bounded with tanh, so a bad tick or split has about the influence of a large normal
    move. The features are the previous return, that return relative to the symbol's recent mean
    absolute return, and a flag for flat prices.
    """
    daily_return = F.col("daily_return_pct")
    mean_abs_move = F.col("usual_move")
    trailing_window = symbol_date_window().rowsBetween(-BASELINE_ROWS, -1)
    features = {
        "last_move": F.col("last_move"),
        "relative_move": F.coalesce(
            F.tanh(F.try_divide("last_move", mean_abs_move) / 3), F.lit(0.0)
        ),
        "standing_still": (mean_abs_move == 0).cast("double"),
    }
    examples = (
        facts.withColumn("move", F.tanh(daily_return.cast("double") / 4))
        .select(
            *BAR_KEY,
            F.lag(daily_return).over(symbol_date_window()).alias("previous_return_pct"),
            (daily_return > 0).alias("went_up"),
            F.lag("move").over(symbol_date_window()).alias("last_move"),
            F.avg(F.abs("move")).over(trailing_window).alias("usual_move"),
        )
        .dropna(subset=["previous_return_pct", "went_up"])
        .withColumns({**features, "label": F.col("went_up").cast("double")})
    )
    estimator = LogisticRegression(regParam=1e-3, tol=1e-5, family="binomial")
    scored = _fit_and_score(examples, [*features], estimator, score_from)
    log_odds = F.greatest(F.lit(-_MAX_LOG_ODDS), F.least("score", F.lit(_MAX_LOG_ODDS)))
    probability = (1 / (1 + F.exp(-log_odds))).alias("up_probability")
    previous_return = F.col("previous_return_pct").cast(RETURN)
    return scored.select(*BAR_KEY, previous_return, "went_up", probability)


def _fit_and_score(
    examples: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    score_from: date,
) -> DataFrame:
    """Fit a linear model on rows before `score_from` and return the holdout rows with a `score`.

    The score is 0 if there are no training rows. Scoring uses a plain column expression, so it
    needs no feature vectors.
    """
    examples = materialize(examples)
    is_holdout = F.col("trade_date") >= score_from
    training_set = examples.filter(~is_holdout)
    score = F.lit(0.0)
    if not training_set.isEmpty():
        vectors = array_to_vector(F.array(*feature_cols)).alias("features")
        model = estimator.fit(training_set.select("label", vectors))
        weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
        score = sum(
            (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
        )
    return examples.filter(is_holdout).withColumn("score", score)
