"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.skew import ROWS_PER_TASK, apply_by_group_size, salted_join
from marketframe.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute linearly interpolated quantiles of a non-null integer column for each group.

    The result has one column per probability. `percentile` holds a whole group in one task's
    memory, so it is only used for groups of at most `rows_per_task` rows. Larger groups use an
    iterative histogram search with that many bins, which gives the same results. `df` is read more
    than once, so it should be materialized.
    """

    def compute_in_memory(small_groups: DataFrame) -> DataFrame:
        percentiles = F.percentile(value_col, list(probabilities.values()))
        quantiles = (percentiles[i].alias(name) for i, name in enumerate(probabilities))
        return small_groups.groupBy(*group_cols).agg(*quantiles)

    def compute_by_histogram(large_groups: DataFrame) -> DataFrame:
        points = F.array(
            *(
                point
                for item in probabilities.items()
                for point in _interpolation_points(*item)
            )
        )
        group_stats = large_groups.groupBy(*group_cols).agg(
            F.count("*").alias("size"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
        targets = materialize(
            group_stats.select(*group_cols, "low", "high", F.inline(points))
        )
        while not targets.filter("low < high").isEmpty():
            targets = materialize(
                _narrow_target_ranges(
                    targets, large_groups, group_cols, value_col, rows_per_task
                )
            )
        weighted_sum = F.sum(F.col("low") * F.col("weight"))
        return (
            targets.groupBy(*group_cols)
            .pivot("name", list(probabilities))
            .agg(weighted_sum)
        )

    return apply_by_group_size(
        df.select(*group_cols, value_col),
        group_cols,
        value_col,
        compute_in_memory,
        compute_by_histogram,
        rows_per_task,
    )


def bin_no(value_col: str, num_bins: int) -> Column:
    """Return an integer's bin index among equal-width bins between the `low` and `high` columns."""
    return F.floor(
        (F.col(value_col) - F.col("low"))
        / (F.col("high") - F.col("low") + 1)
        * num_bins
    )


def _interpolation_points(name: str, probability: float) -> list[Column]:
    """Return the two positions in a sorted group that bracket a quantile, with their weights."""
    position = (F.col("size") - 1) * F.lit(float(probability))
    return [
        F.struct(
            F.lit(name).alias("name"), index.alias("place"), weight.alias("weight")
        )
        for index, weight in (
            (F.floor(position), 1 - position % 1),
            (F.ceil(position), position % 1),
        )
    ]


def _narrow_target_ranges(
    targets: DataFrame,
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_bins: int,
) -> DataFrame:
    """Narrow each target's range [`low`, `high`] to the bin containing sorted position `place`."""
    range_key = [*group_cols, "low", "high"]
    in_range = F.col(value_col).between(F.col("low"), F.col("high"))
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(range_key).orderBy("bin_no")
    )
    histograms = (
        salted_join(
            df,
            targets.select(range_key).distinct(),
            group_cols,
            value_col,
            where=in_range,
        )
        .withColumn("bin_no", bin_no(value_col, num_bins))
        .groupBy(*range_key, "bin_no")
        .agg(
            F.min(value_col).alias("least"),
            F.max(value_col).alias("greatest"),
            (running_count - F.count("*")).alias("first_place"),
            (running_count - 1).alias("last_place"),
        )
    )
    position = F.col("place")
    bin_start = F.col("first_place")
    within_bin = {
        "low": F.col("least"),
        "high": F.col("greatest"),
        "place": position - bin_start,
    }
    return (
        targets.join(histograms, range_key)
        .filter(position.between(bin_start, F.col("last_place")))
        .withColumns(within_bin)
        .select(targets.columns)
    )
