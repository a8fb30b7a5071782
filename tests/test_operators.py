"""Tests that skew-resistant operators match their plain Spark equivalents."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketframe.operators.components import connected_components
from marketframe.operators.quantiles import exact_quantiles
from marketframe.operators.ranking import with_global_row_number
from marketframe.operators.skew import salted_join, with_preceding_aggregate
from marketframe.operators.time_joins import max_within_time_range
from marketframe.session import create_report_df
from tests.comparing import assert_same_rows, to_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows: half with key 0, a sixth with a null key. Values repeat and can be negative."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 3 > 0, F.col("id") % 501)
    return spark.range(0, 6000, 1, 40).withColumns(
        {"key": key, "value": F.hash("id") % 400}
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(600).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("limit")
    )
    below_limit = F.col("value") < F.col("limit")
    renamed_lookup = lookup.withColumnRenamed("key", "other")
    expected = skewed.join(
        renamed_lookup, (F.col("key") == F.col("other")) & below_limit, how
    ).drop("other")
    assert_same_rows(
        salted_join(skewed, lookup, "key", "id", how, below_limit), expected
    )


@pytest.mark.parametrize(
    "salt_by", ["id", "key"], ids=["distinct rows", "exact copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, configure, salt_by
):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined = salted_join(
        skewed, spark.range(300).toDF("key"), "key", salt_by, "left_semi"
    )
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_preceding_aggregate_matches_window_aggregate(skewed, aggregate):
    df = skewed.dropna()
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket = F.floor(F.col("id") / 700)
    actual = with_preceding_aggregate(
        df, "so_far", aggregate, "value", ["key"], ["id"], bucket
    )
    expected = df.withColumn("so_far", aggregate("value").over(window))
    assert_same_rows(actual.select(expected.columns), expected)


def test_global_row_number_matches_unpartitioned_window(skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    row_number = F.row_number().over(Window.orderBy("key", "id")).cast("long")
    assert_same_rows(
        with_global_row_number(skewed, "no", ["key", "id"]),
        skewed.withColumn("no", row_number),
    )


@pytest.mark.parametrize("task_limit", [5, 100])
def test_exact_quantiles_match_percentile_for_large_groups(skewed, task_limit):
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p99": 0.99,
        "greatest": 1.0,
    }
    df = skewed.dropna()
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", probabilities, task_limit),
        df.groupBy("key").agg(
            *(F.percentile("value", p).alias(name) for name, p in probabilities.items())
        ),
    )


def test_max_within_time_range_matches_range_join(spark):
    def make_events(num_rows):
        event_time = F.hash("id", F.lit(num_rows)) % 300
        return spark.range(num_rows).withColumns(
            {"key": F.col("id") % 3, "at": event_time}
        )

    probes = make_events(900)
    events = make_events(200).withColumnRenamed("id", "value")
    join_condition = (F.col("key") == F.col("its_key")) & (
        F.abs(F.col("at") - F.col("its_time")) <= 10
    )
    joined = probes.join(
        events.toDF("value", "its_key", "its_time"), join_condition, "left"
    )
    assert_same_rows(
        max_within_time_range(probes, events, ["key"], "at", "value", 10),
        joined.groupBy("key", "at").agg(F.max("value").alias("value")),
    )


def test_connected_components_handles_long_chains(spark):
    chain = Random(1).sample(range(40), 40)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *((200, leaf) for leaf in range(100, 130)),
    ]
    edges = create_report_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node int, parent int"
    )
    assert to_sorted_rows(connected_components(edges)) == [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 130), 200]),
    ]
