import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm.kmeans_tree import KMeansTree
from marketframe.llm.neighbours import SearchSettings, find_nearest_neighbours


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return vectors_df.withColumns(
        dict.fromkeys(["leaf", "shard", "score", "rank"], F.lit("extra"))
    )


def clustered(num_points: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = 3 * rng.normal(size=(40, 16))
    return (
        centroids[rng.integers(40, size=num_points)] + rng.normal(size=(num_points, 16))
    ).astype("f4")


def test_best_bin_first_visits_each_leaf_once_and_nearest_leaves_early():
    points = clustered(3000).astype(float)
    tree = KMeansTree(points, branching=4, leaf_size=20)
    visit_orders = [list(tree.best_bins(point)) for point in points[:100]]
    assert tree.leaves > 100 and sorted(visit_orders[0]) == list(range(tree.leaves))
    assigned_leaves = tree.leaves_of(points[:100])
    assert (
        np.median(
            [
                order.index(leaf)
                for order, leaf in zip(visit_orders, assigned_leaves, strict=True)
            ]
        )
        < 2
    )


@pytest.mark.parametrize("shape", ["clustered", "uniform"])
def test_recall_against_brute_force(spark, shape):
    uniform_points = np.random.default_rng(2).normal(size=(3000, 16)).astype("f4")
    points = clustered(3000) if shape == "clustered" else uniform_points
    points[1000:2000] = points[1000]
    vectors_df = table(spark, list(enumerate(points.tolist())))
    settings = SearchSettings(
        sample_size=1000,
        leaf_size=10,
        calibration_queries=100,
        shard_size=200,
        query_block=20,
    )

    neighbours = defaultdict(list)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), settings
    )
    for row in result_df.orderBy("rank").collect():
        neighbours[row.query_id].append(row)

    recalls = []
    for query_id in range(0, 3000, 20):
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = np.inf
        expected_ids = np.argsort(distances, kind="stable")[:10]
        ids = [row.vec_id for row in neighbours[query_id]]
        assert [row.rank for row in neighbours[query_id]] == list(range(1, 11))
        assert [row.score for row in neighbours[query_id]] == pytest.approx(
            sorted(distances[ids]), 1e-12
        )
        if 1000 <= query_id < 2000:
            assert ids == expected_ids.tolist()
        else:
            recalls.append(len(set(ids) & set(expected_ids)) / 10)
    assert np.mean(recalls) >= 0.9


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (3, [1.0, 1.0]),
        (3, [9.0, 9.0]),
    ]
    rows += [(None, [1.0, 0.0]), (4, None), (5, [0.0, -0.0]), (6, [1.0, None]), (7, [])]
    rows += [(8, [math.nan, 1.0]), (9, [-math.inf, 1.0]), (10, [1.0, 0.0, 0.0])]
    vectors_df = table(spark, rows)
    actual = (
        find_nearest_neighbours(vectors_df, vectors_df)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.query_id for row in actual] == [1, 1, 2, 2, 3, 3]
    assert [tuple(row) for row in actual[:2]] == [(1, 1, 3, 1.0), (1, 2, 2, 5.0)]


def test_returns_no_rows_for_empty_input_or_self_match_only(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(vectors_df, queries_df).collect() == []
