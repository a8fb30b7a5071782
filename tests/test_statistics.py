"""Tests for similarity search, iterative algorithms and sketches against brute-force results."""

import math
from decimal import Decimal

import numpy as np
import pytest

from marketframe.analytics import queries, similarity
from marketframe.analytics.clipping import compute_sigma_clipped_stats
from marketframe.dataset import Dataset
from marketframe.operators.facts import daily_returns
from tests.building import instrument, stored, write_tables
from tests.comparing import SQL, build_return_matrix, to_sorted_rows, select


@pytest.fixture(scope="module")
def related_dir(tmp_path_factory):
    """Write synthetic series: a chain with decaying correlation, plus duplicate, flat and short ones."""
    rng = np.random.default_rng(3)
    series = {"FLAT": np.zeros(150), "SHORT": rng.normal(size=40)}
    returns = rng.normal(size=150)
    for i in rng.permutation(16):
        returns = 0.96 * returns + 0.28 * rng.normal(size=150)
        series[f"CHAIN{i}"] = returns
    series |= dict.fromkeys(
        ["TWIN", "twin", "Ｔ", "\U0001d413", "TWIN "], rng.normal(size=150)
    )
    series["LATE"] = np.concatenate([np.full(70, np.nan), series["TWIN"][70:]])
    series["FLAT_LATER"] = np.concatenate([series["TWIN"][:65], np.zeros(85)])
    rows = [
        stored(symbol, i + 1, Decimal(f"{100 * math.exp(level / 50):.4f}"))
        for symbol, values in series.items()
        for i, level in enumerate(np.nancumsum(values))
        if not np.isnan(values[i])
    ]
    dimension = [instrument(symbol) for symbol in [*series, "NO_PRICES"]]
    return write_tables(
        tmp_path_factory.mktemp("related"), raw_prices=rows, dim_stock=dimension
    )


@pytest.fixture(params=["sample_dir", "related_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_peer_correlations(data_dir, *group_columns):
    """Yield each symbol and its correlations with other symbols that match on `group_columns`."""
    matrix = build_return_matrix(data_dir)
    correlations = matrix.corr(min_periods=60)
    dimension = select("FROM dim_stock", data_dir).to_pandas().set_index("symbol")
    for _, group in dimension.loc[matrix.columns].groupby(list(group_columns)):
        for symbol in group.index:
            yield symbol, correlations.loc[symbol, group.index.drop(symbol)].dropna()


def test_correlated_peers_match_brute_force_ranking(spark, data_dir):
    has_return = build_return_matrix(data_dir).notna()
    expected = []
    for symbol, correlations in compute_peer_correlations(
        data_dir, "sector", "exchange"
    ):
        ranked_peers = sorted(
            correlations.index, key=lambda peer: (-round(correlations[peer], 9), peer)
        )
        for rank, peer in enumerate(ranked_peers[:3], 1):
            overlap_days = (has_return[symbol] & has_return[peer]).sum()
            expected.append(
                (
                    symbol,
                    rank,
                    peer,
                    overlap_days,
                    pytest.approx(correlations[peer], abs=1e-9),
                )
            )
    dataset = Dataset(spark, data_dir)
    small_block_result = similarity.find_correlated_peers(
        dataset.returns(), dataset.dimension(), block_size=2
    )
    for result in (queries.correlated_peers(spark, data_dir), small_block_result):
        assert to_sorted_rows(result) == sorted(expected)


def test_comovement_groups_match_connected_components(spark, data_dir):
    groups = {
        row[0]: {row[0]} for row in to_sorted_rows(select("FROM dim_stock", data_dir))
    }
    for symbol, correlations in compute_peer_correlations(data_dir, "sector"):
        merged_group = groups[symbol].union(
            *(groups[peer] for peer in correlations.index[correlations >= 0.9])
        )
        groups |= dict.fromkeys(merged_group, merged_group)
    expected = sorted(
        (symbol, min(group), len(group)) for symbol, group in groups.items()
    )
    assert max(size for _, _, size in expected) > 1
    dataset = Dataset(spark, data_dir)
    small_block_result = similarity.cluster_by_correlation(
        dataset.returns(), dataset.dimension(), block_size=2
    )
    for result in (queries.comovement_groups(spark, data_dir), small_block_result):
        assert to_sorted_rows(result) == expected


def test_similar_pairs_have_high_recall_and_no_false_positives(spark, data_dir):
    matrix = build_return_matrix(data_dir, "metrics")
    matrix = matrix.loc[:, (matrix.count() >= 60) & matrix.any()].fillna(0)
    unit_vectors = matrix / np.sqrt((matrix**2).sum())
    expected = {
        (a, b): c
        for (a, b), c in (unit_vectors.T @ unit_vectors).stack().items()
        if a < b and c >= 0.9
    }
    returns = daily_returns(Dataset(spark, data_dir).prices())
    custom_lsh_result = similarity.find_similar_pairs(returns, planes=5, bands=14)
    for result in (queries.approx_lookalike_pairs(spark, data_dir), custom_lsh_result):
        actual = to_sorted_rows(result)
        assert all(cosine == pytest.approx(expected[a, b]) for a, b, cosine in actual)
        assert (
            len(actual)
            == len({(a, b) for a, b, _ in actual})
            >= 0.9 * len(expected)
            > 0
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_sigma_clipping_matches_iterative_outlier_removal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    returns = select("SELECT sector, ticks FROM daily_returns", data_dir).to_pandas()
    for sector, values in returns.groupby("sector").ticks:
        inliers, iterations = values, 0
        while (
            is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        mean = pytest.approx(inliers.mean() / 1e4)
        stddev = pytest.approx(inliers.std() / 1e4) if len(inliers) > 1 else None
        expected.append((sector, len(values), len(inliers), iterations, mean, stddev))
    dataset = Dataset(spark, data_dir)
    assert (
        to_sorted_rows(queries.clipped_return_statistics(spark, data_dir)) == expected
    )
    assert (
        to_sorted_rows(
            compute_sigma_clipped_stats(
                dataset.returns(), dataset.dimension(), bins=200
            )
        )
        == expected
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, sample_dir):
    returns = select(
        "SELECT sector, ticks / 1e4 AS pct FROM daily_returns", sample_dir
    ).to_pandas()
    estimates = to_sorted_rows(queries.approx_return_quantiles(spark, sample_dir))
    assert len(estimates) == returns.sector.nunique() + 1
    for sector, n, *quantiles in estimates:
        values = np.sort(
            returns.pct if sector is None else returns.pct[returns.sector == sector]
        )
        assert n == len(values)
        for p, estimate in zip([0.01, 0.25, 0.5, 0.75, 0.99], quantiles, strict=True):
            rank_bounds = np.clip(
                [math.floor((p - 0.002) * n), math.ceil((p + 0.002) * n) + 1], 1, n
            )
            assert values[rank_bounds[0] - 1] <= estimate <= values[rank_bounds[1] - 1]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_feed_coverage_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert to_sorted_rows(queries.approx_feed_coverage(spark, data_dir)) == [
        (
            day,
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for day, row_count, *distinct_counts in to_sorted_rows(
            select(SQL["exact_feed_coverage"], data_dir)
        )
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_heavy_hitters_include_frequent_and_exclude_rare_symbols(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    heavy_hitters = {
        row[:2]: row[2:]
        for row in to_sorted_rows(queries.approx_heavy_symbols(spark, data_dir))
    }
    for week, symbol, row_count, weekly_total in to_sorted_rows(
        select(SQL["weekly_symbol_rows"], data_dir)
    ):
        if (week, symbol) in heavy_hitters:
            assert row_count >= 0.005 * weekly_total
            assert heavy_hitters[week, symbol] == (
                pytest.approx(row_count, abs=0.005 * weekly_total),
                weekly_total,
            )
        else:
            assert row_count < 0.01 * weekly_total
