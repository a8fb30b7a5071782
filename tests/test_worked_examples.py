"""Tests for indicators and data quality checks, using inputs small enough to verify by hand."""

import math

import pytest

from marketframe.analytics import indicators
from marketframe.analytics.corporate_actions import compute_total_returns
from marketframe.operators.facts import daily_returns, with_metrics
from marketframe.quality.deliveries import batch_outcomes
from marketframe.quality.spelling import misspelled_values
from marketframe.quality.stored import health_over_time
from tests.building import (
    make_batch_row,
    day,
    make_feed_row,
    frame,
    make_price_history,
    instrument,
    make_run_settings,
    stored,
)
from tests.comparing import to_sorted_rows


@pytest.fixture
def closes(spark):
    return lambda *prices: frame(spark, "raw_prices", make_price_history("A", prices))


def get_values_in_date_order(df, column):
    return [value for _, value in to_sorted_rows(df.select("trade_date", column))]


def test_ma_crossover_requires_a_sign_change(closes):
    crossovers_df = indicators.find_ma_crossovers(
        with_metrics(closes(*[10] * 7, 17, 3, 10, 24))
    )
    assert to_sorted_rows(crossovers_df) == [
        ("A", day(9), "down", 3, 10),
        ("A", day(11), "up", 24, 12),
    ]


def test_volatility_is_null_until_window_is_full(closes):
    volatility_df = indicators.compute_rolling_volatility(
        daily_returns(closes(100, 110, 110, 99)), rows=3
    )
    annualized_volatility = pytest.approx(10 * math.sqrt(252))
    assert get_values_in_date_order(volatility_df, "volatility_pct") == [
        None,
        None,
        annualized_volatility,
    ]


def test_rolling_extremes_exclude_prices_outside_window(closes):
    extremes_df = indicators.compute_rolling_extremes(closes(9, 5, 6, 4, 7), days=2)
    assert get_values_in_date_order(extremes_df, "year_high") == [9, 9, 9, 6, 7]
    assert get_values_in_date_order(extremes_df, "new_high") == [
        False,
        False,
        False,
        False,
        True,
    ]
    assert get_values_in_date_order(extremes_df, "new_low") == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_max_drawdown_is_largest_percentage_decline(closes):
    drawdowns_df = indicators.compute_max_drawdowns(closes(8, 10, 5, 9, 10, 100, 70))
    assert to_sorted_rows(drawdowns_df) == [("A", 50.0, day(2), day(3), day(5))]


def test_volume_spike_threshold_is_three_times_median_nonzero_volume(spark):
    rows = [
        stored("A", n, 1, volume=volume)
        for n, volume in enumerate([10, 500, 0, 20, 60, 179], 1)
    ]
    spikes_df = indicators.find_volume_spikes(frame(spark, "raw_prices", rows), rows=3)
    assert to_sorted_rows(spikes_df) == [("A", day(5), 60, 20.0, 3.0)]


def test_ema_skips_null_closes(closes):
    ema_df = indicators.compute_ema(closes(8, None, 16, 4), spans=(3,))
    assert get_values_in_date_order(ema_df, "ema_3") == [8, 12, 8]


def test_rsi_is_seeded_with_simple_averages(closes):
    rsi_df = indicators.compute_rsi(closes(10, 13, 12, 14), changes=2)
    assert get_values_in_date_order(rsi_df, "rsi_2") == [75, 87.5]


def test_total_return_adjusts_for_splits_and_dividends(spark, closes):
    actions = [
        make_feed_row("A", 2, 50.0, split_ratio=2.0),
        make_feed_row("A", 3, 45.0, dividend=5.0),
    ]
    returns_df = compute_total_returns(
        closes(100, 50, 45, 54), frame(spark, "feed_bars", actions)
    )
    assert get_values_in_date_order(returns_df, "price_return_pct") == pytest.approx(
        [-50, -10, 20]
    )
    assert get_values_in_date_order(returns_df, "total_return_pct") == pytest.approx(
        [0, 0, 20]
    )


def test_symbol_is_stale_from_eighth_day_without_data_until_next_load(spark):
    prices_df = frame(
        spark, "raw_prices", [stored("A", 1, 5), stored("A", 11, 5, high=4)]
    )
    health_df = health_over_time(
        prices_df, frame(spark, "dim_stock", [instrument("A")]), make_run_settings(12)
    )
    daily_health = sorted(health_df.collect())
    assert [row.stale_symbols for row in daily_health] == [0] * 8 + [1, 1, 0, 0]
    assert [row.inverted_rows for row in daily_health] == [0] * 10 + [1, 1]


def test_dimension_spelling_takes_precedence_over_more_frequent_variant(spark):
    entries = [
        instrument("a", sector=" tools"),
        instrument("B", sector=" tools", exchange="WEST"),
    ]
    dimension_df = frame(spark, "dim_stock", [instrument("A")])
    misspellings_df = misspelled_values(
        frame(spark, "instrument_list", entries), dimension_df
    )
    assert to_sorted_rows(misspellings_df) == [
        ("sector", " tools", "Tools", 2),
        ("symbol", "a", "A", 1),
    ]


def test_keys_from_rejected_batch_count_as_new_in_next_batch(spark, closes):
    deliveries = [(1, "A", 2), (1, None, 3), (2, "A", 1), (2, "A", 2), (3, "A", 2)]
    batches_df = frame(
        spark,
        "price_batches",
        [make_batch_row(*delivery, 5.0) for delivery in deliveries],
    )
    outcomes_df = batch_outcomes(batches_df, closes(5)).select(
        "batch_id", "status", "new_rows", "reasons"
    )
    assert to_sorted_rows(outcomes_df) == [
        (1, "rejected", 0, "null_symbol"),
        (2, "accepted", 1, None),
        (3, "redundant", 0, None),
    ]
