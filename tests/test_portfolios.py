"""Tests for backtests and basket risk against hand-computed and brute-force results."""

import math
import re
import statistics

import pytest
import yaml

from marketframe.analytics import portfolios
from marketframe.analytics.portfolios import compute_basket_risk
from marketframe.analytics.queries import backtest_trend_rule, basket_risk_report
from tests.building import frame, make_price_history, instrument, stored, write_tables
from tests.comparing import get_query_plan, build_return_matrix, to_sorted_rows, select


def test_trend_rule_trades_at_next_open(spark, tmp_path):
    open_close_pairs = [
        (10, 12),
        (None, 12),
        (16, 14),
        (15, 5),
        (8, 20),
        (10, 30),
        (29, 15),
    ]
    prices = [
        *make_price_history("A", [10] * 7),
        *(
            stored("A", n, close, open=open_)
            for n, (open_, close) in enumerate(open_close_pairs, 8)
        ),
        *make_price_history("LATE", [10] * 7 + [20]),
        *make_price_history("VOID", [0, None]),
        *make_price_history("UNTRACKED", [1, 2]),
    ]
    dimension = [instrument(symbol) for symbol in ("A", "LATE", "VOID")]
    data_dir = write_tables(tmp_path, raw_prices=prices, dim_stock=dimension)
    assert to_sorted_rows(backtest_trend_rule(spark, data_dir)) == [
        ("A", 2, 1, (8 / 16) * (15 / 10), 1.5),
        ("LATE", 0, 0, 1.0, 2.0),
    ]


def test_basket_risk_averages_available_constituent_returns(spark, as_on_a_cluster):
    prices = [
        *make_price_history("A", [100, 110, 55, 55, 44]),
        *make_price_history("B", [10, 13, None, 10, 10]),
        *make_price_history("WILD", ["0.0001", "9000000000.0001"] * 2),
        *make_price_history("SHORT", [1, 2]),
        *make_price_history("UNTRACKED", [1, 9, 1, 9, 1]),
    ]
    baskets = {
        1: ["A", "A", "B", "SILENT", "UNTRACKED", None],
        2: ["WILD"],
        3: ["SHORT"],
    }
    entries = [
        (file_id, symbol) for file_id, symbols in baskets.items() for symbol in symbols
    ]
    dimension = [instrument(symbol) for symbol in ("A", "B", "WILD", "SHORT", "SILENT")]
    risk_metrics = compute_basket_risk(
        spark.createDataFrame(entries, "file_id long, symbol string"),
        frame(spark, "raw_prices", prices),
        frame(spark, "dim_stock", dimension),
        least_days=3,
        days_per_bad_day=3,
    )
    mixed_basket, volatile_basket = to_sorted_rows(risk_metrics)
    assert mixed_basket == pytest.approx(
        (1, 3, 4, statistics.stdev([20, -50, 0, -10]), 10, 30)
    )
    assert volatile_basket == pytest.approx(
        (2, 1, 3, statistics.stdev([9e15, -100, 9e15]), 100, 100)
    )


def test_basket_risk_partition_count_scales_with_input_size(
    spark, as_on_a_cluster, monkeypatch
):
    tables = (
        spark.createDataFrame(
            [(n, "A") for n in range(37)], "file_id long, symbol string"
        ),
        frame(spark, "raw_prices", make_price_history("A", [100, 110, 55, 55, 44])),
        frame(spark, "dim_stock", [instrument("A")]),
    )
    expected = to_sorted_rows(compute_basket_risk(*tables, least_days=3))
    monkeypatch.setattr(portfolios, "_RETURNS_PER_TASK", 5, raising=False)
    risk_metrics = compute_basket_risk(*tables, least_days=3)
    for key in ("symbol#\\w+", "file_id#\\w+, trade_date#\\w+", "file_id#\\w+"):
        assert re.search(
            rf"hashpartitioning\({key}, 37\)", get_query_plan(risk_metrics)
        )
    assert len(expected) == 37 and to_sorted_rows(risk_metrics) == [
        pytest.approx(row) for row in expected
    ]


def listed_symbols(body: str | None) -> set[str]:
    try:
        entries = [
            entry
            for entry in yaml.safe_load(body or "")["stocks"]
            if type(entry) is dict
        ]
    except (yaml.YAMLError, KeyError, TypeError):
        return set()
    return {
        entry["symbol"] for entry in entries if isinstance(entry.get("symbol"), str)
    }


def test_basket_risk_matches_brute_force_on_sample_data(spark, sample_dir):
    returns = build_return_matrix(sample_dir)
    expected = []
    tracked_symbols = set(
        select("SELECT symbol FROM dim_stock", sample_dir)["symbol"].to_pylist()
    )
    for file_id, body in to_sorted_rows(
        select("SELECT file_id, body FROM basket_files", sample_dir)
    ):
        constituents = sorted(listed_symbols(body) & tracked_symbols)
        basket_returns = returns.reindex(columns=constituents).mean(axis=1).dropna()
        if len(basket_returns) >= 60:
            tail_returns = basket_returns.nsmallest(math.ceil(len(basket_returns) / 20))
            risk_metrics = (
                basket_returns.std(),
                -tail_returns.max(),
                -tail_returns.mean(),
            )
            expected.append(
                (
                    file_id,
                    len(constituents),
                    len(basket_returns),
                    *map(pytest.approx, risk_metrics),
                )
            )
    assert (
        expected and to_sorted_rows(basket_risk_report(spark, sample_dir)) == expected
    )
