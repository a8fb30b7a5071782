"""Tests for physical query plans when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from marketframe.dashboard.page import build_page
from marketframe.dataset import Dataset
from marketframe.operators import skew
from marketframe.operators.facts import with_metrics
from marketframe.ready_made import all_queries
from marketframe.session import shuffle_partitions
from tests.building import day, frame, make_price_history, instrument, write_tables
from tests.comparing import get_query_plan, to_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_fact_table_shuffles_prices_once_without_python_udfs(spark, sample_dir):
    plan = get_query_plan(Dataset(spark, sample_dir).facts())
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["symbol", "symbol"]
    assert plan.count("Window [") == 1
    assert "Python" not in plan


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    facts = Dataset(spark, sample_dir).facts()
    plan = get_query_plan(
        facts.filter(F.col("symbol") == "A").select("ma_7"), "formatted"
    )
    assert plan.count("EqualTo(symbol,A)") == 2
    assert "struct<symbol:string,trade_date:date,close:decimal(14,4)>" in plan


def test_dashboard_page_pushes_down_symbol_and_date_filters(spark, store):
    store.dimension.replace(
        frame(spark, "dim_stock", [instrument("A"), instrument("B")])
    )
    store.facts.replace(
        with_metrics(frame(spark, "raw_prices", make_price_history("B", [4, 5, 6])))
    )
    page = build_page(
        store, picked_labels=["B Ltd (B)"], start_date=day(2), end_date=day(2)
    )
    pushdown_pattern = r"PushedFilters: .*EqualTo\(symbol,B\).*LessThanOrEqual\(trade_date,2024-01-02\)"
    assert re.search(pushdown_pattern, get_query_plan(page.snapshot, "formatted"))
    assert to_sorted_rows(page.snapshot["Symbol", "Close", "Return %"]) == [
        ("B", 5, 25)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "exponential_moving_averages",
        "max_drawdown",
        "moving_average_crossovers",
        "period_bars",
        "relative_strength_index",
        "rolling_volatility",
        "volume_spikes",
        "year_high_low",
    ],
)
def test_indicator_shuffles_each_table_once(spark, sample_dir, name):
    assert get_query_plan(all_queries()[name](spark, sample_dir)).count("Exchange") == 2


def test_year_high_low_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    symbols = [f"S{n}" for n in range(100)]
    prices = [
        row for symbol in symbols for row in make_price_history(symbol, [4, 6, 5])
    ]
    data_dir = write_tables(
        tmp_path, raw_prices=prices, dim_stock=list(map(instrument, symbols))
    )
    expected = to_sorted_rows(all_queries()["year_high_low"](spark, data_dir))
    monkeypatch.setattr(skew, "_FILE_BYTES_PER_TASK", 200, raising=False)
    actual = all_queries()["year_high_low"](spark, data_dir)
    assert actual.rdd.getNumPartitions() > 2 * shuffle_partitions(spark)
    assert to_sorted_rows(actual) == expected


@pytest.mark.parametrize("name", ["top_movers", "fetch_with_retry"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_query_plan(all_queries()[name](spark, sample_dir)),
    )


def test_vendor_response_report_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_query_plan(
        all_queries()["vendor_response_report"](spark, sample_dir)
    )
