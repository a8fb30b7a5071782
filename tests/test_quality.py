"""Tests for the six standard data quality checks, custom checks, constraints and quarantine."""

import pytest
from pyspark.sql import functions as F

from marketframe.dataset import Dataset
from marketframe.plans.cleaning import quarantine_bars
from marketframe.quality import checks, queries
from marketframe.quality.checks import AggregateCheck, Finding, TableCheck
from marketframe.quality.deliveries import delivery_statistics
from tests.building import (
    frame,
    make_price_history,
    instrument,
    make_run_settings,
    stored,
)
from tests.comparing import (
    SQL,
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    select,
)


def check(spark, rows, symbols="A", today=8, added=()):
    facts = frame(spark, "raw_prices", rows)
    dimension = frame(spark, "dim_stock", [instrument(symbol) for symbol in symbols])
    return checks.run_checks(
        facts, dimension, [*checks.standard_checks(make_run_settings(today)), *added]
    )


@pytest.mark.parametrize(
    ("rows", "symbols", "today", "failed"),
    [
        ([stored("A", 1, 5)], "A", 8, {}),
        ([stored("A", 9, 5)], "A", 8, {}),
        ([stored("A", 1, 5)], "A", 9, {"freshness": 8}),
        ([stored("A", 1, 5)], "ABC", 8, {"every_ticker_has_data": 2}),
        ([stored("A", 1, 5, high=None)], "A", 8, {"no_null_ohlc": 1}),
        ([stored("A", 1, 5, high=4)], "A", 8, {"high_low_sanity": 1}),
        ([stored("A", 1, 5)] * 3, "A", 8, {"no_duplicate_rows": 1}),
        (
            [],
            "A",
            8,
            {"fact_table_not_empty": 0, "every_ticker_has_data": 1, "freshness": None},
        ),
    ],
)
def test_each_check_fails_only_on_its_target_defect(
    spark, rows, symbols, today, failed
):
    report = check(spark, rows, symbols, today)
    assert {
        r.check_name: r.observed for r in report.results if r.status == "FAIL"
    } == failed
    assert report.passed == (not failed)


def test_messages_include_row_count_and_missing_symbols(spark):
    row_count_result, coverage_result, *_ = (
        check(spark, make_price_history("A", [1] * 1200), "ADCB")
        .to_frame(spark)
        .collect()
    )
    assert row_count_result.message.endswith("1,200 rows.")
    assert coverage_result.observed == 3 and coverage_result.message.endswith(
        ": B, C, D"
    )


def test_check_exception_reports_error_without_stopping_other_checks(spark):
    custom_checks = [
        AggregateCheck("bad_column", F.max("no_such_column"), Finding),
        TableCheck("bad_code", lambda facts, dimension: 1 / 0),
        AggregateCheck(
            "traded", F.sum("volume"), lambda total: Finding(total > 0, total, "ok")
        ),
    ]
    report = check(spark, [stored("A", 1, 5)], added=custom_checks)
    assert [result.status for result in report.results] == ["PASS"] * 6 + [
        "ERROR",
        "ERROR",
        "PASS",
    ]
    assert not report.passed


def test_standard_checks_read_each_row_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    facts = frame(spark, "raw_prices", make_price_history("A", [1, 2, 3]))
    dimension = frame(spark, "dim_stock", [instrument("A")])
    instrumented_facts = facts.mapInArrow(count_rows, facts.schema)
    assert checks.run_checks(
        instrumented_facts, dimension, checks.standard_checks(make_run_settings(3))
    ).passed
    assert rows_read.value == 3


def test_unreadable_column_affects_only_dependent_check(spark):
    failing_column = F.when(F.col("id") > 0, F.raise_error("unreadable")).otherwise(
        F.col("open")
    )
    facts = frame(spark, "raw_prices", make_price_history("A", [1])).repartition(1)
    dimension = frame(spark, "dim_stock", [instrument("A")])
    standard_checks = checks.standard_checks(make_run_settings(3))
    report = checks.run_checks(
        facts.withColumn("open", failing_column), dimension, standard_checks
    )
    non_passing = {r.check_name: r.status for r in report.results if r.status != "PASS"}
    assert non_passing == {"no_null_ohlc": "ERROR"}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_quality_report_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report = queries.quality_report(spark, data_dir).collect()
    (expected,) = to_sorted_rows(select(SQL["observed_check_values"], data_dir))
    assert tuple(row.observed for row in report) == expected
    assert {row.all_passed for row in report} == {
        all(row.status == "PASS" for row in report)
    }


def test_delivery_statistics_match_reference_sql_with_skewed_symbol(spark, awkward_dir):
    actual = delivery_statistics(
        Dataset(spark, awkward_dir).table("feed_bars"), task_limit=25
    )
    assert_matches_sql(actual, "feed_delivery_report", awkward_dir)


def test_every_bar_is_either_clean_or_quarantined(spark, awkward_dir):
    store = Dataset(spark, awkward_dir).store()
    quarantined_bars = quarantine_bars(store).drop("reasons")
    clean_bars = store.table("clean_prices").read()
    assert not quarantined_bars.isEmpty() and not clean_bars.isEmpty()
    assert_same_rows(clean_bars.unionByName(quarantined_bars), store.landing.read())
