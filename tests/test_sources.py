"""Tests for YAML, CSV and vendor API sources. Malformed files and errors are synthetic."""

import math
import time

import pandas as pd
import pytest
import yaml
from pyspark.sql import functions as F

from marketframe.dataset import DEFAULT_RUN, Dataset
from marketframe.plans.cleaning import import_files, normalize_responses
from marketframe.plans.loading import load_new_prices
from marketframe.schemas import INSTRUMENT_COLUMNS
from marketframe.sources import queries
from marketframe.sources.baskets import basket_entries, read_instrument_list
from marketframe.sources.clients import csv_client, frame_client
from marketframe.sources.price_sources import vendor_source
from marketframe.sources.vendor_calls import (
    VendorResponse,
    CallPolicy,
    summarize_responses,
    call_vendor,
)
from tests.building import day, frame, make_run_settings
from tests.comparing import assert_same_rows, to_sorted_rows

NULL_FIELDS = (None,) * 4
SINGLE_BAR_RESPONSE = VendorResponse([("Close", None)], [("2024-01-02", [1.0])])


def symbols(spark, *names):
    return spark.range(1).select(F.explode(F.lit(list(names))).alias("symbol"))


def test_basket_entries_handles_valid_and_malformed_files(spark):
    expected = {
        'stocks:\r\n- {symbol: "\\u00e9", company_name: "\\"", sector: " ", exchange: X} # new': [
            (1, "ok", "é", '"', " ", "X")
        ],
        "stocks: [{symbol: 7, Sector: S, exchange: [X], company_name: Y}, text, null]": [
            (1, "incomplete", None, "Y", None, None),
            (2, "incomplete", *NULL_FIELDS),
            (3, "incomplete", *NULL_FIELDS),
        ],
        "usual: &u {sector: S, exchange: X}\nstocks: [{<<: *u, symbol: A, company_name: C}]": [
            (1, "ok", "A", "C", "S", "X")
        ],
        "a: !!python/name:os.getpid": [(0, "no_stocks", *NULL_FIELDS)],
        **dict.fromkeys(
            [None, "", "stocks: []", "stocks: A", "- stocks"],
            [(0, "no_stocks", *NULL_FIELDS)],
        ),
        **dict.fromkeys(
            ['stocks: ["cut', "a: 1\n---\nb: 2", "[" * 5000, "a: \0"],
            [(0, "unreadable", *NULL_FIELDS)],
        ),
    }
    files = [
        {"file_id": file_id, "file_path": "", "body": body}
        for file_id, body in enumerate(expected)
    ]
    assert to_sorted_rows(basket_entries(frame(spark, "basket_files", files))) == [
        (file_id, *entry)
        for file_id, entries in enumerate(expected.values())
        for entry in entries
    ]


def test_sample_baskets_match_yaml_safe_load(spark, sample_dir):
    expected = []
    for file_id, _, body in to_sorted_rows(
        Dataset(spark, sample_dir).table("basket_files")
    ):
        try:
            stocks = yaml.safe_load(body)["stocks"]
        except (yaml.YAMLError, AttributeError, TypeError, KeyError):
            continue
        for entry_no, entry in enumerate(stocks if isinstance(stocks, list) else [], 1):
            fields = entry if isinstance(entry, dict) else {}
            expected.append((file_id, entry_no, *map(fields.get, INSTRUMENT_COLUMNS)))
    entries = queries.load_basket_files(spark, sample_dir).where("entry_no > 0")
    assert expected and to_sorted_rows(entries.drop("status")) == expected


def test_read_instrument_list_preserves_order_and_rejects_invalid_yaml(spark, tmp_path):
    (tmp_path / "b.yml").write_text("stocks: [{symbol: C}]")
    (tmp_path / "a.yaml").write_text("stocks: [{symbol: B}, {symbol: A}]")
    entries = read_instrument_list(spark, str(tmp_path)).orderBy("entry_id")
    assert [entry.symbol for entry in entries.collect()] == ["B", "A", "C"]
    (tmp_path / "c.yaml").write_text("stocks: [")
    with pytest.raises(ValueError, match="c.yaml is not valid YAML"):
        read_instrument_list(spark, str(tmp_path))


def test_import_records_malformed_lines_and_unusable_files(spark, store):
    bodies = [
        "Volume,Close,Low,High,Open,Date\n5.9,4,3,2,1,2024-01-02\n5,4,3\n5,,3,2,1,2024-01-03",
        "Date,Open,High,low,Close\n2024-01-02,1,2,3,4",
    ]
    files = [
        {"file_id": file_id, "file_path": "in/A.csv", "body": body}
        for file_id, body in enumerate(bodies)
    ]
    import_files(store, frame(spark, "price_files", files), DEFAULT_RUN.run_time)
    (bar,) = store.table("imported_batches").read().collect()
    assert bar[3:10] == ("A", day(2), 1, 2, 3, 4, 5)
    assert to_sorted_rows(store.table("malformed_lines").read()) == [
        (0, 3, "A", "5,4,3")
    ]
    assert to_sorted_rows(store.table("unusable_files").read()) == [
        (1, "in/A.csv", ["Low", "Volume"])
    ]


def test_normalize_responses_reports_every_response(spark, awkward_dir, store):
    bars = normalize_responses(
        store, Dataset(spark, awkward_dir).table("vendor_responses")
    )
    reports = store.table("response_reports").read()
    assert_same_rows(reports, queries.vendor_response_report(spark, awkward_dir))
    assert reports.agg(F.sum("kept_bars")).first()[0] == bars.count()


def test_vendor_calls_follow_backoff_and_pause_policy(spark, tmp_path):
    log_path = tmp_path / "diary.txt"

    def log_event(event):
        with log_path.open("a") as log_file:
            print(event, file=log_file)

    def client(request, attempt):
        log_event(request["symbol"])
        if request["symbol"] == "DOWN":
            raise TimeoutError("no route")
        return SINGLE_BAR_RESPONSE if attempt == 2 else VendorResponse([], [])

    policy = CallPolicy(
        4, backoff_seconds=10, pause_seconds=1, connections=None, sleep=log_event
    )
    results = summarize_responses(
        call_vendor(symbols(spark, "DOWN", "SLOW"), client, policy)
    )
    assert to_sorted_rows(
        results.select("status", "attempts", "backoff_seconds", "error_text")
    ) == [
        ("answered", 2, 10, None),
        ("empty", 4, 60, "TimeoutError: no route"),
    ]
    assert (
        log_path.read_text().split()
        == "DOWN 10 DOWN 20 DOWN 30 DOWN 1 SLOW 10 SLOW".split()
    )


def test_parallel_connections_share_rate_limit(spark):
    def client(request, attempt):
        return SINGLE_BAR_RESPONSE._replace(response_id=time.time_ns())

    policy = CallPolicy(pause_seconds=0, connections=4, calls_per_second=40)
    results = call_vendor(symbols(spark, *map(str, range(60))), client, policy)
    call_times = [
        nanos / 1e9 for (nanos,) in to_sorted_rows(results.select("response_id"))
    ]
    assert len(call_times) == 60
    calls_per_window = (
        sum(start <= t < start + 0.5 for t in call_times) for start in call_times
    )
    assert max(calls_per_window) <= 20 + policy.connections


def test_loads_prices_from_pandas_vendor_client(spark, store):
    def download(symbol, start, end):
        assert (start, end) == ("2024-01-01", "2024-01-04")
        columns = pd.MultiIndex.from_product(
            [["Close", "High", "Low", "Open", "Volume"], [symbol]]
        )
        date_index = pd.date_range(start, end, tz="Asia/Kolkata", inclusive="left")
        volume = math.nan if symbol == "BAD" else 9
        rows = [[1, 2, 3, 4, volume], [math.nan] * 5, [5, 6, 7, 8, 9]]
        return pd.DataFrame(rows, date_index, columns)

    archive = store.table("vendor_answers")
    source = vendor_source(frame_client(download), CallPolicy(pause_seconds=0), archive)
    report = load_new_prices(
        store, symbols(spark, "A", "BAD"), source, make_run_settings(3, backfill_days=2)
    )
    outcomes = report.outcomes.select("symbol", "status", "dropped_bars")
    assert to_sorted_rows(outcomes) == [("A", "loaded", 1), ("BAD", "failed", 1)]
    ingested_bars = store.landing.read().select("symbol", "trade_date", "open", "close")
    assert to_sorted_rows(ingested_bars) == [("A", day(1), 4, 1), ("A", day(3), 8, 5)]
    assert archive.read().count() == 2


def test_csv_client_formats_url_template(tmp_path):
    (tmp_path / "M&M x_a_b.csv").write_text("Close,Date,Note\n1.5,2024-01-02,text\n")
    client = csv_client(tmp_path.as_uri() + "/{symbol}_{start}_{end}.csv")
    response = client({"symbol": "M&M x", "request_start": "a", "request_end": "b"}, 1)
    assert response.header == [("Close", None), ("Note", None)]
    assert response.frame == [
        ("2024-01-02", [1.5, pytest.approx(math.nan, nan_ok=True)])
    ]
