"""Test that large or malformed input does not truncate reports or block unrelated processing."""

import pytest
from marketframe.models.queries import predict_return_direction
from marketframe.plans.daily import run_daily
from marketframe.sources.baskets import basket_entries
from marketframe.sources.price_sources import feed_source
from tests.building import at, make_feed_row, frame, instrument, make_run_settings
from tests.comparing import to_sorted_rows


def test_daily_run_reports_all_failed_and_missing_symbols(spark, store, caplog):
    symbols = [f"S{i:04d}" for i in range(2500)]
    instruments = frame(
        spark, "instrument_list", [instrument(symbol) for symbol in symbols]
    )
    feed = frame(
        spark,
        "feed_bars",
        [make_feed_row(symbol, 1, 1.0, volume=None) for symbol in symbols],
    )

    run_daily(store, instruments, feed_source(feed), make_run_settings(2))

    coverage = (
        store.table("check_results")
        .read()
        .filter("check_name = 'every_ticker_has_data'")
    )
    assert coverage.first().message.endswith(", ".join(symbols))
    assert store.table("flagged_symbols").read().count() == 2500
    assert {f"Symbol {symbol} failed" for symbol in symbols} <= {
        message.partition(":")[0] for message in caplog.messages
    }


def test_unknown_yaml_keys_are_ignored_regardless_of_value(spark):
    base_yaml = "stocks:\n  - symbol: A\n    company_name: B\n    sector: C\n    exchange: D\n    "
    bodies = [
        base_yaml + extra for extra in ("added: 2024-02-30", "note: =", "note: !ref x")
    ]
    bodies.append(
        "x: &x {sector: C, exchange: D}\nstocks: [{<<: *x, symbol: A, company_name: B}]"
    )
    bodies.append(base_yaml + 'note: "cut off')
    rows = [
        {"file_id": n, "file_path": "list.yaml", "body": body}
        for n, body in enumerate(bodies)
    ]
    result = to_sorted_rows(basket_entries(frame(spark, "basket_files", rows)))
    assert result[:4] == [(file_id, 1, "ok", *"ABCD") for file_id in range(4)]
    assert result[4][2] == "unreadable"
