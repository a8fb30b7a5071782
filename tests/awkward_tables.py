"""Generate a small market dataset consisting mostly of edge cases.

All data is synthetic, including the deliberately corrupted prices and files.
Values are sampled from short lists so that ties, duplicates and boundary values occur often.
"""

import math
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from marketframe.schemas import PRICE_COLUMNS
from tests.building import write_tables

TODAY = date(2025, 6, 26)
SECTORS = ["Banking", "banking", "Banking ", "Food & Drink", "x' OR '1'='1", ""]
EDGE_CASE_SYMBOLS = ["A", "a", "A ", "", "Ä", "\U0001d400", "Ａ", "B) (C", "C"]
REGULAR_SYMBOLS = [f"S{i:02}" for i in range(24)]
TRACKED_SYMBOLS = [*EDGE_CASE_SYMBOLS, *REGULAR_SYMBOLS, "NO_PRICES"]
ALL_SYMBOLS = [*TRACKED_SYMBOLS, "UNTRACKED", "NEW"]

EDGE_CASE_PRICES = [
    None,
    math.nan,
    0.0,
    -0.0,
    -3.5,
    100.00005,
    99.99995,
    9_999_999_999.99995,
    math.inf,
]
EDGE_CASE_VOLUMES = [None, math.nan, math.inf, 2.0**63, -7.9, 0.0, 2.0**40 + 0.5]
OHLCV_HEADERS = ["Open", "High", "Low", "Close", "Volume"]
BOM = "\N{BYTE ORDER MARK}"


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = _RandomDataGenerator(seed)
    dimension_rows = _generate_dimension_rows(rng)
    return write_tables(
        data_dir,
        dim_stock=dimension_rows,
        instrument_list=_assign_ids(
            rng, "entry_id", _generate_instrument_rows(rng, dimension_rows)
        ),
        raw_prices=_assign_ids(rng, "id", _generate_price_rows(rng)),
        feed_bars=rng.with_copies(_assign_ids(rng, "bar_id", _generate_feed_rows(rng))),
        price_batches=rng.with_copies(
            _assign_ids(rng, "row_id", _generate_batch_rows(rng))
        ),
        vendor_responses=_assign_ids(
            rng, "response_id", [_generate_response(rng) for _ in range(150)]
        ),
        price_files=_assign_ids(
            rng, "file_id", [_generate_price_file(rng) for _ in range(40)]
        ),
        dashboard_requests=_assign_ids(
            rng, "request_id", _generate_requests(rng, dimension_rows)
        ),
    )


class _RandomDataGenerator(Random):
    def mostly(self, default, alternatives, probability=0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def shuffled(self, items):
        return self.sample(items, len(items))

    def with_copies(self, rows):
        return self.shuffled(rows + self.choices(rows, k=len(rows) // 5))

    def recent_day(self, lookback_days=30):
        return TODAY - timedelta(days=self.randint(-1, lookback_days))

    def moment(self, day):
        """Return a timestamp that is often within a microsecond of a run time or week boundary."""
        start = datetime.combine(day, time(self.choice([0, 14])), UTC)
        delay = timedelta(days=self.mostly(0, [1, 7, 14, 40], 0.3))
        return start + delay + timedelta(microseconds=self.mostly(0, [-1, 1], 0.3))


def _assign_ids(rng, id_column, rows):
    ids = rng.sample(range(2**40, 2**40 + 10 * len(rows)), len(rows))
    return [{**row, id_column: row_id} for row, row_id in zip(rows, ids, strict=True)]


def _generate_dimension_rows(rng):
    # The last two names cause a label collision between two instruments.
    company_names = {
        **dict.fromkeys(REGULAR_SYMBOLS[:20], "Crowd"),
        "B) (C": "Twin",
        "C": "Twin (B)",
    }
    return [
        {
            "symbol": symbol,
            "company_name": company_names.get(symbol)
            or rng.choice(["abc", "ABC", " Z", "Éa", "_x", ""]),
            "sector": rng.mostly("Banking", SECTORS, 0.6),
            "exchange": (
                "LONE" if symbol == "S05" else rng.mostly("EAST", ["east", "WEST"], 0.4)
            ),
            "updated_at": rng.moment(TODAY - timedelta(days=90)),
        }
        for symbol in TRACKED_SYMBOLS
    ]


def _generate_instrument_rows(rng, dimension_rows):
    new_rows = [
        {**dimension_rows[0], "symbol": symbol} for symbol in ("UNTRACKED", "NEW")
    ]
    edited_rows = [
        {name: rng.mostly(value, [None, "", "Other"]) for name, value in row.items()}
        for row in rng.choices(dimension_rows, k=70)
    ]
    return edited_rows + new_rows


def _generate_price_rows(rng):
    rows = []
    for symbol in [*TRACKED_SYMBOLS[:-1], "UNTRACKED"]:
        day = TODAY - timedelta(days=rng.choice([-1, 0, 1, 6, 6, 6, 7, 8, 200]))
        closes = (
            ["100"]
            if symbol in ("S01", "S02")
            else ["100", "105", "95", "200", "200.0001"]
        )
        edge_cases = (
            [None] if len(closes) == 1 else [None, "0", "-5", "2000", "199.9999"]
        )
        for _ in range(rng.choice([1, 6, 7, 30, 130, 130, 130])):
            prices = {
                name: rng.mostly(rng.choice(closes), edge_cases, 0.06)
                for name in PRICE_COLUMNS
            }
            rows.append(
                {
                    "symbol": symbol,
                    "trade_date": day,
                    **{name: text and Decimal(text) for name, text in prices.items()},
                    "volume": rng.mostly(
                        rng.choice([10, 11]), [None, 0, -1, 30, 33, 2**40], 0.2
                    ),
                    "ingested_at": rng.moment(day),
                }
            )
            day -= timedelta(
                days=rng.mostly(1, [2, 2, 3, 3, 3, 4, 31, 363, 364, 365], 0.04)
            )
    return rows


def _generate_price_fields(rng, edge_case_rate):
    regular_prices = [100.0, 101.0, 101.0001, 95.0, 105.0, 104.99995, 200.0]
    return {
        name: rng.mostly(rng.choice(regular_prices), EDGE_CASE_PRICES, edge_case_rate)
        for name in PRICE_COLUMNS
    }


def _generate_feed_rows(rng):
    rows = []
    for _ in range(1200):
        symbol = rng.mostly(rng.choice(ALL_SYMBOLS), ["S00"], 0.35)
        day = rng.mostly(
            rng.recent_day(), [TODAY - timedelta(days=n) for n in (365, 366, 368)]
        )
        offset = rng.choice([0, 330, -300, 840])
        local_time = datetime.combine(day, rng.choice([time.min, time.max]), UTC)
        rows.append(
            {
                "symbol": symbol,
                "bar_time": local_time - timedelta(minutes=offset),
                "utc_offset_min": offset,
                **_generate_price_fields(rng, 0.04),
                "volume": rng.mostly(12.7, EDGE_CASE_VOLUMES, 0.03),
                "dividend": rng.mostly(0.0, [None, math.nan, -1.0, 2.5]),
                "split_ratio": rng.mostly(
                    0.0, [None, math.nan, math.inf, -2.0, 2.0, 0.1]
                ),
                "received_at": rng.moment(day),
            }
        )
    return rows


def _generate_batch_rows(rng):
    rows = []
    for _ in range(900):
        day = rng.recent_day(60)
        rows.append(
            {
                "batch_id": rng.mostly(rng.randrange(200), [0], 0.3),
                "source_name": rng.choice(["relay", "Relay"]),
                "symbol": rng.mostly(
                    rng.choice(ALL_SYMBOLS), [None, *["S00"] * 9], 0.3
                ),
                "trade_date": rng.mostly(day, [None], 0.02),
                **_generate_price_fields(rng, 0.04),
                "volume": rng.mostly(12, [None, -1, 2**63 - 1]),
                "delivered_at": rng.moment(day),
            }
        )
    return [*rows, {**rows[0], "source_name": "dateless", "trade_date": None}]


def _generate_headers(rng, required_headers):
    headers = [
        rng.mostly(name, [name.lower(), "Extra"], 0.02) for name in required_headers
    ]
    return rng.shuffled(headers + rng.sample(["Close", "Dividends"], rng.randrange(3)))


def _generate_timestamp(rng):
    day = rng.recent_day().isoformat()
    malformed_dates = ["2025-02-30", "2025-6-1", "n/a", "", f" {day}", f"{day}x"]
    return rng.mostly(rng.choice([day, f"{day}T23:30:00-05:00"]), malformed_dates, 0.05)


def _generate_response(rng):
    headers = _generate_headers(rng, OHLCV_HEADERS)

    def generate_bar():
        cells = [
            rng.mostly(12.7, EDGE_CASE_PRICES + EDGE_CASE_VOLUMES, 0.05)
            for _ in headers
        ]
        bar = {
            "stamp": _generate_timestamp(rng),
            "cells": rng.mostly(cells, [None, cells[:-1], []]),
        }
        return rng.mostly(bar, [None, {**bar, "stamp": None}], 0.02)

    return {
        "symbol": rng.mostly(rng.choice(ALL_SYMBOLS), ["S00"], 0.3),
        "received_at": rng.moment(TODAY),
        "error_text": rng.mostly(None, ["timed out", ""], 0.3),
        "header": rng.mostly(
            [{"field": name} for name in headers], [None, [], [None]], 0.06
        ),
        "frame": rng.mostly([generate_bar() for _ in range(4)], [None, []], 0.3),
    }


def _generate_price_file(rng):
    headers = _generate_headers(rng, ["Date", *OHLCV_HEADERS])
    edge_cases = [
        "",
        "null",
        "NaN",
        "nan",
        "1e3",
        " 7",
        "7\r",
        "+7",
        ".5",
        "5.",
        "-0.00005",
        "007",
        "٧",
    ]
    boundary_values = [
        "9999999999.99994",
        "9999999999.99995",
        str(2**63 - 1),
        str(2**63),
        "1." + "0" * 50,
    ]

    def generate_line():
        cells = [
            (
                _generate_timestamp(rng)
                if name == "Date"
                else rng.mostly("12.34565", edge_cases + boundary_values)
            )
            for name in headers
        ]
        return ",".join(rng.mostly(cells, [[], headers, cells[:-1], [*cells, ""]]))

    newline = rng.choice(["\n", "\r\n"])
    text = newline.join(
        [",".join(headers), *(generate_line() for _ in range(12))]
    ) + rng.choice(["", newline])
    return {
        "file_path": rng.choice(["in/A.csv", "B.csv.csv", "in.csv/C", "in/ d .CSV"]),
        "body": rng.mostly(
            text, [None, "", BOM + text, BOM * 2 + text, "\n" + text], 0.3
        ),
    }


def _generate_requests(rng, dimension_rows):
    labels = [f"{row['company_name']} ({row['symbol']})" for row in dimension_rows]

    def sample_filter_values(choices):
        return rng.mostly(
            rng.choices([*choices, None, "unknown"], k=8), [None, None, []], 0.5
        )

    return [
        {
            "requested_at": rng.moment(rng.recent_day(150)),
            "sectors": sample_filter_values(SECTORS),
            "picked_labels": sample_filter_values(labels + ["Crowd (S00)"] * 10),
            "start_date": rng.mostly(rng.recent_day(60), [None]),
            "end_date": rng.mostly(rng.recent_day(20), [None]),
        }
        for _ in range(80)
    ]
