"""Test the fact table's daily return and 7-day moving average metrics."""

import pytest
from marketframe.operators.facts import with_metrics
from tests.building import at, exact, frame, make_price_history

SIX_NULLS = [None] * 6


@pytest.mark.parametrize(
    ("closes", "returns", "averages"),
    [
        (
            [100, 102, 101, 105, 110, 108, 107, 114],
            [None, 2, -0.9804, 3.9604, 4.7619, -1.8182, -0.9259, 6.5421],
            [*SIX_NULLS, 104.7143, 106.7143],
        ),
        ([10, 0, 5], [None, -100, None], [None] * 3),
        ([200, 200.0001], [None, 0.0001], [None] * 2),
        ([200, 199.9999], [None, -0.0001], [None] * 2),
        ([None] * 7, [None] * 7, [None] * 7),
        ([-1.0001, None, -1, *[None] * 4], [None] * 7, [*SIX_NULLS, -1.0001]),
        (
            ["9999999999.9999"] * 3 + ["9999999999.9998"] * 4,
            [None, *[0] * 6],
            [*SIX_NULLS, "9999999999.9998"],
        ),
    ],
    ids=[
        "ordinary",
        "zero",
        "tie up",
        "tie down",
        "all null",
        "negative tie",
        "largest prices",
    ],
)
def test_metrics(spark, closes, returns, averages):
    prices = frame(spark, "raw_prices", make_price_history("A", closes))
    rows = with_metrics(prices).sort("trade_date").collect()
    assert [row.daily_return_pct for row in rows] == exact(*returns)
    assert [row.ma_7 for row in rows] == exact(*averages)
