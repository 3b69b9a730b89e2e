"""Tests for indicators and the report, using values computed by hand or in plain Python."""

import math
import statistics

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from barledger.functions.text import format_two_decimals
from barledger.operators import indicators
from barledger.operators.report import format_report_lines, watchlist_report
from barledger.schemas import CURATED_BARS, WATCHLIST
from tests.rows import make_bars_df, make_df, make_series_rows, values


def test_indicators_for_linearly_increasing_closes():
    closes = list(range(100, 160))
    returns = [None] + [
        current / previous - 1 for previous, current in zip(closes, closes[1:])
    ]
    rows = values(
        indicators.tech_indicators(make_bars_df(closes)),
        "close",
        *indicators.INDICATORS,
    )
    for n, row in enumerate(rows, 1):
        means = [statistics.mean(closes[:n][-window_size:]) for window_size in (20, 50)]
        variance = statistics.pvariance(returns[n - 20 : n]) if n > 20 else None
        expected = [closes[n - 1], returns[n - 1], *means, variance]
        assert list(row) == [
            value and pytest.approx(value, 1e-9, 0) for value in expected
        ]


def test_daily_return_is_null_when_previous_close_is_zero():
    returns = values(
        indicators.daily_returns(make_bars_df([10, 0, 5])),
        "trading_date",
        "daily_return",
    )
    assert [value for _, value in returns] == [None, -1, None]


def test_report_lines_leave_undefined_metrics_blank():
    histories = {
        "ZIGZAG": [100, 200] * 10 + [100],
        "FLAT": [1234.5] * 21,
        "ONE": [3],
        "OFF": [1],
    }
    bars = [
        row
        for symbol, closes in histories.items()
        for row in make_series_rows(closes, symbol)
    ]
    watchlist_rows = [
        {"provider_symbol": symbol, "is_active": symbol != "OFF"}
        for symbol in [*histories, "NEW"]
    ]
    report_df = watchlist_report(
        make_df(CURATED_BARS, bars), make_df(WATCHLIST, watchlist_rows)
    )
    assert values(format_report_lines(report_df), "line_no", "line") == [
        (1, "FLAT | 2024-01-21 | 1234.50 | 0.00 | 1234.50 | 1234.50 | "),
        (2, "ONE | 2024-01-01 | 3.00 |  | 3.00 | 3.00 | "),
        (3, "ZIGZAG | 2024-01-21 | 100.00 | -50.00 | 150.00 | 147.62 | 75.00"),
    ]


@given(st.lists(st.floats(-1e18, 1e18) | st.floats(allow_nan=False), min_size=200))
@example([1e23, -1.2345678901234567e19, 2.0**63, math.nextafter(2.0**70, 0)])
@example([math.nextafter(math.inf, 0), 9.000000000000001e18])
@example([n / 1000 for n in range(-3005, 3006, 5)])
@example(
    [-1e-9, -0.0, 0.005, 0.0049999999999999996, 0.995, 1e14 + 0.995, 2.0**62, math.inf]
)
def test_numbers_are_rounded_from_their_exact_value(numbers):
    formatted_df = make_bars_df(numbers).withColumn(
        "text", format_two_decimals("close")
    )
    actual = [text for _, text in values(formatted_df, "trading_date", "text")]
    assert actual == [f"{number:.2f}" for number in numbers]
