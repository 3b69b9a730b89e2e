"""Test that backtest signals use only point-in-time data. Expected values are computed by hand."""

import pytest

from barledger.analytics.backtest import (
    compute_point_in_time_averages,
    point_in_time_backtest,
)
from barledger.schemas import RAW_BARS
from tests.rows import after, make_bars_df, nth_day, make_df, values


def make_raw_row(
    trading_day: int, close: float, on: int, second: int = 0, **overrides
) -> dict:
    """Build a raw row ingested by the run on day ``on``, ``second`` seconds after noon."""
    lineage = dict(run_id=f"r{on:03d}", ingested_at=after(on * 86400 + second))
    return dict(lineage, trading_date=nth_day(trading_day), close=close) | overrides


BACKFILL_ROWS = [make_raw_row(day, 10, on=48) for day in range(49)]


def collect_moving_averages(*rows: dict) -> list[tuple]:
    averages_df = compute_point_in_time_averages(
        make_df(RAW_BARS, [*BACKFILL_ROWS, *rows])
    )
    return values(averages_df, "trading_date", "fast", "slow")


def test_correction_applies_only_from_its_ingestion_date():
    rows = [
        make_raw_row(49, 30, on=49),
        make_raw_row(50, 10, on=50),
        make_raw_row(51, 10, on=51),
    ]
    rows.append(make_raw_row(49, 20, on=51))
    assert collect_moving_averages(*rows) == [
        (nth_day(49), 11, 10.4),
        (nth_day(50), 11, 10.4),
        (nth_day(51), 10.5, 10.2),
    ]


def test_cutoff_is_utc_midnight_and_late_bars_count_in_later_averages(configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    late_row = make_raw_row(49, 30, on=49, second=43200)
    on_time_row = make_raw_row(50, 10, on=50, second=43199)
    assert collect_moving_averages(late_row, on_time_row) == [(nth_day(50), 11, 10.4)]


def test_ignores_rejected_runs_and_late_arriving_older_runs():
    rejected_rows = make_raw_row(49, 99, on=50), make_raw_row(50, 99, on=50, low=0)
    superseded_row = make_raw_row(49, 99, on=51, run_id="r000")
    rows = (
        make_raw_row(49, 10, on=49),
        *rejected_rows,
        superseded_row,
        make_raw_row(51, 10, on=51),
    )
    assert collect_moving_averages(*rows) == [
        (nth_day(49), 10, 10),
        (nth_day(51), 10, 10),
    ]


def test_erroneous_close_triggers_trade_that_corrected_data_would_not():
    raw_rows = [
        make_raw_row(day, close, on=day)
        for day, close in enumerate([30, 11, 22, 11], 49)
    ]
    corrected_df = make_bars_df([10] * 50 + [11, 22, 11])
    result_df = point_in_time_backtest(
        make_df(RAW_BARS, BACKFILL_ROWS + raw_rows), corrected_df
    )
    counts = values(result_df, "trading_date", "candidates", "held", "flipped")
    assert counts == [
        (nth_day(49), 1, 1, 1),
        (nth_day(50), 1, 1, 0),
        (nth_day(51), 1, 1, 0),
    ]
    returns = values(
        result_df, "trading_date", "strategy_return", "equity", "hindsight_return"
    )
    expected = [(0.1, 1.1, 0), (1, 2.2, 1), (-0.5, 1.1, -0.5)]
    assert [row[1:] for row in returns] == [pytest.approx(row) for row in expected]
