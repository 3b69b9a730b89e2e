"""Edge-case tests for the analytics, using small inputs and hand-computed expected results.

Day 0 is Monday 1 January 2024, and bar volume defaults to 10.
"""

from pytest import approx

from barledger.analytics import cleaning, duplicates, market, periods, risk, signals
from barledger.schemas import CURATED_BARS, WATCHLIST
from tests.rows import after, make_bars_df, nth_day, make_df, make_series_rows, values

# Yields 20 returns alternating between 1 and -0.5, with mean 0.25 and standard deviation 0.75.
ZIGZAG = [100, 200] * 10 + [100]


def make_bar_rows(
    closes: dict[int, float], symbol: str = "AAA.US", **overrides
) -> list[dict]:
    return [
        make_series_rows([close], symbol, n)[0] | overrides
        for n, close in closes.items()
    ]


def make_curated_bars_df(*histories: list[dict]):
    return make_df(CURATED_BARS, [row for history in histories for row in history])


def collect_sorted_by_date(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in values(df, "trading_date", *columns)]


def test_gaps_and_coverage_count_only_market_trading_days():
    bars_df = make_curated_bars_df(
        make_bar_rows({0: 1, 7: 1}, "A.US"),
        make_bar_rows({1: 1, 2: 1, 7: 1, 8: 1}, "B.us "),
        make_bar_rows({3: 1}, "C.DE"),
    )
    gaps = values(
        periods.find_bar_gaps(bars_df),
        "market",
        "after_date",
        "before_date",
        "missing_days",
    )
    assert gaps == [("US", nth_day(0), nth_day(7), 2)]
    coverage = periods.compute_daily_coverage(bars_df).filter("market = 'US'")
    assert collect_sorted_by_date(coverage, "alive", "bars") == [
        (1, 1),
        (2, 1),
        (2, 1),
        (2, 2),
        (1, 1),
    ]


def test_resample_ends_weeks_on_sunday_and_skips_empty_periods():
    result = periods.resample_bars(
        make_curated_bars_df(make_bar_rows({0: 4, 2: 9, 6: 2, 31: 3}))
    )
    columns = [
        "period",
        "period_start",
        "open",
        "high",
        "close",
        "volume",
        "period_return",
    ]
    assert values(result, *columns) == [
        ("month", nth_day(0), 4, 9, 2, 30, None),
        ("month", nth_day(31), 3, 3, 3, 10, 0.5),
        ("week", nth_day(0), 4, 9, 2, 30, None),
        ("week", nth_day(28), 3, 3, 3, 10, 0.5),
    ]


def test_forward_fill_omits_saturday_but_carries_its_close_to_monday():
    filled_df = periods.forward_fill_closes(
        make_curated_bars_df(make_bar_rows({4: 1, 5: 2, 8: 3}))
    )
    assert values(
        filled_df, "trading_date", "source_date", "close", "volume", "is_filled"
    ) == [
        (nth_day(4), nth_day(4), 1, 10, False),
        (nth_day(7), nth_day(5), 2, 0, True),
        (nth_day(8), nth_day(8), 3, 10, False),
    ]


def test_trailing_returns_require_full_lookback_period():
    result = periods.compute_trailing_returns(
        make_curated_bars_df(make_bar_rows({-1: 1, 5: 2, 6: 4, 29: 8}))
    )
    assert collect_sorted_by_date(
        result, "return_7d", "return_30d", "return_90d", "return_ytd"
    ) == [
        (None, None, None, None),
        (None, None, None, 1),
        (3, None, None, 3),
        (1, 7, None, 7),
    ]


def test_52_week_range_looks_back_363_days():
    result = periods.compute_52_week_range(
        make_curated_bars_df(make_bar_rows({0: 9, 363: 5, 364: 6, 365: 6}))
    )
    assert collect_sorted_by_date(
        result, "bars", "high_52w", "new_high", "new_low", "range_position"
    ) == [
        (1, 9, False, False, None),
        (2, 9, False, True, 0),
        (2, 6, True, False, 1),
        (3, 6, False, False, 1),
    ]


def test_outliers_exceed_four_standard_deviations_of_prior_returns():
    histories = {
        "OVER": ZIGZAG + [500],
        "UNDER": ZIGZAG + [424],
        "FLAT": [1] * 21 + [9],
    }
    result = cleaning.find_return_outliers(
        make_curated_bars_df(*[make_series_rows(c, s) for s, c in histories.items()])
    )
    assert values(result, "provider_symbol", "z_score", "volume_ratio") == [
        ("OVER", approx(5), 1)
    ]


def test_frozen_close_requires_five_consecutive_bars():
    result = cleaning.find_frozen_closes(make_bars_df([1] * 4 + [2] * 5 + [1] * 6))
    streaks = values(result, "first_date", "bars", "is_ongoing")
    assert streaks == [(nth_day(4), 5, False), (nth_day(9), 6, True)]


def test_split_adjustment_applies_only_to_earlier_bars():
    result = cleaning.adjust_for_splits(make_bars_df([104, 50, 200, 94]))
    assert collect_sorted_by_date(result, "split_ratio", "adj_close", "adj_volume") == [
        (None, approx(208), approx(5)),
        (2, approx(200), approx(2.5)),
        (0.25, 200, 10),
        (None, 94, 10),
    ]


def test_consensus_handles_even_provider_count_and_tied_highest_close():
    quotes = [
        make_bar_rows({0: close}, provider=name)
        for name, close in zip("dcba", [4, 4, 2, 1])
    ]
    result = cleaning.compute_provider_consensus(
        make_curated_bars_df(*quotes, make_bar_rows({0: 9}, "aaa.us"))
    )
    columns = ["providers", "median_close", "spread", "disputed", "highest_provider"]
    assert values(result, *columns) == [(4, 3, 3, True, "c")]


def test_initial_sma_divergence_is_not_a_crossover():
    result = signals.find_sma_crossovers(make_bars_df([10] * 50 + [11, 9, 8, 20]))
    assert values(
        result, "trading_date", "direction", "next_cross_date", "return_to_next"
    ) == [
        (nth_day(52), "down", nth_day(53), 1.5),
        (nth_day(53), "up", None, None),
    ]


def test_bollinger_bands_are_two_standard_deviations_from_mean():
    result = signals.compute_bollinger_bands(make_bars_df([4, 6] * 10))
    assert collect_sorted_by_date(
        result, "lower_band", "upper_band", "band_position"
    ) == [approx((3, 7, 0.75))]


def test_on_balance_volume_follows_price_direction():
    bars_df = make_curated_bars_df(
        make_bar_rows({0: 2}),
        make_bar_rows({1: 6}, volume=30.0),
        make_bar_rows({2: 2, 3: 2}, volume=20.0),
    )
    result = signals.compute_volume_indicators(bars_df)
    indicators = collect_sorted_by_date(
        result, "vwap_20", "relative_volume", "on_balance_volume"
    )
    assert indicators == [(2, 1, 0), (5, 1.5, 30), (4, 1, 10), (3.5, 1, 10)]


def test_top_movers_break_ties_at_cutoff_by_symbol():
    closes = {f"UP{n:02}": 4 for n in range(12)} | {"DOWN": 1, "FLAT": 2, "OFF": 99}
    watchlist_df = make_df(
        WATCHLIST, [{"provider_symbol": s, "is_active": s != "OFF"} for s in closes]
    )
    bars_df = make_curated_bars_df(
        *[make_series_rows([2, close], symbol) for symbol, close in closes.items()]
    )
    rankings = values(
        market.get_daily_top_movers(bars_df, watchlist_df),
        "side",
        "place",
        "provider_symbol",
    )
    assert rankings == [("gainer", n + 1, f"UP{n:02}") for n in range(10)] + [
        ("loser", 1, "DOWN")
    ]


def test_market_breadth_counts_exclude_first_bar_of_each_series():
    result = market.compute_market_breadth(
        make_curated_bars_df(
            make_series_rows([1, 2, 2], "A"), make_series_rows([3, 4, 1], "B")
        )
    )
    columns = [
        "advancers",
        "decliners",
        "unchanged",
        "above_sma_50",
        "turnover",
        "ad_line",
    ]
    expected = [(0, 0, 0, 0, 40, 0), (2, 0, 0, 2, 60, 2), (0, 1, 1, 1, 30, 1)]
    assert collect_sorted_by_date(result, *columns) == expected


def test_watchlist_index_excludes_series_from_its_removal_date():
    watchlist_rows = [
        {"provider_symbol": "A"},
        {"provider_symbol": "B", "removed_at": after(2 * 86_400)},
    ]
    bars_df = make_curated_bars_df(
        make_series_rows([1, 2, 1], "A"), make_series_rows([1, 1, 9], "B")
    )
    result = market.compute_watchlist_index(bars_df, make_df(WATCHLIST, watchlist_rows))
    assert collect_sorted_by_date(result, "members", "index_level") == [
        (2, approx(150)),
        (1, approx(75)),
    ]


def test_max_drawdown_uses_latest_peak_and_earliest_trough():
    result = risk.max_drawdown(
        make_curated_bars_df(
            make_series_rows([4, 4, 2, 2, 4, 3], "A"), make_series_rows([1, 2], "B")
        )
    )
    columns = [
        "max_drawdown",
        "peak_date",
        "trough_date",
        "recovery_date",
        "current_drawdown",
    ]
    expected = [
        (0, None, None, None, 0),
        (0.5, nth_day(1), nth_day(2), nth_day(4), 0.25),
    ]
    assert values(result, *columns) == expected


def test_beta_aligns_series_and_benchmark_returns_on_common_dates():
    benchmark_rows = make_bar_rows(
        {2 * n: close for n, close in enumerate(ZIGZAG)}, "INDEX"
    )
    squared_rows = make_series_rows(
        [close for level in ZIGZAG for close in (level**2, 7)], "A"
    )
    short_history_rows = make_bar_rows(
        {2 * n: close for n, close in enumerate(ZIGZAG[:20])}, "B"
    )
    result = risk.compute_benchmark_beta(
        make_curated_bars_df(benchmark_rows, squared_rows, short_history_rows),
        "demo",
        "INDEX",
    )
    assert values(result, "n", "beta", "alpha", "correlation") == [
        approx((20, 2.5, 0.5, 1))
    ]


def test_three_bars_map_to_volatility_deciles_1_4_and_7():
    histories = {"A": ZIGZAG + [110], "B": [5] * 21 + [10], "C": [5] * 21}
    result = risk.compute_volatility_deciles(
        make_curated_bars_df(*[make_series_rows(c, s) for s, c in histories.items()])
    )
    first_day_df = result.filter(result.trading_date == nth_day(20))
    deciles = values(first_day_df, "decile", "mean_volatility", "mean_next_return")
    assert deciles == [(1, 0, 1), (4, 0, None), (7, approx(0.75), approx(0.1))]


def test_value_at_risk_backtest_compares_loss_with_prior_volatility():
    result = risk.backtest_value_at_risk(make_bars_df(ZIGZAG + [20]), deviations=1)
    columns = ["bars", "breaches", "mean_limit", "mean_excess_loss"]
    assert values(result, *columns) == [approx((1, 1, 0.75, 0.05))]


def test_consolidate_bars_prefers_longest_series_in_group():
    bars_df = make_curated_bars_df(
        make_series_rows([1, 2], "OLD"), make_series_rows([5, 6, 7], "NEW", start=1)
    )
    groups = make_df(
        WATCHLIST, [{"provider_symbol": name} for name in ("OLD", "NEW")]
    ).selectExpr(
        "provider",
        "provider_symbol",
        "provider AS group_provider",
        "'NEW' AS group_symbol",
    )
    consolidated_rows = collect_sorted_by_date(
        duplicates.consolidate_bars(bars_df, groups), "close", "closes_agree"
    )
    assert consolidated_rows == [(1, True), (5, False), (6, True), (7, True)]
