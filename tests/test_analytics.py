"""Test analyses that have no SQL equivalent against brute-force NumPy and pandas results."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from barledger.analytics import duplicates, similar
from barledger.analytics.correlations import (
    compute_liquid_correlations,
    get_most_traded_series,
)
from barledger.analytics.duplicates import group_duplicate_series
from barledger.queries import analyses
from barledger.queries.analyses_sql import DUPLICATE_SERIES_GROUPS
from barledger.scaling.hot_keys import HOT_KEY_ROWS_SETTING
from barledger.schemas import CURATED_BARS, RAW_BARS
from barledger.sources.scratch import materialize
from tests.rows import make_df, make_series_rows, values


def make_bars_from_returns(returns: np.ndarray):
    closes = np.cumprod(1 + np.insert(returns, 0, 0, axis=1), axis=1)
    rows = [
        row
        for n, series_closes in enumerate(closes)
        for row in make_series_rows(series_closes, f"S{n:03d}")
    ]
    return make_df(CURATED_BARS, rows)


def test_finds_similar_series_across_buckets_and_tiles():
    rng = np.random.default_rng(0)
    cluster_returns = rng.normal(0, 0.01, (30, 60))[np.minimum(np.arange(240) // 5, 29)]
    returns = cluster_returns + rng.normal(0, 0.003, cluster_returns.shape)
    corr_matrix = np.corrcoef(pd.DataFrame(returns).rank(axis=1))
    expected = {
        (f"S{a:03d}", f"S{b:03d}")
        for a, b in np.argwhere(np.triu(corr_matrix, 1) >= 0.9)
    }
    bars_df = make_bars_from_returns(returns)
    pairs_df = similar.find_similar_series(
        bars_df, series_per_bucket=1, series_per_slice=10
    )
    actual = values(pairs_df, "symbol_a", "symbol_b")
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected)
    assert set(actual) <= expected


def test_small_input_is_hashed_into_multiple_buckets(monkeypatch):
    monkeypatch.setattr(
        similar, "map_groups", lambda df, keys, *_: df.groupBy(keys).count()
    )
    bars_df = make_bars_from_returns(np.random.default_rng(0).normal(0, 0.01, (40, 60)))
    assert max(values(similar.find_similar_series(bars_df), "count")) < 40


def test_correlation_matrix_includes_only_most_traded_series():
    returns = (
        np.random.default_rng(0).normal(0, 0.001, (5, 30))
        + 0.01 * np.arange(5)[:, None]
    )
    corr_matrix = np.corrcoef(returns)
    correlations_df = compute_liquid_correlations(
        make_bars_from_returns(returns), count=3
    )
    assert values(correlations_df, "symbol_a", "symbol_b", "correlation") == [
        (f"S00{a}", f"S00{b}", pytest.approx(corr_matrix[a, b]))
        for a, b in combinations([2, 3, 4], 2)
    ]


@pytest.mark.parametrize("hot_key_rows", ["0", "1000"])
def test_groups_duplicates_when_shared_quotes_also_appear_in_other_series(
    configure, hot_key_rows
):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    closes = range(1, 11)
    rows = (
        make_series_rows(closes, "X")
        + make_series_rows(closes, "Y")
        + make_series_rows(closes[:9], "NINE")
    )
    for n in range(200):
        rows += make_series_rows([closes[n % 10]], f"ONE{n}", start=n % 10)
    groups_df = group_duplicate_series(make_df(CURATED_BARS, rows)).where(
        "group_size > 1"
    )
    assert values(groups_df, "provider_symbol", "group_symbol") == [
        ("X", "X"),
        ("Y", "X"),
    ]


@pytest.mark.parametrize(
    "less, more",
    [([1e31], [1e35]), ([1.1e30], [9e29, 9e29]), ([1e35, 1], [1e35, 2]), ([1], [2])],
)
def test_ranks_series_by_turnover_at_any_magnitude(less, more):
    bars_df = make_df(
        CURATED_BARS, make_series_rows(less, "A") + make_series_rows(more, "B")
    )
    assert values(get_most_traded_series(bars_df, 1), "provider_symbol") == ["B"]


def test_partial_duplicates_produce_no_candidate_pairs_despite_longer_series(
    monkeypatch,
):
    materialized = {}

    def spy_materialize(df, purpose):
        materialized[purpose] = materialize(df, purpose)
        return materialized[purpose]

    monkeypatch.setattr(duplicates, "materialize", spy_materialize)
    rows = [
        row
        for n in range(20)
        for row in make_series_rows(range(1 + n, 31), f"COPY{n}", start=n)
    ]
    for n in range(30):
        rows += make_series_rows([n + 1] + [1000 + n] * 40, f"LONG{n}", start=n)
    groups_df = group_duplicate_series(make_df(CURATED_BARS, rows))
    assert values(groups_df, "group_size") == [1] * 30 + [20] * 20
    assert materialized["candidates"].isEmpty()
