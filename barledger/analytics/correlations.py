"""Compute the covariance and correlation matrices of the most traded series."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from barledger.operators.indicators import with_returns
from barledger.scaling.tiles import TILE_KEY, replicate_to_tiles
from barledger.schemas import (
    BAR_KEY,
    DOUBLE,
    LONG,
    SERIES_KEY,
    STRING,
    build_struct_type,
)

PAIR_TYPES = dict.fromkeys(["provider_a", "symbol_a", "provider_b", "symbol_b"], STRING)

MIN_COMMON_DATES = 20
MAX_MATRIX_SERIES = 20_000
SERIES_PER_SLICE = 100


def get_most_traded_series(bars: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` series by turnover.

    Turnover is summed in whole units so that the result does not depend on task order. Values that
    would overflow the decimal sum are summed separately as doubles.
    """
    notional = "close * volume"
    units = (
        f"if({notional} < 9e18, floor({notional}), try_cast({notional} AS decimal(31)))"
    )
    turnover = bars.groupBy(SERIES_KEY).agg(
        expr(f"nvl(sum({units}), 0) AS units"),
        expr(f"sum(if({units} IS NULL, nanvl({notional}, 0), 0)) AS beyond"),
    )
    turnover_desc = [
        expr(sort_expr).desc() for sort_expr in ("beyond + units", "beyond", "units")
    ]
    return turnover.orderBy(*turnover_desc, *SERIES_KEY).limit(count).select(SERIES_KEY)


def compute_liquid_correlations(bars: DataFrame, count: int = 500) -> DataFrame:
    """Compute pairwise covariance and correlation for the ``count`` most traded series.

    Each pair uses the dates on which both series have a return. Only the upper triangle of the
    matrix is computed, tile by tile. Its size is bounded by ``count``, regardless of input size.
    """
    if not 0 < count <= MAX_MATRIX_SERIES:
        raise ValueError(
            f"a full matrix takes 1 to {MAX_MATRIX_SERIES} series, not {count}"
        )
    liquid_bars = bars.join(broadcast(get_most_traded_series(bars, count)), SERIES_KEY)
    returns = (
        with_returns(liquid_bars)
        .where("daily_return IS NOT NULL")
        .select(*BAR_KEY, "daily_return")
    )
    num_slices = math.ceil(count / SERIES_PER_SLICE)
    tiles = replicate_to_tiles(returns, lit(num_slices)).repartition(
        num_slices * (num_slices + 1) // 2, *TILE_KEY
    )
    schema = build_struct_type(
        dict(PAIR_TYPES, n=LONG, covariance=DOUBLE, correlation=DOUBLE)
    )
    return tiles.groupBy(TILE_KEY).applyInPandas(_compute_matrix_tile, schema)


def _compute_matrix_tile(tile: tuple, returns: pd.DataFrame) -> pd.DataFrame:
    """Compute one matrix tile, centring each pair's returns over their common dates."""
    pivoted = returns.pivot(
        index=[*SERIES_KEY, "slice"], columns="trading_date", values="daily_return"
    )
    pivoted = pivoted.sort_index()
    providers, symbols, slices = (
        pivoted.index.get_level_values(level).to_numpy() for level in range(3)
    )
    values = pivoted.to_numpy()
    has_return = ~np.isnan(values)
    overlap_counts = has_return.astype(np.int64) @ has_return.T
    in_tile = (tile[0] == tile[1]) | (slices[:, None] != slices)
    pair_mask = np.triu(in_tile & (overlap_counts >= MIN_COMMON_DATES), 1)
    with np.errstate(all="ignore"):
        rows = [
            _compute_cov_and_corr(values[i], values[row_mask])
            for i, row_mask in enumerate(pair_mask)
        ]
    covariance, correlation = np.hstack(rows)
    i, j = np.nonzero(pair_mask)
    keys = dict(zip(PAIR_TYPES, [providers[i], symbols[i], providers[j], symbols[j]]))
    metrics = {
        "n": overlap_counts[i, j],
        "covariance": covariance,
        "correlation": correlation,
    }
    return pd.DataFrame(keys | metrics)


def _compute_cov_and_corr(target: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute covariance and correlation of ``target`` with ``others``, skipping NaN returns."""
    others = others[:, ~np.isnan(target)]
    target = np.broadcast_to(target[~np.isnan(target)], others.shape)
    overlap = ~np.isnan(others)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that a constant series centres to exactly zero.
        shifted = values - values.min(
            axis=1, where=overlap, initial=np.inf, keepdims=True
        )
        return np.where(
            overlap, shifted - shifted.mean(axis=1, where=overlap, keepdims=True), 0.0
        )

    x, y = demean(target), demean(others)
    dot_product = (x * y).sum(axis=1)
    norm_product = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.stack(
        [dot_product / overlap.sum(axis=1), np.clip(dot_product / norm_product, -1, 1)]
    )
