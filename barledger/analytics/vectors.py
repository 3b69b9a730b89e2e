"""Build vectors of recent returns so that series can be compared with matrix operations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import ArrayType

from barledger.functions.frames import sql
from barledger.scaling.batches import GroupedBatch, map_series
from barledger.schemas import (
    BAR_KEY,
    SERIES_JOIN_KEY,
    DOUBLE,
    LONG,
    SERIES_KEY,
    SERIES_TYPES,
)

RECENT_DATES = 60
MIN_RECENT_RETURNS = 50


def build_recent_return_vectors(bars: DataFrame) -> DataFrame:
    """Build a ``vector`` of each series' returns on the latest trading dates, filling gaps with 0.

    ``n`` counts the observed returns. Series with too few observations, or with a constant or
    infinite vector, cannot be meaningfully compared and are excluded.
    """
    dates_desc = bars.select("trading_date").distinct().orderBy(desc("trading_date"))
    recent_dates = np.sort(
        np.array([row[0] for row in dates_desc.take(RECENT_DATES)], "datetime64[D]")
    )

    def build_vectors(series: GroupedBatch) -> dict:
        close = series.numbers("close")
        dates = series.numbers("trading_date")
        returns = close / series.previous(close) - 1
        is_recent = (series.position > 0) & np.isin(dates, recent_dates)
        series_index = series.spread(np.arange(len(series.sizes)))
        vectors = np.zeros((len(series.sizes), len(recent_dates)))
        vectors[
            series_index[is_recent], np.searchsorted(recent_dates, dates[is_recent])
        ] = returns[is_recent]
        return series.per_group(SERIES_KEY) | {
            "n": series.total(is_recent),
            "vector": as_lists(vectors),
        }

    output_schema = dict(SERIES_TYPES, n=LONG, vector=ArrayType(DOUBLE))
    return (
        map_series(
            _get_closes_since(bars, recent_dates[0]) if len(recent_dates) else bars,
            build_vectors,
            output_schema,
        )
        .filter(f"n >= {MIN_RECENT_RETURNS}")
        .filter(
            "array_min(vector) < array_max(vector) AND array_max(vector) < double('inf')"
        )
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _get_closes_since(bars: DataFrame, start_date: np.datetime64) -> DataFrame:
    """Return the closes from ``start_date`` on, plus each series' last close before it.

    Older bars are aggregated first, so they are not shuffled.
    """
    is_recent = expr(f"trading_date >= DATE '{start_date}'")
    prior_closes = (
        bars.filter(~is_recent)
        .groupBy(SERIES_JOIN_KEY)
        .agg(
            *sql(
                "max_by(close, trading_date) AS close",
                "max(trading_date) AS trading_date",
            )
        )
    )
    return bars.filter(is_recent).select(*BAR_KEY, "close").unionByName(prior_closes)
