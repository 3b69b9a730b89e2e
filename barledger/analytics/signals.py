"""Trend and momentum signals.

Exponential moving averages are recursive, so they cannot be expressed with a window frame. They
run as NumPy kernels over series that Spark has partitioned and sorted.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    expr,
    lag,
    lead,
    row_number,
    stddev_pop,
    try_divide,
)

from barledger.functions.windows import (
    simple_return,
    series_window,
    rolling_window,
    cumulative_frame,
)
from barledger.operators.indicators import (
    LONG_SMA_WINDOW,
    SHORT_SMA_WINDOW,
    with_indicators,
    with_returns,
)
from barledger.scaling.batches import GroupedBatch, map_series
from barledger.schemas import BAR_KEY, BAR_TYPES, DOUBLE

# Treat averages within this relative tolerance as equal to avoid false crossovers from rounding.
LEVEL_TOLERANCE = 1e-9

FAST_BARS, SLOW_BARS, SIGNAL_BARS = 12, 26, 9
WILDER_BARS = 14
BAND_DEVIATIONS = 2


def find_sma_crossovers(bars: DataFrame) -> DataFrame:
    """Find 20/50-bar SMA crossovers from the 50th bar on, with the return to the next crossover."""
    direction_sql = f"""CASE
        WHEN sma_20 - sma_50 > {LEVEL_TOLERANCE} * sma_50 THEN 'up'
        WHEN sma_50 - sma_20 > {LEVEL_TOLERANCE} * sma_50 THEN 'down'
    END"""
    window = series_window()
    return (
        with_indicators(bars)
        .withColumns(
            {"nth": row_number().over(window), "direction": expr(direction_sql)}
        )
        .filter(f"nth >= {LONG_SMA_WINDOW} AND direction IS NOT NULL")
        .withColumn("side_before", lag("direction").over(window))
        .filter("direction != side_before")
        .select(
            *BAR_KEY,
            "direction",
            "close",
            "sma_20",
            "sma_50",
            lead("trading_date").over(window).alias("next_cross_date"),
            simple_return(lead("close").over(window), "close").alias("return_to_next"),
        )
    )


def compute_bollinger_bands(
    bars: DataFrame, num_stddevs: float = BAND_DEVIATIONS
) -> DataFrame:
    """Compute Bollinger Bands and the close's position in them, from each series' 20th bar on.

    ``band_position`` is 0 on the lower band and 1 on the upper, and null if the closes are flat.
    """
    window = rolling_window(SHORT_SMA_WINDOW)
    rolling_stats = bars.withColumns(
        {
            "nth": row_number().over(series_window()),
            "sma_20": avg("close").over(window),
            "reach": stddev_pop("close").over(window) * num_stddevs,
        }
    )
    return rolling_stats.filter(f"nth >= {SHORT_SMA_WINDOW}").selectExpr(
        *BAR_KEY,
        "close",
        "sma_20",
        "sma_20 - reach AS lower_band",
        "sma_20 + reach AS upper_band",
        "0.5 + try_divide(close - sma_20, 2 * reach) AS band_position",
    )


def compute_volume_indicators(bars: DataFrame) -> DataFrame:
    """Compute the 20-bar VWAP, relative volume and on-balance volume for each bar.

    Windows include the current bar and, like the moving averages, are partial at a series' start.
    """
    window = rolling_window(SHORT_SMA_WINDOW)
    traded_value = expr("sum((high + low + close) / 3 * volume)").over(window)
    signed_volume = expr("sum(coalesce(sign(close - prev_close), 0) * volume)")
    return with_returns(bars).select(
        *BAR_KEY,
        try_divide(traded_value, F.sum("volume").over(window)).alias("vwap_20"),
        try_divide("volume", avg("volume").over(window)).alias("relative_volume"),
        signed_volume.over(cumulative_frame(series_window())).alias(
            "on_balance_volume"
        ),
    )


def compute_ema_macd(bars: DataFrame) -> DataFrame:
    """Compute the 12-bar and 26-bar EMAs of the close, the MACD, its signal line and histogram."""
    indicator_types = dict.fromkeys(
        ["ema_12", "ema_26", "macd", "macd_signal", "histogram"], DOUBLE
    )
    return map_series(
        bars.select(*BAR_KEY, "close"), _macd_kernel, BAR_TYPES | indicator_types
    )


def compute_wilder_rsi_atr(bars: DataFrame) -> DataFrame:
    """Compute Wilder's 14-bar RSI and average true range. Both are null for the first 14 bars."""
    output_schema = dict(BAR_TYPES, rsi_14=DOUBLE, atr_14=DOUBLE)
    return map_series(
        bars.select(*BAR_KEY, "high", "low", "close"), _wilder_kernel, output_schema
    )


def _deviation_from_ema(
    series: GroupedBatch, values: np.ndarray, span: int
) -> np.ndarray:
    """Return each value minus its exponential moving average.

    Tracking the deviation instead of the EMA avoids cancellation error from subtracting two
    price-sized values in the MACD, and keeps a constant series at exactly zero.
    """
    decay = 1 - 2 / (span + 1)
    deltas = np.where(series.position > 0, values - series.previous(values), 0.0)
    return series.accumulate(decay * deltas, decay)


def _macd_kernel(series: GroupedBatch) -> dict:
    close = series.numbers("close")
    fast_deviation = _deviation_from_ema(series, close, FAST_BARS)
    slow_deviation = _deviation_from_ema(series, close, SLOW_BARS)
    macd = slow_deviation - fast_deviation
    histogram = _deviation_from_ema(series, macd, SIGNAL_BARS)
    return series.per_row(BAR_KEY) | {
        "ema_12": close - fast_deviation,
        "ema_26": close - slow_deviation,
        "macd": macd,
        "macd_signal": macd - histogram,
        "histogram": histogram,
    }


def _wilder_average(series: GroupedBatch, values: np.ndarray) -> np.ndarray:
    """Apply Wilder's smoothing (alpha = 1/14), seeded with the mean of the first 14 values."""
    in_seed_period = (series.position > 0) & (series.position <= WILDER_BARS)
    seed_sum = series.spread(series.total(np.where(in_seed_period, values, 0.0)))
    conditions = [series.position == WILDER_BARS, series.position > WILDER_BARS]
    inputs = np.select(conditions, [seed_sum, values])
    return series.accumulate(inputs / WILDER_BARS, 1 - 1 / WILDER_BARS)


def _wilder_kernel(series: GroupedBatch) -> dict:
    high, low, close = map(series.numbers, ["high", "low", "close"])
    prev_close = series.previous(close)
    avg_gain = _wilder_average(series, np.maximum(close - prev_close, 0))
    avg_loss = _wilder_average(series, np.maximum(prev_close - close, 0))
    atr = _wilder_average(
        series, np.maximum(high, prev_close) - np.minimum(low, prev_close)
    )
    rsi = np.where(
        avg_gain + avg_loss == 0, 50.0, 100 * (avg_gain / (avg_gain + avg_loss))
    )
    is_warmup = series.position < WILDER_BARS
    return series.per_row(BAR_KEY) | {
        "rsi_14": pa.array(rsi, mask=is_warmup),
        "atr_14": pa.array(atr, mask=is_warmup),
    }
