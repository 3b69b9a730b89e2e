"""Risk metrics: drawdown, beta, volatility and tail risk."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lag,
    lead,
    percentile_approx,
    sqrt,
    trunc,
)

from barledger.functions.frames import sql
from barledger.functions.windows import (
    simple_return,
    series_window,
    cumulative_frame,
    unbounded_frame,
)
from barledger.operators.indicators import with_indicators, with_returns
from barledger.scaling.batches import GroupedBatch, map_series
from barledger.scaling.numbering import add_row_numbers
from barledger.schemas import BAR_KEY, DOUBLE, INT, LONG, SERIES_KEY, SERIES_TYPES

MIN_RETURNS = 20

# Slightly above 3, so rounding error cannot clip a return at exactly three standard deviations.
CLIP_DEVIATIONS = 3.000001

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_ACCURACY = 5000

# One-tailed z-score for 99% value at risk (VaR), assuming normally distributed returns.
VAR_Z_SCORE = 2.326


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown with its peak, trough and recovery dates."""
    series = series_window()
    peak_date = expr("max(if(close = peak, trading_date, NULL))").over(
        cumulative_frame(series)
    )
    drawdown_struct = expr(
        "if(drawdown > 0, struct(-drawdown, trading_date, peak, peak_date), NULL)"
    )
    is_recovered = "trading_date > worst.trading_date AND close >= worst.peak"
    return (
        bars.withColumn("peak", F.max("close").over(cumulative_frame(series)))
        .withColumns(
            {"drawdown": expr("1 - try_divide(close, peak)"), "peak_date": peak_date}
        )
        .withColumn("worst", F.min(drawdown_struct).over(unbounded_frame(series)))
        .groupBy(SERIES_KEY)
        .agg(
            *sql(
                "max(drawdown) AS max_drawdown",
                "min(worst.peak_date) AS peak_date",
                "min(worst.trading_date) AS trough_date",
                f"min(if({is_recovered}, trading_date, NULL)) AS recovery_date",
                "max_by(drawdown, trading_date) AS current_drawdown",
            )
        )
    )


def compute_benchmark_beta(
    bars: DataFrame, index_provider: str, index_symbol: str
) -> DataFrame:
    """Regress each series on a benchmark index, using returns between their common dates."""
    is_index = (col("provider") == index_provider) & (
        col("provider_symbol") == index_symbol
    )
    # Safe to broadcast: a single series has at most one row per calendar day.
    index_closes = broadcast(
        bars.filter(is_index).selectExpr("trading_date", "close AS index_close")
    )
    series = series_window()
    return_columns = {
        "y": simple_return("close", lag("close").over(series)),
        "x": simple_return("index_close", lag("index_close").over(series)),
    }
    beta = "if(min(x) < max(x), try_divide(covar_pop(x, y), var_pop(x)), NULL)"
    correlation = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        bars.filter(~is_index)
        .join(index_closes, "trading_date")
        .withColumns(return_columns)
        .groupBy(SERIES_KEY)
        .agg(
            *sql(
                "count(y) AS n",
                f"{beta} AS beta",
                f"avg(y) - {beta} * avg(x) AS alpha",
                f"if(min(x) < max(x) AND min(y) < max(y), {correlation}, NULL) AS correlation",
            )
        )
        .filter(f"n >= {MIN_RETURNS}")
    )


def compute_volatility_deciles(bars: DataFrame) -> DataFrame:
    """Bucket each day's bars into exact volatility deciles and average their next-bar returns."""
    with_volatility = (
        with_indicators(bars)
        .withColumn("next_return", lead("daily_return").over(series_window()))
        .filter("var_20d IS NOT NULL")
        .selectExpr(*BAR_KEY, "next_return", "sqrt(var_20d) AS volatility")
        .withColumn("level", F.round("volatility", 9))
    )
    return (
        add_row_numbers(with_volatility, "trading_date", ["level", *SERIES_KEY])
        .withColumn("decile", expr("int(10 * (position - 1) div total) + 1"))
        .groupBy("trading_date", "decile")
        .agg(
            *sql(
                "count(*) AS bars",
                "avg(volatility) AS mean_volatility",
                "avg(next_return) AS mean_next_return",
            )
        )
    )


def backtest_value_at_risk(
    bars: DataFrame, deviations: float = VAR_Z_SCORE
) -> DataFrame:
    """Compute the VaR breach rate per provider and month, using the previous bar's volatility.

    If the reported volatility is well calibrated, ``breach_rate`` should be about 0.01.
    """
    prev_variance = lag("var_20d").over(series_window())
    is_breach = "-daily_return > loss_limit"
    return (
        with_indicators(bars)
        .withColumn("loss_limit", sqrt(prev_variance) * deviations)
        .filter("loss_limit > 0")
        .groupBy("provider", trunc("trading_date", "month").alias("month_start"))
        .agg(
            *sql(
                "count(*) AS bars",
                f"count_if({is_breach}) AS breaches",
                f"count_if({is_breach}) / count(*) AS breach_rate",
                "avg(loss_limit) AS mean_limit",
                f"avg(if({is_breach}, -daily_return - loss_limit, NULL)) AS mean_excess_loss",
            )
        )
    )


def compute_return_quantiles(bars: DataFrame) -> DataFrame:
    """Compute approximate return quantiles per provider and month using a mergeable sketch."""
    quantiles = percentile_approx(
        "daily_return", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return (
        with_returns(bars)
        .filter("daily_return IS NOT NULL")
        .groupBy("provider", trunc("trading_date", "month").alias("month_start"))
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .selectExpr("provider", "month_start", "n", *quantile_columns)
    )


def compute_clipped_volatility(bars: DataFrame) -> DataFrame:
    """Compute volatility after iteratively dropping returns beyond three standard deviations."""
    metric_types = dict(
        n=LONG, raw_volatility=DOUBLE, rounds=INT, kept=LONG, clipped_volatility=DOUBLE
    )
    clipped = map_series(
        bars.select(*BAR_KEY, "close"), _clipping_kernel, SERIES_TYPES | metric_types
    )
    return clipped.filter(f"n >= {MIN_RETURNS}")


def _compute_deviations(
    series: GroupedBatch, returns: np.ndarray, is_inlier: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each inlier's absolute deviation from its series mean, and each series' stddev."""
    count = series.total(is_inlier)
    mean = series.total(np.where(is_inlier, returns, 0.0)) / count
    abs_deviation = np.where(is_inlier, np.abs(returns - series.spread(mean)), 0.0)
    return abs_deviation, np.sqrt(series.total(abs_deviation**2) / count)


def _clipping_kernel(series: GroupedBatch) -> dict:
    close = series.numbers("close")
    returns = close / series.previous(close) - 1
    is_inlier = series.position > 0
    iterations = np.zeros_like(series.sizes)
    abs_deviation, raw_stddev = _compute_deviations(series, returns, is_inlier)
    stddev = raw_stddev
    while (is_outlier := abs_deviation > CLIP_DEVIATIONS * series.spread(stddev)).any():
        is_inlier &= ~is_outlier
        iterations += series.total(is_outlier) > 0
        abs_deviation, stddev = _compute_deviations(series, returns, is_inlier)
    return series.per_group(SERIES_KEY) | {
        "n": series.sizes - 1,
        "raw_volatility": raw_stddev,
        "rounds": iterations,
        "kept": series.total(is_inlier),
        "clipped_volatility": stddev,
    }
