"""Returns, moving averages and rolling variance. Window sizes are in bars, not days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lag, lead, row_number, var_pop, when

from barledger.functions.frames import keys_first, sql, stack
from barledger.functions.windows import (
    simple_return,
    series_window,
    rolling_window,
    series_window_desc,
)
from barledger.schemas import BAR_KEY, BAR_JOIN_KEY, SERIES_JOIN_KEY, SERIES_KEY

SHORT_SMA_WINDOW = 20
LONG_SMA_WINDOW = 50
VARIANCE_WINDOW = 20

# Maximum lookback of any indicator, including the current bar.
LOOKBACK_BARS = max(LONG_SMA_WINDOW, VARIANCE_WINDOW + 1)

INDICATORS = ["daily_return", "sma_20", "sma_50", "var_20d"]


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``prev_close`` and ``daily_return``, both null on a series' first bar."""
    with_prev_close = bars.withColumn("prev_close", lag("close").over(series_window()))
    return with_prev_close.withColumn(
        "daily_return", simple_return("close", "prev_close")
    )


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add returns, both moving averages and rolling variance using one shuffle and one sort.

    The averages allow partial windows. The variance requires a full window of returns and is exactly
    zero when they are all equal, which the naive ``E[x^2] - E[x]^2`` formula would not guarantee.
    """
    has_full_window = row_number().over(series_window()) > VARIANCE_WINDOW
    variance = var_pop("daily_return").over(rolling_window(VARIANCE_WINDOW))
    return with_returns(bars).withColumns(
        {
            "sma_20": avg("close").over(rolling_window(SHORT_SMA_WINDOW)),
            "sma_50": avg("close").over(rolling_window(LONG_SMA_WINDOW)),
            "var_20d": when(has_full_window, variance),
        }
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return each bar's close, previous close and simple return, regardless of date gaps."""
    return with_returns(bars).selectExpr(
        *BAR_KEY, "close", "prev_close", "daily_return"
    )


def tech_indicators(bars: DataFrame) -> DataFrame:
    """Build the indicator table: each bar's close, return, two moving averages and rolling variance."""
    return with_indicators(bars).selectExpr(*BAR_KEY, "close", *INDICATORS)


def return_moments(bars: DataFrame) -> DataFrame:
    """Compute the rolling count, mean and mean square of returns, including partial windows."""
    window = rolling_window(VARIANCE_WINDOW)
    return with_returns(bars).select(
        *BAR_KEY,
        count("daily_return").over(window).alias("returns"),
        avg("daily_return").over(window).alias("mean_return"),
        expr("avg(daily_return * daily_return)").over(window).alias("mean_square"),
    )


def latest_close(curated: DataFrame) -> DataFrame:
    """Return the latest bar for each series. Spark applies the one-row limit before the shuffle."""
    latest_bars = curated.withColumn(
        "age", row_number().over(series_window_desc())
    ).filter("age = 1")
    return latest_bars.selectExpr(
        *SERIES_KEY,
        "trading_date AS latest_date",
        "close AS latest_close",
        "volume AS latest_volume",
        "last_ingested_at",
        "last_run_id",
    )


def latest_indicators(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute only the latest ``tech_indicators`` row for each series.

    Bars beyond the maximum lookback are pruned before the shuffle, and one aggregation replaces the
    sliding windows. ``extra_aggs`` are additional aggregates over the remaining bars.
    """
    return_in_window = f"if(age <= {VARIANCE_WINDOW}, daily_return, NULL)"
    variance = f"""CASE
        WHEN count({return_in_window}) < {VARIANCE_WINDOW} THEN NULL
        WHEN min({return_in_window}) = max({return_in_window}) THEN 0
        ELSE var_pop({return_in_window})
    END AS var_20d"""
    return (
        bars.withColumn("age", row_number().over(series_window_desc()))
        .filter(f"age <= {LOOKBACK_BARS}")
        .withColumn(
            "daily_return",
            simple_return("close", lead("close").over(series_window_desc())),
        )
        .groupBy(SERIES_JOIN_KEY)
        .agg(
            *sql(
                "max(trading_date) AS latest_date",
                "min_by(close, age) AS latest_close",
                "min_by(daily_return, age) AS daily_return",
                f"avg(if(age <= {SHORT_SMA_WINDOW}, close, NULL)) AS sma_20",
                f"avg(if(age <= {LONG_SMA_WINDOW}, close, NULL)) AS sma_50",
                variance,
            ),
            *extra_aggs,
        )
        .transform(keys_first, SERIES_KEY)
    )


def recompute_staged_indicators(curated: DataFrame, staged: DataFrame) -> DataFrame:
    """Recompute the ``tech_indicators`` rows affected by upserting ``staged`` into ``curated``."""
    changed_bars = staged.selectExpr(*BAR_KEY, "close").join(
        curated, [*BAR_JOIN_KEY, "close"], "left_anti"
    )
    return recompute_affected_indicators(curated, changed_bars)


def recompute_affected_indicators(
    curated: DataFrame, changed_bars: DataFrame
) -> DataFrame:
    """Recompute the ``tech_indicators`` rows whose lookback window contains a changed bar.

    If ``changed_bars`` has a ``close`` column, it overrides the curated value. Otherwise,
    ``curated`` must already contain the new closes.
    """
    existing_bars = curated.selectExpr(*BAR_KEY, "close", "false AS changed")
    merged_close = "max_by(close, if(close IS NULL, NULL, changed)) AS close"
    merged_bars = (
        existing_bars.join(changed_bars, SERIES_JOIN_KEY, "left_semi")
        .transform(stack, changed_bars.selectExpr("*", "true AS changed"))
        .repartition(*SERIES_JOIN_KEY)
        .groupBy(BAR_JOIN_KEY)
        .agg(*sql(merged_close, "max(changed) AS changed"))
    )
    return (
        with_indicators(merged_bars)
        .withColumn("affected", F.max("changed").over(rolling_window(LOOKBACK_BARS)))
        .filter("affected")
        .selectExpr(*BAR_KEY, "close", *INDICATORS)
    )
