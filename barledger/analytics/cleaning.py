"""Detect price anomalies and adjust prices for stock splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    product,
    row_number,
    stddev_pop,
    try_divide,
)

from barledger.functions.frames import sql
from barledger.functions.windows import (
    preceding_frame,
    series_window,
    series_window_desc,
    cumulative_frame,
    unbounded_frame,
)
from barledger.operators.indicators import with_returns
from barledger.schemas import BAR_KEY, SERIES_KEY

OUTLIER_BASELINE_BARS = 20
MIN_FROZEN_BARS = 5

# Common stock split ratios. Reverse splits use their reciprocals.
SPLIT_RATIOS = [2, 3, 4, 5, 10]
SPLIT_MATCH_BOUNDS = (0.95, 1.05)


def find_return_outliers(bars: DataFrame, min_z_score: float = 4.0) -> DataFrame:
    """Find bars whose return is a z-score outlier relative to the previous 20 returns."""
    baseline_window = series_window().rowsBetween(-OUTLIER_BASELINE_BARS, -1)
    with_baseline = with_returns(bars).withColumns(
        {
            "earlier_returns": row_number().over(series_window()) - 2,
            "usual_return": avg("daily_return").over(baseline_window),
            "deviation": stddev_pop("daily_return").over(baseline_window),
            "usual_volume": avg("volume").over(baseline_window),
        }
    )
    scored = with_baseline.filter(
        f"earlier_returns >= {OUTLIER_BASELINE_BARS}"
    ).selectExpr(
        *BAR_KEY,
        "daily_return",
        "try_divide(daily_return - usual_return, deviation) AS z_score",
        "try_divide(volume, usual_volume) AS volume_ratio",
        "close NOT BETWEEN low AND high AS outside_range",
    )
    return scored.filter(f"abs(z_score) > {min_z_score} AND NOT isnan(z_score)")


def find_frozen_closes(bars: DataFrame, min_bars: int = MIN_FROZEN_BARS) -> DataFrame:
    """Find runs of identical closes: a trading halt if there is no volume, else a stale feed."""
    window = series_window()
    close_changed = col("close") != lag("close").over(window)
    return (
        bars.withColumns(
            {"moved": close_changed, "is_latest": lead("close").over(window).isNull()}
        )
        .withColumn("stretch", count_if("moved").over(cumulative_frame(window)))
        .groupBy(*SERIES_KEY, "stretch")
        .agg(
            *sql(
                "min(trading_date) AS first_date",
                "max(trading_date) AS last_date",
                "max(close) AS close",
                "count(*) AS bars",
                "count_if(volume > 0) AS traded_bars",
                "bool_or(is_latest) AS is_ongoing",
            )
        )
        .filter(f"bars >= {min_bars}")
        .drop("stretch")
    )


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Back-adjust closes and volumes for splits inferred from overnight price gaps."""
    ratios = [*map(float, SPLIT_RATIOS), *(1 / ratio for ratio in SPLIT_RATIOS)]
    lower_bound, upper_bound = SPLIT_MATCH_BOUNDS
    when_clauses = " ".join(
        f"WHEN jump / {ratio}D > {lower_bound}D AND jump / {ratio}D < {upper_bound}D THEN {ratio}D"
        for ratio in ratios
    )
    # In descending date order, the combined factor of all later splits is a cumulative product.
    window = series_window_desc()
    return (
        bars.withColumn("jump", try_divide(lead("close").over(window), "open"))
        .withColumn("split_ratio", expr(f"CASE {when_clauses} END"))
        .withColumn(
            "factor",
            coalesce(product("split_ratio").over(preceding_frame(window)), lit(1.0)),
        )
        .selectExpr(
            *BAR_KEY,
            "split_ratio",
            "factor",
            "try_divide(close, factor) AS adj_close",
            "volume * factor AS adj_volume",
        )
    )


def compute_provider_consensus(bars: DataFrame, max_spread: float = 0.005) -> DataFrame:
    """Compute the median close and spread for each symbol and day with multiple providers."""
    group_key = ["provider_symbol", "trading_date"]
    rank_window = Window.partitionBy(group_key).orderBy(desc("close"), "provider")
    rank_columns = {
        "place": row_number().over(rank_window),
        "providers": count("*").over(unbounded_frame(rank_window)),
    }
    is_median_row = "2 * place BETWEEN providers AND providers + 2"
    spread = "try_divide(max(close), min(close)) - 1"
    return (
        bars.withColumns(rank_columns)
        .filter("providers > 1")
        .groupBy(group_key)
        .agg(
            *sql(
                "count(*) AS providers",
                "min(close) AS min_close",
                f"avg(if({is_median_row}, close, NULL)) AS median_close",
                "max(close) AS max_close",
                f"{spread} AS spread",
                f"{spread} > {max_spread}D AS disputed",
                "min_by(provider, place) AS highest_provider",
            )
        )
    )
