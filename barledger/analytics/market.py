"""Market-wide metrics per provider and day."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, product, row_number

from barledger.functions.dates import utc_date
from barledger.functions.frames import sql
from barledger.functions.windows import cumulative_frame
from barledger.operators.indicators import with_indicators, with_returns
from barledger.operators.watchlist import get_active_series
from barledger.schemas import SERIES_JOIN_KEY, SERIES_KEY

PROVIDER_DAY = ["provider", "trading_date"]
INDEX_BASE = 100

# Tolerance for floating-point error when checking whether a close is above its moving average.
ABOVE_AVERAGE_FACTOR = 1.000000001


def get_daily_top_movers(
    bars: DataFrame, watchlist: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top gainers and losers among active series, per provider and day.

    Spark applies the rank filter before the shuffle, so a full day is never shuffled to one task.
    """
    side_window = Window.partitionBy("trading_date", "provider", "side")
    rank_window = side_window.orderBy(desc("size"), "provider_symbol")
    return (
        with_returns(bars.join(get_active_series(watchlist), SERIES_JOIN_KEY))
        .filter("daily_return != 0 AND NOT isnan(daily_return)")
        .withColumn("side", expr("if(daily_return > 0, 'gainer', 'loser')"))
        .withColumn("size", F.abs("daily_return"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .selectExpr(
            *PROVIDER_DAY, "side", "place", "provider_symbol", "close", "daily_return"
        )
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Compute advancers, decliners, series above their 50-bar SMA and the advance-decline line."""
    return (
        with_indicators(bars)
        .groupBy(PROVIDER_DAY)
        .agg(
            *sql(
                "count(*) AS bars",
                "count_if(close > prev_close) AS advancers",
                "count_if(close < prev_close) AS decliners",
                "count_if(close = prev_close) AS unchanged",
                f"count_if(close > {ABOVE_AVERAGE_FACTOR}D * sma_50) AS above_sma_50",
                "sum(close * volume) AS turnover",
            )
        )
        .withColumn(
            "ad_line",
            expr("sum(advancers - decliners)").over(_cumulative_daily_window()),
        )
    )


def compute_watchlist_index(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute an equal-weighted index with point-in-time membership to avoid survivorship bias."""
    membership = watchlist.select(
        *SERIES_KEY,
        utc_date("added_at").alias("joined"),
        utc_date("removed_at").alias("departed"),
    )
    cumulative_growth = product(expr("1 + index_return")).over(
        _cumulative_daily_window()
    )
    return (
        with_returns(bars)
        .join(membership, SERIES_JOIN_KEY)
        .filter("daily_return IS NOT NULL")
        .filter(
            "trading_date >= joined AND (departed IS NULL OR trading_date < departed)"
        )
        .groupBy(PROVIDER_DAY)
        .agg(*sql("count(*) AS members", "avg(daily_return) AS index_return"))
        .withColumn("index_level", cumulative_growth * INDEX_BASE)
    )


def _cumulative_daily_window() -> WindowSpec:
    """Return a cumulative window over a provider's daily totals, bounded at one row per day."""
    return cumulative_frame(Window.partitionBy("provider").orderBy("trading_date"))
