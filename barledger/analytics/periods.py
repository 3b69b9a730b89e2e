"""Calendar-based analytics: gap detection, resampling and lookback windows measured in days."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    substring_index,
    unix_date,
    upper,
    when,
    year,
)

from barledger.functions.frames import sql, stack
from barledger.functions.text import strip_space
from barledger.functions.windows import simple_return, series_window, cumulative_frame
from barledger.schemas import BAR_KEY, SERIES_JOIN_KEY, SERIES_KEY
from barledger.sources.scratch import materialize

TRAILING_DAYS = [7, 30, 90]
YEAR_DAYS = 52 * 7


def build_trading_calendars(bars: DataFrame) -> DataFrame:
    """Return each market's distinct trading dates, numbered sequentially in ``day_no``."""
    day_no = row_number().over(Window.partitionBy("market").orderBy("trading_date"))
    return (
        bars.select(_symbol_suffix().alias("suffix"), "trading_date")
        .distinct()
        .select(_normalize_market(col("suffix")), "trading_date")
        .distinct()
        .withColumn("day_no", day_no.cast("long"))
    )


def find_bar_gaps(bars: DataFrame) -> DataFrame:
    """Find gaps between a series' consecutive bars, measured in its market's trading days."""
    # Materialize first so that Spark knows the result is small enough to broadcast.
    calendars = materialize(build_trading_calendars(bars), "market-days")
    return (
        bars.withColumn("after_date", lag("trading_date").over(series_window()))
        .filter("datediff(trading_date, after_date) > 1")
        .select(
            *SERIES_KEY,
            _normalize_market(_symbol_suffix()),
            "after_date",
            "trading_date",
        )
        .join(calendars, ["market", "trading_date"])
        .join(
            calendars.toDF("market", "after_date", "after_day_no"),
            ["market", "after_date"],
        )
        .selectExpr(
            *SERIES_KEY,
            "market",
            "after_date",
            "trading_date AS before_date",
            "day_no - after_day_no - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )


def compute_daily_coverage(bars: DataFrame) -> DataFrame:
    """Compute the fraction of expected series with a bar, per provider, market and trading day.

    A series is expected from its first bar to its last. The expected count, ``alive``, is a running
    sum of start and end events, which avoids exploding each series into one row per day.
    """
    market_key = ["provider", "market"]
    date_ranges = bars.groupBy(SERIES_JOIN_KEY).agg(
        *sql("min(trading_date) AS began", "date_add(max(trading_date), 1) AS ended")
    )
    count_deltas = date_ranges.select(
        "provider",
        _normalize_market(_symbol_suffix()),
        expr("stack(2, began, 1, ended, -1) AS (trading_date, change)"),
    )
    daily_counts = (
        bars.groupBy("provider", _symbol_suffix().alias("suffix"), "trading_date")
        .agg(count("*").alias("bars"))
        .select("provider", _normalize_market(col("suffix")), "trading_date", "bars")
    )
    daily_counts = materialize(daily_counts, "daily-arrivals")
    # A day that one provider missed entirely can only be detected from other providers' data.
    calendars = daily_counts.select("market", "trading_date").distinct()
    trading_days = daily_counts.select(market_key).distinct().join(calendars, "market")
    market_window = Window.partitionBy(market_key).orderBy("trading_date")
    return (
        stack(count_deltas, daily_counts, trading_days.withColumn("bars", lit(0)))
        .groupBy(*market_key, "trading_date")
        .agg(*sql("sum(change) AS change", "sum(bars) AS bars"))
        .withColumn("alive", F.sum("change").over(cumulative_frame(market_window)))
        .filter("bars IS NOT NULL AND alive > 0")
        .selectExpr(
            *market_key, "trading_date", "alive", "bars", "bars / alive AS coverage"
        )
    )


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample to weekly and monthly bars with period-over-period returns."""
    period_window = Window.partitionBy(*SERIES_JOIN_KEY, "period").orderBy(
        "period_start"
    )
    # Shuffle by series once, before explode doubles the rows; the aggregation and window reuse it.
    return (
        bars.repartition(*SERIES_JOIN_KEY)
        .selectExpr("*", "explode(array('week', 'month')) AS period")
        .selectExpr("*", "trunc(trading_date, period) AS period_start")
        .groupBy(*SERIES_KEY, "period", "period_start")
        .agg(
            *sql(
                "min_by(open, trading_date) AS open",
                "max(high) AS high",
                "min(low) AS low",
                "max_by(close, trading_date) AS close",
                "sum(volume) AS volume",
                "count(*) AS bars",
            )
        )
        .withColumn(
            "period_return", simple_return("close", lag("close").over(period_window))
        )
    )


def forward_fill_closes(bars: DataFrame) -> DataFrame:
    """Return one row per weekday in each series' date range, forward-filling missing closes."""
    day_offsets = "sequence(0, coalesce(datediff(next_date, trading_date) - 1, 0))"
    return (
        bars.withColumn("next_date", lead("trading_date").over(series_window()))
        .selectExpr(*BAR_KEY, "close", "volume", f"explode({day_offsets}) AS days_on")
        .selectExpr(
            *SERIES_KEY,
            "date_add(trading_date, days_on) AS trading_date",
            "trading_date AS source_date",
            "close",
            "if(days_on > 0, 0, volume) AS volume",
            "days_on > 0 AS is_filled",
        )
        .filter("weekday(trading_date) < 5")
    )


def compute_trailing_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's trailing 7-day, 30-day, 90-day and year-to-date returns.

    The base is the latest close at least that many days earlier or, for year-to-date, the last
    close before the bar's year.
    """
    window = _day_number_window()
    base_closes = {
        f"return_{days}d": last("close").over(
            window.rangeBetween(Window.unboundedPreceding, -days)
        )
        for days in TRAILING_DAYS
    }
    base_closes["return_ytd"] = last("last_years_close", ignorenulls=True).over(
        cumulative_frame(window)
    )
    is_first_of_year = year(lag("trading_date").over(window)) < year("trading_date")
    return (
        _with_day_number(bars)
        .withColumn(
            "last_years_close", when(is_first_of_year, lag("close").over(window))
        )
        .select(
            *BAR_KEY,
            "close",
            *[
                simple_return("close", base).alias(name)
                for name, base in base_closes.items()
            ],
        )
    )


def compute_52_week_range(bars: DataFrame) -> DataFrame:
    """Compute each bar's 52-week range, the close's position in it and new high/low flags."""
    lookback_window = _day_number_window().rangeBetween(1 - YEAR_DAYS, -1)
    with_lookback = _with_day_number(bars).withColumns(
        {
            "earlier_bars": count("*").over(lookback_window),
            "earlier_high": F.max("high").over(lookback_window),
            "earlier_low": F.min("low").over(lookback_window),
        }
    )
    high = "greatest(high, earlier_high)"
    low = "least(low, earlier_low)"
    return with_lookback.selectExpr(
        *BAR_KEY,
        "earlier_bars + 1 AS bars",
        f"{high} AS high_52w",
        f"{low} AS low_52w",
        "coalesce(high > earlier_high, false) AS new_high",
        "coalesce(low < earlier_low, false) AS new_low",
        f"try_divide(close - {low}, {high} - {low}) AS range_position",
    )


def _symbol_suffix() -> Column:
    """Return the text after the symbol's last dot, or an empty string if it has no dot."""
    suffix = substring_index("provider_symbol", ".", -1)
    return when(col("provider_symbol").contains("."), suffix).otherwise("")


def _normalize_market(suffix: Column) -> Column:
    return upper(strip_space(suffix)).alias("market")


def _with_day_number(bars: DataFrame) -> DataFrame:
    return bars.withColumn("day", unix_date("trading_date"))


def _day_number_window() -> WindowSpec:
    """Return a per-series window ordered by epoch day, so range frames can use day offsets."""
    return Window.partitionBy(*SERIES_KEY).orderBy("day")
