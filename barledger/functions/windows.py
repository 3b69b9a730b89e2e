"""Window specifications partitioned by series.

A series has at most one bar a day, so partition size is bounded by the date range (a century is
about 25,000 rows) regardless of table size. Use these windows on tables keyed by bar. For tables
with multiple rows per bar, such as raw and the logs, use ``barledger.scaling.timeline``.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import desc, try_divide

from barledger.schemas import SERIES_JOIN_KEY


def series_window() -> WindowSpec:
    """Return a per-series window ordered by ascending trading date."""
    return Window.partitionBy(SERIES_JOIN_KEY).orderBy("trading_date")


def series_window_desc() -> WindowSpec:
    """Return a per-series window ordered by descending trading date."""
    return Window.partitionBy(SERIES_JOIN_KEY).orderBy(desc("trading_date"))


def rolling_window(size: int) -> WindowSpec:
    """Return a trailing window of up to ``size`` bars, including the current bar."""
    return series_window().rowsBetween(1 - size, Window.currentRow)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of the whole partition that shares its sort with the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def simple_return(end_price: Column | str, start_price: Column | str) -> Column:
    """Compute the simple return between two prices, or null if ``start_price`` is null or zero."""
    return try_divide(end_price, start_price) - 1
