"""The watchlist report: each active series' latest close and indicators, as numbers or as text."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, max_by

from barledger.functions.frames import keys_first
from barledger.functions.text import format_two_decimals
from barledger.operators.indicators import latest_indicators
from barledger.operators.staging import filter_accepted_rows
from barledger.operators.watchlist import get_active_series
from barledger.scaling.numbering import add_row_numbers
from barledger.schemas import BAR_JOIN_KEY, SERIES_JOIN_KEY, SERIES_KEY

# Header lines and field delimiter for the text report.
HEADING = [
    "=== Watchlist Report ===",
    "symbol | date | close | ret% | sma20 | sma50 | vol20%",
]
SEPARATOR = " | "

_TEXT_SOURCES = {
    "close_text": "latest_close",
    "ret_text": "ret_pct",
    "sma20_text": "sma_20",
    "sma50_text": "sma_50",
    "vol_text": "vol_pct",
}


def watchlist_report(curated: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the latest metrics for each active series that has bars. Values are not annualised."""
    return filter_to_series(
        latest_indicators(curated), get_active_series(watchlist)
    ).selectExpr(
        "*",
        "daily_return * 100 AS ret_pct",
        "if(var_20d > 0, sqrt(var_20d) * 100, NULL) AS vol_pct",
    )


def format_report_lines(report: DataFrame) -> DataFrame:
    """Format report rows as text, with ``line_no`` ordered by symbol, then provider."""
    formatted = report.withColumns(
        {
            text_col: format_two_decimals(source_col)
            for text_col, source_col in _TEXT_SOURCES.items()
        }
    )
    line = concat_ws(
        SEPARATOR, "provider_symbol", expr("string(latest_date)"), *_TEXT_SOURCES
    )
    lines = formatted.select(
        expr("1 AS report"), *SERIES_KEY, *_TEXT_SOURCES, line.alias("line")
    )
    numbered = add_row_numbers(lines, "report", ["provider_symbol", "provider"])
    return numbered.selectExpr(
        "position AS line_no", *SERIES_KEY, *_TEXT_SOURCES, "line"
    )


def report_as_of(raw: DataFrame, watchlist: DataFrame, as_of: datetime) -> DataFrame:
    """Rebuild a point-in-time report from the raw rows ingested at or before ``as_of``."""
    cutoff = lit(as_of)
    closes = (
        filter_accepted_rows(raw.filter(col("ingested_at") <= cutoff))
        .groupBy(BAR_JOIN_KEY)
        .agg(max_by("close", "run_id").alias("close"))
    )
    active_series = watchlist.filter(
        (col("added_at") <= cutoff)
        & (isnull("removed_at") | (col("removed_at") > cutoff))
    )
    return filter_to_series(latest_indicators(closes), active_series)


def filter_to_series(metrics: DataFrame, series: DataFrame) -> DataFrame:
    """Filter ``metrics`` to the given ``series``, whose keys must be distinct.

    Catalyst would push a semi join below the aggregation that produced the metrics and shuffle
    every bar. An inner join stays above the aggregation, where there is one row per series.
    """
    return metrics.join(series.select(SERIES_JOIN_KEY), SERIES_JOIN_KEY).transform(
        keys_first, SERIES_KEY
    )
