"""Track incremental load progress with a high watermark per series.

A watermark here is the stored date of a series' latest curated bar. It is unrelated to Spark's
event-time watermark, which is global and would drop a new series' backfill as late data.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from barledger.functions.dates import FLOOR_DATE, date_literal
from barledger.operators.planning import OVERLAP_DAYS, window_start, with_watermark
from barledger.schemas import SERIES_JOIN_KEY, SERIES_KEY


def compute_high_watermarks(bars: DataFrame) -> DataFrame:
    """Return each series' maximum trading date as ``latest_date``."""
    return bars.groupBy(SERIES_JOIN_KEY).agg(F.max("trading_date").alias("latest_date"))


def with_next_watermark(
    closed_attempts: DataFrame, watermarks: DataFrame, bars: DataFrame
) -> DataFrame:
    """Add the series' next watermark to each closed attempt as ``last_success_date``.

    On success, the watermark moves to the latest date in the merged ``bars``. On failure it is
    unchanged, so the next run retries the same window.
    """
    next_watermark = expr("if(status = 'success', latest_date, last_success_date)")
    return (
        with_watermark(closed_attempts, watermarks)
        .join(compute_high_watermarks(bars), SERIES_JOIN_KEY, "left")
        .withColumn(
            "last_success_date", coalesce(next_watermark, date_literal(FLOOR_DATE))
        )
        .drop("latest_date")
    )


def build_watermark_updates(
    closed_attempts: DataFrame, updated_at: datetime
) -> DataFrame:
    """Build the watermark rows to upsert from the output of ``with_next_watermark``."""
    updates = closed_attempts.selectExpr(
        *SERIES_KEY, "last_success_date", "run_id AS last_run_id", "status"
    )
    return updates.withColumn("last_updated_at", lit(updated_at))


def find_watermark_mismatches(
    bars: DataFrame, watermarks: DataFrame, overlap_days: int = OVERLAP_DAYS
) -> DataFrame:
    """Return watermarks that are missing, behind or ahead of the bars, with corrected values."""
    stored = watermarks.selectExpr(*SERIES_KEY, "last_success_date AS old_date")
    finding_sql = """CASE
        WHEN old_date IS NULL THEN 'missing'
        WHEN old_date < new_date THEN 'behind'
        ELSE 'ahead'
    END AS finding"""
    status_sql = "if(latest_date IS NULL, 'failed', 'success') AS status"
    return (
        compute_high_watermarks(bars)
        .join(stored, SERIES_JOIN_KEY, "full")
        .withColumn("new_date", coalesce("latest_date", date_literal(FLOOR_DATE)))
        .filter("old_date IS DISTINCT FROM new_date")
        .selectExpr(*SERIES_KEY, "old_date", "new_date", finding_sql, status_sql)
        .withColumn("next_date_from", window_start("new_date", overlap_days))
    )
