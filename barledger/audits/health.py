"""Load health and data freshness metrics derived from the attempt log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr

from barledger.functions.dates import seconds_between, utc_date
from barledger.functions.frames import keys_first, sql, stack
from barledger.functions.windows import cumulative_frame, unbounded_frame
from barledger.operators.watchlist import get_active_series
from barledger.operators.watermarks import compute_high_watermarks
from barledger.scaling.hot_keys import salted_join
from barledger.scaling.timeline import Timeline
from barledger.schemas import SERIES_JOIN_KEY, SERIES_KEY

STALE_AFTER_DAYS = 10
DURATION_PERCENTILES = [50, 95]

_PROVIDER_DAY = ["provider", "run_date"]
_HEALTH_SUMS = {
    "succeeded": "count_if(status = 'success')",
    "failed": "count_if(status = 'failed')",
    "unfinished": "count_if(status = 'partial')",
    "rows_landed": "sum(raw_count)",
    "rows_inserted": "sum(ins)",
    "rows_revised": "sum(upd)",
}


def find_failure_streaks(attempts: DataFrame) -> DataFrame:
    """Find each series' streaks of consecutive failed attempts, with the time to recovery."""
    completed_attempts = attempts.filter("status != 'partial'")
    successful_run = expr("if(status = 'success', struct(run_id, ended_at), NULL)")
    # Group failures into streaks by the next successful run, which is null for an ongoing streak.
    return (
        Timeline.of_runs(completed_attempts, SERIES_JOIN_KEY)
        .walk(completed_attempts, successful_run, backwards=True)
        .filter("status = 'failed'")
        .groupBy(*SERIES_JOIN_KEY, "carried")
        .agg(
            *sql(
                "min(run_id) AS first_run_id",
                "max(run_id) AS last_run_id",
                "count(*) AS failures",
                "min_by(started_at, run_id) AS started_at",
                "max_by(error_message, run_id) AS last_error",
            )
        )
        .withColumn("recovered_at", col("carried.ended_at"))
        .withColumn("seconds_to_recover", seconds_between("started_at", "recovered_at"))
        .drop("carried")
        .transform(keys_first, SERIES_KEY)
    )


def summarise_failure_reasons(attempts: DataFrame) -> DataFrame:
    """Aggregate failures by provider and reason: count, share, affected series and time range."""
    total_failures = F.sum("failures").over(Window.partitionBy("provider"))
    return (
        attempts.filter("status = 'failed'")
        .groupBy("provider", _failure_reason().alias("reason"))
        .agg(
            *sql(
                "count(*) AS failures",
                "count(DISTINCT provider_symbol) AS series_count",
                "min(started_at) AS first_seen_at",
                "max(started_at) AS last_seen_at",
            )
        )
        .withColumn("share", col("failures") / total_failures)
    )


def classify_series_freshness(
    watchlist: DataFrame,
    curated: DataFrame,
    attempts: DataFrame,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Classify each active series as never loaded, stale, failing or current."""
    last_successes = (
        attempts.filter("status = 'success'")
        .groupBy(SERIES_JOIN_KEY)
        .agg(F.max("run_id").alias("last_success_run_id"))
    )
    failures_since_success = (
        salted_join(
            attempts.filter("status = 'failed'"),
            last_successes,
            SERIES_JOIN_KEY,
            "run_id",
            "left",
        )
        .filter("last_success_run_id IS NULL OR run_id > last_success_run_id")
        .groupBy(SERIES_JOIN_KEY)
        .agg(count("*").alias("failures_since"))
    )
    max_trading_date = curated.agg(F.max("trading_date")).scalar()
    state_sql = f"""CASE
        WHEN latest_date IS NULL THEN 'never_loaded'
        WHEN days_behind > {stale_after_days} THEN 'stale'
        WHEN failures_since > 0 THEN 'failing'
        ELSE 'current'
    END"""
    return (
        get_active_series(watchlist)
        .join(compute_high_watermarks(curated), SERIES_JOIN_KEY, "left")
        .withColumn("days_behind", datediff(max_trading_date, "latest_date"))
        .join(last_successes, SERIES_JOIN_KEY, "left")
        .join(failures_since_success, SERIES_JOIN_KEY, "left")
        .fillna(0, ["failures_since"])
        .withColumn("state", expr(state_sql))
        .transform(keys_first, SERIES_KEY)
    )


def build_load_health_rollup(attempts: DataFrame) -> DataFrame:
    """Roll up outcomes, row counts and exact duration percentiles by provider and day.

    Percentiles are computed from a histogram of whole seconds, so even the grand total does not
    need to shuffle all attempts to a single partition.
    """
    timed_attempts = attempts.withColumns(
        {
            "run_date": utc_date("started_at"),
            "seconds": seconds_between("started_at", "ended_at"),
        }
    )
    series_counts = (
        timed_attempts.selectExpr(
            *_PROVIDER_DAY, "provider AS series_provider", "provider_symbol"
        )
        .distinct()
        .rollup(_PROVIDER_DAY)
        .agg(expr("count(DISTINCT series_provider, provider_symbol) AS series_count"))
    )
    total_exprs = [
        f"sum({name}) AS {name}" for name in ["attempts", "series_count", *_HEALTH_SUMS]
    ]
    percentile_exprs = [
        f"min(if(reached * 100 >= all_timed * {percentile}, seconds, NULL)) AS p{percentile}_seconds"
        for percentile in DURATION_PERCENTILES
    ]
    metrics = stack(_build_duration_histogram(timed_attempts), series_counts)
    return metrics.groupBy(_PROVIDER_DAY).agg(*sql(*total_exprs, *percentile_exprs))


def _build_duration_histogram(timed_attempts: DataFrame) -> DataFrame:
    """Aggregate metrics by duration at each rollup level, with cumulative attempt counts."""
    aggregates = {"attempts": "count(*)", "timed": "count(seconds)", **_HEALTH_SUMS}
    histogram_key = [*_PROVIDER_DAY, "seconds"]
    duration_window = Window.partitionBy(_PROVIDER_DAY).orderBy("seconds")
    return (
        timed_attempts.groupBy(histogram_key)
        .agg(*[expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregates.items()])
        .groupingSets(
            [histogram_key, ["provider", "seconds"], ["seconds"]], *histogram_key
        )
        .agg(*[expr(f"sum({name}) AS {name}") for name in aggregates])
        .withColumn("reached", F.sum("timed").over(cumulative_frame(duration_window)))
        .withColumn("all_timed", F.sum("timed").over(unbounded_frame(duration_window)))
    )


def _failure_reason() -> Column:
    """Normalise an error message by masking the symbol and dropping any detail after a colon."""
    masked_message_sql = (
        "replace(' ' || error_message, ' ' || provider_symbol, ' <symbol>')"
    )
    return expr(
        f"coalesce(trim(substring_index({masked_message_sql}, ':', 1)), 'unknown')"
    )
