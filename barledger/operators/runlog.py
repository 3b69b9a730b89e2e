"""Build rows for the run log (one per run) and the attempt log (one per run and series).

A row is opened as ``partial`` with zero counts and closed when its outcome is known. A closed run
is also ``partial`` if its outcomes were mixed, so only a null ``ended_at`` means unfinished.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nvl

from barledger.functions.frames import sql, stack
from barledger.schemas import ATTEMPT_JOIN_KEY, SERIES_JOIN_KEY, SERIES_KEY

ATTEMPT_COUNTS = ["raw_count", "stg_count", "ins", "upd", "same"]


def open_attempts(
    load_windows: DataFrame, run_id: str, started_at: datetime
) -> DataFrame:
    """Create an open attempt for each series with a load window."""
    attempt_columns = {"run_id": lit(run_id), "error_message": expr("string(NULL)")}
    return load_windows.withColumns(
        attempt_columns | _initial_log_columns(lit(started_at), ATTEMPT_COUNTS)
    )


def open_run(attempts: DataFrame) -> DataFrame:
    """Create the open run log row for these attempts, using their earliest start time."""
    runs = attempts.groupBy("run_id").agg(
        *sql("count(*) AS symbols_total", "min(started_at) AS started_at")
    )
    return runs.withColumns(
        _initial_log_columns(runs.started_at, ["symbols_success", "symbols_failed"])
    )


def close_attempts(
    attempts: DataFrame, raw: DataFrame, changes: DataFrame, ended_at: datetime
) -> DataFrame:
    """Close attempts, one per series, with counts from their ``raw`` rows and curated ``changes``.

    An existing ``error_message`` is preserved. Otherwise an attempt fails with ``no_rows`` if it
    landed nothing, or with ``bad_price`` if staging rejected its rows.
    """
    actions = stack(
        raw.selectExpr(*SERIES_KEY, "'land' AS action"),
        changes.selectExpr(*SERIES_KEY, "action"),
    )
    counts = actions.groupBy(SERIES_JOIN_KEY).agg(
        *sql(
            "count_if(action = 'land') AS raw_count",
            "count_if(action != 'land') AS stg_count",
            "count_if(action = 'insert') AS ins",
            "count_if(action = 'revise') AS upd",
            "count_if(action = 'same') AS same",
        )
    )
    error_sql = """coalesce(
        error_message,
        CASE WHEN raw_count IS NULL THEN 'no_rows' WHEN stg_count = 0 THEN 'bad_price' END
    )"""
    outcome_columns = {
        "error_message": expr(error_sql),
        "status": expr(f"if({error_sql} IS NULL, 'success', 'failed')"),
        "ended_at": lit(ended_at),
        **{name: expr(f"coalesce({name}, 0)") for name in ATTEMPT_COUNTS},
    }
    return (
        attempts.drop(*ATTEMPT_COUNTS)
        .join(counts, SERIES_JOIN_KEY, "left")
        .withColumns(outcome_columns)
    )


def fail_superseded_attempts(
    attempts: DataFrame, later_attempts: DataFrame, merge_actions: DataFrame
) -> DataFrame:
    """Set the ``overtaken`` error on attempts superseded by a later attempt before any merge."""
    unmerged_series = (
        later_attempts.select(SERIES_JOIN_KEY)
        .distinct()
        .join(merge_actions, SERIES_JOIN_KEY, "left_anti")
    )
    flagged = attempts.join(
        unmerged_series.withColumn("reason", lit("overtaken")), SERIES_JOIN_KEY, "left"
    )
    return flagged.withColumn("error_message", nvl("error_message", "reason")).drop(
        "reason"
    )


def find_interrupted_attempts(attempts: DataFrame) -> DataFrame:
    """Return open attempts that have not been superseded by a later attempt for the same series."""
    latest_attempts = attempts.groupBy(SERIES_JOIN_KEY).agg(
        F.max("run_id").alias("run_id")
    )
    return attempts.filter("ended_at IS NULL").join(
        latest_attempts, ATTEMPT_JOIN_KEY, "left_semi"
    )


def aggregate_runs(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Recompute run log rows from their attempts, closing runs that have none ``pending``."""
    attempt_stats = attempts.groupBy("run_id").agg(
        *sql(
            "count_if(status = 'success') AS symbols_success",
            "count_if(status = 'failed') AS symbols_failed",
            "max(ended_at) AS last_ended_at",
        )
    )
    status_sql = """CASE
        WHEN pending > 0 THEN 'partial'
        WHEN symbols_failed = 0 THEN 'success'
        WHEN symbols_success = 0 THEN 'failed'
        ELSE 'partial'
    END AS status"""
    return (
        runs.selectExpr("run_id", "started_at", "symbols_total")
        .join(attempt_stats, "run_id", "left")
        .fillna(0, ["symbols_success", "symbols_failed"])
        .selectExpr(
            "*",
            "greatest(symbols_total - symbols_success - symbols_failed, 0) AS pending",
        )
        .selectExpr(
            "run_id",
            "started_at",
            "if(pending = 0, coalesce(last_ended_at, started_at), NULL) AS ended_at",
            status_sql,
            "symbols_total",
            "symbols_success",
            "symbols_failed",
            "pending",
        )
    )


def _initial_log_columns(
    started_at: Column, count_columns: list[str]
) -> dict[str, Column]:
    return {
        "status": lit("partial"),
        "started_at": started_at,
        "ended_at": expr("timestamp(NULL)"),
        **dict.fromkeys(count_columns, expr("0L")),
    }
