"""Reconcile the raw, staging and curated layers with each other and with the attempt log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from barledger.functions.frames import sql, stack
from barledger.scaling.earliest import get_earliest_rows
from barledger.scaling.timeline import Timeline
from barledger.schemas import ATTEMPT_KEY, BAR_KEY, ATTEMPT_JOIN_KEY, BAR_JOIN_KEY


def count_rows_by_layer(
    attempts: DataFrame, raw: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return the actual and logged row counts of raw and staging for each run and series."""
    logged_exprs = ["status", "raw_count AS logged_raw", "stg_count AS logged_staged"]
    layer_rows = stack(
        raw.selectExpr(*ATTEMPT_KEY, "1 AS in_raw"),
        staged.selectExpr(*ATTEMPT_KEY, "1 AS in_staging"),
    )
    return (
        layer_rows.groupBy(ATTEMPT_JOIN_KEY)
        .agg(*sql("count(in_raw) AS raw_rows", "count(in_staging) AS staged_rows"))
        .join(
            attempts.selectExpr(*ATTEMPT_KEY, *logged_exprs), ATTEMPT_JOIN_KEY, "full"
        )
        .fillna(0, ["raw_rows", "staged_rows"])
        .select(
            *ATTEMPT_KEY,
            "status",
            "logged_raw",
            "raw_rows",
            "logged_staged",
            "staged_rows",
        )
    )


def find_count_mismatches(
    attempts: DataFrame, raw: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return the rows of ``count_rows_by_layer`` whose counts do not match the log.

    Later runs overwrite staging, so empty staging is not a mismatch.
    """
    finding_sql = """CASE
        WHEN status IS NULL THEN 'unlogged'
        WHEN raw_rows != logged_raw THEN 'raw_differs'
        WHEN staged_rows > 0 AND staged_rows != logged_staged THEN 'staged_differs'
    END"""
    counts = count_rows_by_layer(attempts, raw, staged)
    return counts.withColumn("finding", expr(finding_sql)).filter("finding IS NOT NULL")


def find_curated_mismatches(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Find bars whose curated hash or revision count does not match their raw history."""
    finding_sql = """CASE
        WHEN curated_hash IS NULL THEN 'unmerged'
        WHEN raw_hash IS NULL THEN 'no_raw'
        WHEN raw_hash != curated_hash THEN 'other_hash'
        WHEN raw_changes != revision_count THEN 'other_count'
    END AS finding"""
    detail_columns = [
        "raw_run_id",
        "raw_hash",
        "curated_hash",
        "raw_changes",
        "revision_count",
    ]
    return (
        Timeline.of_runs(raw, BAR_JOIN_KEY)
        .walk(raw, col("row_hash"))
        .groupBy(BAR_JOIN_KEY)
        .agg(
            *sql(
                "max(run_id) AS raw_run_id",
                "max_by(row_hash, run_id) AS raw_hash",
                "count_if(row_hash != carried) AS raw_changes",
            )
        )
        .join(
            curated.withColumnRenamed("row_hash", "curated_hash"), BAR_JOIN_KEY, "full"
        )
        .selectExpr(*BAR_KEY, finding_sql, *detail_columns)
        .filter("finding IS NOT NULL")
    )


def sample_layers(raw: DataFrame, staged: DataFrame, sample_size: int = 2) -> DataFrame:
    """Return the earliest raw and staged bars of each run and series for manual review."""
    sample_columns = ["trading_date", "open", "close", "volume", "row_hash"]
    layer_rows = stack(
        raw.selectExpr(
            "'raw' AS layer",
            *ATTEMPT_KEY,
            *sample_columns,
            "ingested_at AS raw_ingested_at",
        ),
        staged.selectExpr(
            "'staged' AS layer",
            *ATTEMPT_KEY,
            *sample_columns,
            "raw_max_ingested_at AS raw_ingested_at",
            "raw_row_count",
        ),
    )
    return (
        get_earliest_rows(
            layer_rows, [*ATTEMPT_JOIN_KEY, "layer"], "trading_date", sample_size
        )
        .withColumnRenamed("position", "sample_no")
        .select(
            "layer",
            *ATTEMPT_KEY,
            "sample_no",
            *sample_columns,
            "raw_ingested_at",
            "raw_row_count",
        )
    )
