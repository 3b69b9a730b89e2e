"""Audit bar revisions using the history in the append-only raw table."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, struct

from barledger.functions.dates import utc_date
from barledger.functions.frames import sql
from barledger.functions.text import packed_hash
from barledger.functions.windows import cumulative_frame, unbounded_frame
from barledger.operators.staging import filter_accepted_rows
from barledger.scaling.timeline import Timeline
from barledger.schemas import BAR_KEY, BAR_JOIN_KEY, MEASURE_COLUMNS

IS_REVISION = "previous.row_hash != row_hash"


def with_previous(raw: DataFrame, measure: DataFrame | None = None) -> DataFrame:
    """Add ``previous`` (the bar's row from its preceding run) and an ``is_last`` flag.

    If only a subset of the rows can cause key skew, pass it as ``measure`` for hot-key detection.
    """
    timeline = Timeline.of_runs(raw if measure is None else measure, BAR_JOIN_KEY)
    lagged = timeline.walk(raw, struct("run_id", "row_hash", *MEASURE_COLUMNS))
    return lagged.selectExpr(
        *raw.columns, "carried AS previous", "position = total AS is_last"
    )


def build_revision_alerts(lagged: DataFrame) -> DataFrame:
    """Build one alert for each revision in the output of ``with_previous``.

    ``changed_fields`` is empty if only the text formatting changed.
    """
    changed_fields = ", ".join(
        f"if({name} != previous.{name}, '{name}', NULL)" for name in MEASURE_COLUMNS
    )
    return lagged.filter(IS_REVISION).selectExpr(
        "raw_id",
        *BAR_KEY,
        "run_id",
        "previous.run_id AS previous_run_id",
        "previous.close AS old_close",
        "close AS new_close",
        f"concat_ws(',', {changed_fields}) AS changed_fields",
    )


def bar_versions(raw: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each bar.

    Consecutive runs with the same hash form one version, so A, B, A is three versions.
    """
    timeline = Timeline.of_runs(raw, BAR_JOIN_KEY)
    version_starts = (
        timeline.walk(raw, col("row_hash"))
        .filter("carried IS DISTINCT FROM row_hash")
        .selectExpr(
            *BAR_KEY,
            *MEASURE_COLUMNS,
            "row_hash",
            "run_id",
            "ingested_at",
            "total - position + 1 AS onward",
        )
    )
    with_next = timeline.walk_again(
        version_starts, struct("ingested_at", "onward"), backwards=True
    )
    return with_next.selectExpr(
        *BAR_KEY,
        "total - position + 1 AS version_no",
        *MEASURE_COLUMNS,
        "row_hash",
        "run_id AS first_run_id",
        "ingested_at AS valid_from",
        "carried.ingested_at AS valid_to",
        "onward - coalesce(carried.onward, 0) AS times_seen",
    )


def profile_revision_lag(raw: DataFrame) -> DataFrame:
    """Count revisions by provider and days since the trading date.

    ``covered_share`` is the cumulative fraction that an overlap window of that length would capture.
    """
    same_values = " AND ".join(f"{name} = previous.{name}" for name in MEASURE_COLUMNS)
    window = Window.partitionBy("provider").orderBy("lag_days")
    share = F.sum("revisions").over(cumulative_frame(window)) / F.sum("revisions").over(
        unbounded_frame(window)
    )
    return (
        with_previous(raw)
        .filter(IS_REVISION)
        .withColumn("lag_days", datediff(utc_date("ingested_at"), "trading_date"))
        .groupBy("provider", "lag_days")
        .agg(
            *sql(
                "count(*) AS revisions",
                f"count_if({same_values}) AS text_only",
                "count_if(close != previous.close) AS close_changes",
            )
        )
        .withColumn("covered_share", share)
    )


def rebuild_curated_from_raw(raw: DataFrame) -> DataFrame:
    """Rebuild the curated table in one pass, with the same result as merging every run in order.

    Raw does not record when a run was staged, so both timestamps use the raw ingestion time.
    """
    latest_fields = ", ".join(
        [*MEASURE_COLUMNS, "row_hash", "ingested_at AS last_ingested_at"]
    )
    return (
        Timeline.of_runs(raw, BAR_JOIN_KEY)
        .walk(filter_accepted_rows(raw), col("row_hash"))
        .groupBy(BAR_JOIN_KEY)
        .agg(
            *sql(
                f"max_by(struct({latest_fields}), run_id) AS latest",
                "min_by(ingested_at, run_id) AS first_ingested_at",
                "max(run_id) AS last_run_id",
                "count_if(row_hash != carried) AS revision_count",
            )
        )
        .selectExpr("*", "latest.*", "revision_count > 0 AS is_revised")
        .drop("latest")
    )


def find_expired_duplicates(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the keys and timestamps of consecutive duplicates ingested before ``cutoff``.

    The first row of each version and the last row of each bar are excluded, so pruning the returned
    rows does not change the output of ``rebuild_curated_from_raw``. Rows from rejected attempts are
    also excluded, because they are needed for debugging.
    """
    binary_hash = packed_hash("row_hash").alias("row_hash")
    accepted = filter_accepted_rows(raw).select(
        *BAR_KEY, "run_id", "ingested_at", binary_hash
    )
    lagged = Timeline.of_runs(raw, BAR_JOIN_KEY).walk(accepted, col("row_hash"))
    duplicates = lagged.filter("carried <=> row_hash AND position < total")
    expired = duplicates.filter(col("ingested_at") < lit(cutoff))
    return expired.select(*BAR_KEY, "run_id", "ingested_at")
