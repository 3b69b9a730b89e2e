"""Upsert staged bars into the curated table, detecting revisions by row hash."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.functions.frames import sql
from barledger.schemas import (
    ATTEMPT_KEY,
    BAR_KEY,
    BAR_JOIN_KEY,
    CURATED_BARS,
    MEASURE_COLUMNS,
)

_ACTION = """CASE
    WHEN held.row_hash IS NULL THEN 'insert'
    WHEN held.row_hash != new.row_hash THEN 'revise'
    WHEN held.last_run_id != new.run_id THEN 'same'
    ELSE 'keep'
END"""

IS_INSERT_OR_REVISE = "action IN ('insert', 'revise')"


def compute_merge_changes(staged: DataFrame, curated: DataFrame) -> DataFrame:
    """Return the post-merge curated row for each staged bar, with its ``action`` and ``old_close``.

    ``insert`` adds a new bar. ``revise`` updates a bar whose hash changed and increments its revision
    count. ``same`` only updates the last run ID and ingestion time. ``keep`` leaves a bar already
    merged by this run unchanged, which makes the merge idempotent. Rows are never deleted.
    """
    # The outer join cannot broadcast its staged side, but this semi join can when that side is small,
    # so small runs avoid shuffling curated. Large runs shuffle curated once either way,
    # unless it is bucketed.
    matched = curated.join(staged, BAR_JOIN_KEY, "left_semi")
    return (
        staged.alias("new")
        .join(matched.alias("held"), BAR_JOIN_KEY, "left")
        .withColumn("action", expr(_ACTION))
        .selectExpr(
            *BAR_KEY,
            *[
                f"if({IS_INSERT_OR_REVISE}, new.{name}, held.{name}) AS {name}"
                for name in MEASURE_COLUMNS
            ],
            "new.row_hash",
            "coalesce(held.first_ingested_at, new.ingested_at) AS first_ingested_at",
            "if(action = 'keep', held.last_ingested_at, new.ingested_at) AS last_ingested_at",
            "new.run_id AS last_run_id",
            "coalesce(held.revision_count, 0) + if(action = 'revise', 1, 0) AS revision_count",
            "coalesce(held.is_revised, false) OR action = 'revise' AS is_revised",
            "action",
            "held.close AS old_close",
        )
    )


def count_merge_actions(changes: DataFrame) -> DataFrame:
    """Return merge action counts and the earliest changed date for each run and series."""
    return (
        changes.withColumnRenamed("last_run_id", "run_id")
        .groupBy(ATTEMPT_KEY)
        .agg(
            *sql(
                "count(*) AS stg_count",
                "count_if(action = 'insert') AS ins",
                "count_if(action = 'revise') AS upd",
                "count_if(action = 'same') AS same",
                "count_if(action = 'keep') AS done",
                f"min(if({IS_INSERT_OR_REVISE}, trading_date, NULL)) AS first_change",
            )
        )
    )


def with_actions(curated: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the merge ``action`` to each curated bar, defaulting to ``keep``."""
    joined = curated.join(actions.select(*BAR_KEY, "action"), BAR_JOIN_KEY, "left")
    return joined.selectExpr(*CURATED_BARS.columns, "nvl(action, 'keep') AS action")
