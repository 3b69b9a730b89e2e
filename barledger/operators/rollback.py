"""Recompute curated bars and watermarks as if selected runs had never been merged."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, isnotnull

from barledger.functions.frames import sql
from barledger.scaling.hot_keys import salted_join
from barledger.scaling.timeline import Timeline
from barledger.schemas import (
    BAR_KEY,
    BAR_JOIN_KEY,
    SERIES_JOIN_KEY,
    MEASURE_COLUMNS,
    SERIES_KEY,
)


@dataclass(frozen=True)
class BadRuns:
    """The runs to roll back, matched by exact ``ids`` or by run ID ``prefixes``."""

    ids: tuple[str, ...] = ()
    prefixes: tuple[str, ...] = ()

    def __post_init__(self):
        if isinstance(self.ids, str) or isinstance(self.prefixes, str):
            raise ValueError("give a tuple of ids or prefixes, and not one text")
        if not (self.ids or self.prefixes) or "" in self.prefixes:
            raise ValueError(
                "name the runs to undo; an empty prefix would undo them all"
            )

    def named_by(self, column: str) -> Column:
        """Return a predicate matching these runs in ``column``. It supports Parquet pushdown."""
        run_id = col(column)
        return reduce(
            or_, map(run_id.startswith, self.prefixes), run_id.isin(list(self.ids))
        )

    def __contains__(self, run_id: str) -> bool:
        return run_id in self.ids or run_id.startswith(self.prefixes)


def find_affected_bars(
    raw: DataFrame, curated: DataFrame, bad_runs: BadRuns
) -> DataFrame:
    """Return the keys of bars that were landed or last merged by a bad run."""
    landed_keys = raw.filter(bad_runs.named_by("run_id")).select(BAR_JOIN_KEY)
    return landed_keys.union(
        curated.filter(bad_runs.named_by("last_run_id")).select(BAR_JOIN_KEY)
    ).distinct()


def restore_bars(
    curated: DataFrame, accepted_raw: DataFrame, bad_runs: BadRuns
) -> DataFrame:
    """Rebuild each ``curated`` bar affected by bad runs by replaying only the good runs.

    A bar's history is its ``accepted_raw`` rows up to the run that last merged it, which excludes
    rows that have landed but not been merged. Bars with no good row are flagged ``is_lost``.
    """
    last_merged_runs = curated.select(*BAR_JOIN_KEY, "last_run_id")
    history = salted_join(
        accepted_raw, last_merged_runs, BAR_JOIN_KEY, spread_by="run_id"
    )
    history = history.filter("run_id <= last_run_id").withColumn(
        "is_bad", bad_runs.named_by("run_id")
    )
    struct_fields = ", ".join([*MEASURE_COLUMNS, "row_hash", "run_id", "ingested_at"])
    replayed = (
        Timeline.of_runs(accepted_raw, BAR_JOIN_KEY)
        .walk(history, expr("if(is_bad, NULL, row_hash)"))
        .groupBy(BAR_JOIN_KEY)
        .agg(
            *sql(
                f"max_by(struct({struct_fields}), run_id) FILTER (WHERE NOT is_bad) AS good",
                "min_by(ingested_at, run_id) FILTER (WHERE NOT is_bad) AS first_good_at",
                "count_if(NOT is_bad AND row_hash != carried) AS revisions",
                "min_by(is_bad, run_id) AS began_badly",
                "bool_or(is_bad) AS has_bad_row",
            )
        )
    )
    return (
        curated.join(replayed, BAR_JOIN_KEY, "left")
        .filter(col("has_bad_row") | bad_runs.named_by("last_run_id"))
        .selectExpr(
            *BAR_KEY,
            *[f"good.{name}" for name in [*MEASURE_COLUMNS, "row_hash"]],
            "if(began_badly, first_good_at, first_ingested_at) AS first_ingested_at",
            "if(good.run_id = last_run_id, last_ingested_at, good.ingested_at) AS last_ingested_at",
            "good.run_id AS last_run_id",
            "revisions AS revision_count",
            "revisions > 0 AS is_revised",
            "good IS NULL AS is_lost",
        )
    )


def compute_rollback_watermarks(
    watermarks: DataFrame,
    curated: DataFrame,
    deleted_bars: DataFrame,
    bad_runs: BadRuns,
) -> DataFrame:
    """Recompute watermarks that reference a bad run or whose series appears in ``deleted_bars``.

    The new date is the latest in ``curated`` excluding the deleted bars, or null if none remain.
    Watermarks that a good run already set to that date need no update and are omitted.
    """
    # Dates per series are bounded by the calendar, and in an array they shuffle at four bytes each.
    curated_dates, deleted_dates = (
        bars.groupBy(SERIES_JOIN_KEY).agg(collect_list("trading_date").alias(name))
        for bars, name in [(curated, "held"), (deleted_bars, "gone")]
    )
    references_bad_run = bad_runs.named_by("last_run_id")
    return (
        watermarks.join(deleted_dates, SERIES_JOIN_KEY, "left")
        .filter(references_bad_run | isnotnull("gone"))
        .join(curated_dates, SERIES_JOIN_KEY, "left")
        .withColumn(
            "latest_left", expr("array_max(array_except(held, nvl(gone, array())))")
        )
        .filter(
            references_bad_run | expr("latest_left IS DISTINCT FROM last_success_date")
        )
        .selectExpr(*SERIES_KEY, "latest_left AS last_success_date", "status")
    )
