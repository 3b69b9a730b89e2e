"""Maintenance queries that run individual load steps to restore a store's consistency."""

from pyspark.sql import DataFrame, SparkSession

from barledger.operators.indicators import latest_close
from barledger.operators.merge import count_merge_actions, with_actions
from barledger.operators.rollback import BadRuns
from barledger.operators.runlog import aggregate_runs
from barledger.plans import maintenance
from barledger.plans.rollback import roll_back
from barledger.plans.run import Run
from barledger.queries.snapshot import REPAIR_RUN, read_tables, create_working_store
from barledger.scaling.reach import left_join_recent
from barledger.scaling.tasks import get_num_partitions
from barledger.schemas import (
    BAR_JOIN_KEY,
    SERIES_JOIN_KEY,
    CURATED_BARS,
    RAW_BARS,
    RUNS,
    SYMBOL_RUNS,
)

# Runs to roll back in the working store when the caller specifies none.
DEFAULT_ROLLBACK_RUNS = BadRuns(prefixes=("20240624T22",))


def staging_rebuild(
    spark: SparkSession, data_dir: str, run: Run = REPAIR_RUN
) -> DataFrame:
    """Stage the series an interrupted run landed but never staged, and return the staging table.

    A series with an invalid price in its latest run gets no staged rows, so none are merged.
    """
    return maintenance.rebuild_staging(create_working_store(spark, data_dir), run)


def curated_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into curated and return the updated table with each bar's merge action.

    A changed row hash counts as a revision. The merge is idempotent and never deletes rows.
    """
    store = create_working_store(spark, data_dir)
    actions = maintenance.merge_staging(store)
    return with_actions(store.curated_bars.read(), actions)


def bucketed_merge(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Bucket curated by series, merge staging into it and return the latest closes.

    After a one-time rewrite, neither the merge nor the view shuffles the stored bars. ``buckets``
    defaults to the session's number of shuffle partitions.
    """
    store = create_working_store(spark, data_dir)
    store.curated_bars.compact(buckets or get_num_partitions(spark))
    maintenance.merge_staging(store)
    return latest_close(store.curated_bars.read())


def curated_rebuild(
    spark: SparkSession, data_dir: str, run: Run = REPAIR_RUN
) -> DataFrame:
    """Rebuild curated and the watermarks from raw, and return the new curated table.

    Raw retains every row from every run, so both values and revision counts are recovered.
    """
    return maintenance.rebuild_curated(
        create_working_store(spark, data_dir, [RAW_BARS]), run
    )


def run_rollback(
    spark: SparkSession,
    data_dir: str,
    bad: BadRuns = DEFAULT_ROLLBACK_RUNS,
    run: Run = REPAIR_RUN,
) -> DataFrame:
    """Roll back bad runs and return the curated table with each bar's staged run ID and watermark.

    Affected bars are replayed from the remaining runs' raw rows, preserving earlier and later
    loads. Bars delivered only by the rolled-back runs are deleted.
    """
    store = create_working_store(spark, data_dir)
    roll_back(store, bad, run)
    staged_bars = store.staged_bars.read().selectExpr(
        *BAR_JOIN_KEY, "run_id AS staged_run_id"
    )
    watermarks = store.watermarks.read().select(*SERIES_JOIN_KEY, "last_success_date")
    bars = left_join_recent(store.curated_bars, staged_bars).join(
        watermarks, SERIES_JOIN_KEY, "left"
    )
    return bars.select(*CURATED_BARS.columns, "staged_run_id", "last_success_date")


def raw_retention(
    spark: SparkSession, data_dir: str, run: Run = REPAIR_RUN
) -> DataFrame:
    """Prune duplicate raw rows older than two weeks and return the raw table.

    The lookback window ingests each bar about nine times, making raw by far the largest table.
    Every version of a bar is retained, so curated can still be rebuilt with the same result.
    """
    return maintenance.prune_raw_duplicates(create_working_store(spark, data_dir), run)


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and count bars by merge action for each run and series.

    Unusual revision counts should be investigated before merging.
    """
    return count_merge_actions(
        maintenance.preview_merge(create_working_store(spark, data_dir))
    )


def watermark_repair(
    spark: SparkSession, data_dir: str, run: Run = REPAIR_RUN
) -> DataFrame:
    """Reset watermarks that are inconsistent with the stored bars and return one row per correction.

    A watermark ahead of the data makes loads skip bars. A lagging or missing one causes unnecessary
    reprocessing.
    """
    return maintenance.repair_watermarks(create_working_store(spark, data_dir), run)


def run_log_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close runs whose attempts have all ended and return one row per previously open run.

    A run that crashes just before its final write would otherwise stay open indefinitely.
    """
    return maintenance.close_finished_runs(create_working_store(spark, data_dir))


def run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's counts and status from its attempts, ignoring its stored values."""
    return aggregate_runs(*read_tables(spark, data_dir, RUNS, SYMBOL_RUNS))
