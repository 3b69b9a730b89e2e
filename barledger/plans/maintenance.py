"""Store maintenance jobs: repair a table from its upstream table, or apply retention."""

import uuid
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from barledger.audits.revisions import rebuild_curated_from_raw, find_expired_duplicates
from barledger.operators import merge, runlog, staging, watermarks
from barledger.plans.curate import commit_merge
from barledger.plans.run import Run
from barledger.scaling.reach import get_series_start_dates, read_from_start_dates
from barledger.schemas import BOOLEAN, ATTEMPT_JOIN_KEY, SERIES_TYPES, STRING, TableSpec
from barledger.sources.scratch import materialize, workspace
from barledger.sources.store import Store

# Raw retains every row for this many days. After that, only new or changed values are retained.
RAW_RETENTION_DAYS = 14

# Attempts restaged from raw, and whether staging rejected them because of an invalid price.
STAGING_REBUILDS = TableSpec(
    "staging_rebuilds",
    key=ATTEMPT_JOIN_KEY,
    types=dict(run_id=STRING, **SERIES_TYPES, refused=BOOLEAN),
)


def rebuild_staging(store: Store, run: Run) -> DataFrame:
    """Restage each series with newer rows in raw than in staging, and return the full new table."""
    raw = store.raw_bars.read()
    staged = store.staged_bars.read()
    unstaged_attempts = staging.find_unstaged_attempts(raw, staged)
    rebuilt_attempts = store.table(STAGING_REBUILDS).upsert(
        unstaged_attempts, run.run_id
    )
    new_rows = staging.stage_rows(
        staging.filter_by_attempts(raw, rebuilt_attempts), run.clock
    )
    restaged = staging.replace_series(staged, rebuilt_attempts, new_rows)
    return store.staged_bars.replace(restaged, f"{run.run_id}-rebuild")


def preview_merge(store: Store) -> DataFrame:
    """Dry-run a merge of all staged bars and return the result for each. Nothing is written."""
    staged = store.staged_bars.read()
    return merge.compute_merge_changes(
        staged,
        read_from_start_dates(store.curated_bars, get_series_start_dates(staged)),
    )


def merge_staging(store: Store) -> DataFrame:
    """Merge all staged bars into curated and return the ``action`` of each bar written.

    Only changed bars are written, and they become visible to readers atomically.
    """
    return commit_merge(
        store, preview_merge(store).filter("action != 'keep'"), uuid.uuid4().hex
    )


def rebuild_curated(
    store: Store, run: Run, excluded_run_ids: Sequence[str] = ()
) -> DataFrame:
    """Rebuild curated by replaying raw, repair the watermarks, and return the new curated table.

    This recovers a lost or corrupted table. Use ``excluded_run_ids`` to roll back bad runs: their
    rows stay in raw but are excluded from curated and staging.
    """
    is_included = ~col("run_id").isin(list(excluded_run_ids))
    if excluded_run_ids:
        store.staged_bars.replace(store.staged_bars.read().filter(is_included))
    store.curated_bars.replace(
        rebuild_curated_from_raw(store.raw_bars.read().filter(is_included))
    )
    repair_watermarks(store, run)
    return store.curated_bars.read()


def prune_raw_duplicates(
    store: Store, run: Run, keep_days: int = RAW_RETENTION_DAYS
) -> DataFrame:
    """Delete expired duplicates left in raw by overlapping loads, and return the new table.

    Only days with deleted rows are rewritten.

    Curated can still be rebuilt from the remaining rows. The logged counts of old attempts will
    exceed their remaining rows, and runs before the cutoff can no longer be rolled back exactly.
    """
    cutoff = run.clock - timedelta(days=keep_days)
    is_expired = col("ingested_at") < lit(cutoff)
    with workspace(store.spark, "retention") as materializer:
        duplicates = materializer(
            find_expired_duplicates(store.raw_bars.read(), cutoff), "repeats"
        )
        store.raw_bars.remove(
            duplicates, "raw_id", f"{run.run_id}-thin", among=is_expired
        )
    return store.raw_bars.read()


def repair_watermarks(store: Store, run: Run) -> DataFrame:
    """Reset incorrect watermarks to each series' latest curated date and return the mismatches."""
    mismatches = watermarks.find_watermark_mismatches(
        store.curated_bars.unresolved(), store.watermarks.read(), run.overlap_days
    )
    mismatches = materialize(mismatches, "watermark-findings")
    repaired_columns = {
        "last_success_date": col("new_date"),
        "last_run_id": lit(run.run_id),
        "last_updated_at": lit(run.clock),
    }
    store.watermarks.upsert(mismatches.withColumns(repaired_columns))
    return mismatches


def close_finished_runs(store: Store) -> DataFrame:
    """Close open runs with no pending attempts, and return totals for all runs that were open."""
    open_runs = store.runs.read().filter("ended_at IS NULL")
    run_totals = materialize(
        runlog.aggregate_runs(open_runs, store.symbol_runs.read()), "run-tallies"
    )
    store.runs.upsert(run_totals.filter("pending = 0"))
    return run_totals
