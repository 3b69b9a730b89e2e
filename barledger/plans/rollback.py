"""Roll back bad runs from curated, staging and the watermarks. Raw and the run logs are unchanged.

All changes are derived from curated and raw, and curated is written last. An interrupted rollback
therefore computes the same changes on restart, regardless of its clock. Until then, a load would
only reread extra data, and a merge would find no bad rows to reintroduce.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barledger.operators.rollback import (
    BadRuns,
    restore_bars,
    compute_rollback_watermarks,
    find_affected_bars,
)
from barledger.operators.staging import find_rejected_attempts
from barledger.plans.run import Run
from barledger.scaling.reach import (
    should_prune,
    build_start_date_filter,
    build_bar_prefilter,
    get_series_start_dates,
    read_from_start_dates,
)
from barledger.schemas import (
    ATTEMPT_JOIN_KEY,
    BAR_JOIN_KEY,
    SERIES_JOIN_KEY,
    CURATED_BARS,
)
from barledger.sources.scratch import Materializer, workspace
from barledger.sources.store import Store


def roll_back(store: Store, bad_runs: BadRuns, run: Run) -> None:
    """Revert ``bad_runs``, preserving other runs' merges. ``run`` supplies the id and timestamp.

    Only the affected bars are replayed, and tables that need no change are not written.
    """
    if run.run_id in bad_runs:
        raise ValueError(f"run {run.run_id} cannot undo itself")
    with workspace(store.spark, "rollback") as materializer:
        changes = materializer(
            _compute_curated_changes(store, bad_runs, materializer), "changes"
        )
        deleted = changes.filter("is_lost")
        restored = changes.filter("NOT is_lost")
        _rewind_watermarks(store, deleted, bad_runs, run, materializer)

        staged = store.staged_bars.read()
        if not staged.filter(bad_runs.named_by("run_id")).isEmpty():
            store.staged_bars.replace(staged.filter(~bad_runs.named_by("run_id")))

        if not deleted.isEmpty():
            prefilter = (
                build_bar_prefilter(changes)
                if should_prune(store.curated_bars)
                else None
            )
            store.curated_bars.amend(without=changes, adding=restored, among=prefilter)
        elif not restored.isEmpty():
            store.curated_bars.upsert(restored)


def _compute_curated_changes(
    store: Store, bad_runs: BadRuns, materializer: Materializer
) -> DataFrame:
    """Return the rows from ``restore_bars`` that differ from the current curated rows."""
    raw = store.raw_bars.read()
    affected_bars = materializer(
        find_affected_bars(raw, store.curated_bars.unresolved(), bad_runs), "touched"
    )
    start_dates = get_series_start_dates(affected_bars)
    existing_bars = materializer(
        read_from_start_dates(store.curated_bars, start_dates).join(
            affected_bars, BAR_JOIN_KEY, "left_semi"
        ),
        "held",
    )
    pruned_raw = (
        raw.filter(build_start_date_filter(start_dates))
        if should_prune(store.raw_bars)
        else raw
    )
    accepted_raw = pruned_raw.join(
        find_rejected_attempts(raw, materializer), ATTEMPT_JOIN_KEY, "left_anti"
    )
    return restore_bars(existing_bars, accepted_raw, bad_runs).join(
        existing_bars, CURATED_BARS.columns, "left_anti"
    )


def _rewind_watermarks(
    store: Store,
    deleted: DataFrame,
    bad_runs: BadRuns,
    run: Run,
    materializer: Materializer,
) -> None:
    current_watermarks = store.watermarks.read()
    rewound = materializer(
        compute_rollback_watermarks(
            current_watermarks, store.curated_bars.unresolved(), deleted, bad_runs
        ),
        "rewound",
    )
    if not rewound.isEmpty():
        audit_columns = {
            "last_run_id": lit(run.run_id),
            "last_updated_at": lit(run.clock),
        }
        updates = rewound.filter("last_success_date IS NOT NULL").withColumns(
            audit_columns
        )
        store.watermarks.amend(without=rewound, adding=updates)
