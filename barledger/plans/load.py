"""Main load job: ingest each active series from its file into raw, staging and curated.

Writes are applied in a fixed order: open the run logs, raw, staging, curated, watermarks, close the
run logs. Each write is labelled with the run id for idempotency and is computed only from persisted
rows, so restarting an interrupted run resumes where it stopped. The number of Spark jobs does not
depend on the number of series.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, expr, lit

from barledger.audits.deliveries import find_missed_corrections
from barledger.functions.frames import stack
from barledger.functions.text import series_file_name
from barledger.operators import merge, planning, records, runlog, staging, watermarks
from barledger.operators.payloads import filter_readable_files
from barledger.operators.watchlist import get_active_series
from barledger.plans.curate import MERGE_ACTIONS, commit_merge
from barledger.plans.run import Run
from barledger.plans.watchlist import seed_defaults
from barledger.scaling.reach import (
    should_prune,
    build_source_file_filter,
    get_series_start_dates,
    read_from_start_dates,
)
from barledger.schemas import (
    BAR_TYPES,
    BOOLEAN,
    ATTEMPT_JOIN_KEY,
    BAR_JOIN_KEY,
    FILE_JOIN_KEY,
    SERIES_JOIN_KEY,
    DATE,
    LONG,
    MEASURE_TYPES,
    SERIES_KEY,
    STRING,
    SYMBOL_RUNS,
    TableSpec,
)
from barledger.sources.parts import APPEND, FULL, UPSERT
from barledger.sources.scratch import Materializer, workspace
from barledger.sources.store import Store, TableWrite

log = logging.getLogger(__name__)

# The latest run's validated input: the bars to write to raw, plus one row per failed series.
INTAKE = TableSpec(
    "intake",
    key=BAR_JOIN_KEY,
    types=dict(
        **BAR_TYPES,
        **MEASURE_TYPES,
        row_hash=STRING,
        position=LONG,
        admitted=BOOLEAN,
        error=STRING,
        **records.ERROR_DETAIL_TYPES,
    ),
)

# The outcome of each attempt. The watermarks and both logs derive from it, so they stay consistent.
OUTCOMES = TableSpec(
    "load_outcomes",
    key=ATTEMPT_JOIN_KEY,
    types=dict(SYMBOL_RUNS.types, last_success_date=DATE, **records.ERROR_DETAIL_TYPES),
    remarks=SYMBOL_RUNS.remarks,
)

Layer = Literal["raw", "curated"]

# Store subdirectory that holds each run's scope, keyed by run id.
_SCOPES = "_scopes"


class LoadRejectedError(RuntimeError):
    """Raised when a run cannot start or resume. No bar, watermark or log row was written."""


class EmptyRunError(LoadRejectedError):
    """Raised when a run has no series to load."""


def run_load(
    store: Store,
    files: DataFrame,
    run: Run,
    default_symbols: DataFrame | None = None,
    stop_after: Layer | None = None,
    among: DataFrame | None = None,
    prefer_readable: bool = False,
) -> None:
    """Start or resume a load. This is a no-op if the run has already finished.

    ``files`` holds the downloads, with the ``schemas.SOURCE_FILES`` schema. Providers without
    watchlist rows are first seeded from ``default_symbols``. ``stop_after`` leaves the run open
    after that layer so it can be inspected before continuing. ``among`` restricts the run to the
    given series. With ``prefer_readable``, an unreadable file is selected only if its series has no
    readable one.
    """
    run = replace(run, only_listed=among is not None)
    state = check_run_state(store, run)
    if state == "finished":
        return
    if state == "new":
        if default_symbols is not None:
            seed_defaults(store, default_symbols, run.clock, run.run_id)
        series = get_run_series(store, run, among)
        require_series(series, run)
        windows = compute_load_windows(store, run, series)
        with workspace(store.spark, "file-choice") as materializer:
            candidate_files = (
                _prefer_readable_files(files, series, materializer)
                if prefer_readable
                else files
            )
            read_plan = planning.choose_files(
                windows, candidate_files, run.today, run.refresh
            )
            log_attempts(store, read_plan, run)
    attempts = get_logged_attempts(store, run)
    # A large store has accumulated many deliveries, so prune to the few files this run reads.
    if should_prune(store.curated_bars):
        files = files.filter(build_source_file_filter(attempts))
    finish_run(store, records.select_file_records(attempts, files), run, stop_after)


def catch_up(
    store: Store, files: DataFrame, default_symbols: DataFrame | None = None, **settings
) -> list[Run]:
    """Load each delivery in ``files`` as a separate run, oldest first, and return the runs."""
    runs = [
        Run.of_delivery(day, **settings) for day in planning.list_delivery_dates(files)
    ]
    if runs and default_symbols is not None:
        seed_defaults(store, default_symbols, runs[0].clock)
    for run in runs:
        run_load(store, planning.filter_by_delivery_date(files, run.today), run)
    return runs


def retry_failed(store: Store, files: DataFrame, run: Run) -> None:
    """Retry the active series whose last load failed, each from its latest readable file."""
    try:
        run_load(
            store,
            files,
            replace(run, only_failed=True, refresh=True),
            prefer_readable=True,
        )
    except EmptyRunError:
        log.info("run %s: no series has failed", run.run_id)


def restate_corrected(store: Store, files: DataFrame, run: Run) -> None:
    """Reload the full history of series with corrections dated before their overlap window.

    Reformatted or withdrawn bars do not trigger a reload, since it would not change any value.
    """
    current_watermarks = store.watermarks.read()
    curated = store.curated_bars.read()
    restatement = replace(run, full_history=True, refresh=True)
    with workspace(store.spark, "restatement") as materializer:
        missed = find_missed_corrections(
            files, current_watermarks, curated, run.overlap_days, materializer
        )
        corrected = (
            missed.filter("kind IN ('added', 'changed')")
            .select(SERIES_JOIN_KEY)
            .distinct()
        )
        try:
            run_load(
                store,
                files,
                restatement,
                among=materializer(corrected, "corrected-series"),
            )
        except EmptyRunError:
            log.info("run %s: no correction was missed", run.run_id)


def resume_attempts(store: Store, run: Run) -> None:
    """Complete the attempts left open by interrupted runs, using the rows already in raw.

    No source files are needed, so this also covers runs interrupted before their tables were
    imported into the store. Attempts keep their original run ids; ``run`` supplies the id and
    timestamp of the repair.
    """
    interrupted = runlog.find_interrupted_attempts(store.symbol_runs.read())
    reopened = interrupted.withColumn("error_message", expr("string(NULL)"))
    attempts = store.symbol_runs.upsert(reopened, run.opening)
    null_error_details = {
        name: lit(None).cast(dtype)
        for name, dtype in records.ERROR_DETAIL_TYPES.items()
    }
    with workspace(store.spark, "resume") as materializer:
        raw_rows = materializer(
            staging.filter_by_attempts(store.raw_bars.read(), attempts), "landed"
        )
        staged = staging.stage_rows(raw_rows, run.clock)
        existing_bars = read_from_start_dates(
            store.curated_bars, get_series_start_dates(raw_rows)
        )
        staging_write = _build_staging_write(store, attempts, staged, run)
        commit_merge(
            store,
            merge.compute_merge_changes(staged, existing_bars),
            run.run_id,
            staging_write,
        )
        outcomes = _record_outcomes(
            store,
            attempts.withColumns(null_error_details),
            raw_rows,
            existing_bars,
            run,
        )
    closing_write = TableWrite(store.symbol_runs, UPSERT, outcomes, run.closing)
    store.commit(_build_watermark_write(store, outcomes, run), closing_write)


def get_run_outcomes(store: Store, runs: Sequence[Run]) -> DataFrame:
    """Return the closed attempts of ``runs``, each with its source file and resulting watermark."""
    outcomes = store.table(OUTCOMES).written(*[run.run_id for run in runs])
    return outcomes.withColumnRenamed("error_message", "error")


def get_run_changes(store: Store, run: Run) -> DataFrame:
    """Return the bars a run inserted or revised, each with its ``action`` and ``old_close``."""
    actions = (
        store.table(MERGE_ACTIONS).written(run.run_id).filter(merge.IS_INSERT_OR_REVISE)
    )
    return store.curated_bars.written(run.run_id).join(
        actions.drop("close", "last_run_id"), BAR_JOIN_KEY
    )


def check_run_state(store: Store, run: Run) -> Literal["new", "open", "finished"]:
    """Return the run's state, or raise ``LoadRejectedError`` if it cannot safely proceed."""
    scope_path = f"{_SCOPES}/{run.run_id}"
    if store.folder.exists(scope_path) and store.folder.read_text(scope_path) not in (
        "",
        run.scope,
    ):
        raise LoadRejectedError(
            f"run {run.run_id} had another scope; give this one a clock of its own"
        )
    if store.runs.has(run.closing):
        return "finished"
    if store.symbol_runs.has(run.opening):
        if _find_superseding_runs(store, run) and not store.symbol_runs.has(
            run.closing
        ):
            if _exclude_superseded(
                store, run, get_logged_attempts(store, run)
            ).isEmpty():
                raise LoadRejectedError(
                    f"run {run.run_id} was overtaken, and would undo newer bars"
                )
        return "open"
    log_rows = store.runs.unresolved().filter(col("run_id") == run.run_id)
    imported_run = (
        log_rows.select("ended_at").orderBy(desc_nulls_last("ended_at")).first()
    )
    if imported_run and imported_run.ended_at is None:
        raise LoadRejectedError(
            f"run {run.run_id} was opened elsewhere; resume its attempts instead"
        )
    return "finished" if imported_run else "new"


def get_run_series(store: Store, run: Run, among: DataFrame | None = None) -> DataFrame:
    """Return the active series in the run's scope."""
    series = get_active_series(store.watchlist.read(), run.provider)
    if run.symbols:
        series = series.filter(col("provider_symbol").isin(*run.symbols))
    if run.only_failed:
        failed = store.watermarks.read().filter("status = 'failed'")
        series = series.join(failed, SERIES_JOIN_KEY, "left_semi")
    return series if among is None else series.join(among, SERIES_JOIN_KEY, "left_semi")


def require_series(series: DataFrame, run: Run) -> None:
    """Raise ``EmptyRunError`` if the run has no series, before anything is logged."""
    if series.isEmpty():
        raise EmptyRunError(f"run {run.run_id} has no active series")


def compute_load_windows(
    store: Store, run: Run, series: DataFrame | None = None
) -> DataFrame:
    """Return the date range to load per series. ``series`` defaults to all in the run's scope."""
    series = get_run_series(store, run) if series is None else series
    if run.full_history:
        return planning.with_full_window(series, run.today)
    current_watermarks = store.watermarks.read()
    return planning.with_incremental_window(
        series, current_watermarks, run.today, run.overlap_days
    )


def log_attempts(store: Store, read_plan: DataFrame, run: Run) -> None:
    """Open attempts that record each series' window and file, so a restart reads the same input."""
    if not store.folder.exists(scope_path := f"{_SCOPES}/{run.run_id}"):
        store.folder.create(scope_path, run.scope)
    store.symbol_runs.append(
        runlog.open_attempts(read_plan, run.run_id, run.now()), run.opening
    )


def get_logged_attempts(store: Store, run: Run) -> DataFrame:
    """Return a run's attempts as initially logged, each with its load window and source file."""
    return store.symbol_runs.written(run.opening)


def finish_run(
    store: Store, validated_input: DataFrame, run: Run, stop_after: Layer | None = None
) -> None:
    """Load the validated input of a run's logged attempts through each layer, then close the run.

    If a later run has attempted a series since this one was interrupted, the series keeps the later
    run's bars and watermark. If this run had not merged it yet, its attempt fails as ``overtaken``.
    """
    attempts = get_logged_attempts(store, run)
    store.commit(
        TableWrite(store.runs, APPEND, runlog.open_run(attempts), run.opening),
        TableWrite(store.table(INTAKE), FULL, validated_input, run.run_id),
    )
    log.info("run %s: input read", run.run_id)

    intake = store.table(INTAKE).written(run.run_id)
    raw_rows = to_raw_rows(store, intake.filter("error IS NULL"), run)
    raw_write = TableWrite(store.raw_bars, APPEND, raw_rows, run.run_id)
    if stop_after == "raw":
        store.commit(raw_write)
        return

    errors = intake.filter("error IS NOT NULL OR error_line IS NOT NULL")
    errors = errors.selectExpr(
        *SERIES_KEY, "error AS error_message", *records.ERROR_DETAIL_TYPES
    )
    checked_attempts = attempts.drop("error_message").join(
        errors, SERIES_JOIN_KEY, "left"
    )
    valid_attempts = _exclude_superseded(
        store, run, checked_attempts.filter("error_message IS NULL")
    )
    staged = _exclude_superseded(store, run, staging.stage_deduplicated_rows(raw_rows))
    existing_bars = read_from_start_dates(
        store.curated_bars, get_series_start_dates(staged)
    )
    upstream_writes = raw_write, _build_staging_write(
        store, valid_attempts, staged, run
    )
    actions = commit_merge(
        store,
        merge.compute_merge_changes(staged, existing_bars),
        run.run_id,
        *upstream_writes,
    )
    log.info("run %s: landed, staged and merged", run.run_id)
    if stop_after == "curated":
        return

    if superseding_labels := _find_superseding_runs(store, run):
        checked_attempts = runlog.fail_superseded_attempts(
            checked_attempts, store.symbol_runs.written(*superseding_labels), actions
        )
    outcomes = _record_outcomes(store, checked_attempts, raw_rows, existing_bars, run)
    closed_run = runlog.aggregate_runs(store.runs.written(run.opening), outcomes)
    store.commit(
        _build_watermark_write(store, _exclude_superseded(store, run, outcomes), run),
        TableWrite(store.symbol_runs, UPSERT, outcomes, run.closing),
        TableWrite(store.runs, UPSERT, closed_run, run.closing),
    )
    log.info("run %s: closed", run.run_id)


def to_raw_rows(store: Store, bars: DataFrame, run: Run) -> DataFrame:
    """Add run lineage to typed bars and assign ids above the current maximum ``raw_id``."""
    return records.with_lineage(
        bars, run.run_id, run.clock, store.raw_bars.highest("raw_id")
    )


def _build_staging_write(
    store: Store, series: DataFrame, staged: DataFrame, run: Run
) -> TableWrite:
    """Build a write that replaces the staged rows of ``series``, clearing any with no new rows."""
    if run.is_narrow:
        return TableWrite(
            store.staged_bars,
            UPSERT,
            stack(staged, series.select(SERIES_KEY)),
            run.run_id,
        )
    restaged = staging.replace_series(store.staged_bars.read(), series, staged)
    return TableWrite(store.staged_bars, FULL, restaged, run.run_id)


def _record_outcomes(
    store: Store,
    attempts: DataFrame,
    raw_rows: DataFrame,
    existing_bars: DataFrame,
    run: Run,
) -> DataFrame:
    """Persist each attempt's status, counts and next watermark after its bars are merged.

    Only the key columns of ``existing_bars`` are reread from curated.
    """
    actions = store.table(MERGE_ACTIONS).written(run.run_id)
    closed_attempts = runlog.close_attempts(attempts, raw_rows, actions, run.now())
    bar_keys = existing_bars.select(BAR_JOIN_KEY).union(actions.select(BAR_JOIN_KEY))
    outcomes = watermarks.with_next_watermark(
        closed_attempts, store.watermarks.read(), bar_keys
    )
    return store.table(OUTCOMES).append(outcomes, run.run_id)


def _build_watermark_write(store: Store, outcomes: DataFrame, run: Run) -> TableWrite:
    updates = watermarks.build_watermark_updates(outcomes, run.clock)
    if run.is_narrow:
        return TableWrite(store.watermarks, UPSERT, updates, run.run_id)
    return TableWrite(
        store.watermarks, FULL, store.watermarks.overlaid_with(updates), run.run_id
    )


def _find_superseding_runs(store: Store, run: Run) -> list[str]:
    """Return the opening labels of runs that opened attempts after this one."""
    labels = store.symbol_runs.labels()
    return [
        label
        for label in labels[labels.index(run.opening) + 1 :]
        if label.endswith("-open")
    ]


def _exclude_superseded(store: Store, run: Run, df: DataFrame) -> DataFrame:
    """Drop the rows of any series that a later run has attempted."""
    superseding_labels = _find_superseding_runs(store, run)
    return (
        df.join(
            store.symbol_runs.written(*superseding_labels), SERIES_JOIN_KEY, "left_anti"
        )
        if superseding_labels
        else df
    )


def _prefer_readable_files(
    files: DataFrame, series: DataFrame, materializer: Materializer
) -> DataFrame:
    """List each series' readable files, falling back to all its files if none is readable.

    Payloads of other series are not read.
    """
    file_names = series.withColumn("file_name", series_file_name())
    candidates = materializer(
        files.drop("content").join(file_names, FILE_JOIN_KEY, "left_semi"),
        "retried-files",
    )
    payloads = filter_readable_files(files.filter(build_source_file_filter(candidates)))
    readable = materializer(
        candidates.join(payloads, "file_id", "left_semi"), "readable-files"
    )
    return readable.unionByName(candidates.join(readable, FILE_JOIN_KEY, "left_anti"))
