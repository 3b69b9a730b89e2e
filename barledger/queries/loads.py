"""Load scenarios: incremental, backfill, catch-up, recovery, restatement and feed ingestion."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from barledger.functions.frames import keys_first
from barledger.operators.runlog import ATTEMPT_COUNTS
from barledger.plans import load
from barledger.plans.feed import load_feed
from barledger.plans.load_report import write_load_report
from barledger.plans.run import Run
from barledger.plans.watchlist import apply_commands
from barledger.queries.snapshot import (
    EOD_RUN,
    FEED_RUN,
    REPAIR_RUN,
    read_table,
    read_tables,
    create_working_store,
)
from barledger.schemas import (
    ATTEMPT_KEY,
    BAR_KEY,
    SERIES_JOIN_KEY,
    DEFAULT_SYMBOLS,
    FEED_ROWS,
    MEASURE_COLUMNS,
    SERIES_KEY,
    SOURCE_FILES,
    WATCHLIST,
    WATCHLIST_COMMANDS,
)
from barledger.sources.store import Store

_OUTCOME_COLUMNS_WITH_DATE_RANGE = [
    "status",
    "error",
    "date_from",
    "date_to",
    *ATTEMPT_COUNTS,
]
_OUTCOME_COLUMNS = ["status", "error", *ATTEMPT_COUNTS, "last_success_date"]


def incremental_load(
    spark: SparkSession, data_dir: str, run: Run = EOD_RUN
) -> DataFrame:
    """Run the nightly incremental load on new files and return each active series' outcome.

    Existing series use a ten-day lookback from their watermark because providers correct recent
    bars. New series are fully backfilled. The counts cover landed, staged, inserted, revised and
    unchanged bars; ``error`` holds the failure reason.
    """
    store = _load_into_store(create_working_store(spark, data_dir), data_dir, run)
    return load.get_run_outcomes(store, [run]).selectExpr(
        *SERIES_KEY, *_OUTCOME_COLUMNS_WITH_DATE_RANGE
    )


def load_run_report(
    spark: SparkSession, data_dir: str, run: Run = EOD_RUN
) -> DataFrame:
    """Run a timed nightly load and report each series' outcome and the running curated total.

    Failures include the offending line number, field and text, so they can be reported to the
    provider without opening the file.
    """
    store = _load_into_store(
        create_working_store(spark, data_dir), data_dir, replace(run, timed=True)
    )
    return write_load_report(store, run).drop("run_id")


def initial_backfill(
    spark: SparkSession, data_dir: str, run: Run = EOD_RUN
) -> DataFrame:
    """Backfill a store that contains only a watchlist and return the curated table.

    With no watermarks yet, every series is loaded from its first bar.
    """
    store = create_working_store(spark, data_dir, [WATCHLIST])
    return _load_into_store(store, data_dir, run).curated_bars.read()


def cached_load(spark: SparkSession, data_dir: str, run: Run = EOD_RUN) -> DataFrame:
    """Run the nightly load, preferring cached files. Return each series' outcome and source file.

    A usable cached file is reused regardless of age, so reruns and test runs avoid consuming the
    provider's download quota.
    """
    store = _load_into_store(
        create_working_store(spark, data_dir), data_dir, replace(run, refresh=False)
    )
    return load.get_run_outcomes(store, [run]).selectExpr(
        *SERIES_KEY, "source", "file_id", *_OUTCOME_COLUMNS
    )


def catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending deliveries after an outage and return one row per run and series.

    Each delivery is processed as a separate run, oldest first, so revision counts match those of
    uninterrupted nightly loads.
    """
    store = create_working_store(spark, data_dir)
    runs = load.catch_up(
        store, *read_tables(spark, data_dir, SOURCE_FILES, DEFAULT_SYMBOLS)
    )
    outcomes = load.get_run_outcomes(store, runs)
    return outcomes.selectExpr(
        *ATTEMPT_KEY, *_OUTCOME_COLUMNS_WITH_DATE_RANGE, "last_success_date"
    )


def load_restart(spark: SparkSession, data_dir: str, run: Run = EOD_RUN) -> DataFrame:
    """Run the load with restarts after the raw and curated stages and return the curated table.

    The store is reopened on every start, so recovery relies only on persisted state. The final
    start is a no-op because the run is already complete. The result matches an uninterrupted run.
    """
    root = create_working_store(spark, data_dir).root
    source_files, default_symbols = read_tables(
        spark, data_dir, SOURCE_FILES, DEFAULT_SYMBOLS
    )
    for stop_after in ("raw", "curated", None, None):
        load.run_load(
            Store(spark, root), source_files, run, default_symbols, stop_after
        )
    return Store(spark, root).curated_bars.read()


def resume_interrupted_run(
    spark: SparkSession, data_dir: str, run: Run = REPAIR_RUN
) -> DataFrame:
    """Resume an interrupted run and return the outcome of each attempt it left open.

    Rows already landed in raw are staged and merged, so no source files are needed. Bars the run
    had already merged are not counted again.
    """
    store = create_working_store(spark, data_dir)
    load.resume_attempts(store, run)
    return load.get_run_outcomes(store, [run]).selectExpr(
        *ATTEMPT_KEY, *_OUTCOME_COLUMNS
    )


def onboard_new_symbols(
    spark: SparkSession, data_dir: str, run: Run = EOD_RUN
) -> DataFrame:
    """Apply pending watchlist changes, run the load and return the watermarks with bar counts.

    One run backfills new series and incrementally loads existing ones. Removed series are skipped.
    """
    store = create_working_store(spark, data_dir)
    apply_commands(store, read_table(spark, data_dir, WATCHLIST_COMMANDS))
    bars = _load_into_store(store, data_dir, run).curated_bars.read()
    bar_counts = bars.groupBy(SERIES_JOIN_KEY).agg(count("*").alias("bar_count"))
    watermarks = store.watermarks.read().join(bar_counts, SERIES_JOIN_KEY, "left")
    return watermarks.fillna(0, ["bar_count"]).transform(keys_first, SERIES_KEY)


def history_restatement(
    spark: SparkSession, data_dir: str, run: Run = EOD_RUN
) -> DataFrame:
    """Reload all history, ignoring watermarks, and return one row per inserted or revised bar.

    Providers restate entire histories after a stock split, beyond the nightly lookback window.
    """
    store = _load_into_store(
        create_working_store(spark, data_dir), data_dir, replace(run, full_history=True)
    )
    changes = load.get_run_changes(store, run)
    return changes.selectExpr(
        *BAR_KEY, "action", *MEASURE_COLUMNS, "row_hash", "old_close", "revision_count"
    )


def targeted_restatement(
    spark: SparkSession, data_dir: str, run: Run = EOD_RUN
) -> DataFrame:
    """Reload only the series with historical provider corrections and return their outcomes.

    A series is reloaded if its latest file adds or changes a bar before the lookback window. This
    captures the same changes as a full restatement while landing far fewer rows.
    """
    store = create_working_store(spark, data_dir)
    load.restate_corrected(store, read_table(spark, data_dir, SOURCE_FILES), run)
    return load.get_run_outcomes(store, [run]).selectExpr(
        *SERIES_KEY, *_OUTCOME_COLUMNS
    )


def retry_failed_series(
    spark: SparkSession, data_dir: str, run: Run = EOD_RUN
) -> DataFrame:
    """Retry the series whose last load failed and return their outcomes.

    Each series uses its latest readable file, even if a later download returned an error page.
    If none is readable, the series falls back to its latest file and fails with that file's error.
    """
    store = create_working_store(spark, data_dir)
    load.retry_failed(store, read_table(spark, data_dir, SOURCE_FILES), run)
    return load.get_run_outcomes(store, [run]).selectExpr(
        *SERIES_KEY, "file_id", *_OUTCOME_COLUMNS
    )


def feed_load(spark: SparkSession, data_dir: str, run: Run = FEED_RUN) -> DataFrame:
    """Load feed records into curated and return one outcome per active series in the feed.

    This is the nightly load for providers that push records instead of supplying files. Records
    are deduplicated to the most recently sent per bar, so corrections replace earlier values.
    """
    store = create_working_store(spark, data_dir)
    load_feed(store, read_table(spark, data_dir, FEED_ROWS), run)
    return load.get_run_outcomes(store, [run]).selectExpr(
        *SERIES_KEY, *_OUTCOME_COLUMNS
    )


def _load_into_store(store: Store, data_dir: str, run: Run) -> Store:
    source_files, default_symbols = read_tables(
        store.spark, data_dir, SOURCE_FILES, DEFAULT_SYMBOLS
    )
    load.run_load(store, source_files, run, default_symbols)
    return store
