"""Load records from the providers' push feed, already split into fields, as a single run."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from barledger.operators.quarantine import find_rejected_feed_records
from barledger.operators.records import select_feed_records
from barledger.plans import load
from barledger.plans.run import Run
from barledger.schemas import (
    ATTEMPT_JOIN_KEY,
    BAR_JOIN_KEY,
    SERIES_JOIN_KEY,
    FEED_ROWS,
    SERIES_TYPES,
    STRING,
    TableSpec,
)
from barledger.sources.parts import APPEND
from barledger.sources.scratch import workspace
from barledger.sources.store import Store, TableWrite

REJECTED_FEED_RECORDS = TableSpec(
    "rejected_feed_records",
    key=["record_id", "run_id"],
    types=dict(run_id=STRING, **FEED_ROWS.types, reason=STRING),
)
FAILED_FEED_SERIES = TableSpec(
    "failed_feed_series",
    key=ATTEMPT_JOIN_KEY,
    types=dict(run_id=STRING, **SERIES_TYPES, error=STRING),
)


def land_feed(store: Store, feed: DataFrame, run: Run) -> DataFrame:
    """Append active series' records to raw using the same rules as files. Return the new rows.

    Rejected records within the load window and failed series are quarantined with a reason.
    The operation is idempotent for a given run.
    """
    if not store.raw_bars.has(run.run_id):
        load_windows = load.compute_load_windows(store, run)
        intake = _persist_intake(store, select_feed_records(feed, load_windows), run)
        existing_rows = store.raw_bars.read().filter(col("run_id") == run.run_id)
        new_rows = intake.filter("error IS NULL").join(
            existing_rows, BAR_JOIN_KEY, "left_anti"
        )
        store.commit(
            *_build_quarantine_writes(store, feed, load_windows, intake, run),
            TableWrite(
                store.raw_bars,
                APPEND,
                load.to_raw_rows(store, new_rows, run),
                run.run_id,
            ),
        )
    return store.raw_bars.written(run.run_id)


def load_feed(store: Store, feed: DataFrame, run: Run) -> None:
    """Land, stage, merge and log feed records, with the same restart behaviour as a file load.

    Only active series present in the feed are attempted. The most recently sent usable record for
    each bar is kept, so that corrections reach curated.
    """
    run = replace(run, only_listed=True)
    state = load.check_run_state(store, run)
    if state == "finished":
        return
    if state == "new":
        with workspace(store.spark, "feed") as materializer:
            feed_series = materializer(
                feed.select(SERIES_JOIN_KEY).distinct(), "pushing-series"
            )
            series = load.get_run_series(store, run, among=feed_series)
            load.require_series(series, run)
            load.log_attempts(store, load.compute_load_windows(store, run, series), run)
    attempts = load.get_logged_attempts(store, run)
    intake = _persist_intake(
        store, select_feed_records(feed, attempts, newest_wins=True), run
    )
    store.commit(*_build_quarantine_writes(store, feed, attempts, intake, run))
    load.finish_run(store, intake, run)


def _persist_intake(store: Store, intake: DataFrame, run: Run) -> DataFrame:
    """Persist the run's intake so that a restart ignores records pushed after the interruption."""
    return store.table(load.INTAKE).replace(intake, run.run_id)


def _build_quarantine_writes(
    store: Store, feed: DataFrame, load_windows: DataFrame, intake: DataFrame, run: Run
) -> list[TableWrite]:
    quarantine_outputs = [
        (REJECTED_FEED_RECORDS, find_rejected_feed_records(feed, load_windows, intake)),
        (FAILED_FEED_SERIES, intake.filter("error IS NOT NULL")),
    ]
    return [
        TableWrite(
            store.table(spec),
            APPEND,
            rows.withColumn("run_id", lit(run.run_id)),
            run.run_id,
        )
        for spec, rows in quarantine_outputs
    ]
