"""Replay the snapshot through the streaming jobs in batches, restarting after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barledger.operators.planning import list_delivery_dates, filter_by_delivery_date
from barledger.queries.snapshot import read_table, read_tables, create_working_store
from barledger.schemas import (
    DEFAULT_SYMBOLS,
    FEED_ROWS,
    RAW_BARS,
    SOURCE_FILES,
    SYMBOL_RUNS,
)
from barledger.sources.store import Store
from barledger.streaming import alerts, bars, monitors
from barledger.streaming.deliveries import start_delivery_load
from barledger.streaming.replay import StreamingJob, replay, split_into_batches


def stream_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger a load on each delivery, without a scheduler, and return the final curated table."""
    store = create_working_store(spark, data_dir)
    source_files, default_symbols = read_tables(
        spark, data_dir, SOURCE_FILES, DEFAULT_SYMBOLS
    )
    deliveries = [
        filter_by_delivery_date(source_files, day)
        for day in list_delivery_dates(source_files)
    ]
    replay(
        deliveries, store, partial(start_delivery_load, default_symbols=default_symbols)
    )
    return store.curated_bars.read()


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each feed bar and the action a merge into curated would take.

    Invalid records are quarantined with their rejection reasons.
    """
    return bars.pushed_bar_actions(
        _replay_feed(spark, data_dir, bars.start_bar_upserts)
    )


def stream_watchlist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live report, with feed bars and corrections applied ahead of the nightly load."""
    return bars.live_report(_replay_feed(spark, data_dir, bars.start_live_report))


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, malformed and late feed records per provider and hour."""
    store = _replay_feed(spark, data_dir, monitors.start_feed_quality)
    return store.table(monitors.FEED_QUALITY).read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each series' feed records, splitting on gaps of more than 30 minutes."""
    store = _replay_feed(spark, data_dir, monitors.start_feed_activity)
    return monitors.sessionize_feed(store.table(monitors.FEED_ACTIVITY).read())


def stream_provider_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record pairs sent within three hours in which two providers disagree on a close.

    One of the two is incorrect, so the mismatch should be flagged before either is loaded.
    """
    store = _replay_feed(spark, data_dir, alerts.start_mismatch_alerts)
    return store.table(alerts.PROVIDER_MISMATCHES).read()


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per raw row that revised a bar, so downstream consumers can recompute."""
    store = create_working_store(spark, data_dir)
    raw_bars = read_table(spark, data_dir, RAW_BARS)
    replay(split_into_batches(raw_bars, "run_id"), store, alerts.start_revision_alerts)
    return store.table(alerts.REVISION_ALERTS).read()


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed attempts per provider over a 30-minute sliding window.

    High failure rates are flagged because they suggest a provider outage, not per-series errors.
    """
    store = create_working_store(spark, data_dir)
    attempts = read_table(spark, data_dir, SYMBOL_RUNS)
    replay(
        split_into_batches(attempts, "ended_at"),
        store,
        monitors.start_load_monitor,
        paced=True,
    )
    return store.table(monitors.LOAD_MONITOR).read()


def _replay_feed(spark: SparkSession, data_dir: str, *jobs: StreamingJob) -> Store:
    """Replay all feed records through ``jobs`` in arrival order and return the resulting store."""
    store = create_working_store(spark, data_dir)
    feed_rows = read_table(spark, data_dir, FEED_ROWS)
    replay(split_into_batches(feed_rows, "received_at"), store, *jobs, paced=True)
    return store
