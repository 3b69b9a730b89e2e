"""Streaming jobs produce the same tables regardless of batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from barledger.queries import streams_sql
from barledger.queries.snapshot import read_table
from barledger.scaling import timeline
from barledger.schemas import DEFAULT_SYMBOLS, FEED_ROWS, RAW_BARS, SYMBOL_RUNS
from barledger.streaming import alerts, bars, monitors
from barledger.streaming.replay import StreamingJob, replay, split_into_batches
from barledger.streaming.runner import BATCH_BYTES_SETTING, ROCKSDB_STATE_CONF
from tests.rows import after, make_df, values


def make_out_of_order_batches(feed):
    """Split the feed into two out-of-order batches, with a third of the records in both."""
    return [feed.filter("record_id % 3 != 0"), feed.filter("record_id % 3 != 1")]


def make_run_ordered_batches(raw_df):
    return [raw_df.filter("run_id < '20240610'"), raw_df.filter("run_id >= '20240610'")]


def make_table_reader(spec):
    return lambda store: store.table(spec).read()


def with_failure_and_restart(job: StreamingJob) -> StreamingJob:
    """Wrap a job to fail between its first write and the checkpoint commit, then restart."""

    def inject_failure(_table):
        raise RuntimeError("killed")

    def start(stream_df, store):
        store.after_write = inject_failure
        with pytest.raises((StreamingQueryException, RuntimeError), match="killed"):
            job(stream_df, store).awaitTermination()
        store.after_write = lambda table: None
        return job(stream_df, store)

    return start


CASES = {
    "upserts": (
        bars.start_bar_upserts,
        bars.pushed_bar_actions,
        streams_sql.STREAM_FEED_UPSERT,
    ),
    "report": (
        bars.start_live_report,
        bars.live_report,
        streams_sql.STREAM_WATCHLIST_REPORT,
    ),
    "quality": (
        monitors.start_feed_quality,
        make_table_reader(monitors.FEED_QUALITY),
        streams_sql.STREAM_FEED_QUALITY,
    ),
    "mismatches": (
        alerts.start_mismatch_alerts,
        make_table_reader(alerts.PROVIDER_MISMATCHES),
        streams_sql.STREAM_PROVIDER_MISMATCH,
    ),
    "revisions": (
        alerts.start_revision_alerts,
        make_table_reader(alerts.REVISION_ALERTS),
        streams_sql.STREAM_REVISION_ALERTS,
    ),
    "sessions": (
        monitors.start_feed_activity,
        lambda store: monitors.sessionize_feed(
            store.table(monitors.FEED_ACTIVITY).read()
        ),
        streams_sql.STREAM_FEED_SESSIONS,
    ),
    "loads": (
        monitors.start_load_monitor,
        make_table_reader(monitors.LOAD_MONITOR),
        streams_sql.STREAM_RUN_MONITOR,
    ),
}
SOURCES_IN_RUN_ORDER = {"revisions": RAW_BARS, "loads": SYMBOL_RUNS}


@pytest.mark.parametrize("seconds_apart", [1, 86_400])
def test_batches_contain_every_row_once_in_order(seconds_apart):
    end_times = [None, *[after(seconds_apart * n) for n in range(6)]]
    attempts = make_df(
        SYMBOL_RUNS, [{"ins": n, "ended_at": end} for n, end in enumerate(end_times)]
    )
    batches = split_into_batches(attempts, "ended_at")
    assert [values(batch, "ins") for batch in batches] == [[0, 1, 2], [3, 4], [5, 6]]


@pytest.mark.parametrize("case", ["upserts", "report", "mismatches"])
def test_stream_handles_batch_with_no_valid_records(store, left_behind, case):
    job, read_result, _ = CASES[case]
    replay([make_df(FEED_ROWS, [{"close_text": "N/A"}])], store, job)
    assert read_result(store).isEmpty()
    assert left_behind() == {"inbox"}


def test_invalid_feed_records_are_quarantined_once_with_reason(store):
    future_row = {"record_id": 7, "date_text": "2024-01-02"}
    feed = make_df(
        FEED_ROWS, [{}, {"low_text": "11"}, future_row, future_row, future_row]
    )
    replay([feed, feed], store, with_failure_and_restart(bars.start_bar_upserts))
    invalid_df = store.table(bars.INVALID_FEED_RECORDS).read()
    assert values(invalid_df, "record_id", "reason") == [
        (2, "high_below_low"),
        (7, "future_date"),
    ]


def test_upsert_and_quarantine_share_single_feed_read(store):
    queries = []

    def start(feed, store):
        queries.append(bars.start_bar_upserts(feed, store))
        return queries[-1]

    replay([make_df(FEED_ROWS, [{}, {"low_text": "11"}])], store, start)
    assert values(store.table(bars.PUSHED_BARS).read(), "record_id") == [1]
    assert values(store.table(bars.INVALID_FEED_RECORDS).read(), "record_id") == [2]
    assert [batch.numInputRows for batch in queries[0].recentProgress] == [2]


def test_revision_alerts_scan_only_new_rows_for_hot_keys(
    spark, store, odd_dir, monkeypatch
):
    raw_df = read_table(spark, odd_dir, RAW_BARS)
    row_counts = []
    monkeypatch.setattr(
        timeline, "find_hot_keys", lambda df, _: row_counts.append(df.count())
    )
    replay(make_run_ordered_batches(raw_df), store, alerts.start_revision_alerts)
    assert row_counts == [batch.count() for batch in make_run_ordered_batches(raw_df)]


def test_late_record_merges_two_sessions(store):
    on_time_df = make_df(
        FEED_ROWS, [{"sent_at": after(seconds)} for seconds in (0, 3600, 5401)]
    )
    late_df = make_df(FEED_ROWS, [{"record_id": 4, "sent_at": after(1800)}])
    replay([on_time_df, late_df], store, monitors.start_feed_activity)
    sessions = monitors.sessionize_feed(store.table(monitors.FEED_ACTIVITY).read())
    assert values(sessions, "session_start", "session_end", "records") == [
        (after(0), after(3600), 3),
        (after(5401), after(5401), 1),
    ]


def test_caller_watermark_evicts_old_state(store):
    queries = []

    def start(feed, store):
        queries.append(
            monitors.start_feed_quality(feed.withWatermark("sent_at", "1 hour"), store)
        )
        return queries[-1]

    replay([make_df(FEED_ROWS, [{}, {"sent_at": after(86_400)}])], store, start)
    assert values(store.table(monitors.FEED_QUALITY).read(), "records") == [1, 1]
    assert [
        state.numRowsTotal for state in queries[-1].lastProgress.stateOperators
    ] == [1, 1]


def test_state_partitions_use_default_parallelism_unless_configured(
    spark, store, configure
):
    setting = "spark.sql.shuffle.partitions"
    partition_counts = []

    def track_partitions(job: StreamingJob) -> StreamingJob:
        def start(feed, store):
            query = job(feed, store)
            query.awaitTermination()
            partition_counts.append(
                query.lastProgress.stateOperators[0].numShufflePartitions
            )
            return query

        return start

    configure({setting: "3"})
    replay(
        [make_df(FEED_ROWS, [{}])], store, track_partitions(monitors.start_feed_quality)
    )
    spark.conf.unset(setting)
    replay(
        [make_df(FEED_ROWS, [{}])],
        store,
        track_partitions(monitors.start_feed_activity),
    )
    assert partition_counts == [3, spark.sparkContext.defaultParallelism]
    assert spark.conf.get(setting, None) is None


def test_backlog_is_split_into_micro_batches_with_rocksdb_state(
    spark, store, configure
):
    configure({BATCH_BYTES_SETTING: "1"})
    queries = []

    def start(feed, store):
        queries.append(monitors.start_feed_quality(feed, store))
        return queries[-1]

    two_partition_df = make_df(FEED_ROWS, [{}] * 2).repartitionByRange(2, "record_id")
    replay([two_partition_df], store, start, paced=True)
    assert values(store.table(monitors.FEED_QUALITY).read(), "records") == [2]
    assert [batch.numInputRows for batch in queries[0].recentProgress] == [1, 1]
    assert "rocksdb" in str(queries[0].lastProgress.stateOperators[0].customMetrics)
    assert not any(spark.conf.get(name, None) for name in ROCKSDB_STATE_CONF)
