"""Feed and load monitoring metrics, computed as stateful streaming aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lag, window
from pyspark.sql.streaming import StreamingQuery

from barledger.functions.dates import seconds_between
from barledger.functions.frames import sql
from barledger.functions.windows import cumulative_frame
from barledger.operators.records import MALFORMED, validate_records
from barledger.schemas import (
    BOOLEAN,
    SERIES_JOIN_KEY,
    LONG,
    SERIES_KEY,
    SERIES_TYPES,
    STRING,
    TIMESTAMP,
    TableSpec,
)
from barledger.sources.store import Store
from barledger.streaming.runner import start_upsert_stream

LATE_AFTER_SECONDS = 3600
SESSION_GAP_SECONDS = 1800
OUTAGE_MIN_ATTEMPTS = 5

FEED_QUALITY = TableSpec(
    "feed_quality",
    key=["window_start", "provider"],
    types=dict(
        provider=STRING,
        window_start=TIMESTAMP,
        records=LONG,
        malformed=LONG,
        late=LONG,
        max_delay_seconds=LONG,
    ),
)
FEED_ACTIVITY = TableSpec(
    "feed_activity",
    key=[*SERIES_JOIN_KEY, "window_start"],
    types=dict(
        **SERIES_TYPES,
        window_start=TIMESTAMP,
        first_sent_at=TIMESTAMP,
        last_sent_at=TIMESTAMP,
        records=LONG,
        last_received_at=TIMESTAMP,
    ),
)
LOAD_MONITOR = TableSpec(
    "load_monitor",
    key=["window_start", "provider"],
    types=dict(
        provider=STRING,
        window_start=TIMESTAMP,
        attempts=LONG,
        failures=LONG,
        rows_landed=LONG,
        outage=BOOLEAN,
    ),
)

# Duplicates match on both columns. The timestamp is included so a watermark can expire the state.
_RECORD_KEY = ["record_id", "sent_at"]


def start_feed_quality(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count total, malformed and late records per provider in hourly windows of ``sent_at``."""
    hourly_df = (
        validate_records(feed)
        .withColumn("delay", seconds_between("sent_at", "received_at"))
        .selectExpr(*_RECORD_KEY, "provider", "delay", f"{MALFORMED} AS is_malformed")
        .dropDuplicates(_RECORD_KEY)
        .groupBy("provider", window("sent_at", "1 hour"))
        .agg(
            *sql(
                "count(*) AS records",
                "count_if(is_malformed) AS malformed",
                f"count_if(delay > {LATE_AFTER_SECONDS}) AS late",
                "max(delay) AS max_delay_seconds",
            )
        )
        .withColumn("window_start", col("window.start"))
    )
    return start_upsert_stream(hourly_df, store.table(FEED_QUALITY), every)


def start_feed_activity(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Aggregate each series' records into tumbling windows for ``sessionize_feed`` to merge.

    The window length equals the session gap, so a window's records always belong to one session.
    Unlike ``session_window``, this aggregates before the shuffle and needs no watermark.
    """
    activity_df = (
        feed.selectExpr(*_RECORD_KEY, *SERIES_KEY, "received_at")
        .dropDuplicates(_RECORD_KEY)
        .groupBy(*SERIES_KEY, window("sent_at", f"{SESSION_GAP_SECONDS} seconds"))
        .agg(
            *sql(
                "min(sent_at) AS first_sent_at",
                "max(sent_at) AS last_sent_at",
                "count(*) AS records",
                "max(received_at) AS last_received_at",
            )
        )
        .withColumn("window_start", col("window.start"))
    )
    return start_upsert_stream(activity_df, store.table(FEED_ACTIVITY), every)


def sessionize_feed(activity_df: DataFrame) -> DataFrame:
    """Merge activity windows into sessions. A series has at most 48 windows a day at any volume."""
    series_window = Window.partitionBy(SERIES_JOIN_KEY).orderBy("window_start")
    is_new_session = (
        seconds_between("quiet_since", "first_sent_at") > SESSION_GAP_SECONDS
    )
    return (
        activity_df.withColumn("quiet_since", lag("last_sent_at").over(series_window))
        .withColumn(
            "session", count_if(is_new_session).over(cumulative_frame(series_window))
        )
        .groupBy(*SERIES_KEY, "session")
        .agg(
            *sql(
                "min(first_sent_at) AS session_start",
                "max(last_sent_at) AS session_end",
                "sum(records) AS records",
                "max(last_received_at) AS last_received_at",
            )
        )
        .drop("session")
    )


def start_load_monitor(
    attempts: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Aggregate finished load attempts per provider in 30-minute sliding windows.

    A window with at least ``OUTAGE_MIN_ATTEMPTS`` attempts is an ``outage`` if half or more failed.
    """
    metrics_df = (
        attempts.filter("ended_at IS NOT NULL")
        .groupBy("provider", window("ended_at", "30 minutes", "10 minutes"))
        .agg(
            *sql(
                "count(*) AS attempts",
                "count_if(status = 'failed') AS failures",
                "sum(raw_count) AS rows_landed",
            )
        )
        .selectExpr(
            "*",
            "window.start AS window_start",
            f"attempts >= {OUTAGE_MIN_ATTEMPTS} AND 2 * failures >= attempts AS outage",
        )
    )
    return start_upsert_stream(metrics_df, store.table(LOAD_MONITOR), every)
