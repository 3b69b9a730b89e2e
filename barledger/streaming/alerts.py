"""Streaming jobs that append an alert, exactly once, when new rows conflict with earlier ones.

State is kept in store tables rather than Spark's state store. It never expires, and a hot bar or
symbol can be distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barledger.audits.mismatches import (
    QUOTE_TYPES,
    find_mismatches,
    build_sent_at_filter,
    get_valid_quotes,
)
from barledger.audits.revisions import IS_REVISION, build_revision_alerts, with_previous
from barledger.functions.frames import stack
from barledger.scaling.reach import get_series_start_dates, read_from_start_dates
from barledger.schemas import (
    BAR_TYPES,
    BAR_JOIN_KEY,
    DATE,
    DOUBLE,
    LONG,
    MEASURE_TYPES,
    STRING,
    TRADING_MONTH,
    TableSpec,
)
from barledger.sources.scratch import cached, workspace
from barledger.sources.store import Store
from barledger.streaming.runner import start_foreach_batch

LAST_SEEN_ROWS = TableSpec(
    "last_seen_rows",
    key=BAR_JOIN_KEY,
    types=dict(**BAR_TYPES, **MEASURE_TYPES, run_id=STRING, row_hash=STRING),
    period=TRADING_MONTH,
)
REVISION_ALERTS = TableSpec(
    "revision_alerts",
    key=["raw_id"],
    types=dict(
        raw_id=LONG,
        **BAR_TYPES,
        run_id=STRING,
        previous_run_id=STRING,
        old_close=DOUBLE,
        new_close=DOUBLE,
        changed_fields=STRING,
    ),
)
PUSHED_QUOTES = TableSpec("pushed_quotes", key=["record_id"], types=QUOTE_TYPES)
PROVIDER_MISMATCHES = TableSpec(
    "provider_mismatches",
    key=["record_a", "record_b"],
    types=dict(
        record_a=LONG,
        record_b=LONG,
        provider_symbol=STRING,
        trading_date=DATE,
        provider_a=STRING,
        provider_b=STRING,
        close_a=DOUBLE,
        close_b=DOUBLE,
        spread=DOUBLE,
    ),
)


def start_revision_alerts(
    raw: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Alert on each raw row that revises a previously seen bar. Runs must arrive in order."""
    last_seen_table = store.table(LAST_SEEN_ROWS)

    def detect_revisions(batch_df: DataFrame, label: str) -> None:
        # Superseded rows are safe to include: they precede the current ones in run order.
        previous_df = read_from_start_dates(
            last_seen_table, get_series_start_dates(batch_df), resolved=False
        )
        compared_df = with_previous(
            stack(batch_df, previous_df), measure=batch_df
        ).filter("raw_id IS NOT NULL")
        with cached(compared_df.filter(f"is_last OR {IS_REVISION}")) as updates_df:
            # Write alerts first: a batch retried between the two writes must still see the old rows.
            store.table(REVISION_ALERTS).append(
                build_revision_alerts(updates_df), label
            )
            last_seen_table.upsert(updates_df.filter("is_last"), label)

    stream_df = raw.selectExpr("raw_id", *LAST_SEEN_ROWS.columns)
    return start_foreach_batch(
        stream_df, store, REVISION_ALERTS.name, detect_revisions, every
    )


def start_mismatch_alerts(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Alert on each pair of records where providers disagree on the close for a symbol and day."""
    quotes_table = store.table(PUSHED_QUOTES)

    def detect_mismatches(batch_df: DataFrame, label: str) -> None:
        sent_at_filter = build_sent_at_filter(batch_df)
        unseen_df = batch_df.join(
            quotes_table.read().filter(sent_at_filter), "record_id", "left_anti"
        ).distinct()
        appended_df = quotes_table.append(unseen_df, label)
        with workspace(store.spark, "mismatches") as checkpoint:
            mismatches_df = find_mismatches(
                appended_df, quotes_table.read().filter(sent_at_filter), checkpoint
            )
            store.table(PROVIDER_MISMATCHES).append(mismatches_df, label)

    return start_foreach_batch(
        get_valid_quotes(feed),
        store,
        PROVIDER_MISMATCHES.name,
        detect_mismatches,
        every,
    )
