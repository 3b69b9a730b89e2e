"""Keep current bars and the watchlist report up to date from pushed records.

Spark's state store holds the latest record for every bar, so the cost of a micro-batch depends on
its own size, and a duplicate, late or out-of-order record cannot overwrite a newer one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType

from barledger.functions.dates import utc_date
from barledger.operators.indicators import INDICATORS, latest_indicators
from barledger.operators.records import validate_records
from barledger.operators.report import filter_to_series
from barledger.operators.watchlist import get_active_series
from barledger.scaling.hot_keys import prefilter
from barledger.scaling.reach import get_series_start_dates, read_from_start_dates
from barledger.schemas import (
    BAR_KEY,
    BAR_TYPES,
    BAR_JOIN_KEY,
    SERIES_JOIN_KEY,
    DATE,
    DOUBLE,
    FEED_ROWS,
    LONG,
    MEASURE_TYPES,
    SERIES_KEY,
    SERIES_TYPES,
    STRING,
    TIMESTAMP,
    TableSpec,
)
from barledger.sources.scratch import cached, workspace
from barledger.sources.store import Store
from barledger.streaming.runner import start_foreach_batch

PUSHED_BARS = TableSpec(
    "pushed_bars",
    key=BAR_JOIN_KEY,
    types=dict(
        **BAR_TYPES, **MEASURE_TYPES, row_hash=STRING, record_id=LONG, sent_at=TIMESTAMP
    ),
)
INVALID_FEED_RECORDS = TableSpec(
    "invalid_pushes", key=FEED_ROWS.key, types=dict(FEED_ROWS.types, reason=STRING)
)

# Each series stores its indicators and the closes they were computed from. That is enough for
# incremental updates: bars are never deleted, so one that leaves the longest window cannot re-enter.
LIVE_REPORT = TableSpec(
    "live_report",
    key=SERIES_JOIN_KEY,
    types=dict(
        **SERIES_TYPES,
        latest_date=DATE,
        latest_close=DOUBLE,
        **dict.fromkeys(INDICATORS, DOUBLE),
        closes=MapType(DATE, DOUBLE),
    ),
)

_CLOSES_BY_DATE = "map_from_entries(collect_list(struct(trading_date, close)))"


def validate_feed_records(feed: DataFrame) -> DataFrame:
    """Run ``validate_records``, then flag bars sent before their trading date as ``future_date``."""
    is_future_dated = (col("verdict") == "ok") & (
        col("trading_date") > utc_date("sent_at")
    )
    verdict = when(is_future_dated, "future_date").otherwise(col("verdict"))
    return validate_records(feed).withColumn("verdict", verdict)


def get_latest_valid_records(feed: DataFrame, *value_columns: str) -> DataFrame:
    """Return the given columns of each bar's latest valid record, by ``(sent_at, record_id)``."""
    return (
        validate_feed_records(feed)
        .filter("verdict = 'ok'")
        .groupBy(BAR_JOIN_KEY)
        .agg(
            max_by(struct(*value_columns), struct("sent_at", "record_id")).alias(
                "newest"
            )
        )
        .selectExpr(*BAR_KEY, "newest.*")
    )


def start_bar_upserts(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each bar's latest valid record into ``pushed_bars``, and quarantine invalid records.

    Invalid records are deduplicated and written to ``invalid_pushes`` with their ``reason``. Each
    forms its own group in the bar aggregation, so the feed is read and parsed only once.
    """
    value_columns_sql = ", ".join(
        name for name in PUSHED_BARS.columns if name not in BAR_KEY
    )
    feed_columns_sql = ", ".join(FEED_ROWS.columns)
    routed_df = validate_feed_records(feed).selectExpr(
        *SERIES_KEY,
        "if(verdict = 'ok', trading_date, NULL) AS trading_date",
        "if(verdict = 'ok', NULL, record_id) AS invalid_id",
        f"if(verdict = 'ok', struct({value_columns_sql}), NULL) AS valid",
        f"if(verdict = 'ok', NULL, struct({feed_columns_sql}, verdict AS reason)) AS invalid",
        "struct(sent_at, record_id) AS recency",
    )
    latest_record = expr("max_by(struct(valid, invalid), recency) AS newest")
    bar_struct = struct(*BAR_KEY, "newest.valid.*").alias("bar")
    latest_df = (
        routed_df.groupBy(*BAR_KEY, "invalid_id")
        .agg(latest_record)
        .select(bar_struct, "newest.invalid")
    )

    def upsert_batch(batch_df: DataFrame, _label: str) -> None:
        # Write without labels, since the state advances only if a replayed batch is recomputed.
        with cached(batch_df) as cached_df:
            store.table(PUSHED_BARS).upsert(
                cached_df.filter("invalid IS NULL").select("bar.*")
            )
            store.table(INVALID_FEED_RECORDS).upsert(
                cached_df.dropna(subset="invalid").select("invalid.*")
            )

    return start_foreach_batch(latest_df, store, PUSHED_BARS.name, upsert_batch, every)


def pushed_bar_actions(store: Store) -> DataFrame:
    """Return each pushed bar with the ``action`` that a merge into the curated bars would take."""
    pushed_df = store.table(PUSHED_BARS).read()
    curated_df = read_from_start_dates(
        store.curated_bars, get_series_start_dates(pushed_df)
    )
    action_sql = """CASE
        WHEN held_hash IS NULL THEN 'insert'
        WHEN held_hash != row_hash THEN 'revise'
        ELSE 'same'
    END AS action"""
    joined_df = pushed_df.join(
        curated_df.selectExpr(*BAR_KEY, "row_hash AS held_hash"), BAR_JOIN_KEY, "left"
    )
    return joined_df.selectExpr(*PUSHED_BARS.columns, action_sql)


def start_live_report(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Initialise ``live_report`` from the curated bars, then recompute the series in each batch."""
    report_table = store.table(LIVE_REPORT)
    if not report_table.labels():
        report_table.replace(_build_report_rows(store.curated_bars.read()))

    def update_report(batch_df: DataFrame, _label: str) -> None:
        merged_closes_sql = "map_zip_with(pushed, nvl(closes, pushed), (day, new, old) -> nvl(new, old))"
        pushed_df = batch_df.groupBy(SERIES_JOIN_KEY).agg(
            expr(f"{_CLOSES_BY_DATE} AS pushed")
        )
        with workspace(store.spark, "live-report") as checkpoint:
            pushed_df = checkpoint(pushed_df, "pushed")
            stored_df = prefilter(report_table.read(), pushed_df, "provider_symbol")
            joined_df = pushed_df.join(
                stored_df.join(pushed_df, SERIES_JOIN_KEY, "left_semi"),
                SERIES_JOIN_KEY,
                "left",
            )
            bars_df = joined_df.selectExpr(
                *SERIES_KEY, f"explode({merged_closes_sql}) AS (trading_date, close)"
            )
            report_table.upsert(_build_report_rows(bars_df))

    closes_df = get_latest_valid_records(feed, "close")
    return start_foreach_batch(closes_df, store, LIVE_REPORT.name, update_report, every)


def live_report(store: Store) -> DataFrame:
    """Return the live report for the currently active series."""
    report_df = store.table(LIVE_REPORT).read().drop("closes")
    return filter_to_series(report_df, get_active_series(store.watchlist.read()))


def _build_report_rows(bars_df: DataFrame) -> DataFrame:
    return latest_indicators(bars_df, expr(f"{_CLOSES_BY_DATE} AS closes"))
