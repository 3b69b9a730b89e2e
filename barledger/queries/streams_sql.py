"""DuckDB SQL batch equivalents of the streaming jobs' final results, over the full input."""

from barledger.queries.audits_sql import RAW_WITH_PREVIOUS
from barledger.queries.common_sql import (
    ACTIVE_SERIES,
    BAR_KEY,
    OHLCV,
    ROW_HASH,
    SERIES_KEY,
    latest_indicators_sql,
    parse_records_sql,
    utc_date_sql,
)
from barledger.queries.loads_sql import CURATED_AFTER_DELIVERIES

_FEED_RECORDS = f"({parse_records_sql('(SELECT DISTINCT * FROM feed_rows)')})"
_LATEST_VALID_RECORDS = f"""(
    SELECT {BAR_KEY}, {OHLCV}, {ROW_HASH} AS row_hash, record_id, sent_at FROM {_FEED_RECORDS}
    WHERE verdict = 'ok' AND trading_date <= {utc_date_sql("sent_at")}
    QUALIFY row_number() OVER (PARTITION BY {BAR_KEY} ORDER BY sent_at DESC, record_id DESC) = 1)"""
_CHANGED_FIELDS = ", ".join(
    f"if({column} = previous.{column}, NULL, '{column}')"
    for column in OHLCV.split(", ")
)

STREAM_DELIVERY_LOAD = CURATED_AFTER_DELIVERIES

STREAM_FEED_UPSERT = f"""
SELECT p.*, CASE WHEN c.row_hash IS NULL THEN 'insert' WHEN c.row_hash != p.row_hash THEN 'revise'
    ELSE 'same' END AS action
FROM {_LATEST_VALID_RECORDS} p LEFT JOIN curated_bars c USING ({BAR_KEY})"""

STREAM_WATCHLIST_REPORT = f"""
WITH bars AS (
    SELECT {BAR_KEY}, coalesce(p.close, c.close) AS close
    FROM {_LATEST_VALID_RECORDS} p FULL JOIN curated_bars c USING ({BAR_KEY}))
SELECT * FROM ({latest_indicators_sql("bars")}) JOIN {ACTIVE_SERIES} USING ({SERIES_KEY})"""

STREAM_FEED_QUALITY = f"""
SELECT provider, to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start,
    count(*) AS records,
    count(*) FILTER (verdict IN ('bad_date', 'bad_number')) AS malformed,
    count(*) FILTER (epoch(received_at) - epoch(sent_at) > 3600) AS late,
    max(epoch(received_at) - epoch(sent_at))::BIGINT AS max_delay_seconds
FROM {_FEED_RECORDS} GROUP BY ALL"""

STREAM_FEED_SESSIONS = f"""
WITH paused AS (
    SELECT *, epoch(sent_at) - epoch(lag(sent_at) OVER (PARTITION BY {SERIES_KEY} ORDER BY sent_at)) AS pause
    FROM (SELECT DISTINCT * FROM feed_rows)),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY {SERIES_KEY} ORDER BY sent_at) AS burst
    FROM paused)
SELECT {SERIES_KEY}, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS records,
    max(received_at) AS last_received_at
FROM numbered GROUP BY {SERIES_KEY}, burst"""

STREAM_PROVIDER_MISMATCH = f"""
WITH quotes AS (FROM {_FEED_RECORDS} WHERE isfinite(close) AND close > 0)
SELECT a.record_id AS record_a, b.record_id AS record_b, provider_symbol, trading_date,
    a.provider AS provider_a, b.provider AS provider_b, a.close AS close_a, b.close AS close_b,
    greatest(a.close, b.close) / least(a.close, b.close) - 1 AS spread
FROM quotes a JOIN quotes b USING (provider_symbol, trading_date)
WHERE a.provider < b.provider AND abs(epoch(a.sent_at) - epoch(b.sent_at)) <= 10800
    AND spread > 0.001"""

STREAM_REVISION_ALERTS = f"""
SELECT raw_id, {BAR_KEY}, run_id, previous.run_id AS previous_run_id, previous.close AS old_close,
    close AS new_close, concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields
FROM {RAW_WITH_PREVIOUS} WHERE row_hash != previous.row_hash"""

STREAM_RUN_MONITOR = """
SELECT provider, to_timestamp((floor(epoch(ended_at) / 600) - back) * 600) AS window_start,
    count(*) AS attempts, count(*) FILTER (status = 'failed') AS failures,
    sum(raw_count)::BIGINT AS rows_landed, attempts >= 5 AND failures >= attempts / 2 AS outage
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM symbol_runs WHERE ended_at IS NOT NULL)
GROUP BY 1, 2"""
