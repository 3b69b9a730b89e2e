"""DuckDB reference SQL for the audit queries with exact results."""

from barledger.queries.common_sql import (
    ACTIVE_SERIES,
    FILE_NAME,
    FILES_AND_RECORDS,
    BAR_KEY,
    OHLCV,
    ROW_HASH,
    SERIES_KEY,
    latest_files_sql,
    parse_records_sql,
    utc_date_sql,
)
from barledger.queries.intake_sql import MEASURES_WITHOUT_NAN

RAW_WITH_PREVIOUS = f"""(
    SELECT *, lag(raw_bars) OVER (PARTITION BY {BAR_KEY} ORDER BY run_id) AS previous FROM raw_bars)"""


def _violations_sql(name: str, key: str, rows: str | None = None, **rules: str) -> str:
    rows = rows or name
    required_columns = "COLUMNS(lambda c: c NOT IN ('notes', 'removed_at', 'ended_at', 'error_message'))"
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    count_exprs = {
        "not_null": f"count(*) - (SELECT count(*) FROM {rows} WHERE {required_columns} IS NOT NULL)",
        "unique_key": f"count(*) FILTER ({key_not_null}) - count(DISTINCT ({key})) FILTER ({key_not_null})",
        **{
            rule: f"count(*) FILTER ({violation_condition})"
            for rule, violation_condition in rules.items()
        },
    }
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, '{rule}' AS rule, count(*) AS checked, {count_expr} AS violations
        FROM {rows}""" for rule, count_expr in count_exprs.items())


_BAR_RULES = {
    "positive_prices": "open <= 0 OR high <= 0 OR low <= 0 OR close <= 0",
    "high_low": "high < low",
    "volume": "volume < 0",
}
_LOG_STATUS = "status NOT IN ('success', 'failed', 'partial')"
_TYPED_FEED = f"""(
    SELECT record_id, {BAR_KEY}, {MEASURES_WITHOUT_NAN}, sent_at, received_at
    FROM ({parse_records_sql("feed_rows")}))"""

CONSTRAINT_AUDIT = " UNION ALL ".join(
    [
        _violations_sql("raw_bars", f"{BAR_KEY}, run_id", **_BAR_RULES),
        _violations_sql("staged_bars", BAR_KEY, **_BAR_RULES),
        _violations_sql(
            "curated_bars", BAR_KEY, **_BAR_RULES, revision_count="revision_count < 0"
        ),
        _violations_sql("feed_rows", BAR_KEY, _TYPED_FEED, **_BAR_RULES),
        _violations_sql(
            "watermarks", SERIES_KEY, status="status NOT IN ('success', 'failed')"
        ),
        _violations_sql("watchlist", SERIES_KEY),
        _violations_sql("runs", "run_id", status=_LOG_STATUS),
        _violations_sql("symbol_runs", f"run_id, {SERIES_KEY}", status=_LOG_STATUS),
    ]
)

LAYER_COUNTS = f"""
SELECT run_id, {SERIES_KEY}, status, raw_count AS logged_raw, coalesce(r, 0) AS raw_rows,
    stg_count AS logged_staged, coalesce(s, 0) AS staged_rows
FROM symbol_runs
FULL JOIN (SELECT run_id, {SERIES_KEY}, count(*) AS r FROM raw_bars GROUP BY ALL) USING (run_id, {SERIES_KEY})
FULL JOIN (SELECT run_id, {SERIES_KEY}, count(*) AS s FROM staged_bars GROUP BY ALL) USING (run_id, {SERIES_KEY})"""

LAYER_COUNT_RECONCILIATION = f"""
SELECT *, CASE WHEN status IS NULL THEN 'unlogged' WHEN raw_rows != logged_raw THEN 'raw_differs'
    WHEN staged_rows NOT IN (0, logged_staged) THEN 'staged_differs' END AS finding
FROM ({LAYER_COUNTS}) WHERE finding IS NOT NULL"""

LAYER_SAMPLES = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, run_id, {SERIES_KEY},
        (row_number() OVER (PARTITION BY run_id, {SERIES_KEY} ORDER BY trading_date))::INT AS sample_no,
        trading_date, open, close, volume, row_hash, {timestamp_column} AS raw_ingested_at,
            {count_expr} AS raw_row_count
    FROM {layer}_bars QUALIFY sample_no <= 2"""
    for layer, timestamp_column, count_expr in [
        ("raw", "ingested_at", "NULL::BIGINT"),
        ("staged", "raw_max_ingested_at", "raw_row_count"),
    ]
)

CURATED_RAW_RECONCILIATION = f"""
SELECT {BAR_KEY}, CASE WHEN row_hash IS NULL THEN 'unmerged' WHEN raw_hash IS NULL THEN 'no_raw'
        WHEN raw_hash != row_hash THEN 'other_hash'
        WHEN raw_changes != revision_count THEN 'other_count' END AS finding,
    raw_run_id, raw_hash, row_hash AS curated_hash, raw_changes, revision_count
FROM (
    SELECT {BAR_KEY}, max(run_id) AS raw_run_id, arg_max(row_hash, run_id) AS raw_hash,
        count(*) FILTER (row_hash != previous.row_hash) AS raw_changes
    FROM {RAW_WITH_PREVIOUS} GROUP BY ALL)
FULL JOIN curated_bars USING ({BAR_KEY}) WHERE finding IS NOT NULL"""

BAR_VERSION_HISTORY = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (row_hash IS DISTINCT FROM previous.row_hash)
        OVER (PARTITION BY {BAR_KEY} ORDER BY run_id) AS version_no
    FROM {RAW_WITH_PREVIOUS}),
versions AS (
    SELECT *, count(*) OVER (PARTITION BY {BAR_KEY}, version_no) AS times_seen FROM numbered
    QUALIFY run_id = min(run_id) OVER (PARTITION BY {BAR_KEY}, version_no))
SELECT {BAR_KEY}, version_no, {OHLCV}, row_hash, run_id AS first_run_id, ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY {BAR_KEY} ORDER BY version_no) AS valid_to, times_seen
FROM versions"""

REVISION_LAG_PROFILE = f"""
SELECT *, sum(revisions) OVER (PARTITION BY provider ORDER BY lag_days)
    / sum(revisions) OVER (PARTITION BY provider) AS covered_share
FROM (
    SELECT provider, ({utc_date_sql("ingested_at")} - trading_date)::INT AS lag_days,
        count(*) AS revisions,
        count(*) FILTER ([{OHLCV}]
            = [previous.open, previous.high, previous.low, previous.close, previous.volume])
                AS text_only,
        count(*) FILTER (close != previous.close) AS close_changes
    FROM {RAW_WITH_PREVIOUS} WHERE row_hash != previous.row_hash GROUP BY ALL)"""

MISSED_CORRECTIONS = f"""
WITH {FILES_AND_RECORDS},
compared AS (
    SELECT {SERIES_KEY}, file_id, last_success_date - 10 AS seen_from
    FROM (SELECT *, {FILE_NAME} AS file_name FROM watermarks)
    JOIN ({latest_files_sql()}) USING (provider, file_name) WHERE file_verdict = 'ok'),
sent AS (
    SELECT {BAR_KEY}, [{OHLCV}] AS measures, close, {ROW_HASH} AS row_hash
    FROM ({parse_records_sql("compared JOIN records USING (file_id)")}) WHERE verdict IN ('ok', 'bad_price')
    QUALIFY line_no = min(line_no) OVER (PARTITION BY {BAR_KEY}))
SELECT {BAR_KEY}, CASE WHEN c.row_hash IS NULL THEN 'added' WHEN s.row_hash IS NULL THEN 'withdrawn'
        WHEN c.measures != s.measures THEN 'changed'
        WHEN c.row_hash != s.row_hash THEN 'respelled' END AS kind,
    c.close AS stored_close, s.close AS source_close, file_id
FROM sent s FULL JOIN (SELECT *, [{OHLCV}] AS measures FROM curated_bars) c USING ({BAR_KEY})
JOIN compared USING ({SERIES_KEY})
WHERE trading_date >= DATE '1900-01-01' AND trading_date < seen_from AND kind IS NOT NULL"""

DELIVERY_CHANGES = f"""
WITH {FILES_AND_RECORDS},
pairs AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY provider, file_name ORDER BY landed_at, file_id)
        AS previous_file_id, provider, file_name
    FROM files WHERE file_verdict = 'ok' QUALIFY previous_file_id IS NOT NULL),
entries AS (
    SELECT file_id, trading_date, [open_text, high_text, low_text, close_text, volume_text] AS texts
    FROM ({parse_records_sql("records")}) WHERE trading_date IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id, trading_date)),
compared AS (
    SELECT file_id, trading_date,
        CASE WHEN o.texts IS NULL THEN 'added' WHEN n.texts IS NULL THEN 'removed'
        WHEN o.texts IS DISTINCT FROM n.texts THEN 'changed' ELSE 'unchanged' END AS kind
    FROM entries n FULL JOIN (
        SELECT p.file_id, trading_date, texts
        FROM pairs p JOIN entries e ON e.file_id = previous_file_id
    ) o USING (file_id, trading_date))
SELECT file_id, previous_file_id, provider, file_name, count(*) FILTER (kind = 'added') AS added,
    count(*) FILTER (kind = 'removed') AS removed, count(*) FILTER (kind = 'changed') AS changed,
    count(*) FILTER (kind = 'unchanged') AS unchanged,
    min(trading_date) FILTER (kind != 'unchanged') AS earliest_change
FROM pairs LEFT JOIN compared USING (file_id) GROUP BY ALL"""

FEED_PRICE_JUMPS = f"""
SELECT DISTINCT record_id, f.provider, f.provider_symbol, f.trading_date, f.close,
    c.trading_date AS prior_date, c.close AS prior_close, f.close / c.close - 1 AS "move"
FROM ({parse_records_sql("feed_rows")}) f ASOF JOIN curated_bars c
    ON f.provider = c.provider AND f.provider_symbol = c.provider_symbol
    AND f.trading_date > c.trading_date
WHERE isfinite(f.close) AND f.close > 0 AND abs(f.close / c.close - 1) > 0.15"""

STALE_SERIES = f"""
WITH loads AS (
    SELECT {SERIES_KEY}, last_success_run_id,
        count(*) FILTER (status = 'failed' AND coalesce(run_id > last_success_run_id, true))
            AS failures
    FROM (
        SELECT *, max(run_id) FILTER (status = 'success')
            OVER (PARTITION BY {SERIES_KEY}) AS last_success_run_id
        FROM symbol_runs)
    GROUP BY ALL)
SELECT {SERIES_KEY}, latest_date, ((SELECT max(trading_date) FROM curated_bars) - latest_date)::INT
    AS days_behind,
    last_success_run_id, coalesce(failures, 0) AS failures_since,
    CASE WHEN latest_date IS NULL THEN 'never_loaded'
        WHEN latest_date < (SELECT max(trading_date) FROM curated_bars) - 10 THEN 'stale'
        WHEN failures > 0 THEN 'failing' ELSE 'current' END AS state
FROM {ACTIVE_SERIES} LEFT JOIN loads USING ({SERIES_KEY})
LEFT JOIN (SELECT {SERIES_KEY}, max(trading_date) AS latest_date FROM curated_bars GROUP BY ALL)
    USING ({SERIES_KEY})"""

FAILURE_STREAKS = f"""
WITH decided AS (
    SELECT *, count(*) FILTER (status = 'success') OVER w AS successes,
        lead(ended_at) OVER w AS next_end
    FROM symbol_runs WHERE status != 'partial' WINDOW w AS (PARTITION BY {SERIES_KEY} ORDER BY run_id)),
streaks AS (
    SELECT {SERIES_KEY}, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS failures,
        first(started_at ORDER BY run_id) AS started_at,
            last(error_message ORDER BY run_id) AS last_error,
        last(next_end ORDER BY run_id) AS recovered_at
    FROM decided WHERE status = 'failed' GROUP BY {SERIES_KEY}, successes)
SELECT *, (epoch(recovered_at) - epoch(started_at))::BIGINT AS seconds_to_recover FROM streaks"""

FAILURE_REASONS = """
SELECT provider, coalesce(trim(split_part(anonymous, ':', 1)), 'unknown') AS reason,
    count(*) AS failures, count(DISTINCT provider_symbol) AS series_count,
    min(started_at) AS first_seen_at, max(started_at) AS last_seen_at,
    count(*) / sum(count(*)) OVER (PARTITION BY provider) AS share
FROM (
    SELECT *, replace(' ' || error_message, ' ' || provider_symbol, ' <symbol>') AS anonymous
    FROM symbol_runs WHERE status = 'failed')
GROUP BY provider, reason"""

LOAD_HEALTH_ROLLUP = f"""
SELECT provider, run_date, count(*) AS attempts, count(DISTINCT series) AS series_count,
    count(*) FILTER (status = 'success') AS succeeded,
        count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'partial') AS unfinished, sum(raw_count)::BIGINT AS rows_landed,
    sum(ins)::BIGINT AS rows_inserted, sum(upd)::BIGINT AS rows_revised,
    list(seconds ORDER BY seconds NULLS LAST)[(50 * count(seconds) + 99) // 100] AS p50_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(95 * count(seconds) + 99) // 100] AS p95_seconds
FROM (
    SELECT *, ({SERIES_KEY}) AS series, {utc_date_sql("started_at")} AS run_date,
        (epoch(ended_at) - epoch(started_at))::BIGINT AS seconds
    FROM symbol_runs)
GROUP BY ROLLUP (provider, run_date)"""
