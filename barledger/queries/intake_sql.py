"""DuckDB reference SQL for the ingestion queries."""

from barledger.queries.common_sql import (
    ACTIVE_SERIES,
    CACHED_FILES,
    FILE_NAME,
    FILES_AND_RECORDS,
    BAR_KEY,
    OHLCV,
    ROW_HASH,
    SERIES_KEY,
    trim_sql,
    parse_records_sql,
)

MEASURES_WITHOUT_NAN = ", ".join(
    f"if(isnan({column}), NULL, {column}) AS {column}" for column in OHLCV.split(", ")
)

FETCH_PLAN = f"""
WITH {FILES_AND_RECORDS}
SELECT {SERIES_KEY}, file_name,
    'https://' || provider || '.example/?s=' || lower({trim_sql("provider_symbol")}) || '&i=d'
        AS url,
    count(*) OVER (PARTITION BY provider, file_name) AS series_on_file,
    file_id AS cached_file_id, size_bytes AS cached_bytes,
    if(size_bytes > 100, 'reuse', 'fetch') AS action,
    coalesce(last_success_date - 10, DATE '1900-01-01') AS date_from, DATE '2024-06-28' AS date_to
FROM (SELECT *, {FILE_NAME} AS file_name FROM {ACTIVE_SERIES})
LEFT JOIN watermarks USING ({SERIES_KEY}) LEFT JOIN ({CACHED_FILES}) USING (provider, file_name)"""

FILE_VALIDATION = f"""
WITH {FILES_AND_RECORDS}
SELECT file_id, provider, file_name, size_bytes, file_verdict AS verdict,
    if(file_verdict = 'ok', coalesce(n, 0), NULL) AS record_count
FROM files LEFT JOIN (SELECT file_id, count(*) AS n FROM records GROUP BY ALL) USING (file_id)"""

LANDING_FOLDER_SCAN = f"""
WITH {FILES_AND_RECORDS}
SELECT file_id, line_no, provider, file_name, date_text, open_text, high_text, low_text, close_text,
    volume_text
FROM records JOIN files USING (file_id)"""

FILE_QUARANTINE = f"""
WITH {FILES_AND_RECORDS},
judged AS (
    SELECT file_id, line_no, line, CASE
        WHEN verdict IN ('ok', 'bad_price') AND line_no > min(line_no)
            FILTER (verdict IN ('ok', 'bad_price')) OVER (PARTITION BY file_id, trading_date)
        THEN 'repeated_date' ELSE verdict END AS reason
    FROM ({parse_records_sql("records")}))
SELECT file_id, line_no, provider, file_name, reason,
    if(reason IN ('bad_date', 'bad_number', 'bad_price'), 'fails_series', 'dropped') AS effect,
    line AS raw_line
FROM judged JOIN files USING (file_id) WHERE reason != 'ok'"""

FEED_TYPED_BARS = f"""
SELECT record_id, {BAR_KEY}, {MEASURES_WITHOUT_NAN}, {ROW_HASH} AS row_hash, verdict
FROM ({parse_records_sql("(SELECT DISTINCT * FROM feed_rows)")})"""

FEED_RAW_APPEND = f"""
WITH pushed AS (
    SELECT t.*, trading_date
        BETWEEN coalesce(last_success_date - 10, DATE '1900-01-01') AND DATE '2024-07-09' AS inside
    FROM ({parse_records_sql("(SELECT DISTINCT * FROM feed_rows)")}) t
    JOIN {ACTIVE_SERIES} USING ({SERIES_KEY}) LEFT JOIN watermarks USING ({SERIES_KEY}))
SELECT {BAR_KEY}, {OHLCV}, provider || '_download' AS source_url,
    TIMESTAMPTZ '2024-07-09 23:00:00+00' AS ingested_at, '20240709T230000Z_feed_dev' AS run_id,
    {ROW_HASH} AS row_hash
FROM pushed
ANTI JOIN (FROM pushed WHERE verdict = 'bad_date' OR verdict = 'bad_number' AND inside) USING ({SERIES_KEY})
WHERE inside AND verdict IN ('ok', 'bad_price')
QUALIFY record_id = min(record_id) OVER (PARTITION BY {BAR_KEY})"""
