"""DuckDB SQL equivalents of the maintenance queries."""

from barledger.queries.common_sql import BAR_KEY, OHLCV, SERIES_KEY

STAGING_REBUILD = f"""
WITH last_runs AS (SELECT {SERIES_KEY}, max(run_id) AS run_id FROM raw_bars GROUP BY ALL),
rebuilt AS (
    FROM last_runs l WHERE NOT EXISTS (
        FROM staged_bars s
        WHERE s.provider = l.provider AND s.provider_symbol = l.provider_symbol
            AND s.run_id >= l.run_id))
SELECT * FROM staged_bars ANTI JOIN rebuilt USING ({SERIES_KEY})
UNION ALL
SELECT {BAR_KEY}, {OHLCV}, row_hash, run_id, TIMESTAMPTZ '2024-06-26 06:00:00+00', ingested_at, 1
FROM raw_bars JOIN rebuilt USING ({SERIES_KEY}, run_id)
QUALIFY min(least(open, high, low, close)) OVER (PARTITION BY {SERIES_KEY}) > 0"""

CURATED_MERGE = f"""
WITH touched AS (
    SELECT {BAR_KEY}, {OHLCV}, row_hash, ingested_at AS first_ingested_at,
        ingested_at AS last_ingested_at,
        run_id AS last_run_id, 0::BIGINT AS revision_count, false AS is_revised, 'insert' AS action
    FROM staged_bars ANTI JOIN curated_bars USING ({BAR_KEY})
    UNION ALL
    SELECT {BAR_KEY}, s.open, s.high, s.low, s.close, s.volume, s.row_hash, first_ingested_at,
        ingested_at,
        run_id, revision_count + 1, true, 'revise'
    FROM staged_bars s JOIN curated_bars c USING ({BAR_KEY}) WHERE s.row_hash != c.row_hash
    UNION ALL
    SELECT c.* REPLACE (ingested_at AS last_ingested_at, run_id AS last_run_id), 'same'
    FROM curated_bars c JOIN staged_bars s USING ({BAR_KEY}, row_hash) WHERE last_run_id != run_id)
SELECT * FROM touched UNION ALL SELECT *, 'keep' FROM curated_bars ANTI JOIN touched USING ({BAR_KEY})"""

BUCKETED_MERGE = f"""
SELECT {SERIES_KEY}, trading_date AS latest_date, close AS latest_close, volume AS latest_volume,
    last_ingested_at, last_run_id
FROM ({CURATED_MERGE}) QUALIFY trading_date = max(trading_date) OVER (PARTITION BY {SERIES_KEY})"""

CURATED_REBUILD = f"""
WITH admitted AS (
    FROM raw_bars QUALIFY min(least(open, high, low, close)) OVER (PARTITION BY run_id, {SERIES_KEY}) > 0),
compared AS (
    SELECT *, row_hash != lag(row_hash) OVER (PARTITION BY {BAR_KEY} ORDER BY run_id) AS changed
    FROM admitted)
SELECT {BAR_KEY}, {OHLCV}, row_hash, first(ingested_at) OVER w AS first_ingested_at,
    ingested_at AS last_ingested_at, run_id AS last_run_id,
    count(*) FILTER (changed) OVER w AS revision_count, revision_count > 0 AS is_revised
FROM compared WINDOW w AS (PARTITION BY {BAR_KEY} ORDER BY run_id)
QUALIFY lead(run_id) OVER w IS NULL"""

RUN_ROLLBACK = f"""
WITH admitted AS (
    FROM raw_bars QUALIFY min(least(open, high, low, close)) OVER (PARTITION BY run_id, {SERIES_KEY}) > 0),
history AS (
    SELECT a.*, run_id LIKE '20240624T22%' AS bad
    FROM admitted a JOIN curated_bars USING ({BAR_KEY}) WHERE run_id <= last_run_id),
changed AS (
    SELECT {BAR_KEY}, first_ingested_at, last_ingested_at, last_run_id, first_bad
    FROM curated_bars
    LEFT JOIN (SELECT {BAR_KEY}, min(run_id) AS first_bad FROM history WHERE bad GROUP BY ALL)
        USING ({BAR_KEY})
    WHERE first_bad IS NOT NULL OR last_run_id LIKE '20240624T22%'),
good AS (
    SELECT *, row_hash != lag(row_hash) OVER (PARTITION BY {BAR_KEY} ORDER BY run_id) AS revises
    FROM history WHERE NOT bad),
remaining AS (
    SELECT * FROM curated_bars ANTI JOIN changed USING ({BAR_KEY})
    UNION ALL
    SELECT {BAR_KEY}, {OHLCV}, row_hash,
        if(first_bad < first(run_id) OVER w, first(ingested_at) OVER w, first_ingested_at),
        if(run_id = last_run_id, last_ingested_at, ingested_at), run_id,
        count(*) FILTER (revises) OVER w AS revisions, revisions > 0
    FROM good JOIN changed USING ({BAR_KEY}) WINDOW w AS (PARTITION BY {BAR_KEY} ORDER BY run_id)
    QUALIFY lead(run_id) OVER w IS NULL),
losers AS (SELECT DISTINCT {SERIES_KEY}, true AS lost FROM curated_bars ANTI JOIN remaining USING ({BAR_KEY})),
marks AS (
    SELECT {SERIES_KEY}, if(lost OR last_run_id LIKE '20240624T22%', latest, last_success_date) AS mark
    FROM watermarks LEFT JOIN losers USING ({SERIES_KEY})
    LEFT JOIN (SELECT {SERIES_KEY}, max(trading_date) AS latest FROM remaining GROUP BY ALL) USING ({SERIES_KEY}))
SELECT r.*, s.run_id AS staged_run_id, mark AS last_success_date
FROM remaining r
LEFT JOIN (FROM staged_bars WHERE run_id NOT LIKE '20240624T22%') s USING ({BAR_KEY})
LEFT JOIN marks USING ({SERIES_KEY})"""

RAW_RETENTION = f"""
WITH gated AS (
    SELECT *, min(least(open, high, low, close)) OVER (PARTITION BY run_id, {SERIES_KEY}) <= 0 AS refused
    FROM raw_bars)
SELECT * EXCLUDE (refused) FROM gated WINDOW w AS (PARTITION BY {BAR_KEY}, refused ORDER BY run_id)
QUALIFY refused OR ingested_at >= TIMESTAMPTZ '2024-06-12 06:00:00+00'
    OR row_hash IS DISTINCT FROM lag(row_hash) OVER w OR lead(run_id) OVER w IS NULL"""

MERGE_PREVIEW = f"""
SELECT run_id, {SERIES_KEY}, count(*) AS stg_count, count(*) FILTER (c.row_hash IS NULL) AS ins,
    count(*) FILTER (c.row_hash != s.row_hash) AS upd,
    count(*) FILTER (c.row_hash = s.row_hash AND last_run_id != run_id) AS same,
    count(*) FILTER (c.row_hash = s.row_hash AND last_run_id = run_id) AS done,
    min(trading_date) FILTER (c.row_hash IS DISTINCT FROM s.row_hash) AS first_change
FROM staged_bars s LEFT JOIN curated_bars c USING ({BAR_KEY}) GROUP BY run_id, {SERIES_KEY}"""

WATERMARK_REPAIR = f"""
SELECT {SERIES_KEY}, last_success_date AS old_date, coalesce(latest, DATE '1900-01-01') AS new_date,
    CASE WHEN old_date IS NULL THEN 'missing' WHEN old_date < new_date THEN 'behind'
        ELSE 'ahead' END
        AS finding,
    if(latest IS NULL, 'failed', 'success') AS status, new_date - 10 AS next_date_from
FROM (SELECT {SERIES_KEY}, max(trading_date) AS latest FROM curated_bars GROUP BY ALL)
FULL JOIN watermarks USING ({SERIES_KEY}) WHERE old_date IS DISTINCT FROM new_date"""


def _run_rollup_sql(runs_relation: str) -> str:
    return f"""
    WITH tallied AS (
        SELECT run_id, r.started_at, symbols_total, max(a.ended_at) AS last_end,
            count(*) FILTER (a.status = 'success') AS good,
                count(*) FILTER (a.status = 'failed') AS bad,
            greatest(symbols_total - good - bad, 0) AS pending
        FROM {runs_relation} r LEFT JOIN symbol_runs a USING (run_id)
        GROUP BY run_id, r.started_at, symbols_total)
    SELECT run_id, started_at, if(pending = 0, coalesce(last_end, started_at), NULL) AS ended_at,
        CASE WHEN pending = 0 AND bad = 0 THEN 'success' WHEN pending = 0 AND good = 0 THEN 'failed'
            ELSE 'partial' END AS status,
        symbols_total, good AS symbols_success, bad AS symbols_failed, pending
    FROM tallied"""


RUN_LOG_CLOSE = _run_rollup_sql("(FROM runs WHERE ended_at IS NULL)")

RUN_ROLLUP = _run_rollup_sql("runs")
