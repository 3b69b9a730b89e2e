"""DuckDB SQL equivalents of the load queries."""

from barledger.queries.audits_sql import MISSED_CORRECTIONS
from barledger.queries.common_sql import (
    CACHED_FILES,
    FILE_NAME,
    FILES_AND_RECORDS,
    BAR_KEY,
    OHLCV,
    ROW_HASH,
    SERIES_KEY,
    latest_files_sql,
    parse_records_sql,
)
from barledger.queries.watchlists_sql import WATCHLIST_APPLY_COMMANDS

_DELIVERY_DAYS = ["2024-06-26", "2024-06-27", "2024-06-28"]
_NEWEST_FILES = latest_files_sql()
_COUNT_COLUMNS = "raw_count, stg_count, ins, upd, same"


def _initial_state_ctes(
    watchlist: str = "FROM watchlist", stored: str = "true", seeded: str = "true"
) -> str:
    """Build the ``series`` CTE and the initial state CTEs ``curated_0`` and ``marks_0``."""
    return f"""
    WITH {FILES_AND_RECORDS},
    listed AS ({watchlist}),
    series AS (
        SELECT {SERIES_KEY}, {FILE_NAME} AS file_name FROM (
            SELECT {SERIES_KEY} FROM listed WHERE is_active UNION ALL
            SELECT {SERIES_KEY} FROM default_symbols
            WHERE {seeded} AND provider NOT IN (SELECT provider FROM listed))),
    curated_0 AS (FROM curated_bars WHERE {stored}),
    marks_0 AS (FROM watermarks WHERE {stored})"""


def _file_load_ctes(
    n: int = 1,
    run_date: str = "2024-06-28",
    chosen: str = _NEWEST_FILES,
    start: str = "last_success_date - 10",
) -> str:
    """Build ``_load_ctes`` for a file load, matching each series to a ``chosen`` file by name."""
    plan_sql = f"{_load_windows_sql(n, run_date, start)} LEFT JOIN ({chosen}) USING (provider, file_name)"
    return _load_ctes(n, run_date, plan_sql, f"plan_{n} JOIN records USING (file_id)")


def _load_windows_sql(
    n: int, run_date: str, start: str = "last_success_date - 10"
) -> str:
    return f"""
    SELECT *, last_success_date AS old_mark, coalesce({start}, DATE '1900-01-01') AS date_from,
        DATE '{run_date}' AS date_to
    FROM series LEFT JOIN (SELECT {SERIES_KEY}, last_success_date FROM marks_{n - 1}) USING ({SERIES_KEY})"""


def _load_ctes(n: int, run_date: str, plan_sql: str, records_sql: str) -> str:
    """Build ``outcome_n``, ``merged_n``, ``curated_n`` and ``marks_n`` from run ``n - 1``."""
    run_id = f"'{run_date.replace('-', '')}T230000Z_eod_dev'"
    run_timestamp = f"TIMESTAMPTZ '{run_date} 23:00:00+00'"
    return f""",
    plan_{n} AS MATERIALIZED ({plan_sql}),
    read_{n} AS MATERIALIZED (
        SELECT *, trading_date BETWEEN date_from AND date_to AS inside FROM ({parse_records_sql(records_sql)})),
    kept_{n} AS MATERIALIZED (
        SELECT {BAR_KEY}, {OHLCV}, {ROW_HASH} AS row_hash, verdict FROM read_{n}
        WHERE inside AND verdict IN ('ok', 'bad_price')
        QUALIFY line_no = min(line_no) OVER (PARTITION BY {BAR_KEY})),
    judged_{n} AS MATERIALIZED (
        SELECT *, CASE
            WHEN file_id IS NULL THEN 'missing_file'
            WHEN file_verdict != 'ok' THEN file_verdict
            WHEN bad_date THEN 'bad_date'
            WHEN bad_number THEN 'bad_number'
            WHEN bad_price THEN 'bad_price'
            WHEN kept IS NULL THEN 'no_rows' END AS error
        FROM plan_{n}
        LEFT JOIN (
            SELECT {SERIES_KEY}, bool_or(verdict = 'bad_date') AS bad_date,
                bool_or(inside AND verdict = 'bad_number') AS bad_number
            FROM read_{n} GROUP BY ALL) USING ({SERIES_KEY})
        LEFT JOIN (
            SELECT {SERIES_KEY}, count(*) AS kept, bool_or(verdict = 'bad_price') AS bad_price
            FROM kept_{n} GROUP BY ALL) USING ({SERIES_KEY})),
    merged_{n} AS MATERIALIZED (
        SELECT k.* EXCLUDE (verdict),
            CASE WHEN c.row_hash IS NULL THEN 'insert' WHEN c.row_hash != k.row_hash THEN 'revise'
                ELSE 'same' END AS action,
            c.close AS old_close,
            if(action = 'insert', {run_timestamp}, c.first_ingested_at) AS first_ingested_at,
            {run_timestamp} AS last_ingested_at, {run_id} AS last_run_id,
            if(action = 'insert', 0, c.revision_count + (action = 'revise')::INT) AS revision_count,
            if(action = 'same', c.is_revised, action = 'revise') AS is_revised
        FROM kept_{n} k SEMI JOIN (FROM judged_{n} WHERE error IS NULL) USING ({SERIES_KEY})
        LEFT JOIN curated_{n - 1} c USING ({BAR_KEY})),
    curated_{n} AS MATERIALIZED (
        SELECT * FROM curated_{n - 1} ANTI JOIN merged_{n} USING ({BAR_KEY})
        UNION ALL BY NAME SELECT * EXCLUDE (action, old_close) FROM merged_{n}),
    outcome_{n} AS MATERIALIZED (
        SELECT {run_id} AS run_id, {SERIES_KEY}, if(error IS NULL, 'success', 'failed') AS status, error,
            file_id, date_from, date_to,
            if(error IS NULL OR error = 'bad_price', kept, 0) AS raw_count,
            if(error IS NULL, kept, 0) AS stg_count,
            coalesce(i, 0) AS ins, coalesce(u, 0) AS upd, coalesce(s, 0) AS same,
            if(error IS NULL, latest, coalesce(old_mark, DATE '1900-01-01')) AS last_success_date
        FROM judged_{n}
        LEFT JOIN (
            SELECT {SERIES_KEY}, count(*) FILTER (action = 'insert') AS i,
                count(*) FILTER (action = 'revise') AS u, count(*) FILTER (action = 'same') AS s
            FROM merged_{n} GROUP BY ALL) USING ({SERIES_KEY})
        LEFT JOIN (
            SELECT {SERIES_KEY}, max(trading_date) AS latest FROM curated_{n} GROUP BY ALL) USING ({SERIES_KEY})),
    marks_{n} AS MATERIALIZED (
        SELECT * FROM marks_{n - 1} ANTI JOIN outcome_{n} USING ({SERIES_KEY})
        UNION ALL SELECT {SERIES_KEY}, last_success_date, run_id, {run_timestamp}, status FROM outcome_{n})"""


_DELIVERY_LOAD_CTES = _initial_state_ctes() + "".join(
    _file_load_ctes(n, day, latest_files_sql(f"delivery_date = DATE '{day}'"))
    for n, day in enumerate(_DELIVERY_DAYS, 1)
)

_REUSED_FILES = f"FROM ({CACHED_FILES}) WHERE size_bytes > 100"
_REUSED_OR_FETCHED_FILES = f"""
{_REUSED_FILES} UNION ALL
FROM ({latest_files_sql("delivery_date = DATE '2024-06-28'")})
ANTI JOIN ({_REUSED_FILES}) USING (provider, file_name)"""

INCREMENTAL_LOAD = f"""{_initial_state_ctes()} {_file_load_ctes()}
SELECT {SERIES_KEY}, status, error, date_from, date_to, {_COUNT_COLUMNS} FROM outcome_1"""

INITIAL_BACKFILL = (
    f"{_initial_state_ctes(stored='false')} {_file_load_ctes()} SELECT * FROM curated_1"
)

CACHED_LOAD = f"""{_initial_state_ctes()} {_file_load_ctes(chosen=_REUSED_OR_FETCHED_FILES)}
SELECT {SERIES_KEY}, if(file_id IN (SELECT file_id {_REUSED_FILES}), 'reuse', 'fetch') AS source, file_id, status,
    error, {_COUNT_COLUMNS}, last_success_date
FROM outcome_1"""

CATCH_UP_LOAD = f"""{_DELIVERY_LOAD_CTES}
SELECT * EXCLUDE (file_id) FROM (FROM outcome_1 UNION ALL FROM outcome_2 UNION ALL
    FROM outcome_3)"""

CURATED_AFTER_DELIVERIES = f"{_DELIVERY_LOAD_CTES} SELECT * FROM curated_3"

LOAD_RESTART = f"{_initial_state_ctes()} {_file_load_ctes()} SELECT * FROM curated_1"

ONBOARD_NEW_SYMBOLS = f"""{_initial_state_ctes(watchlist=WATCHLIST_APPLY_COMMANDS)} {_file_load_ctes()}
SELECT m.*, coalesce(bars, 0) AS bar_count
FROM marks_1 m LEFT JOIN (SELECT {SERIES_KEY}, count(*) AS bars FROM curated_1 GROUP BY ALL) USING ({SERIES_KEY})"""

HISTORY_RESTATEMENT = f"""{_initial_state_ctes()} {_file_load_ctes(start="NULL")}
SELECT {BAR_KEY}, action, {OHLCV}, row_hash, old_close, revision_count
FROM merged_1 WHERE action != 'same'"""

_CORRECTED_SERIES = f"""
FROM watchlist
SEMI JOIN (FROM ({MISSED_CORRECTIONS}) WHERE kind IN ('added', 'changed')) USING ({SERIES_KEY})"""
TARGETED_RESTATEMENT = f"""{_initial_state_ctes(_CORRECTED_SERIES, seeded="false")} {_file_load_ctes(start="NULL")}
SELECT {SERIES_KEY}, status, error, {_COUNT_COLUMNS}, last_success_date FROM outcome_1"""

_FAILED_SERIES = f"FROM watchlist SEMI JOIN (FROM watermarks WHERE status = 'failed') USING ({SERIES_KEY})"
RETRY_FAILED_SERIES = f"""
{_initial_state_ctes(_FAILED_SERIES, seeded="false")} {_file_load_ctes(chosen=latest_files_sql(preferred="file_verdict = 'ok'"))}
SELECT {SERIES_KEY}, file_id, status, error, {_COUNT_COLUMNS}, last_success_date FROM outcome_1"""

# Treat each series' feed records as a valid file, ordered newest first for deduplication.
_FEED_SERIES = f"FROM watchlist SEMI JOIN feed_rows USING ({SERIES_KEY})"
_FEED_PLAN = f"SELECT *, 0 AS file_id, 'ok' AS file_verdict FROM ({_load_windows_sql(1, '2024-07-09')})"
_FEED_RECORDS = f"""plan_1 JOIN (
    SELECT DISTINCT *, rank() OVER (ORDER BY sent_at DESC, record_id DESC) AS line_no
    FROM feed_rows) USING ({SERIES_KEY})"""
FEED_LOAD = f"""
{_initial_state_ctes(_FEED_SERIES, seeded="false")} {_load_ctes(1, "2024-07-09", _FEED_PLAN, _FEED_RECORDS)}
SELECT {SERIES_KEY}, status, error, {_COUNT_COLUMNS}, last_success_date FROM outcome_1"""

RESUME_INTERRUPTED_RUN = f"""
WITH unfinished AS (
    SELECT run_id, {SERIES_KEY} FROM symbol_runs
    QUALIFY ended_at IS NULL AND run_id = max(run_id) OVER (PARTITION BY {SERIES_KEY})),
counted AS (
    SELECT run_id, {SERIES_KEY}, count(r.raw_id) AS raw_count,
        CASE WHEN count(r.raw_id) = 0 THEN 'no_rows'
            WHEN min(least(r.open, r.high, r.low, r.close)) <= 0 THEN 'bad_price' END AS error,
        count(r.raw_id) FILTER (c.row_hash IS NULL) AS i,
        count(*) FILTER (c.row_hash != r.row_hash) AS u,
        count(*) FILTER (c.row_hash = r.row_hash AND c.last_run_id != run_id) AS s,
        max(trading_date) AS landed_until
    FROM unfinished LEFT JOIN raw_bars r USING (run_id, {SERIES_KEY}) LEFT JOIN curated_bars c USING ({BAR_KEY})
    GROUP BY run_id, {SERIES_KEY})
SELECT run_id, {SERIES_KEY}, if(error IS NULL, 'success', 'failed') AS status, error, raw_count,
    if(error IS NULL, raw_count, 0) AS stg_count, if(error IS NULL, i, 0) AS ins,
    if(error IS NULL, u, 0) AS upd, if(error IS NULL, s, 0) AS same,
    if(error IS NULL, greatest(landed_until, held_until),
        coalesce(w.last_success_date, DATE '1900-01-01')) AS last_success_date
FROM counted LEFT JOIN watermarks w USING ({SERIES_KEY})
LEFT JOIN (SELECT {SERIES_KEY}, max(trading_date) AS held_until FROM curated_bars GROUP BY ALL)
    USING ({SERIES_KEY})"""

LOAD_RUN_REPORT = f"""{_initial_state_ctes()}{_file_load_ctes()},
fields AS (
    SELECT {SERIES_KEY}, line_no, verdict AS error, unnest(range(6)) AS place,
        unnest(['Date', 'Open', 'High', 'Low', 'Close', 'Volume']) AS field_name,
        unnest([date_text, open_text, high_text, low_text, close_text, volume_text]) AS detail,
        unnest([if(trading_date IS NULL, NULL, 1), {OHLCV}]) AS number
    FROM (
        FROM read_1 WHERE verdict = 'bad_date' OR inside
        QUALIFY verdict != 'bad_price' OR line_no
            = min(line_no) FILTER (verdict IN ('ok', 'bad_price')) OVER (PARTITION BY {BAR_KEY}))),
causes AS (
    SELECT {SERIES_KEY}, error, line_no, field_name, detail FROM fields
    WHERE if(error = 'bad_price', number <= 0, number IS NULL)
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY}, error ORDER BY line_no, place) = 1
    UNION ALL
    SELECT {SERIES_KEY}, 'bad_header', 1, NULL, lines[1]
    FROM plan_1 JOIN (SELECT file_id, lines FROM files) USING (file_id))
SELECT {SERIES_KEY}, provider NOT IN (SELECT provider FROM watchlist) AS seeded, status, error, file_id,
    line_no, field_name, detail, {_COUNT_COLUMNS},
    ((SELECT count(*) FROM curated_bars) + sum(ins) OVER (ORDER BY {SERIES_KEY}))::BIGINT AS curated_total
FROM outcome_1 LEFT JOIN causes USING ({SERIES_KEY}, error)"""
