"""Shared fragments of the DuckDB reference SQL that tests compare the Spark queries against.

They favour simplicity over scalability and share no code or constants with the Spark
operators.
"""

SERIES_KEY = "provider, provider_symbol"
BAR_KEY = f"{SERIES_KEY}, trading_date"
OHLCV = "open, high, low, close, volume"
SERIES_WINDOW = f"PARTITION BY {SERIES_KEY} ORDER BY trading_date"

_OHLCV_COLUMNS = OHLCV.split(", ")
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = (
    r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))"
)


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def utc_date_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def trailing_window_sql(window_size: int) -> str:
    return f"({SERIES_WINDOW} ROWS {window_size - 1} PRECEDING)"


FILE_NAME = f"replace(lower({trim_sql('provider_symbol')}), '.', '_') || '_d.csv'"


def parse_records_sql(relation: str) -> str:
    """Build SQL that parses ``trading_date`` and OHLCV from text and adds a validation ``verdict``."""
    numeric_casts = ", ".join(
        f"""CASE WHEN regexp_full_match({trim_sql(f"{column}_text")}, '{_NUMBER_PATTERN}')
            THEN TRY_CAST({trim_sql(f"{column}_text")} AS DOUBLE) END AS {column}"""
        for column in _OHLCV_COLUMNS
    )
    return f"""
    SELECT *, CASE
        WHEN trading_date IS NULL THEN 'bad_date'
        WHEN {" OR ".join(f"{column} IS NULL" for column in _OHLCV_COLUMNS)} THEN 'bad_number'
        WHEN {" OR ".join(f"isnan({column})" for column in _OHLCV_COLUMNS)} THEN 'nan'
        WHEN volume < 0 THEN 'negative_volume'
        WHEN high < low THEN 'high_below_low'
        WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
        ELSE 'ok' END AS verdict
    FROM (
        SELECT *, {numeric_casts}, CASE
            WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                AND date_text NOT LIKE '0000%'
            THEN TRY_CAST(date_text AS DATE) END AS trading_date
        FROM {relation})"""


ROW_HASH = """sha256(provider || '|' || provider_symbol || '|' || date_text || '|' || open_text
    || '|' || high_text || '|' || low_text || '|' || close_text || '|' || volume_text)"""

# Two CTEs: ``files`` (with validation results) and ``records`` (text records from valid files).
FILES_AND_RECORDS = r"""
decoded AS (
    SELECT *, coalesce(octet_length(content), 0) AS size_bytes,
        regexp_split_to_array(try(decode(content)), '\r?\n') AS lines
    FROM source_files),
files AS (
    SELECT * EXCLUDE (content), CASE
        WHEN size_bytes = 0 THEN 'no_payload'
        WHEN regexp_matches(content[1:300]::VARCHAR, '(?i)<html|<!doctype html') THEN 'html'
        WHEN lines IS NULL THEN 'bad_encoding'
        WHEN list_transform(string_split(lines[1], ','),
            lambda f: regexp_replace(f, '^"(.*)"$', '\1'))
            != ['Date', 'Open', 'High', 'Low', 'Close', 'Volume'] THEN 'bad_header'
        ELSE 'ok' END AS file_verdict
    FROM decoded),
records AS (
    SELECT file_id, line_no, line, f[1] AS date_text, f[2] AS open_text, f[3] AS high_text,
        f[4] AS low_text, f[5] AS close_text, f[6] AS volume_text
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)'),
            lambda x: if(x LIKE ',"%"', replace(x[3:-2], '""', '"'), x[2:])) AS f
        FROM (
            SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::BIGINT AS line_no
            FROM files WHERE file_verdict = 'ok')
        WHERE line_no > 1 AND line != ''))"""


def latest_files_sql(
    condition: str = "true", preferred: str = "file_id IS NOT NULL"
) -> str:
    return f"""
    SELECT provider, file_name, file_id, file_verdict, size_bytes FROM files WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY provider, file_name
        ORDER BY {preferred} DESC, landed_at DESC, file_id DESC) = 1"""


CACHED_FILES = latest_files_sql(
    "delivery_date < DATE '2024-06-28' AND file_verdict NOT IN ('no_payload', 'html')"
)


def returns_sql(relation: str = "curated_bars") -> str:
    return f"""
    SELECT *, lag(close) OVER ({SERIES_WINDOW}) AS prev_close,
        close / lag(close) OVER ({SERIES_WINDOW}) - 1 AS daily_return
    FROM {relation}"""


def sma_sql(window_size: int, newest_first: bool = False) -> str:
    """Build a moving average expression, summed in a fixed order for bitwise reproducibility."""
    closes = f"list(close) OVER {trailing_window_sql(window_size)}"
    return (
        f"list_avg(list_reverse({closes}))" if newest_first else f"list_avg({closes})"
    )


def indicators_sql(relation: str = "curated_bars", newest_first: bool = False) -> str:
    return f"""
    SELECT *, {sma_sql(20, newest_first)} AS sma_20, {sma_sql(50, newest_first)} AS sma_50,
        CASE WHEN count(daily_return) OVER w < 20 THEN NULL
            WHEN min(daily_return) OVER w = max(daily_return) OVER w THEN 0
            ELSE var_pop(daily_return) OVER w END AS var_20d
    FROM ({returns_sql(relation)}) WINDOW w AS {trailing_window_sql(20)}"""


def latest_indicators_sql(relation: str = "curated_bars") -> str:
    return f"""
    SELECT {SERIES_KEY}, trading_date AS latest_date, close AS latest_close, daily_return, sma_20, sma_50,
        var_20d
    FROM ({indicators_sql(relation, newest_first=True)})
    QUALIFY trading_date = max(trading_date) OVER (PARTITION BY {SERIES_KEY})"""


ACTIVE_SERIES = f"(SELECT {SERIES_KEY} FROM watchlist WHERE is_active)"
