"""DuckDB SQL equivalents of the view and report queries."""

from barledger.queries.common_sql import (
    ACTIVE_SERIES,
    BAR_KEY,
    SERIES_KEY,
    indicators_sql,
    trailing_window_sql,
    latest_indicators_sql,
    returns_sql,
)

LATEST_CLOSE = f"""
SELECT {SERIES_KEY}, trading_date AS latest_date, close AS latest_close, volume AS latest_volume,
    last_ingested_at, last_run_id
FROM curated_bars QUALIFY trading_date = max(trading_date) OVER (PARTITION BY {SERIES_KEY})"""

DAILY_RETURNS = (
    f"SELECT {BAR_KEY}, close, prev_close, daily_return FROM ({returns_sql()})"
)

RETURN_MOMENTS = f"""
SELECT {BAR_KEY}, count(daily_return) OVER w AS "returns", avg(daily_return) OVER w AS mean_return,
    avg(daily_return ** 2) OVER w AS mean_square
FROM ({returns_sql()}) WINDOW w AS {trailing_window_sql(20)}"""

TECH_INDICATORS = f"SELECT {BAR_KEY}, close, daily_return, sma_20, sma_50, var_20d FROM ({indicators_sql()})"

WATCHLIST_REPORT = f"""
SELECT *, daily_return * 100 AS ret_pct, if(var_20d > 0, 100 * sqrt(var_20d), NULL) AS vol_pct
FROM ({latest_indicators_sql()}) JOIN {ACTIVE_SERIES} USING ({SERIES_KEY})"""

REPORT_AS_OF = f"""
WITH known AS (
    FROM raw_bars WHERE ingested_at <= TIMESTAMPTZ '2024-06-08 00:00:00+00'
    QUALIFY min(least(open, high, low, close)) OVER (PARTITION BY run_id, {SERIES_KEY}) > 0),
bars AS (FROM known QUALIFY run_id = max(run_id) OVER (PARTITION BY {BAR_KEY}))
SELECT r.* FROM ({latest_indicators_sql("bars")}) r JOIN watchlist USING ({SERIES_KEY})
WHERE added_at <= TIMESTAMPTZ '2024-06-08 00:00:00+00'
    AND coalesce(removed_at > TIMESTAMPTZ '2024-06-08 00:00:00+00', true)"""

INDICATOR_REFRESH = f"""
WITH bars AS (
    SELECT {BAR_KEY}, coalesce(s.close, c.close) AS close,
        s.close IS NOT NULL AND s.close IS DISTINCT FROM c.close AS changed
    FROM curated_bars c FULL JOIN staged_bars s USING ({BAR_KEY}))
SELECT {BAR_KEY}, close, daily_return, sma_20, sma_50, var_20d FROM ({indicators_sql("bars")})
QUALIFY bool_or(changed) OVER {trailing_window_sql(50)}"""

CURATED_EXPORT = """
SELECT provider, year(trading_date)::INT AS year, count(*) AS bars, min(trading_date) AS first_date,
    max(trading_date) AS last_date, true AS verified
FROM curated_bars GROUP BY ALL"""

_TABLES = (
    "raw_bars staged_bars curated_bars watermarks watchlist runs symbol_runs".split()
)
_CATALOG_OBJECTS = {
    "table": {name: name for name in _TABLES},
    "view": {
        "latest_close": f"({LATEST_CLOSE})",
        "daily_returns": f"({DAILY_RETURNS})",
        "tech_indicators": f"({TECH_INDICATORS})",
        "watchlist_report": f"({WATCHLIST_REPORT})",
    },
}
STORE_SQL_CATALOG = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS object_name, '{kind}' AS kind, 0::BIGINT AS rows_before,
        count(*) AS row_count,
        {"NULL::BIGINT" if name == "runs" else f"count(DISTINCT ({SERIES_KEY}))"} AS series_count
    FROM {relation}"""
    for kind, objects in _CATALOG_OBJECTS.items()
    for name, relation in objects.items()
)
