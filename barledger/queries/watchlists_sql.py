"""DuckDB SQL equivalents of the watchlist queries."""

from barledger.queries.common_sql import ACTIVE_SERIES, SERIES_KEY


def apply_commands_sql(actions: str) -> str:
    """Build SQL for the watchlist after applying commands with the given actions in order."""
    return f"""
    WITH RECURSIVE commands AS (
        SELECT *, row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY issued_at, command_id) AS step
        FROM (SELECT DISTINCT * FROM watchlist_commands)
        WHERE action IN ({actions}) AND provider_symbol != ''),
    states AS (
        SELECT {SERIES_KEY}, is_active, added_at, removed_at, notes, 0::BIGINT AS step
        FROM watchlist FULL JOIN (SELECT DISTINCT {SERIES_KEY} FROM commands) USING ({SERIES_KEY})
        UNION ALL
        SELECT s.provider, s.provider_symbol, c.action = 'add',
            if(c.action = 'add', coalesce(s.added_at, c.issued_at), s.added_at),
            if(c.action = 'add', NULL, c.issued_at),
            if(c.action = 'add', coalesce(c.notes, s.notes), s.notes), c.step
        FROM states s JOIN commands c
            ON c.provider = s.provider AND c.provider_symbol = s.provider_symbol
            AND c.step = s.step + 1)
    SELECT * EXCLUDE (step) FROM states WHERE added_at IS NOT NULL
    QUALIFY step = max(step) OVER (PARTITION BY {SERIES_KEY})"""


ACTIVE_WATCHLIST = f"SELECT * FROM {ACTIVE_SERIES} ORDER BY {SERIES_KEY}"

WATCHLIST_ADD = apply_commands_sql("'add'")

WATCHLIST_REMOVE = apply_commands_sql("'remove'")

WATCHLIST_APPLY_COMMANDS = apply_commands_sql("'add', 'remove'")

WATCHLIST_DEFAULTS = f"""
SELECT * FROM watchlist
UNION ALL
SELECT {SERIES_KEY}, true, TIMESTAMPTZ '2024-06-28 23:00:00+00', NULL, 'seeded default symbol'
FROM default_symbols WHERE provider NOT IN (SELECT provider FROM watchlist)"""
