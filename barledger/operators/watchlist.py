"""Manage the list of series to load. Symbols are stored verbatim, and removal is a soft delete."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from barledger.functions.frames import sql
from barledger.schemas import SERIES_JOIN_KEY, SERIES_KEY

# Symbols used to seed a provider's watchlist unless others are given, and the notes for seed rows.
DEFAULT_SYMBOLS = ["AAPL.US", "GLD.US", "MSFT.US", "QQQ.US", "SLV.US", "SPY.US"]
DEFAULT_SYMBOL_NOTES = {"AAPL.US": "seed symbol"}
SEED_NOTE = "seeded default symbol"

_COMMAND_REJECTION_REASON = """CASE
    WHEN action IS NULL OR action NOT IN ('add', 'remove') THEN 'unknown_action'
    WHEN provider_symbol IS NULL OR provider_symbol = '' THEN 'no_symbol'
END"""


def get_active_series(watchlist: DataFrame, provider: str | None = None) -> DataFrame:
    """Return the keys of active series, optionally filtered by provider."""
    active = watchlist.filter("is_active").selectExpr(*SERIES_KEY)
    return active if provider is None else active.filter(col("provider") == provider)


def find_invalid_commands(commands: DataFrame) -> DataFrame:
    """Return the distinct invalid commands, each with its rejection ``reason``."""
    validated = commands.withColumn("reason", expr(_COMMAND_REJECTION_REASON))
    return validated.filter("reason IS NOT NULL").distinct()


def compute_watchlist_updates(watchlist: DataFrame, commands: DataFrame) -> DataFrame:
    """Return each affected series' updated row, as if valid commands ran in the order issued.

    The result depends only on the first add, the latest notes and the last command, so a single
    aggregation replaces replaying the command log, regardless of its length.
    """
    sort_key = "struct(issued_at, command_id)"
    sets_notes = "action = 'add' AND notes IS NOT NULL"
    return (
        commands.filter(f"{_COMMAND_REJECTION_REASON} IS NULL")
        .groupBy(SERIES_JOIN_KEY)
        .agg(
            *sql(
                "min(if(action = 'add', issued_at, NULL)) AS first_added_at",
                f"max_by(notes, if({sets_notes}, {sort_key}, NULL)) AS new_notes",
                f"max_by(action, {sort_key}) AS last_action",
                "max(issued_at) AS last_issued_at",
            )
        )
        .join(watchlist, SERIES_JOIN_KEY, "left")
        .filter("added_at IS NOT NULL OR first_added_at IS NOT NULL")
        .selectExpr(
            *SERIES_KEY,
            "last_action = 'add' AS is_active",
            "coalesce(added_at, first_added_at) AS added_at",
            "if(last_action = 'remove', last_issued_at, NULL) AS removed_at",
            "coalesce(new_notes, notes) AS notes",
        )
    )


def build_default_symbols(spark: SparkSession, provider: str) -> DataFrame:
    """Build a DataFrame of ``DEFAULT_SYMBOLS`` for one provider."""
    rows = [
        (provider, symbol, DEFAULT_SYMBOL_NOTES.get(symbol, SEED_NOTE))
        for symbol in DEFAULT_SYMBOLS
    ]
    return spark.createDataFrame(
        rows, "provider string, provider_symbol string, notes string"
    )


def build_seed_rows(
    watchlist: DataFrame, defaults: DataFrame, added_at: datetime
) -> DataFrame:
    """Build watchlist rows from the default symbols of providers with no existing rows."""
    seed_symbols = defaults.join(
        watchlist.select("provider").distinct(), "provider", "left_anti"
    )
    notes_columns = ["notes"] if "notes" in defaults.columns else []
    return seed_symbols.withColumns(
        {
            "is_active": lit(True),
            "added_at": lit(added_at),
            "removed_at": expr("timestamp(NULL)"),
            "notes": coalesce(*notes_columns, lit(SEED_NOTE)),
        }
    )
