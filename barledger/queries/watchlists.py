"""Read and update the watchlist. Each update returns the full stored watchlist."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barledger.operators.watchlist import get_active_series
from barledger.plans import watchlist
from barledger.queries.snapshot import EOD_RUN, read_table, create_working_store
from barledger.schemas import DEFAULT_SYMBOLS, SERIES_KEY, WATCHLIST, WATCHLIST_COMMANDS


def active_watchlist(
    spark: SparkSession, data_dir: str, provider: str | None = None
) -> DataFrame:
    """Return the series that the next load will ingest, sorted by provider and symbol."""
    return get_active_series(read_table(spark, data_dir, WATCHLIST), provider).orderBy(
        *SERIES_KEY
    )


def watchlist_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the ``add`` commands to the watchlist.

    A reactivated symbol keeps its original ``added_at``, and keeps its existing notes unless
    new ones are provided.
    """
    store = create_working_store(spark, data_dir)
    commands = read_table(spark, data_dir, WATCHLIST_COMMANDS)
    watchlist.add_symbols(store, commands.filter("action = 'add'"))
    return store.watchlist.read()


def watchlist_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the ``remove`` commands to the watchlist.

    Rows are soft-deleted so that historical reports remain reproducible.
    """
    store = create_working_store(spark, data_dir)
    commands = read_table(spark, data_dir, WATCHLIST_COMMANDS)
    watchlist.remove_symbols(store, commands.filter("action = 'remove'"))
    return store.watchlist.read()


def watchlist_apply_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all commands as if run sequentially, and quarantine the invalid ones.

    Order matters: a removal before the first add is a no-op, while one after it takes effect.
    """
    store = create_working_store(spark, data_dir)
    watchlist.apply_commands(store, read_table(spark, data_dir, WATCHLIST_COMMANDS))
    return store.watchlist.read()


def watchlist_defaults(
    spark: SparkSession, data_dir: str, clock: datetime = EOD_RUN.clock
) -> DataFrame:
    """Seed default symbols for providers with no watchlist rows, so their first load is not empty.

    A provider whose symbols were all deliberately removed is not seeded again.
    """
    store = create_working_store(spark, data_dir)
    watchlist.seed_defaults(store, read_table(spark, data_dir, DEFAULT_SYMBOLS), clock)
    return store.watchlist.read()
