"""Jobs that update the watchlist. Bars and watermarks are unchanged until the next load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barledger.operators import watchlist
from barledger.schemas import STRING, WATCHLIST_COMMANDS, TableSpec
from barledger.sources.parts import FULL, UPSERT
from barledger.sources.store import Store, TableWrite

REJECTED_COMMANDS = TableSpec(
    "rejected_commands",
    key=WATCHLIST_COMMANDS.key,
    types=dict(WATCHLIST_COMMANDS.types, reason=STRING),
)


def apply_commands(store: Store, commands: DataFrame) -> None:
    """Apply add and remove commands in the order issued, and quarantine the invalid ones."""
    quarantine_write = TableWrite(
        store.table(REJECTED_COMMANDS),
        UPSERT,
        watchlist.find_invalid_commands(commands),
    )
    store.commit(quarantine_write, _build_watchlist_write(store, commands))


def add_symbols(store: Store, requests: DataFrame) -> None:
    """Add or reactivate series. ``requests`` are commands that need no ``action`` column."""
    store.commit(
        _build_watchlist_write(store, requests.withColumn("action", lit("add")))
    )


def remove_symbols(store: Store, requests: DataFrame) -> None:
    """Soft-delete series, keeping their rows and history. Those not on the watchlist are ignored."""
    store.commit(
        _build_watchlist_write(store, requests.withColumn("action", lit("remove")))
    )


def seed_defaults(
    store: Store, default_symbols: DataFrame, clock: datetime, run_id: str | None = None
) -> None:
    """Seed default symbols for each provider that has no watchlist rows.

    The write is labelled with ``run_id`` so the load report can identify the series the run added.
    """
    seed_rows = watchlist.build_seed_rows(
        store.watchlist.read(), default_symbols, clock
    )
    if not seed_rows.isEmpty():
        store.watchlist.append(seed_rows, run_id)


def _build_watchlist_write(store: Store, commands: DataFrame) -> TableWrite:
    updates = watchlist.compute_watchlist_updates(store.watchlist.read(), commands)
    return TableWrite(store.watchlist, FULL, store.watchlist.overlaid_with(updates))
