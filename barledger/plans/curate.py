"""Commit a merge: upsert the changed bars into curated and log the merge action for each bar."""

from pyspark.sql import DataFrame

from barledger.schemas import BAR_TYPES, BAR_JOIN_KEY, DOUBLE, STRING, TableSpec
from barledger.sources.parts import APPEND, UPSERT
from barledger.sources.scratch import cached
from barledger.sources.store import Store, TableWrite

# Merge audit log. Each merge is written and read back under the same label as its curated write.
MERGE_ACTIONS = TableSpec(
    "merge_actions",
    key=[*BAR_JOIN_KEY, "last_run_id"],
    types=dict(
        **BAR_TYPES, last_run_id=STRING, action=STRING, old_close=DOUBLE, close=DOUBLE
    ),
)


def commit_merge(
    store: Store, changes: DataFrame, label: str, *prior_writes: TableWrite
) -> DataFrame:
    """Commit ``prior_writes``, then the ``compute_merge_changes`` output. Return its actions."""
    actions_table = store.table(MERGE_ACTIONS)
    with cached(changes) as cached_changes:
        store.commit(
            *prior_writes,
            TableWrite(actions_table, APPEND, cached_changes, label),
            TableWrite(store.curated_bars, UPSERT, cached_changes, label),
        )
    return actions_table.written(label)
