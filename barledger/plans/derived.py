"""Jobs that maintain the store's derived tables: indicators, bar versions and quarantine tables."""

from pyspark.sql import DataFrame

from barledger.audits.revisions import bar_versions
from barledger.operators import indicators
from barledger.operators.payloads import validate_files
from barledger.operators.quarantine import find_invalid_file_records
from barledger.plans.curate import MERGE_ACTIONS
from barledger.schemas import (
    BAR_KEY,
    BAR_TYPES,
    BAR_JOIN_KEY,
    DOUBLE,
    LONG,
    MEASURE_TYPES,
    STRING,
    TIMESTAMP,
    TableSpec,
)
from barledger.sources.scratch import materialize
from barledger.sources.store import Store

INDICATORS = TableSpec(
    "indicators",
    key=BAR_JOIN_KEY,
    types=dict(BAR_TYPES, close=DOUBLE, **dict.fromkeys(indicators.INDICATORS, DOUBLE)),
)
BAR_VERSIONS = TableSpec(
    "bar_versions",
    key=[*BAR_JOIN_KEY, "version_no"],
    types=dict(
        **BAR_TYPES,
        version_no=LONG,
        **MEASURE_TYPES,
        row_hash=STRING,
        first_run_id=STRING,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        times_seen=LONG,
    ),
)
REFUSED_FILES = TableSpec(
    "refused_files",
    key=["file_id"],
    types=dict(
        file_id=LONG, provider=STRING, file_name=STRING, size_bytes=LONG, verdict=STRING
    ),
)
QUARANTINED_RECORDS = TableSpec(
    "quarantined_records",
    key=["file_id", "line_no"],
    types=dict(
        file_id=LONG,
        line_no=LONG,
        provider=STRING,
        file_name=STRING,
        reason=STRING,
        effect=STRING,
        raw_line=STRING,
    ),
)


def build_indicators(store: Store, label: str | None = None) -> DataFrame:
    """Rebuild the indicator table from all curated bars."""
    rows = indicators.tech_indicators(store.curated_bars.read())
    return store.table(INDICATORS).replace(rows, label)


def update_indicators(store: Store) -> DataFrame:
    """Incrementally update the indicator table from new loads and return the rows written.

    Each update uses the label of the latest curated write it processed. The table is fully rebuilt
    on the first update, or if curated was modified by anything other than a merge.
    """
    table = store.table(INDICATORS)
    curated_labels = store.curated_bars.labels()
    latest_label = curated_labels[-1] if curated_labels else None
    processed_labels = [label for label in table.labels() if label in curated_labels]
    if latest_label in processed_labels:
        return table.read().limit(0)
    pending_labels = (
        curated_labels[curated_labels.index(processed_labels[-1]) + 1 :]
        if processed_labels
        else []
    )
    actions_table = store.table(MERGE_ACTIONS)
    if not pending_labels or not set(pending_labels) <= set(actions_table.labels()):
        return build_indicators(store, latest_label)
    changed_keys = (
        actions_table.written(*pending_labels)
        .filter("close IS DISTINCT FROM old_close")
        .select(BAR_KEY)
    )
    rows = indicators.recompute_affected_indicators(
        store.curated_bars.read(), changed_keys
    )
    return table.upsert(rows, latest_label)


def refresh_indicators(store: Store) -> DataFrame:
    """Upsert and return only the indicator rows that merging the staged bars will change."""
    rows = indicators.recompute_staged_indicators(
        store.curated_bars.read(), store.staged_bars.read()
    )
    return store.table(INDICATORS).upsert(rows)


def build_bar_versions(store: Store) -> DataFrame:
    """Rebuild the version history of every bar from the raw layer."""
    return store.table(BAR_VERSIONS).replace(bar_versions(store.raw_bars.read()))


def screen_files(store: Store, files: DataFrame) -> DataFrame:
    """Validate files in a single scan, record the unreadable ones and return all results."""
    validated = materialize(validate_files(files), "file-verdicts")
    store.table(REFUSED_FILES).upsert(validated.filter("verdict != 'ok'"))
    return validated


def quarantine_records(store: Store, files: DataFrame) -> DataFrame:
    """Quarantine and return every invalid line in the readable files."""
    return store.table(QUARANTINED_RECORDS).upsert(find_invalid_file_records(files))
