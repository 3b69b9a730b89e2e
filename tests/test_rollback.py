"""Tests for run rollback: restored rows, unaffected rows and recovery from interruption."""

from datetime import date

import pytest

from barledger.operators.rollback import BadRuns
from barledger.plans.rollback import roll_back
from barledger.plans.run import Run
from barledger.queries.upkeep import run_rollback
from barledger.schemas import (
    CURATED_BARS,
    RAW_BARS,
    STAGED_BARS,
    STORE_TABLES,
    WATERMARKS,
)
from barledger.sources.store import Store
from tests.rows import after, nth_day, make_df, values

BAD = BadRuns(("r2",))
REPAIR_RUN = Run("repair", after(99))
FIRST_SEEN, LAST_SEEN = after(50), after(60)

# Each bar's close in runs r1 to r4, and the run that last merged it.
BAR_HISTORIES = [
    ({1: 10}, "r1"),  # unaffected by the bad run
    ({1: 10, 2: 99}, "r2"),  # revised by the bad run
    ({1: 10, 2: 99, 3: 10}, "r3"),  # revised by the bad run, then corrected by the next
    ({2: 99, 3: 11}, "r3"),  # first ingested by the bad run
    ({1: 10, 2: 99, 4: 12}, "r2"),  # re-ingested later, but not merged
    ({1: 10, 2: 99}, "r1"),  # ingested by the bad run, but not merged
    ({1: 10}, "r2"),  # the bad run's raw row is missing
    ({2: 99}, "r2"),  # ingested only by the bad run
]
EXPECTED_RESTORED_ROWS = [
    (nth_day(0), 7, FIRST_SEEN, LAST_SEEN, "r1", 5),
    (nth_day(1), 10, FIRST_SEEN, after(1), "r1", 0),
    (nth_day(2), 10, FIRST_SEEN, LAST_SEEN, "r3", 0),
    (nth_day(3), 11, after(3), LAST_SEEN, "r3", 0),
    (nth_day(4), 10, FIRST_SEEN, after(1), "r1", 0),
    (nth_day(5), 7, FIRST_SEEN, LAST_SEEN, "r1", 5),
    (nth_day(6), 10, FIRST_SEEN, after(1), "r1", 0),
]


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def make_raw_bar_row(run: int, close: float, **fields) -> dict:
    return dict(
        fields,
        run_id=f"r{run}",
        ingested_at=after(run),
        close=close,
        row_hash=str(close),
    )


@pytest.fixture
def spoiled(store) -> Store:
    """Return a store with ``BAR_HISTORIES`` and a second series loaded only by the bad run."""
    new_series = {"provider_symbol": "NEW.US"}
    curated_fields = dict(
        close=7,
        first_ingested_at=FIRST_SEEN,
        last_ingested_at=LAST_SEEN,
        revision_count=5,
    )
    raw_rows = [make_raw_bar_row(2, 99, **new_series)]
    curated_rows = [dict(new_series, last_run_id="r2")]
    for day, (closes, last_run_id) in enumerate(BAR_HISTORIES):
        raw_rows += [
            make_raw_bar_row(run, close, trading_date=nth_day(day))
            for run, close in closes.items()
        ]
        curated_rows.append(
            dict(curated_fields, trading_date=nth_day(day), last_run_id=last_run_id)
        )
    staged_rows = [
        dict(new_series, run_id="r2"),
        dict(trading_date=nth_day(4), run_id="r4"),
    ]
    watermark_rows = [
        dict(new_series, last_run_id="r2"),
        dict(last_success_date=nth_day(7), last_run_id="r3"),
    ]
    specs = RAW_BARS, CURATED_BARS, STAGED_BARS, WATERMARKS
    for spec, rows in zip(specs, [raw_rows, curated_rows, staged_rows, watermark_rows]):
        store.table(spec).replace(make_df(spec, rows))
    return store


def assert_rolled_back(store: Store) -> None:
    lineage_columns = [
        "first_ingested_at",
        "last_ingested_at",
        "last_run_id",
        "revision_count",
    ]
    assert (
        values(store.curated_bars.read(), "trading_date", "close", *lineage_columns)
        == EXPECTED_RESTORED_ROWS
    )
    assert values(store.staged_bars.read(), "run_id") == ["r4"]
    watermarks = values(
        store.watermarks.read(), "provider_symbol", "last_success_date", "last_run_id"
    )
    assert watermarks == [("AAA.US", nth_day(6), "repair")]


def get_write_labels_by_table(store: Store) -> dict[str, list[str]]:
    return {spec.name: store.table(spec).labels() for spec in STORE_TABLES}


def test_rollback_replays_good_runs_and_is_idempotent(spoiled):
    labels_before = get_write_labels_by_table(spoiled)
    roll_back(spoiled, BAD, REPAIR_RUN)
    assert_rolled_back(spoiled)
    labels_after = get_write_labels_by_table(spoiled)
    written_tables = [
        name for name in labels_after if labels_after[name] != labels_before[name]
    ]
    assert written_tables == ["staged_bars", "curated_bars", "watermarks"]

    roll_back(spoiled, BAD, Run("again", after(100)))
    assert get_write_labels_by_table(spoiled) == labels_after


def test_rollback_recovers_from_failure_after_each_write(spoiled):
    def fail_after_write(_table) -> None:
        raise SimulatedJobFailure

    for _ in range(3):
        restarted_store = Store(spoiled.spark, spoiled.root)
        restarted_store.after_write = fail_after_write
        with pytest.raises(SimulatedJobFailure):
            roll_back(restarted_store, BAD, REPAIR_RUN)
    assert_rolled_back(spoiled)


def test_rollback_preserves_bucketing(spoiled):
    spoiled.curated_bars.compact(buckets=2)
    roll_back(spoiled, BAD, REPAIR_RUN)
    assert_rolled_back(spoiled)
    assert spoiled.curated_bars.contents().buckets == 2


def test_rollback_rejects_targeting_no_runs_all_runs_or_itself(store):
    for invalid_kwargs in [{}, {"prefixes": ("",)}, {"prefixes": "2024"}]:
        with pytest.raises(ValueError):
            BadRuns(**invalid_kwargs)
    with pytest.raises(ValueError, match="itself"):
        roll_back(store, BadRuns(prefixes=("r",)), REPAIR_RUN)
