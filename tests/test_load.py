"""End-to-end load tests covering load windows, revisions, failures, restarts and repairs."""

from datetime import date

import pytest

from barledger.functions.dates import FLOOR_DATE
from barledger.operators.runlog import ATTEMPT_COUNTS
from barledger.plans import feed, load, maintenance
from barledger.plans.run import Run
from barledger.schemas import (
    FEED_ROWS,
    RUNS,
    SOURCE_FILES,
    STAGED_BARS,
    STORE_TABLES,
    WATCHLIST,
    WATERMARKS,
)
from barledger.sources.store import Store
from tests.compare import assert_same_table
from tests.rows import after, make_csv_bytes, make_df, values

CLOSES_A = {2: "10.5", 4: "10", 5: "10", 10: "10.5", 12: "10", 15: "10", 17: "11"}
# A change before the overlap window, one on its boundary, a format-only change and a deleted bar.
CLOSES_B = {2: "10.5", 4: "10.25", 5: "10.25", 10: "10.50", 15: "10", 17: "11"}


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def january(day: int) -> date:
    return date(2024, 1, day)


def make_deliveries_df(closes_by_day: dict[int, dict[int, str]]):
    rows = [
        {
            "delivery_date": january(day),
            "content": make_csv_bytes(
                *[f"{january(d)},10,11,9,{c},1000" for d, c in closes.items()]
            ),
        }
        for day, closes in closes_by_day.items()
    ]
    return make_df(SOURCE_FILES, rows)


def seed_watchlist(store: Store, *symbols: str) -> Store:
    store.watchlist.replace(
        make_df(WATCHLIST, [{"provider_symbol": symbol} for symbol in symbols])
    )
    return store


def get_write_labels(store: Store) -> list[list[str]]:
    return [store.table(spec).labels() for spec in STORE_TABLES]


def stop(_table) -> None:
    raise SimulatedCrash


def test_backfill_revision_and_rollback(store):
    files_df = make_deliveries_df({16: CLOSES_A, 17: CLOSES_B, 18: CLOSES_A})
    first, second, third = runs = load.catch_up(
        seed_watchlist(store, "AAA.US"), files_df
    )

    outcomes_df = load.get_run_outcomes(store, runs)
    assert values(outcomes_df, "date_from", *ATTEMPT_COUNTS, "last_success_date") == [
        (FLOOR_DATE, 6, 6, 6, 0, 0, january(15)),
        (january(5), 4, 4, 1, 2, 1, january(17)),
        (january(7), 4, 4, 0, 1, 3, january(17)),
    ]
    curated_df = store.curated_bars.read()
    columns = [
        "trading_date",
        "close",
        "revision_count",
        "first_ingested_at",
        "last_run_id",
    ]
    assert values(curated_df, *columns) == [
        (january(2), 10.5, 0, first.clock, first.run_id),
        (january(4), 10, 0, first.clock, first.run_id),
        (january(5), 10.25, 1, first.clock, second.run_id),
        (january(10), 10.5, 2, first.clock, third.run_id),
        (january(12), 10, 0, first.clock, third.run_id),
        (january(15), 10, 0, first.clock, third.run_id),
        (january(17), 11, 0, second.clock, third.run_id),
    ]
    assert len(set(values(store.raw_bars.read(), "raw_id"))) == 14
    assert values(store.runs.read(), "ended_at", "status") == [
        (r.clock, "success") for r in runs
    ]
    assert set(values(maintenance.preview_merge(store), "action")) == {"keep"}
    assert maintenance.merge_staging(store).isEmpty()

    repair_run = Run.of_delivery(january(19), job="repair")
    assert_same_table(maintenance.rebuild_curated(store, repair_run), curated_df)
    rolled_back_df = maintenance.rebuild_curated(
        store, repair_run, [second.run_id, third.run_id]
    )
    assert (
        values(rolled_back_df, "last_run_id", "revision_count")
        == [(first.run_id, 0)] * 6
    )
    assert values(store.watermarks.read(), "last_success_date") == [january(15)]
    assert store.staged_bars.read().isEmpty()


@pytest.mark.parametrize("by_name", [False, True])
def test_invalid_input_fails_only_the_affected_series(store, by_name):
    valid_line = "2024-01-15,10,11,9,10,1000"
    high_below_low = "2024-01-15,10,9,11,10,1000"
    # Maps each symbol to (synthetic payload, expected error, expected raw row count).
    cases = {
        "good": (
            make_csv_bytes(valid_line, "", '2024-1-16,"10",11,9,99,0,extra'),
            None,
            2,
        ),
        "dropped": (
            make_csv_bytes(
                high_below_low, valid_line, valid_line, "2024-01-16,1,1,1,1,-1"
            ),
            None,
            1,
        ),
        "old_typo": (
            make_csv_bytes("2023-01-02,N/A", valid_line, "2030-01-01,0,0,0,0,0"),
            None,
            1,
        ),
        "empty": (b"", "no_payload", 0),
        "page": (b"<html>", "html", 0),
        "bytes": (make_csv_bytes(valid_line) + b"\xff", "bad_encoding", 0),
        "notice": (b"No data", "bad_header", 0),
        "date": (
            make_csv_bytes("2024-01-15,1d,1,1,1,1", "1999-02-30,1,1,1,1,1"),
            "bad_date",
            0,
        ),
        "short": (make_csv_bytes(valid_line, "2024-01-16,10"), "bad_number", 0),
        "zero": (
            make_csv_bytes(valid_line, "2024-01-16,0,11,9,10,1000"),
            "bad_price",
            2,
        ),
        "stale": (make_csv_bytes("2023-01-02,1,1,1,1,1"), "no_rows", 0),
    }
    file_rows = [
        {"file_name": f"{symbol}_d.csv", "content": case[0]}
        for symbol, case in cases.items()
    ]
    existing_rows = [
        {"provider_symbol": symbol, "last_success_date": january(12)}
        for symbol in cases
    ]
    store.watermarks.replace(make_df(WATERMARKS, existing_rows))
    store.staged_bars.replace(make_df(STAGED_BARS, existing_rows))
    run = Run.of_delivery(january(16), symbols=(*cases, "new") if by_name else ())
    load.run_load(
        seed_watchlist(store, *cases, "new"), make_df(SOURCE_FILES, file_rows), run
    )

    expected = [
        (symbol, error, raw_count) for symbol, (_, error, raw_count) in cases.items()
    ]
    actual = values(
        store.symbol_runs.read(), "provider_symbol", "error_message", "raw_count"
    )
    assert actual == sorted([*expected, ("new", "missing_file", 0)])
    summary_columns = ["status", "symbols_total", "symbols_success", "symbols_failed"]
    assert values(store.runs.read(), *summary_columns) == [("partial", 12, 3, 9)]

    def get_symbols(table) -> set[str]:
        return set(values(table.read(), "provider_symbol"))

    assert get_symbols(store.curated_bars) == {"good", "dropped", "old_typo"}
    assert get_symbols(store.raw_bars) == {"good", "dropped", "old_typo", "zero"}
    assert get_symbols(store.staged_bars) == set(cases) - {"zero", "stale"}
    window_starts = dict(
        values(load.compute_load_windows(store, run), "provider_symbol", "date_from")
    )
    assert window_starts["good"] == january(6)
    assert window_starts["zero"] == january(2)
    assert window_starts["new"] == date(1899, 12, 22)


def test_run_restarted_after_every_write_matches_uninterrupted_run(spark, tmp_path):
    initial_store = seed_watchlist(
        Store(spark, str(tmp_path / "before")), "AAA.US", "GONE.US"
    )
    load.catch_up(initial_store, make_deliveries_df({16: CLOSES_A}))
    snapshot_paths = {spec.name: str(tmp_path / spec.name) for spec in STORE_TABLES}
    for spec in STORE_TABLES:
        initial_store.table(spec).read().write.parquet(snapshot_paths[spec.name])
    files_df = make_deliveries_df({17: CLOSES_B})
    run = Run.of_delivery(january(17))
    baseline_store = Store(spark, str(tmp_path / "undisturbed"), snapshot_paths)
    load.run_load(baseline_store, files_df, run)

    crash_count = 0
    while True:
        interrupted_store = Store(spark, str(tmp_path / "disturbed"), snapshot_paths)
        interrupted_store.after_write = stop
        try:
            load.run_load(interrupted_store, files_df, run)
            break
        except SimulatedCrash:
            crash_count += 1
            files_df = make_deliveries_df({17: CLOSES_B, 18: CLOSES_A})

    assert crash_count == 11
    for spec in STORE_TABLES:
        assert_same_table(
            interrupted_store.table(spec).read(), baseline_store.table(spec).read()
        )


def test_resume_completes_interrupted_run_without_source_files(store, left_behind):
    files_df = make_deliveries_df({16: CLOSES_A})
    run = Run.of_delivery(january(16))
    load.run_load(seed_watchlist(store, "AAA.US"), files_df, run, stop_after="raw")
    assert values(store.runs.read(), "status", "ended_at") == [("partial", None)]
    assert store.curated_bars.read().isEmpty()

    repair_run = Run.of_delivery(january(17), job="repair")
    load.resume_attempts(store, repair_run)
    assert not left_behind()
    maintenance.close_finished_runs(store)
    attempts_df = store.symbol_runs.read()
    assert values(attempts_df, "run_id", "status", "ins") == [
        (run.run_id, "success", 6)
    ]
    assert values(store.runs.read(), "status", "ended_at") == [
        ("success", repair_run.clock)
    ]
    assert values(store.watermarks.read(), "last_success_date") == [january(15)]
    with pytest.raises(load.LoadRejectedError, match="overtaken"):
        load.run_load(store, files_df, run)


def test_run_without_active_series_is_rejected_before_any_write(store):
    store.watchlist.replace(
        make_df(WATCHLIST, [{"is_active": False}, {"provider": "other"}])
    )
    labels_before = get_write_labels(store)
    with pytest.raises(load.EmptyRunError):
        load.run_load(
            store, make_deliveries_df({}), Run.of_delivery(january(16), provider="demo")
        )
    load.retry_failed(store, make_deliveries_df({}), Run.of_delivery(january(16)))
    assert get_write_labels(store) == labels_before


def test_runs_from_imported_log_are_not_rerun(store):
    closed_run = Run.of_delivery(january(16))
    open_run = Run.of_delivery(january(17))
    run_rows = [
        {"run_id": closed_run.run_id},
        {"run_id": open_run.run_id, "ended_at": None},
    ]
    store.runs.replace(make_df(RUNS, run_rows))
    labels_before = get_write_labels(seed_watchlist(store, "AAA.US"))
    load.run_load(store, make_deliveries_df({}), closed_run)
    with pytest.raises(load.LoadRejectedError, match="opened elsewhere"):
        load.run_load(store, make_deliveries_df({}), open_run)
    assert get_write_labels(store) == labels_before


def test_rejects_existing_run_id_with_different_scope(store):
    files_df = make_deliveries_df({16: CLOSES_A})
    run = Run.of_delivery(january(16))
    load.run_load(seed_watchlist(store, "AAA.US"), files_df, run, stop_after="raw")
    with pytest.raises(load.LoadRejectedError, match="another scope"):
        load.retry_failed(store, files_df, run)


@pytest.mark.parametrize("stop_after, error", [("raw", "overtaken"), ("curated", None)])
def test_restart_skips_only_series_reloaded_by_later_run(store, stop_after, error):
    files_df = make_deliveries_df({16: CLOSES_A})
    nightly_run = Run.of_delivery(january(16))
    reload_run = Run.of_delivery(january(17), symbols=("aaa.us",))
    load.run_load(
        seed_watchlist(store, "AAA.US", "aaa.us"),
        files_df,
        nightly_run,
        stop_after=stop_after,
    )
    load.run_load(store, make_deliveries_df({17: CLOSES_B}), reload_run)
    load.run_load(store, files_df, nightly_run)

    outcomes = values(
        load.get_run_outcomes(store, [nightly_run]), "provider_symbol", "error", "ins"
    )
    assert outcomes == [("AAA.US", None, 6), ("aaa.us", error, 0 if error else 6)]
    revised_df = store.curated_bars.read().filter("trading_date = DATE '2024-01-05'")
    assert values(revised_df, "provider_symbol", "close") == [
        ("AAA.US", 10),
        ("aaa.us", 10.25),
    ]
    last_runs = {("AAA.US", nightly_run.run_id), ("aaa.us", reload_run.run_id)}
    assert (
        set(values(store.staged_bars.read(), "provider_symbol", "run_id")) == last_runs
    )
    assert (
        set(values(store.watermarks.read(), "provider_symbol", "last_run_id"))
        == last_runs
    )


def test_retry_prefers_readable_file_and_writes_only_retried_series(store, left_behind):
    valid_csv = make_csv_bytes("2024-01-02,10,11,9,10,1000")
    payloads = [
        ("a", valid_csv),
        ("a", b"<html>"),
        ("b", b""),
        ("b", b"No data"),
        ("fine", valid_csv),
    ]
    file_rows = [
        {"file_name": f"{symbol}_d.csv", "content": content}
        for symbol, content in payloads
    ]
    failed_watermarks = [
        {"provider_symbol": symbol, "status": "failed"} for symbol in "abc"
    ]
    store.watermarks.replace(
        make_df(WATERMARKS, [*failed_watermarks, {"provider_symbol": "fine"}])
    )
    run = Run.of_delivery(january(16))
    load.retry_failed(
        seed_watchlist(store, *"abc", "fine"), make_df(SOURCE_FILES, file_rows), run
    )
    outcomes = values(
        load.get_run_outcomes(store, [run]), "provider_symbol", "file_id", "error"
    )
    assert outcomes == [
        ("a", 1, None),
        ("b", 4, "bad_header"),
        ("c", None, "missing_file"),
    ]
    assert values(store.watermarks.written(run.run_id), "provider_symbol") == list(
        "abc"
    )
    assert not left_behind()


def test_restatement_applies_correction_older_than_overlap_window(store, left_behind):
    files_df = make_deliveries_df({16: CLOSES_A, 17: CLOSES_B})
    load.catch_up(seed_watchlist(store, "AAA.US"), files_df.filter("file_id = 1"))
    load.restate_corrected(store, files_df, Run.of_delivery(january(17)))
    revised_df = store.curated_bars.read().filter("is_revised")
    assert values(revised_df, "trading_date") == [january(4), january(5), january(10)]
    assert not left_behind()


def test_feed_correction_supersedes_earlier_records(store, left_behind):
    updates = [(0, "10"), (120, "12"), (60, "11")]
    records = [
        {"sent_at": after(seconds), "close_text": close} for seconds, close in updates
    ]
    feed.load_feed(
        seed_watchlist(store, "AAA.US"), make_df(FEED_ROWS, records), Run.at(after(999))
    )
    assert values(store.curated_bars.read(), "close") == [12]
    assert values(store.table(feed.REJECTED_FEED_RECORDS).read(), "record_id") == [1, 3]
    assert not left_behind()
