"""Unit tests for individual load steps, focusing on edge cases."""

from hypothesis import given
from hypothesis import strategies as st

from barledger.operators import merge, planning, runlog, staging
from barledger.plans import feed, watchlist
from barledger.plans.run import Run
from barledger.schemas import (
    CURATED_BARS,
    DEFAULT_SYMBOLS,
    FEED_ROWS,
    RAW_BARS,
    RUNS,
    SOURCE_FILES,
    STAGED_BARS,
    SYMBOL_RUNS,
    WATCHLIST,
    WATCHLIST_COMMANDS,
)
from tests.rows import NOON, after, nth_day, make_df, values

COMMAND_STRATEGY = st.fixed_dictionaries(
    {
        "provider_symbol": st.sampled_from([*"ABCDEFGHIJ", "a", "", None]),
        "action": st.sampled_from(["add", "remove", "drop"]),
        "notes": st.sampled_from([None, "", "one", "two"]),
        "issued_at": st.integers(1, 4).map(after),
    }
)


def test_cached_file_is_reused_only_above_100_bytes_and_never_on_refresh():
    series_df = make_df(
        DEFAULT_SYMBOLS,
        [{"provider_symbol": symbol} for symbol in ["A.X", " a.x\t", "B"]],
    )
    files_df = make_df(
        SOURCE_FILES,
        [
            {"file_name": "a_x_d.csv", "content": b"x" * 101},
            {
                "file_name": "a_x_d.csv",
                "content": b"<html>" * 50,
                "landed_at": after(1),
            },
            {"file_name": "b_d.csv", "content": b"x" * 100},
            {
                "file_name": "b_d.csv",
                "content": b"x" * 500,
                "delivery_date": nth_day(1),
            },
        ],
    )
    windows_df = planning.with_full_window(series_df, nth_day(1))
    plan_df = planning.plan_fetches(windows_df, files_df, nth_day(1))
    assert values(plan_df, "url", "series_on_file", "cached_file_id", "action") == [
        ("https://demo.example/?s=a.x&i=d", 2, 1, "reuse"),
        ("https://demo.example/?s=a.x&i=d", 2, 1, "reuse"),
        ("https://demo.example/?s=b&i=d", 1, 3, "fetch"),
    ]
    refresh_plan_df = planning.plan_fetches(
        windows_df, files_df, nth_day(1), refresh=True
    )
    assert values(refresh_plan_df, "action") == ["fetch"] * 3


def test_staging_keeps_latest_duplicate_and_rejects_entire_invalid_attempt():
    raw_rows = [
        {"close": 2.0, "ingested_at": after(5)},
        {"close": -1.0},
        {"provider_symbol": "BAD"},
        {"provider_symbol": "BAD", "trading_date": nth_day(1), "low": 0.0},
    ]
    staged_df = staging.stage_rows(make_df(RAW_BARS, raw_rows), after(9))
    columns = [
        "provider_symbol",
        "close",
        "ingested_at",
        "raw_max_ingested_at",
        "raw_row_count",
    ]
    assert values(staged_df, *columns) == [("AAA.US", 2, after(9), after(5), 2)]


def test_merge_updates_only_the_columns_allowed_by_each_action():
    staged_fields = {"close": 2.0, "run_id": "now", "ingested_at": after(1)}
    staged_df = make_df(
        STAGED_BARS, [staged_fields | {"trading_date": nth_day(n)} for n in range(4)]
    )
    curated_rows = [
        {"trading_date": nth_day(1), "row_hash": "other", "revision_count": 4},
        {"trading_date": nth_day(2), "is_revised": True},
        {"trading_date": nth_day(3), "last_run_id": "now"},
    ]
    changes_df = merge.compute_merge_changes(
        staged_df, make_df(CURATED_BARS, curated_rows)
    )
    timestamp_columns = ["first_ingested_at", "last_ingested_at"]
    assert values(
        changes_df,
        "action",
        "close",
        *timestamp_columns,
        "revision_count",
        "is_revised"
    ) == [
        ("insert", 2, after(1), after(1), 0, False),
        ("keep", 10, NOON, NOON, 0, False),
        ("revise", 2, NOON, after(1), 5, True),
        ("same", 10, NOON, after(1), 0, True),
    ]


def test_run_closes_with_aggregated_status_once_no_attempts_are_pending():
    statuses = {
        "a": "success success",
        "b": "success failed",
        "c": "failed failed",
        "d": "failed",
    }
    runs_df = make_df(
        RUNS, [{"run_id": run_id, "symbols_total": 2} for run_id in statuses]
    )
    attempts = [
        {"run_id": run_id, "status": status}
        for run_id in statuses
        for status in statuses[run_id].split()
    ]
    summary_df = runlog.aggregate_runs(runs_df, make_df(SYMBOL_RUNS, attempts))
    assert values(summary_df, "run_id", "status", "ended_at") == [
        ("a", "success", NOON),
        ("b", "partial", NOON),
        ("c", "failed", NOON),
        ("d", "partial", None),
    ]


@given(commands=st.lists(COMMAND_STRATEGY, min_size=30, max_size=60))
def test_command_batch_matches_sequential_application(store, commands):
    entries = {symbol: (True, NOON, None, "old") for symbol in "ABCDE"}
    rows = [{"provider_symbol": symbol, "notes": "old"} for symbol in entries]
    store.watchlist.replace(make_df(WATCHLIST, rows))
    watchlist.apply_commands(store, make_df(WATCHLIST_COMMANDS, commands))

    for command in sorted(commands, key=lambda command: command["issued_at"]):
        symbol, issued_at, new_notes = (
            command["provider_symbol"],
            command["issued_at"],
            command["notes"],
        )
        _, added_at, _, notes = entries.get(symbol, (None, issued_at, None, None))
        if command["action"] == "add" and symbol:
            entries[symbol] = (
                True,
                added_at,
                None,
                notes if new_notes is None else new_notes,
            )
        elif command["action"] == "remove" and symbol in entries:
            entries[symbol] = (False, added_at, issued_at, notes)
    expected = sorted((symbol, *row) for symbol, row in entries.items())
    assert values(store.watchlist.read(), *WATCHLIST.columns[1:]) == expected


def test_invalid_commands_are_quarantined_exactly_once(store):
    unknown_action = {"command_id": 1, "action": "ADD"}
    missing_symbol = {"command_id": 2, "action": "add", "provider_symbol": ""}
    for _ in range(2):
        watchlist.apply_commands(
            store,
            make_df(
                WATCHLIST_COMMANDS, [unknown_action, unknown_action, missing_symbol]
            ),
        )
    rejected_df = store.table(watchlist.REJECTED_COMMANDS).read()
    assert values(rejected_df, "command_id", "reason") == [
        (1, "unknown_action"),
        (2, "no_symbol"),
    ]


def test_seeding_skips_provider_with_existing_row_even_if_inactive(store):
    store.watchlist.replace(
        make_df(WATCHLIST, [{"provider_symbol": "OLD", "is_active": False}])
    )
    for seeded_at in (after(1), after(2)):
        watchlist.seed_defaults(
            store, make_df(DEFAULT_SYMBOLS, [{}, {"provider": "new"}]), seeded_at
        )
    assert values(store.watchlist.read(), "provider", "added_at", "notes") == [
        ("demo", NOON, None),
        ("new", after(1), "seeded default symbol"),
    ]


def test_feed_records_in_load_window_are_ingested_or_quarantined_exactly_once(store):
    store.watchlist.replace(make_df(WATCHLIST, [{}, {"provider_symbol": "BAD"}]))
    store.raw_bars.append(make_df(RAW_BARS, [{"raw_id": 70}]))
    records = [
        {"volume_text": "-1"},
        {"close_text": "2"},
        {"close_text": "3"},
        {"provider_symbol": "BAD"},
        {"provider_symbol": "BAD", "date_text": None},
        {"provider_symbol": "UNLISTED"},
        {"date_text": "2030-01-01", "low_text": "N/A"},
        {"record_id": 3, "close_text": "3"},
    ]
    for _ in range(2):
        feed.land_feed(store, make_df(FEED_ROWS, records), Run.at(NOON))

    (existing_id, _), (new_id, close) = values(store.raw_bars.read(), "raw_id", "close")
    assert existing_id == 70 < new_id and close == 2
    assert values(
        store.table(feed.REJECTED_FEED_RECORDS).read(), "record_id", "reason"
    ) == [
        (1, "negative_volume"),
        (3, "repeated_date"),
        (4, "series_failed"),
        (5, "bad_date"),
    ]
    failed_df = store.table(feed.FAILED_FEED_SERIES).read()
    assert values(failed_df, "provider_symbol", "error") == [("BAD", "bad_date")]
