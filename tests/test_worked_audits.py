"""Audit tests using small inputs and hand-computed expected results. Day 0 is 1 January 2024."""

from pytest import approx

from barledger.audits import deliveries, health, reconciliation, revisions
from barledger.audits.mismatches import find_price_jumps
from barledger.operators.report import report_as_of
from barledger.schemas import (
    CURATED_BARS,
    FEED_ROWS,
    RAW_BARS,
    SOURCE_FILES,
    STAGED_BARS,
    SYMBOL_RUNS,
    WATCHLIST,
    WATERMARKS,
)
from tests.rows import (
    after,
    make_bars_df,
    make_csv_bytes,
    nth_day,
    make_df,
    make_series_rows,
    hash_fields,
    values,
)

SECONDS_PER_DAY = 86_400


def make_raw_bar_rows(hashes: str, symbol: str = "AAA.US") -> list[dict]:
    """Build raw rows for a single bar, one per hash, ingested by consecutive daily runs."""
    return [
        dict(
            provider_symbol=symbol,
            run_id=f"r{n}",
            ingested_at=after(n * SECONDS_PER_DAY),
            row_hash=row_hash,
        )
        for n, row_hash in enumerate(hashes)
    ]


def make_attempt_rows(*statuses: str, symbol: str = "AAA.US") -> list[dict]:
    """Build attempts starting 100 seconds apart; attempt n takes n seconds unless unfinished."""
    return [
        dict(
            provider_symbol=symbol,
            run_id=f"r{n}",
            status=status,
            started_at=after(100 * n),
        )
        | {"ended_at": None if status == "partial" else after(101 * n)}
        for n, status in enumerate(statuses)
    ]


def test_reverted_bar_has_three_versions_and_two_revisions():
    rows = make_raw_bar_rows("AABA")
    rows[3]["close"] = 11.0
    raw_df = make_df(RAW_BARS, rows)
    versions = values(
        revisions.bar_versions(raw_df), "version_no", "valid_to", "times_seen"
    )
    assert versions == [
        (1, after(2 * SECONDS_PER_DAY), 2),
        (2, after(3 * SECONDS_PER_DAY), 1),
        (3, None, 1),
    ]
    columns = ["lag_days", "text_only", "close_changes", "covered_share"]
    assert values(revisions.profile_revision_lag(raw_df), *columns) == [
        (2, 1, 0, 0.5),
        (3, 0, 1, 1),
    ]


def test_curated_mismatches_report_first_applicable_finding_per_bar():
    raw_rows = [
        row
        for name in ("fine", "unmerged", "hash", "count")
        for row in make_raw_bar_rows("ABA", name)
    ]
    curated_values = [
        ("fine", "A", 2),
        ("lost", "A", 0),
        ("hash", "B", 1),
        ("count", "A", 0),
    ]
    curated_rows = [
        dict(zip(["provider_symbol", "row_hash", "revision_count"], row))
        for row in curated_values
    ]
    result = reconciliation.find_curated_mismatches(
        make_df(RAW_BARS, raw_rows), make_df(CURATED_BARS, curated_rows)
    )
    assert values(result, "provider_symbol", "finding", "raw_changes") == [
        ("count", "other_count", 2),
        ("hash", "other_hash", 2),
        ("lost", "no_raw", None),
        ("unmerged", "unmerged", 2),
    ]


def test_count_mismatches_ignore_staging_overwritten_by_later_run():
    logged_counts = [("r0", 1, 1), ("r1", 2, 2), ("r2", 1, 0)]
    attempt_rows = [
        dict(zip(["run_id", "raw_count", "stg_count"], entry))
        for entry in logged_counts
    ]
    layers = make_df(RAW_BARS, make_raw_bar_rows("AAAA")), make_df(
        STAGED_BARS, [{"run_id": "r2"}]
    )
    counts = reconciliation.count_rows_by_layer(
        make_df(SYMBOL_RUNS, attempt_rows), *layers
    )
    assert values(counts, "run_id", "logged_raw", "raw_rows", "staged_rows") == [
        ("r0", 1, 1, 0),
        ("r1", 2, 1, 0),
        ("r2", 1, 1, 1),
        ("r3", None, 1, 0),
    ]
    findings = reconciliation.find_count_mismatches(
        make_df(SYMBOL_RUNS, attempt_rows), *layers
    )
    expected = [("r1", "raw_differs"), ("r2", "staged_differs"), ("r3", "unlogged")]
    assert values(findings, "run_id", "finding") == expected


def test_sample_layers_returns_up_to_two_earliest_bars():
    raw_rows = make_series_rows([7, 8, 9])[::-1]
    staged_rows = make_series_rows([5])
    result = reconciliation.sample_layers(
        make_df(RAW_BARS, raw_rows), make_df(STAGED_BARS, staged_rows)
    )
    samples = values(result, "layer", "sample_no", "close", "raw_row_count")
    assert samples == [("raw", 1, 7, None), ("raw", 2, 8, None), ("staged", 1, 5, 0)]


def test_unfinished_attempt_does_not_end_failure_streak_or_have_duration():
    attempts_df = make_df(
        SYMBOL_RUNS,
        make_attempt_rows("failed", "partial", "failed", "success", "failed"),
    )
    columns = ["first_run_id", "last_run_id", "failures", "seconds_to_recover"]
    streaks = values(health.find_failure_streaks(attempts_df), *columns)
    assert streaks == [("r0", "r2", 2, 303), ("r4", "r4", 1, None)]
    columns = [
        "attempts",
        "succeeded",
        "failed",
        "unfinished",
        "p50_seconds",
        "p95_seconds",
    ]
    assert (
        values(health.build_load_health_rollup(attempts_df), *columns)
        == [(5, 1, 3, 1, 2, 4)] * 3
    )


def test_failures_are_grouped_by_reason():
    errors = [("A", "html"), ("A", "html"), ("B", "html"), ("B", "no_rows")]
    failed_rows = [
        {"status": "failed", "provider_symbol": s, "error_message": e}
        for s, e in errors
    ]
    result = health.summarise_failure_reasons(make_df(SYMBOL_RUNS, [*failed_rows, {}]))
    assert values(result, "failures", "series_count", "share") == [
        (1, 1, 0.25),
        (3, 2, 0.75),
    ]


def test_series_is_stale_when_more_than_ten_days_behind():
    latest_days = {"A": 11, "B": 1, "C": 0, "D": 11}
    bar_rows = [
        make_series_rows([1], symbol, start)[0] for symbol, start in latest_days.items()
    ]
    attempt_rows = make_attempt_rows(
        "failed", "success", symbol="A"
    ) + make_attempt_rows("success", "failed", symbol="D")
    watchlist_df = make_df(
        WATCHLIST, [{"provider_symbol": symbol} for symbol in "ABCDE"]
    )
    result = health.classify_series_freshness(
        watchlist_df,
        make_df(CURATED_BARS, bar_rows),
        make_df(SYMBOL_RUNS, attempt_rows),
    )
    states = [state for _, state in values(result, "provider_symbol", "state")]
    assert states == ["current", "current", "stale", "failing", "never_loaded"]


def test_diff_deliveries_compares_with_previous_readable_file():
    old_csv = make_csv_bytes("2024-01-01,1", "2024-01-02,1", "2024-01-03,1")
    new_csv = make_csv_bytes(
        '2024-1-1,"1"', "2024-01-01,2", "2024-01-03,1.0", "2024-01-04,1", "soon,1"
    )
    files = make_df(
        SOURCE_FILES,
        [{"content": content} for content in (old_csv, b"<html>", new_csv)],
    )
    columns = [
        "previous_file_id",
        "added",
        "removed",
        "changed",
        "unchanged",
        "earliest_change",
    ]
    assert values(deliveries.diff_deliveries(files), *columns) == [
        (1, 1, 1, 1, 1, nth_day(1))
    ]


def test_only_corrections_before_overlap_window_are_reported_as_missed():
    curated_rows = [
        {
            "trading_date": nth_day(n),
            "row_hash": hash_fields("demo", "AAA.US", str(nth_day(n)), *["10"] * 5),
        }
        for n in (0, 1, 2, 3, 5, 6)
    ]
    delivered_closes = {0: "10", 1: "10.0", 2: "11", 4: "10", 5: "11"}
    latest_csv = make_csv_bytes(
        *[f"{nth_day(n)},10,10,10,{close},10" for n, close in delivered_closes.items()]
    )
    files = make_df(
        SOURCE_FILES, [{"content": make_csv_bytes()}, {"content": latest_csv}]
    )
    watermarks = make_df(WATERMARKS, [{"last_success_date": nth_day(15)}])
    result = deliveries.find_missed_corrections(
        files, watermarks, make_df(CURATED_BARS, curated_rows)
    )
    kinds = ["respelled", "changed", "withdrawn", "added"]
    expected = [(nth_day(n), kind, 2) for n, kind in enumerate(kinds, 1)]
    assert values(result, "trading_date", "kind", "file_id") == expected


def test_price_jumps_compare_feed_close_with_strictly_earlier_date():
    feed_closes = [("2024-01-01", "99"), ("2024-01-02", "20"), ("2024-01-09", "22")]
    feed = make_df(
        FEED_ROWS,
        [{"date_text": date, "close_text": close} for date, close in feed_closes],
    )
    jumps = values(
        find_price_jumps(feed, make_bars_df([10, 20])),
        "record_id",
        "prior_date",
        "move",
    )
    assert jumps == [(2, nth_day(0), 1)]


def test_report_as_of_excludes_later_and_rejected_runs():
    closes_by_run = [[10, 20], [10, 15], [0, 99], [10, 77]]
    raw_rows = [
        row | {"run_id": f"r{n}", "ingested_at": after(n)}
        for n, closes in enumerate(closes_by_run)
        for row in make_series_rows(closes)
    ]
    watchlist_df = make_df(WATCHLIST, [{"is_active": False, "removed_at": after(3)}])
    result = report_as_of(make_df(RAW_BARS, raw_rows), watchlist_df, after(2))
    assert values(result, "latest_close", "daily_return", "sma_20") == [
        approx((15, 0.5, 12.5))
    ]
