"""Tests for load reporting: failure causes, totals and wall-clock timestamps."""

from dataclasses import replace
from datetime import UTC, date, datetime

from barledger.plans.load import run_load
from barledger.plans.load_report import write_load_report
from barledger.plans.run import Run
from barledger.scaling.numbering import with_running_total
from barledger.schemas import DEFAULT_SYMBOLS, SOURCE_FILES
from tests.rows import HEADER, make_csv_bytes, make_df, values

RUN = Run.of_delivery(date(2024, 1, 9))
VALID_LINE = "2024-01-02,10,11,9,10,1000"
LONG_TEXT = "é" * 1000

# Synthetic, deliberately corrupted files, each paired with its expected failure cause.
INVALID_FILE_CASES = [
    (
        f"\ufeff{HEADER}\r\n{VALID_LINE}".encode(),
        ("bad_header", 1, None, f"\ufeff{HEADER}"),
    ),
    (make_csv_bytes(VALID_LINE, header=LONG_TEXT), ("bad_header", 1, None, LONG_TEXT)),
    (b"<html>Try later</html>", ("html", None, None, None)),
    (make_csv_bytes(), ("no_rows", None, None, None)),
    (
        make_csv_bytes("2024-01-02,x", "", '" so,""on"', "later"),
        ("bad_date", 4, "Date", ' so,"on'),
    ),
    (
        make_csv_bytes(f"2024-1-5,1,{LONG_TEXT},x", "2024-1-3,x"),
        ("bad_number", 2, "High", LONG_TEXT),
    ),
    (
        make_csv_bytes("2024-02-01,x", "2024-01-03,nan,1,1,1"),
        ("bad_number", 3, "Volume", None),
    ),
    (
        make_csv_bytes(
            VALID_LINE,
            "2024-01-02,0,1,1,1,1",
            "2024-1-5,1,1, -0.50,0,0",
            "2024-1-3,0,1,1,1,1",
        ),
        ("bad_price", 4, "Low", " -0.50"),
    ),
]


def load_files(store, contents: list[bytes], run: Run = RUN) -> None:
    """Load the files as series S0, S1, etc., passing those series as the default symbols."""
    file_rows = [
        dict(file_name=f"s{n}_d.csv", content=content)
        for n, content in enumerate(contents)
    ]
    default_symbols = [dict(provider_symbol=f"S{n}") for n in range(len(contents))]
    run_load(
        store,
        make_df(SOURCE_FILES, file_rows),
        run,
        make_df(DEFAULT_SYMBOLS, default_symbols),
    )


def test_failure_reports_first_invalid_line_and_leftmost_field(store):
    contents, expected_causes = zip(*INVALID_FILE_CASES)
    load_files(store, contents)
    report_df = write_load_report(store, RUN)
    actual = values(
        report_df, "provider_symbol", "error", "line_no", "field_name", "detail"
    )
    assert tuple(row[1:] for row in actual) == expected_causes


def test_reports_seeded_flags_and_totals_as_of_the_run(store):
    later_run = Run.of_delivery(date(2024, 1, 10))
    load_files(store, [make_csv_bytes(VALID_LINE), b"", make_csv_bytes(VALID_LINE)])
    load_files(store, [make_csv_bytes(VALID_LINE)] * 3, later_run)
    columns = "provider_symbol", "seeded", "curated_total"
    first_report, second_report = (
        values(write_load_report(store, run), *columns) for run in (RUN, later_run)
    )
    assert first_report == [("S0", True, 1), ("S1", True, 1), ("S2", True, 2)]
    assert second_report == [("S0", False, 2), ("S1", False, 3), ("S2", False, 3)]
    assert store.curated_bars.read().count() == 3


def test_only_run_logs_use_wall_clock_time(store):
    test_started_at = datetime.now(UTC).replace(microsecond=0)
    load_files(store, [make_csv_bytes(VALID_LINE)], replace(RUN, timed=True))
    for log_table in (store.runs, store.symbol_runs):
        ((started_at, ended_at),) = values(log_table.read(), "started_at", "ended_at")
        assert test_started_at <= started_at <= ended_at <= datetime.now(UTC)
    assert values(store.watermarks.read(), "last_updated_at") == [RUN.clock]
    assert values(store.curated_bars.read(), "last_ingested_at") == [RUN.clock]


def test_running_total_accumulates_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals_df = with_running_total(spark.range(500).repartition(3), ["id"], "id")
    assert values(totals_df, "id", "running_total") == [
        (n, n * (n + 1) // 2) for n in range(500)
    ]
