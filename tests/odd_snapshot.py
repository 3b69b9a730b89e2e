"""A small edge-case snapshot with far more data quality issues than the sample tables.

All data is synthetic, including the corrupted files and the unusual symbols.
"""

import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from barledger import schemas
from barledger.schemas import FIELD_TEXT_COLUMNS, MEASURE_COLUMNS, SERIES_KEY
from tests.rows import HEADER, make_arrow_table, hash_fields

SeriesKey = tuple[str, str]
History = dict[date, list[str]]

INDEX = ("alderfeed", "BROAD.IX")
PROVIDERS = ["alderfeed", "birch feed/é=1", "Alderfeed"]
SYMBOLS = [
    *[
        "AAA.XA",
        "aaa.xa",
        " AAA.XA",
        "AAA.XA\t",
        "\u2003ÉCLAIR.xb\u00a0",
        "0700",
        "DOT.",
        "_X.XA",
    ],
    *[
        'A,B"C.XA',
        "TWO\nLINES.XA",
        "../UP:*%41.XB",
        "\U0001d518.XA",
        "ｕ.XA",
        "L" * 300 + ".XB",
    ],
]
HISTORY_LENGTHS = [1, 2, 14, 15, 20, 21, 22, 49, 50, 51, 52, 64, 70, 90, 300]
LAST_STORED = date(2024, 6, 25)
LAST_SENT = date(2024, 7, 3)

MALFORMED_DATES = [
    "",
    "2024-02-30",
    "2024",
    "2024-06-20 ",
    "20240620",
    "2024-06-20T00",
    "２０２４-06-20",
]
EXTREME_DATES = ["0224-06-20", "1582-10-10", "1899-12-25", "9999-12-31"]
MALFORMED_NUMBERS = [
    "",
    "N/A",
    "7d",
    "1_200",
    "0x1p4",
    "1,5",
    ".",
    "1.2.3",
    "1e",
    '7"',
    "٧",
]
EDGE_CASE_NUMBERS = [
    "nan",
    "-NaN",
    "0",
    "-0",
    "-1",
    " 7 ",
    "\u00a07.\t",
    "+.5",
    "7.5E3",
    "1e-400",
]
MALFORMED_FILES = [
    None,
    b"",
    b"No data",
    b"<!DOCTYPE HTML><p>busy</p>",
    b"\xff" * 295 + b"<HTML",
    b" " * 296 + b"<html",
    HEADER.encode(),
    b"\n" + HEADER.encode(),
    f"\ufeff{HEADER}\n2024-06-24,1,1,1,1,1\n".encode(),
    f"{HEADER},\n2024-06-24,1,1,1,1,1\n".encode(),
    f"{HEADER.lower()}\n{'2024-06-24,1,1,1,1,1' * 9}".encode(),
    f"{HEADER}\n2024-06-24,1,1,1,1,1,".encode() + b"\xed\xa0\x80",
]


def write_snapshot(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for spec in schemas.STORE_TABLES + schemas.INPUT_TABLES:
        table = make_arrow_table(spec, tables.get(spec.name, []))
        pq.write_table(table, output_dir / f"{spec.name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    histories = _generate_histories(rng)
    raw_rows, attempts = _generate_load_history(rng, histories)
    tables = {
        "source_files": _files(rng, histories),
        "feed_rows": _generate_feed_rows(rng, histories),
        "raw_bars": raw_rows,
        "staged_bars": _generate_staged_bars(rng, raw_rows),
        "curated_bars": _generate_curated_bars(rng, histories),
        "symbol_runs": attempts,
        "runs": _runs(rng, attempts),
        **_generate_control_tables(rng, [*histories, ("alderfeed", "NEW.XA")]),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _at(day: date, seconds: int = 0) -> datetime:
    return datetime.combine(day, time(22, tzinfo=UTC)) + timedelta(seconds=seconds)


def _make_run_id(started_at: datetime) -> str:
    return f"{started_at:%Y%m%dT%H%M%SZ}_eod_test"


def _make_series_key(series: SeriesKey) -> dict:
    return dict(zip(SERIES_KEY, series))


def _generate_history(
    rng: random.Random, num_stored_bars: int, max_return: float = 0.03
) -> History:
    """Generate text fields by date, with weekend bars, gaps, splits, flat periods and fractional volumes."""
    days = [
        LAST_SENT - timedelta(days=offset) for offset in range(3 * num_stored_bars + 20)
    ]
    days = [
        day for day in days if rng.random() < (0.97 if day.weekday() < 5 else 0.004)
    ]
    days = days[: num_stored_bars + sum(day > LAST_STORED for day in days)]
    history = {}
    close = rng.choice([0.8, 25.0, 1900.0])
    flat_days_left = 0
    for day in reversed(days):
        open_price = close / rng.choices([1, 2, 0.1], [120, 1, 1])[0]
        flat_days_left = 6 if rng.random() < 0.02 else max(flat_days_left - 1, 0)
        close = round(
            open_price
            * (1 + (0 if flat_days_left else rng.uniform(-max_return, max_return))),
            3,
        )
        prices = [
            open_price,
            max(open_price, close) * 1.01,
            min(open_price, close) * 1.001,
            close,
        ]
        volume = rng.choice(["0", "12.5", "1000", str(rng.randrange(10**6))])
        history[day] = [day.isoformat(), *[f"{price:.4f}" for price in prices], volume]
    return history


def _generate_histories(rng: random.Random) -> dict[SeriesKey, History]:
    all_series = [(provider, symbol) for provider in PROVIDERS for symbol in SYMBOLS]
    lengths = rng.sample(3 * HISTORY_LENGTHS, len(all_series))
    histories = {
        series: _generate_history(rng, length)
        for series, length in zip(all_series, lengths)
    }
    histories[INDEX] = _generate_history(rng, 320)
    histories["alderfeed", "FLAT.XA"] = {
        day: [str(day), *"55555"] for day in histories[INDEX]
    }
    base_history = list(_generate_history(rng, 130).items())
    for segment in range(6):
        histories["alderfeed", f"RENAMED{segment * 5 % 7}.XA"] = dict(
            base_history[20 * segment :][:34]
        )
    for provider in PROVIDERS:
        histories[provider, "COPY.XB"] = dict(list(histories[INDEX].items())[-80:])
    return histories


def _maybe_revise_bar(
    rng: random.Random, fields: list[str], probability: float
) -> list[str]:
    """With the given probability, change the formatting or value of the close or volume."""
    if rng.random() >= probability:
        return fields
    index = rng.choice([4, 4, 5])
    return [*fields[:index], fields[index] + rng.choice("01"), *fields[index + 1 :]]


def _corrupt_fields(rng: random.Random, fields: list[str]) -> list[str]:
    year, month, day = map(int, fields[0].split("-"))
    index = rng.randint(1, 5)
    number_text = rng.choice(MALFORMED_NUMBERS + 3 * EDGE_CASE_NUMBERS)
    date_text = rng.choice(2 * [f"{year}-{month}-{day}"] + EXTREME_DATES)
    variants = [
        [*fields[:index], number_text, *fields[index + 1 :]],
        [date_text, *fields[1:]],
        [fields[0], fields[1], fields[3], fields[2], *fields[4:]],
        [rng.choice(MALFORMED_DATES), *fields[1:]],
        fields[:index],
    ]
    return rng.choices(variants, [10, 5, 2, 1, 1])[0]


def _make_bar(series: SeriesKey, day: date, fields: list[str]) -> dict:
    measures = dict(zip(MEASURE_COLUMNS, map(float, fields[1:])))
    return (
        _make_series_key(series)
        | measures
        | {"trading_date": day, "row_hash": hash_fields(*series, *fields)}
    )


def _generate_csv_payload(rng: random.Random, history: History) -> bytes:
    records = [
        _maybe_revise_bar(rng, fields, 0.05)
        for fields in history.values()
        if rng.random() < 0.97
    ]
    for fields in rng.choices(
        list(history.values())[-25:], k=rng.choice([0, 0, 1, 2, 4])
    ):
        extra = rng.choice(
            [
                _corrupt_fields(rng, fields),
                [*_maybe_revise_bar(rng, fields, 1), 'a "long", tail'],
                [],
            ]
        )
        records.insert(rng.randint(0, len(records)), extra)
    if rng.random() < 0.2:
        records.reverse()
    quote_rate = rng.choice([0, 0, 0.3])
    line_ending = rng.choice(["\n", "\r\n"])

    def format_field(text: str) -> str:
        should_quote = "," in text or '"' in text or rng.random() < quote_rate
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    lines = [
        ",".join(map(format_field, fields)) for fields in [HEADER.split(","), *records]
    ]
    return (
        line_ending.join(lines) + rng.choice(["", line_ending, 2 * line_ending])
    ).encode()


def _files(rng: random.Random, histories: dict[SeriesKey, History]) -> list[dict]:
    return [
        {
            "provider": provider,
            "file_name": symbol.strip().lower().replace(".", "_") + "_d.csv",
            "delivery_date": date(2024, 6, day),
            "landed_at": _at(date(2024, 6, day), rng.choice([0, 0, 30, 90, 90_000])),
            "content": (
                rng.choice(MALFORMED_FILES)
                if rng.random() < 0.2
                else _generate_csv_payload(rng, history)
            ),
        }
        for (provider, symbol), history in histories.items()
        for day in (26, 27, 28)
        for _ in range(
            8 if (provider, symbol) == INDEX else rng.choice([0, 1, 1, 1, 2])
        )
    ]


def _generate_feed_rows(
    rng: random.Random, histories: dict[SeriesKey, History]
) -> list[dict]:
    rows = []
    for series, history in histories.items():
        error_rate = rng.choice([0, 0.1, 0.4])
        for fields in rng.choices(
            list(history.values())[-9:], k=300 if series == INDEX else 16
        ):
            payload = (
                _corrupt_fields(rng, fields)
                if rng.random() < error_rate
                else _maybe_revise_bar(rng, fields, 0.3)
            )
            seconds = 1800 * rng.randrange(9) + rng.choice([0, 0, 1])
            sent_at = _at(date(2024, 7, rng.randint(1, 3)), seconds)
            received_at = sent_at + timedelta(
                seconds=rng.choice([5, 3600, 3601, 200_000])
            )
            metadata = {
                "record_id": len(rows),
                "sent_at": sent_at,
                "received_at": received_at,
            }
            rows.append(
                _make_series_key(series)
                | dict(zip(FIELD_TEXT_COLUMNS, payload + [None] * 6))
                | metadata
            )
    return rows + rng.sample(rows, 80)


def _generate_load_history(
    rng: random.Random, histories: dict[SeriesKey, History]
) -> tuple[list[dict], list[dict]]:
    """Generate raw rows and attempts for nightly runs and for index reloads around midnight."""
    raw_rows, attempts = [], []
    run_dates = [date(2024, 5, 24) + timedelta(days=n) for n in range(0, 33, 2)]
    for series, history in histories.items():
        offsets = [0, 7190, 7199, 7200, 7300] if series == INDEX else [0]
        for started_at in [
            _at(run_date, seconds) for run_date in run_dates for seconds in offsets
        ]:
            days = [day for day in history if day <= started_at.date()]
            days = rng.choices([days[-6:], days, []], [12, 1, 2])[0]
            lineage = {"run_id": _make_run_id(started_at), "ingested_at": started_at}
            bars = [
                _make_bar(series, day, _maybe_revise_bar(rng, history[day], 0.12))
                | lineage
                for day in days
            ]
            if bars and rng.random() < 0.1:
                rng.choice(bars)["open"] = 0.0
            raw_rows += bars
            if rng.random() < 0.95:
                attempts.append(
                    _make_series_key(series)
                    | lineage
                    | _generate_attempt_outcome(rng, started_at, len(bars))
                )
    return raw_rows, attempts


def _generate_attempt_outcome(
    rng: random.Random, started_at: datetime, raw_count: int
) -> dict:
    status = rng.choice(["success", "success", "failed", "failed", "partial"])
    messages = [None, "", "timed out", "no file for AAA.XA: status 404"]
    return {
        "status": status,
        "started_at": started_at,
        "ended_at": (
            None
            if status == "partial"
            else started_at + timedelta(minutes=rng.randrange(12))
        ),
        "error_message": rng.choice(messages) if status == "failed" else None,
        "raw_count": raw_count * (status != "partial"),
        "stg_count": (raw_count + (rng.random() < 0.2)) * (status == "success"),
    }


def _runs(rng: random.Random, attempts: list[dict]) -> list[dict]:
    run_ids = sorted({attempt["run_id"] for attempt in attempts})[1:] + [
        _make_run_id(_at(LAST_SENT))
    ]
    open_run_fields = {"ended_at": None, "status": "partial"}
    return [
        {"run_id": run_id, "symbols_total": rng.choice([0, 1, 1, 99])}
        | rng.choice([{}, open_run_fields])
        for run_id in run_ids
    ]


def _generate_staged_bars(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    run_ids = [
        _make_run_id(_at(LAST_STORED - timedelta(days=offset)))
        for offset in (0, 0, 2, 3)
    ]
    run_id_by_series = {
        series: rng.choice(run_ids)
        for series in sorted({_series(row) for row in raw_rows})
    }
    return [
        row
        for row in raw_rows
        if row["run_id"] == run_id_by_series[_series(row)] and row["open"] > 0
    ]


def _series(row: dict) -> SeriesKey:
    return row["provider"], row["provider_symbol"]


def _generate_curated_bars(
    rng: random.Random, histories: dict[SeriesKey, History]
) -> list[dict]:
    return [
        _make_bar(series, day, fields)
        | {
            "last_run_id": _make_run_id(
                _at(LAST_STORED - timedelta(days=rng.choice([0, 2])))
            ),
            "revision_count": rng.choice([0, 0, 2]),
            "is_revised": rng.random() < 0.3,
        }
        for series, history in histories.items()
        for day, fields in history.items()
        if day <= LAST_STORED - timedelta(days=rng.choice([0, 0, 0, 1]))
    ]


def _generate_control_tables(
    rng: random.Random, all_series: list[SeriesKey]
) -> dict[str, list[dict]]:
    watermark_dates = [
        LAST_STORED,
        LAST_STORED,
        date(2024, 5, 1),
        date(1900, 1, 1),
        date(2024, 8, 1),
    ]
    timestamps = [
        _at(date(2023, 1, 1)),
        datetime(2024, 6, 8, tzinfo=UTC),
        _at(date(2024, 6, 12)),
    ]
    targets = all_series[::2] + [
        ("alderfeed", None),
        ("alderfeed", ""),
        ("fresh", "ONE.XA"),
    ]
    commands = [
        _make_series_key(rng.choice(targets))
        | {
            "command_id": command_id,
            "action": rng.choice(
                ["add", "add", "add", "remove", "remove", "ADD", None]
            ),
            "notes": rng.choice([None, None, "", f"note\n{command_id}"]),
            "issued_at": _at(LAST_STORED, rng.randrange(3)),
        }
        for command_id in range(90)
    ]
    return {
        "watchlist_commands": commands + commands[:9],
        "default_symbols": [
            _make_series_key((provider, "0700"))
            for provider in ["alderfeed", "fresh", "unlisted"]
        ],
        "watermarks": [
            _make_series_key(series)
            | {
                "last_success_date": rng.choice(watermark_dates),
                "status": rng.choice(["success", "failed"]),
            }
            for series in all_series
            if rng.random() < 0.85
        ],
        "watchlist": [
            _make_series_key(series)
            | {
                "is_active": series == INDEX or rng.random() < 0.9,
                "added_at": rng.choices(timestamps, [6, 1, 1])[0],
                "removed_at": rng.choice([None] * 9 + timestamps[1:]),
                "notes": rng.choice([None, "kept"]),
            }
            for series in all_series
            if series == INDEX or rng.random() < 0.9
        ],
    }
