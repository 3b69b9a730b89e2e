"""Tests for file and record parsing, using Python's standard parsers as the reference."""

import csv
import io
import math
import re
from datetime import date

from hypothesis import example, given
from hypothesis import strategies as st

from barledger.operators.payloads import parse_file_records, validate_files
from barledger.operators.quarantine import find_invalid_file_records
from barledger.operators.records import validate_records, parse_feed
from barledger.schemas import FEED_ROWS, FIELD_TEXT_COLUMNS, SOURCE_FILES
from tests.rows import HEADER, make_csv_bytes, make_df, hash_fields, values

NUMBER_FRAGMENTS = [*"0179.+-eEdfxp_ \t\u2003", "nan", "Inf", "inity"]
DATE_FRAGMENTS = [
    "2024",
    "1900",
    "0001",
    "0000",
    "24",
    "1",
    "02",
    "29",
    "30",
    "13",
    "",
    " 5",
    "5T",
]


def validate_field_values(
    input_column: str, texts: list[str], output_column: str
) -> list:
    validated_df = validate_records(
        make_df(FEED_ROWS, [{input_column: text} for text in texts])
    )
    return [value for _, value in values(validated_df, "record_id", output_column)]


def reference_parse_number(text: str) -> float | None:
    try:
        return None if "_" in text else float(text)
    except ValueError:
        return None


def python_date(text: str) -> date | None:
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text, re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def make_source_files_df(*contents: bytes | None):
    return make_df(SOURCE_FILES, [{"content": content} for content in contents])


@given(
    st.lists(
        st.lists(st.sampled_from(NUMBER_FRAGMENTS), max_size=5).map("".join),
        min_size=200,
    )
)
@example(
    [
        "7",
        "7.",
        ".5",
        "7.5e3",
        "-nan",
        "+INFINITY",
        "7d",
        "1_200",
        "0x1p4",
        "",
        ".",
        "1e999",
    ]
)
def test_number_parsing_matches_python_except_for_underscores(texts):
    expected = [repr(reference_parse_number(text)) for text in texts]
    assert (
        list(map(repr, validate_field_values("close_text", texts, "close"))) == expected
    )


@given(
    st.lists(
        st.lists(st.sampled_from(DATE_FRAGMENTS), max_size=4).map("-".join),
        min_size=200,
    )
)
@example(
    [
        "2024-6-5",
        "2024-02-29",
        "1900-02-29",
        "1582-10-10",
        "2024-06-05\n",
        "+2024-06-05",
    ]
)
def test_date_parsing_rejects_invalid_dates_and_surrounding_characters(texts):
    assert validate_field_values("date_text", texts, "trading_date") == list(
        map(python_date, texts)
    )


@given(
    st.lists(
        st.lists(st.text('1,"é \\', max_size=4), min_size=1, max_size=8), min_size=50
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_round_trip_preserves_fields(records, quoting, line_ending):
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=quoting, lineterminator=line_ending)
    writer.writerows([HEADER.split(","), *records])
    parsed = values(
        parse_file_records(make_source_files_df(buffer.getvalue().encode())),
        "line_no",
        *FIELD_TEXT_COLUMNS,
    )
    assert parsed == [
        (n, *(fields + [None] * 6)[:6]) for n, fields in enumerate(records, 2)
    ]


def test_long_quoted_field_is_not_truncated():
    long_text = 'a""b,' * 100_000
    records_df = parse_file_records(
        make_source_files_df(make_csv_bytes(f'2024-01-02,1,1,1,1,"{long_text}"'))
    )
    assert values(records_df, "volume_text") == [long_text.replace('""', '"')]


def test_row_hash_uses_raw_text_instead_of_parsed_number():
    hashes = validate_field_values("close_text", ["10.5", "10.50", None], "row_hash")
    leading_fields = ["demo", "AAA.US", "2024-01-01", "10", "10", "10"]
    assert hashes == [
        hash_fields(*leading_fields, "10.5", "10"),
        hash_fields(*leading_fields, "10.50", "10"),
        None,
    ]


def test_record_validation_reports_first_error_and_keeps_valid_fields():
    feed_rows = [
        {"date_text": "2024-02-30", "open_text": "x"},
        {"open_text": None, "low_text": "nan"},
        {"close_text": "nan", "volume_text": "-1"},
        {"volume_text": "-1", "high_text": "1"},
        {"high_text": "0"},
        {"open_text": "0"},
        {"close_text": "inf", "volume_text": "0"},
    ]
    assert values(
        parse_feed(make_df(FEED_ROWS, feed_rows)), "record_id", "verdict", "close"
    ) == [
        (1, "bad_date", 10),
        (2, "bad_number", 10),
        (3, "nan", None),
        (4, "negative_volume", 10),
        (5, "high_below_low", 10),
        (6, "bad_price", 10),
        (7, "ok", math.inf),
    ]


def test_file_validation_reports_first_error():
    # The malformed payloads are synthetic test data.
    cases = [
        (None, "no_payload", None),
        (b"", "no_payload", None),
        (b"\xff" * 295 + b"<HtMl", "html", None),
        (b"\xff" * 296 + b"<html", "bad_encoding", None),
        (b"<!DOCTYPE html>", "html", None),
        (make_csv_bytes("2024-01-02") + b"\xc3", "bad_encoding", None),
        (make_csv_bytes(header="\ufeff" + HEADER), "bad_header", None),
        (make_csv_bytes(header=HEADER.lower()), "bad_header", None),
        (make_csv_bytes(header=HEADER + ",Extra"), "bad_header", None),
        (make_csv_bytes(header=HEADER + " "), "bad_header", None),
        (HEADER.encode(), "ok", 0),
        (
            make_csv_bytes(
                "x\r", "\r", "", " ", header=HEADER.replace("Low", '"Low"') + "\r"
            ),
            "ok",
            2,
        ),
    ]
    validated_df = validate_files(
        make_source_files_df(*[content for content, *_ in cases])
    )
    expected = [(n, verdict, count) for n, (_, verdict, count) in enumerate(cases, 1)]
    assert values(validated_df, "file_id", "verdict", "record_count") == expected


def test_record_is_duplicate_only_if_earlier_record_is_ingestible():
    content = make_csv_bytes(
        "2024-02-30,1,1,1,1,1",
        "2024-01-02,1,1,2,1,1",
        "",
        "2024-01-02,0,1,1,1,1",
        '"2024-1-2",1,1,1,1,1',
    )
    mixed_format_content = make_csv_bytes(
        "2024-02-30,1,1,1,1,1", "2024-01-02,1,1,1,1,1", '"2024-1-2",1,1,1,1,1'
    )
    invalid_df = find_invalid_file_records(
        make_source_files_df(content, mixed_format_content)
    )
    assert values(invalid_df, "file_id", "line_no", "reason", "effect") == [
        (1, 2, "bad_date", "fails_series"),
        (1, 3, "high_below_low", "dropped"),
        (1, 5, "bad_price", "fails_series"),
        (1, 6, "repeated_date", "dropped"),
        (2, 2, "bad_date", "fails_series"),
        (2, 4, "repeated_date", "dropped"),
    ]
