"""Validate downloaded payloads and parse them into text records.

Payloads are parsed from raw bytes because Spark's CSV reader provides no line numbers, accepts
invalid headers and lets one bad file fail the whole scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from barledger.functions.frames import with_column_no_pushdown
from barledger.functions.parsing import (
    date_sql,
    fields_sql,
    first_field_sql,
    unquoted_sql,
)
from barledger.schemas import FIELD_TEXT_COLUMNS, FILE_KEY

# Expected CSV header.
HEADER = ["Date", "Open", "High", "Low", "Close", "Volume"]

# HTML error pages are detected by these markers in the first bytes of the payload.
HTML_MARKERS = ["<html", "<!doctype html"]
SNIFF_BYTES = 300

# Latin-1 maps every byte to one character, so this cannot fail on invalid UTF-8.
_HEAD = f"decode(substring(content, 1, {SNIFF_BYTES}), 'ISO-8859-1')"
_HEADER_LINE = (
    r"\A" + ",".join(f'(?:{name}|"{name}")' for name in HEADER) + r"(?:\r?\n|\z)"
)
_NO_DATA = f"""
    WHEN coalesce(length(content), 0) = 0 THEN 'no_payload'
    WHEN {_HEAD} RLIKE '(?i){"|".join(HTML_MARKERS)}' THEN 'html'"""
_UNREADABLE = f"""
    WHEN NOT is_valid_utf8(string(content)) THEN 'bad_encoding'
    WHEN {_HEAD} NOT RLIKE r'{_HEADER_LINE}' THEN 'bad_header'"""


def split_lines_sql(content: str = "content") -> str:
    """Return SQL that splits a readable payload into lines, without line endings."""
    text = f"string({content})"
    # Checking for a CR is several times cheaper than running a replace with no matches.
    return rf"split(if(contains({text}, '\r'), replace({text}, '\r\n', '\n'), {text}), '\n')"


def download_rejection_reason() -> Column:
    """Return ``no_payload`` or ``html`` for a download with no data, otherwise null."""
    return expr(f"CASE {_NO_DATA} END")


def file_rejection_reason() -> Column:
    """Return a file's first validation failure, or null if it is readable."""
    return expr(f"CASE {_NO_DATA} {_UNREADABLE} END")


def filter_readable_files(files: DataFrame) -> DataFrame:
    """Return the files that contain valid UTF-8 and have the expected header."""
    # A generator blocks predicate pushdown, so files already filtered out by a join are never read.
    validated_files = with_column_no_pushdown(files, "refusal", file_rejection_reason())
    return validated_files.filter("refusal IS NULL").drop("refusal")


def extract_invalid_header() -> Column:
    """Return the full first line of a file rejected for an invalid header, otherwise null."""
    # Nearly all headers are valid, so the first check short-circuits a second UTF-8 validation.
    has_bad_header = expr(f"{_HEAD} NOT RLIKE r'{_HEADER_LINE}'") & (
        file_rejection_reason() == "bad_header"
    )
    return when(has_bad_header, expr(split_lines_sql())[0])


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's size, validation result and, if the result is ``ok``, record count."""
    return files.withColumn("refusal", file_rejection_reason()).selectExpr(
        "file_id",
        *FILE_KEY,
        "bigint(coalesce(length(content), 0)) AS size_bytes",
        "coalesce(refusal, 'ok') AS verdict",
        f"if(refusal IS NULL, size(array_remove({split_lines_sql()}, '')) - 1L, NULL) AS record_count",
    )


def with_lines(files: DataFrame) -> DataFrame:
    """Replace ``content`` with a ``lines`` array, which is null for rejected files (``refusal`` is set)."""
    validated_files = with_column_no_pushdown(files, "refusal", file_rejection_reason())
    lines = expr(f"if(refusal IS NULL, {split_lines_sql()}, NULL)")
    return validated_files.withColumn("lines", lines).drop("content")


def with_date_count(files_with_lines: DataFrame) -> DataFrame:
    """Add each file's ``date_count`` of distinct valid dates and the duplicate flag ``repeats_a_date``."""
    dates = (
        f"array_compact(transform(lines, line -> {date_sql(first_field_sql('line'))}))"
    )
    return (
        with_column_no_pushdown(files_with_lines, "dates", expr(dates))
        .selectExpr("*", "size(array_distinct(dates)) AS date_count")
        .selectExpr("*", "date_count < size(dates) AS repeats_a_date")
        .drop("dates")
    )


def explode_record_lines(
    files_with_lines: DataFrame, keep_refused: bool = False
) -> DataFrame:
    """Return one row per record, with ``line_no``, the raw ``line`` and the file's other columns.

    Rejected files are skipped. With ``keep_refused``, each yields one row with a null ``line`` instead.
    """
    return (
        files_with_lines.selectExpr("*", "posexplode_outer(lines) AS (offset, line)")
        .filter(
            "offset > 0 AND line != ''"
            + (" OR refusal IS NOT NULL" if keep_refused else "")
        )
        .withColumn("line_no", expr("offset + 1L"))
        .drop("lines", "offset")
    )


def with_line_date(lines: DataFrame) -> DataFrame:
    """Add ``trading_date`` so that lines can be filtered by date before being split into fields."""
    with_date_text = lines.withColumn("date_text", expr(first_field_sql("line")))
    return with_column_no_pushdown(
        with_date_text, "trading_date", expr(date_sql("date_text"))
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into six string columns. Empty fields stay empty, and missing fields are null."""
    field_columns = {
        name: expr(f"get(fields, {index})")
        for index, name in enumerate(FIELD_TEXT_COLUMNS)
    }
    return (
        lines.withColumn("fields", expr(fields_sql("line", len(FIELD_TEXT_COLUMNS))))
        .withColumns(field_columns)
        .withColumns({name: expr(unquoted_sql(name)) for name in FIELD_TEXT_COLUMNS})
        .drop("fields")
    )


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse readable files into records of six string fields, with source file and line number."""
    records = with_fields(explode_record_lines(with_lines(files)))
    return records.selectExpr("file_id", "line_no", *FILE_KEY, *FIELD_TEXT_COLUMNS)
