"""Parse and validate text records from source files and the push feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, lag, lit, row_number

from barledger.functions import rules
from barledger.functions.frames import (
    generate_unique_ids,
    stack,
    with_column_no_pushdown,
)
from barledger.functions.parsing import all_plain_numeric, date_sql, parse_number
from barledger.functions.text import row_hash
from barledger.functions.windows import unbounded_frame
from barledger.operators.payloads import (
    HEADER,
    explode_record_lines,
    with_fields,
    with_line_date,
    with_lines,
    extract_invalid_header,
)
from barledger.schemas import (
    BAR_KEY,
    BAR_JOIN_KEY,
    SERIES_JOIN_KEY,
    FIELD_TEXT_COLUMNS,
    LONG,
    MEASURE_TEXT_COLUMNS,
    MEASURE_COLUMNS,
    SERIES_KEY,
    STRING,
)

_VERDICT = f"""CASE
    WHEN trading_date IS NULL THEN 'bad_date'
    WHEN {" OR ".join(f"{name} IS NULL" for name in MEASURE_COLUMNS)} THEN 'bad_number'
    WHEN {" OR ".join(f"isnan({name})" for name in MEASURE_COLUMNS)} THEN 'nan'
    WHEN {rules.NEGATIVE_VOLUME} THEN 'negative_volume'
    WHEN {rules.HIGH_BELOW_LOW} THEN 'high_below_low'
    WHEN {rules.BAD_PRICE} THEN 'bad_price'
    ELSE 'ok'
END"""

# A malformed record fails its series before anything lands. A bad price lands in raw for auditing
# and fails the series at staging. Any other validation error only drops the record.
MALFORMED = "verdict IN ('bad_date', 'bad_number')"
LANDABLE = "verdict IN ('ok', 'bad_price')"

# A record with a null date matches every load window, since it cannot be assigned to one.
IN_WINDOW = "coalesce(trading_date BETWEEN date_from AND date_to, true)"

# Error details for a failed series: the record position, field name and original field text.
ERROR_DETAIL_TYPES = dict(error_line=LONG, error_field=STRING, error_detail=STRING)

# Zero-based index of the first field responsible for an invalid record's verdict.
_INVALID_FIELD_INDEX = f"""int(array_position(
    if({MALFORMED},
        array(trading_date IS NULL, {", ".join(f"{name} IS NULL" for name in MEASURE_COLUMNS)}),
        array(false, {", ".join(f"{name} <= 0" for name in MEASURE_COLUMNS)})),
    true)) - 1"""


def with_date(records: DataFrame) -> DataFrame:
    """Add ``trading_date``, which is null where ``date_text`` is missing or malformed."""
    return with_column_no_pushdown(records, "trading_date", expr(date_sql("date_text")))


def with_verdict(records: DataFrame) -> DataFrame:
    """Add the five parsed measures and ``verdict``: the first validation error, or ``ok``."""
    parsed = (
        records.withColumn("is_plain", all_plain_numeric(*MEASURE_TEXT_COLUMNS))
        .withColumns(
            {name: parse_number(f"{name}_text", "is_plain") for name in MEASURE_COLUMNS}
        )
        .drop("is_plain")
    )
    return with_column_no_pushdown(parsed, "verdict", expr(_VERDICT))


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``trading_date``, the measures, ``verdict`` and ``row_hash`` to records of a series."""
    return with_verdict(with_date(records)).withColumn("row_hash", row_hash())


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate file lines between ``date_from`` and ``date_to``, as in ``validate_records``.

    Lines are filtered before being split into fields, so a nightly load skips most of each file.
    """
    lines_in_window = with_line_date(lines).filter(IN_WINDOW)
    return with_verdict(with_fields(lines_in_window)).withColumn("row_hash", row_hash())


def nan_as_null(records: DataFrame) -> DataFrame:
    """Replace NaN measures with null, since Spark sorts NaN above every number."""
    return records.withColumns(
        {name: expr(f"nanvl({name}, NULL)") for name in MEASURE_COLUMNS}
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate, parse, validate and hash feed records. Unparseable and NaN values are null."""
    records = feed.selectExpr("record_id", *SERIES_KEY, *FIELD_TEXT_COLUMNS).distinct()
    parsed = nan_as_null(validate_records(records))
    return parsed.selectExpr(
        "record_id", *BAR_KEY, *MEASURE_COLUMNS, "row_hash", "verdict"
    )


def select_records_to_land(
    validated: DataFrame,
    position_col: str,
    partition_keys: Sequence[str] = SERIES_JOIN_KEY,
    rejection_sql: str = "NULL",
    precedence: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate each series to its first landable record per date, or return its error row.

    A series with a malformed record or a non-null ``rejection_sql`` result yields a single row with
    the ``error`` and the ``ERROR_DETAIL_TYPES`` columns of its first occurrence. A bad date takes
    priority over a bad number. All other rows are bars to land. They are ``admitted`` to staging
    unless any bar in the series has a bad price; the first such bar holds the error details.
    Records with the same date are ordered by ``precedence``, then by ``position_col``.

    Each series is processed in one task, so its record count must be bounded, as it is for a file.
    If the input is partitioned by a column that is constant per series, add that column to
    ``partition_keys``.
    """
    window = Window.partitionBy(*partition_keys).orderBy(
        "trading_date", *precedence, position_col
    )
    field_name_sql = (
        f"get(array({', '.join(map(repr, HEADER))}), {_INVALID_FIELD_INDEX})"
    )
    field_text_sql = (
        f"get(array({', '.join(FIELD_TEXT_COLUMNS)}), {_INVALID_FIELD_INDEX})"
    )
    error_sql = _error_struct_sql(
        "verdict", position_col, field_name_sql, field_text_sql
    )
    # Error structs sort by name, then position, so the first bad date takes priority.
    fatal_error = expr(f"min(coalesce({rejection_sql}, if({MALFORMED}, fault, NULL)))")
    return (
        validated.filter(f"{LANDABLE} OR {MALFORMED}")
        .withColumn("fault", expr(f"if(verdict = 'ok', NULL, {error_sql})"))
        .withColumns(
            {
                "fatal": fatal_error.over(unbounded_frame(window)),
                "date_before": lag("trading_date").over(window),
                "nth": row_number().over(window),
            }
        )
        .filter("if(fatal IS NULL, trading_date IS DISTINCT FROM date_before, nth = 1)")
        .withColumn(
            "first_faulty", F.min("fault.error_line").over(unbounded_frame(window))
        )
        .withColumn(
            "cause", expr(f"nvl(fatal, if({position_col} = first_faulty, fault, NULL))")
        )
        .selectExpr(
            *BAR_KEY,
            *MEASURE_COLUMNS,
            "row_hash",
            f"{position_col} AS position",
            "first_faulty IS NULL AS admitted",
            "fatal.error",
            *[f"cause.{name}" for name in ERROR_DETAIL_TYPES],
        )
    )


def select_file_records(attempts: DataFrame, files: DataFrame) -> DataFrame:
    """Apply ``select_records_to_land`` to each attempt's file and load window.

    If the join shuffles the payloads, that partitioning is reused to avoid a second shuffle.
    """
    file_windows = attempts.selectExpr(*SERIES_KEY, "date_from", "date_to", "file_id")
    payloads = file_windows.join(files.selectExpr("file_id", "content"), "file_id")
    split_payloads = with_lines(payloads.withColumn("header", extract_invalid_header()))
    error_sql = _error_struct_sql(
        "refusal", "if(header IS NULL, NULL, 1L)", "string(NULL)", "header"
    )
    rejection = expr(f"if(refusal IS NULL, NULL, {error_sql})")
    validated = validate_lines(
        explode_record_lines(
            split_payloads.withColumn("refusal", rejection), keep_refused=True
        )
    )
    missing_files = file_windows.filter("file_id IS NULL").selectExpr(
        *SERIES_KEY, "'missing_file' AS error"
    )
    return stack(
        select_records_to_land(
            validated, "line_no", ["file_id", *SERIES_JOIN_KEY], "refusal"
        ),
        missing_files,
    )


def select_feed_records(
    feed: DataFrame, load_windows: DataFrame, newest_wins: bool = False
) -> DataFrame:
    """Apply ``select_records_to_land`` to the feed records of series that have a load window.

    Keeps the first record per bar, as for files, or the most recently sent if ``newest_wins``.
    Only one record per bar and verdict can affect the result. Each task deduplicates on that key
    before the shuffle, so frequently updated series do not cause skew.
    """
    sort_order = (
        [desc("sent_at"), desc("record_id")] if newest_wins else [asc("record_id")]
    )
    dedup_window = Window.partitionBy(*BAR_JOIN_KEY, "verdict").orderBy(sort_order)
    deduplicated = (
        with_verdict(with_date(feed))
        .withColumn("nth", row_number().over(dedup_window))
        .filter("nth = 1")
        .join(
            load_windows.selectExpr(*SERIES_KEY, "date_from", "date_to"),
            SERIES_JOIN_KEY,
        )
        .filter(IN_WINDOW)
    )
    return select_records_to_land(
        deduplicated.withColumn("row_hash", row_hash()),
        "record_id",
        precedence=sort_order,
    )


def with_lineage(
    bars: DataFrame, run_id: str, ingested_at: datetime, after_id: int
) -> DataFrame:
    """Add the raw layer's lineage columns, with unique ``raw_id`` values above ``after_id``."""
    return bars.withColumns(
        {
            "raw_id": generate_unique_ids(after_id),
            "source_url": expr("provider || '_download'"),
            "ingested_at": lit(ingested_at),
            "run_id": lit(run_id),
        }
    )


def _error_struct_sql(error: str, *details: str) -> str:
    fields = [
        f"{value} AS {name}"
        for name, value in zip(ERROR_DETAIL_TYPES, details, strict=True)
    ]
    return f"struct({error} AS error, {', '.join(fields)})"
