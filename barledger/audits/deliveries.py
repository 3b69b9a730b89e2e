"""Detect changes between provider deliveries and corrections missed by incremental loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    expr,
    lit,
    struct,
    unix_date,
)

from barledger.functions.dates import FLOOR_DATE, date_literal
from barledger.functions.frames import sql
from barledger.functions.parsing import (
    date_sql,
    fields_sql,
    first_field_sql,
    unquoted_sql,
)
from barledger.functions.text import series_file_name
from barledger.operators.payloads import (
    split_lines_sql,
    filter_readable_files,
    explode_record_lines,
    with_date_count,
    with_lines,
)
from barledger.operators.planning import OVERLAP_DAYS, get_latest_files
from barledger.operators.records import LANDABLE, validate_lines
from barledger.scaling.reach import build_source_file_filter
from barledger.scaling.timeline import Timeline
from barledger.schemas import (
    BAR_KEY,
    BAR_JOIN_KEY,
    FILE_JOIN_KEY,
    SERIES_JOIN_KEY,
    FIELD_TEXT_COLUMNS,
    FILE_KEY,
    MEASURE_COLUMNS,
    SERIES_KEY,
)
from barledger.sources.scratch import Materializer, materialize


def find_missed_corrections(
    files: DataFrame,
    watermarks: DataFrame,
    curated: DataFrame,
    overlap_days: int = OVERLAP_DAYS,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Find bars before the overlap window that differ between a series' latest file and curated."""
    audit_ranges = watermarks.select(
        *SERIES_KEY,
        series_file_name().alias("file_name"),
        date_literal(FLOOR_DATE).alias("date_from"),
        date_sub("last_success_date", overlap_days + 1).alias("date_to"),
    )
    latest_files = materializer(
        audit_ranges.join(get_latest_files(files), FILE_JOIN_KEY), "newest-files"
    )
    payloads = files.filter(build_source_file_filter(latest_files)).select(
        "file_id", "content"
    )
    readable_files = latest_files.join(
        filter_readable_files(payloads), "file_id", "left_semi"
    )
    audit_files = materializer(readable_files, "compared-files")
    (cutoff_day,) = audit_files.select(F.max(unix_date("date_to"))).first()
    historical_bars = curated.filter(
        col("trading_date") <= date_from_unix_date(lit(cutoff_day))
    )
    stored_bars = historical_bars.join(audit_files, SERIES_JOIN_KEY).filter(
        "trading_date BETWEEN date_from AND date_to"
    )

    lines = explode_record_lines(with_lines(audit_files.join(payloads, "file_id")))
    # The join to curated reuses the shuffle and sort that select each date's first line.
    source_bars = (
        validate_lines(lines)
        .filter(LANDABLE)
        .withColumn(
            "first_line_no", F.min("line_no").over(Window.partitionBy(BAR_JOIN_KEY))
        )
        .filter("line_no = first_line_no")
    )
    values_sql = f"struct({', '.join(MEASURE_COLUMNS)}, row_hash, file_id)"
    change_type_sql = f"""CASE
        WHEN held IS NULL THEN 'added'
        WHEN sent IS NULL THEN 'withdrawn'
        WHEN {" OR ".join(f"sent.{name} != held.{name}" for name in MEASURE_COLUMNS)} THEN 'changed'
        WHEN sent.row_hash != held.row_hash THEN 'respelled'
    END AS kind"""
    return (
        source_bars.selectExpr(*BAR_KEY, f"{values_sql} AS sent")
        .join(
            stored_bars.selectExpr(*BAR_KEY, f"{values_sql} AS held"),
            BAR_JOIN_KEY,
            "full",
        )
        .selectExpr(
            *BAR_KEY,
            change_type_sql,
            "held.close AS stored_close",
            "sent.close AS source_close",
            "nvl(sent.file_id, held.file_id) AS file_id",
        )
        .filter("kind IS NOT NULL")
    )


def diff_deliveries(files: DataFrame) -> DataFrame:
    """Count the dates added, removed and changed in each readable file since the previous one.

    Both payloads are joined into one row, so their records are compared without a shuffle.
    """
    # Force a sort-merge join: payloads compress so well that Spark might try to broadcast them.
    payloads = files.select("file_id", "content").hint("merge")
    file_pairs = (
        _pair_consecutive_files(files)
        .join(payloads.toDF("new_id", "new"), "new_id")
        .join(payloads.toDF("old_id", "old"), "old_id")
        .selectExpr(
            "*",
            f"{split_lines_sql('new')} AS later",
            f"{split_lines_sql('old')} AS earlier",
        )
        .drop("new", "old")
        # Lines common to both files can be skipped, unless either file has duplicate dates.
        .withColumns(
            {
                "later": expr("if(has_repeats, later, array_except(later, earlier))"),
                "earlier": expr(
                    "if(has_repeats, earlier, array_except(earlier, later))"
                ),
            }
        )
        .transform(_first_line_by_date, "later")
        .transform(_first_line_by_date, "earlier")
    )
    change_types_sql = f"""map_zip_with(later, earlier, (day, new, old) -> CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed'
        WHEN new != old AND {_measure_texts("new")} != {_measure_texts("old")} THEN 'changed'
    END)"""
    pair_key = ["file_id", "previous_file_id", *FILE_KEY]
    return (
        file_pairs.withColumnsRenamed(
            {"new_id": "file_id", "old_id": "previous_file_id"}
        )
        .selectExpr(
            *pair_key, "date_count", f"explode_outer({change_types_sql}) AS (day, kind)"
        )
        .groupBy(pair_key)
        .agg(
            *sql(
                "count_if(kind = 'added') AS added",
                "count_if(kind = 'removed') AS removed",
                "count_if(kind = 'changed') AS changed",
                "max(date_count) - count_if(kind IN ('added', 'changed')) AS unchanged",
                "min(if(kind IS NULL, NULL, day)) AS earliest_change",
            )
        )
    )


def _pair_consecutive_files(files: DataFrame) -> DataFrame:
    """Pair each readable file with the previous one, sorting only metadata and not payloads."""
    file_metadata = (
        with_date_count(with_lines(files)).filter("refusal IS NULL").drop("lines")
    )
    readable_files = materialize(file_metadata, "readable-files")
    return (
        Timeline(readable_files, FILE_JOIN_KEY, ["landed_at", "file_id"])
        .walk(readable_files, struct("file_id", "repeats_a_date"))
        .filter("carried IS NOT NULL")
        .selectExpr(
            "file_id AS new_id",
            "carried.file_id AS old_id",
            *FILE_KEY,
            "date_count",
            "repeats_a_date OR carried.repeats_a_date AS has_repeats",
        )
    )


def _first_line_by_date(files: DataFrame, lines: str) -> DataFrame:
    """Convert an array column of lines to a map from each valid date to its first line."""
    line_date_sql = date_sql(first_field_sql("line"))
    dated_lines_sql = f"transform({lines}, (line, number) -> struct({line_date_sql} AS day, number, line))"
    is_first = "entry.day IS NOT NULL AND entry.day IS DISTINCT FROM get(by_day, place - 1).day"
    return (
        files.withColumn("by_day", expr(f"sort_array({dated_lines_sql})"))
        .withColumn("firsts", expr(f"filter(by_day, (entry, place) -> {is_first})"))
        .withColumn(lines, expr("map_from_arrays(firsts.day, firsts.line)"))
        .drop("by_day", "firsts")
    )


def _measure_texts(line: str) -> str:
    measures_sql = (
        f"slice({fields_sql(line, len(FIELD_TEXT_COLUMNS))}, 2, {len(MEASURE_COLUMNS)})"
    )
    return f"transform({measures_sql}, field -> {unquoted_sql('field')})"
