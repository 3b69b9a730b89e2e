"""Plan a run by determining the date range and source file for each series."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, length, lit, struct

from barledger.functions.dates import FLOOR_DATE, date_literal
from barledger.functions.text import URL_TEMPLATE, series_file_name, series_url
from barledger.operators.payloads import download_rejection_reason
from barledger.schemas import FILE_JOIN_KEY, SERIES_JOIN_KEY, SERIES_KEY

# Each load rereads this many calendar days before the watermark, to catch late corrections.
OVERLAP_DAYS = 10

# A cached file is reused only if it exceeds this size.
CACHE_SIZE_THRESHOLD_BYTES = 100

_REUSABLE = f"cached_bytes > {CACHE_SIZE_THRESHOLD_BYTES}"


def window_start(watermark: str, overlap_days: int = OVERLAP_DAYS) -> Column:
    """Return the watermark minus the overlap, or the floor date if the watermark is null."""
    return coalesce(date_sub(watermark, overlap_days), date_literal(FLOOR_DATE))


def with_watermark(series: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add each series' ``last_success_date``, regardless of status; null for a new series."""
    return series.join(
        watermarks.selectExpr(*SERIES_KEY, "last_success_date"), SERIES_JOIN_KEY, "left"
    )


def with_incremental_window(
    series: DataFrame,
    watermarks: DataFrame,
    today: date,
    overlap_days: int = OVERLAP_DAYS,
) -> DataFrame:
    """Add ``date_from`` and ``date_to`` for an incremental load, including the overlap.

    New series load their full history.
    """
    window_bounds = {
        "date_from": window_start("last_success_date", overlap_days),
        "date_to": date_literal(today),
    }
    return (
        with_watermark(series, watermarks)
        .withColumns(window_bounds)
        .drop("last_success_date")
    )


def with_full_window(series: DataFrame, today: date) -> DataFrame:
    """Add a ``date_from`` and ``date_to`` that span the full history."""
    window_bounds = {
        "date_from": date_literal(FLOOR_DATE),
        "date_to": date_literal(today),
    }
    return series.withColumns(window_bounds)


def build_source_manifest(
    series: DataFrame, url_template: str = URL_TEMPLATE
) -> DataFrame:
    """Add each series' ``file_name`` and ``url``. A symbol is never derived from a file name."""
    return series.withColumns(
        {"file_name": series_file_name(), "url": series_url(url_template)}
    )


def list_delivery_dates(files: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ascending order."""
    return sorted(day for (day,) in files.select("delivery_date").distinct().collect())


def filter_by_delivery_date(files: DataFrame, delivery_date: date) -> DataFrame:
    """Return the files requested for ``delivery_date``, including late arrivals."""
    return files.filter(col("delivery_date") == date_literal(delivery_date))


def get_latest_files(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``file_id`` and ``delivery_date`` of the most recently landed file for each name.

    ``extra_columns`` are additional columns to select from that file. No payload is read.
    """
    columns = ["file_id", "delivery_date", *extra_columns]
    latest_files = files.groupBy(FILE_JOIN_KEY).agg(
        F.max(struct("landed_at", *columns)).alias("newest")
    )
    return latest_files.selectExpr(
        *FILE_JOIN_KEY, *[f"newest.{name}" for name in columns]
    )


def get_cached_files(files: DataFrame, today: date) -> DataFrame:
    """Return the latest download before ``today`` per file name, ignoring empty and HTML payloads."""
    downloads = (
        files.filter(col("delivery_date") < date_literal(today))
        .filter(download_rejection_reason().isNull())
        .withColumn("cached_bytes", length("content").cast("long"))
    )
    column_renames = {"file_id": "cached_file_id", "delivery_date": "cached_on"}
    return get_latest_files(downloads, "cached_bytes").withColumnsRenamed(
        column_renames
    )


def choose_files(
    series: DataFrame, files: DataFrame, today: date, refresh: bool
) -> DataFrame:
    """Add the ``file_id``, ``delivery_date`` and ``source`` of each series' input file, if any.

    With ``refresh``, use the latest file. Otherwise, reuse an eligible cached file regardless of
    age, falling back to today's download on a cache miss.
    """
    series_files = series.withColumn("file_name", series_file_name())
    if refresh:
        return series_files.join(
            get_latest_files(files), FILE_JOIN_KEY, "left"
        ).withColumn("source", lit("fetch"))
    return (
        series_files.join(
            get_latest_files(filter_by_delivery_date(files, today)),
            FILE_JOIN_KEY,
            "left",
        )
        .join(get_cached_files(files, today), FILE_JOIN_KEY, "left")
        .selectExpr(
            *series_files.columns,
            f"if({_REUSABLE}, cached_file_id, file_id) AS file_id",
            f"if({_REUSABLE}, cached_on, delivery_date) AS delivery_date",
            f"if({_REUSABLE}, 'reuse', 'fetch') AS source",
        )
    )


def plan_fetches(
    load_windows: DataFrame,
    files: DataFrame,
    today: date,
    refresh: bool = False,
    url_template: str = URL_TEMPLATE,
) -> DataFrame:
    """Return the URL and action (``fetch``, or ``reuse`` from cache) for each series with a load window."""
    manifest = build_source_manifest(load_windows, url_template)
    series_counts = manifest.groupBy(FILE_JOIN_KEY).agg(
        count("*").alias("series_on_file")
    )
    file_metadata = series_counts.join(
        get_cached_files(files, today), FILE_JOIN_KEY, "left"
    )
    return manifest.join(file_metadata, FILE_JOIN_KEY).selectExpr(
        *SERIES_KEY,
        "file_name",
        "url",
        "series_on_file",
        "cached_file_id",
        "cached_bytes",
        f"if({_REUSABLE} AND NOT {refresh}, 'reuse', 'fetch') AS action",
        "date_from",
        "date_to",
    )
