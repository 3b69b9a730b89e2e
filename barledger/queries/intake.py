"""Ingestion queries for files and feed records: planning, validation, parsing and loading to raw."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barledger.operators import planning
from barledger.operators.payloads import parse_file_records
from barledger.operators.records import parse_feed
from barledger.operators.watchlist import get_active_series
from barledger.plans.derived import quarantine_records, screen_files
from barledger.plans.feed import land_feed
from barledger.plans.run import Run
from barledger.queries.snapshot import (
    EOD_RUN,
    FEED_RUN,
    read_table,
    read_tables,
    create_working_store,
)
from barledger.schemas import FEED_ROWS, SOURCE_FILES, WATCHLIST, WATERMARKS
from barledger.sources.landing import read_landing_folder, write_landing_folder
from barledger.sources.scratch import new_scratch_path


def fetch_plan(
    spark: SparkSession, data_dir: str, today: date = EOD_RUN.today
) -> DataFrame:
    """Build the download plan, with one row per active series.

    Each row has the URL, file name, load window and action: ``reuse`` if a usable cached file
    exists, otherwise ``fetch``.
    """
    watchlist, watermarks, files = read_tables(
        spark, data_dir, WATCHLIST, WATERMARKS, SOURCE_FILES
    )
    load_windows = planning.with_incremental_window(
        get_active_series(watchlist), watermarks, today
    )
    return planning.plan_fetches(load_windows, files, today)


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for every landed file and store the rejected ones.

    Providers often return error pages, notices or malformed text instead of data. This identifies
    those files before a load depends on them.
    """
    return screen_files(
        create_working_store(spark, data_dir), read_table(spark, data_dir, SOURCE_FILES)
    )


def landing_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payloads to a landing folder and read them back as text records.

    Each record keeps its file and line number so that downstream errors can be traced to the
    source. Unreadable files are skipped.
    """
    landing_path = new_scratch_path(spark, "landing")
    write_landing_folder(read_table(spark, data_dir, SOURCE_FILES), landing_path)
    return parse_file_records(read_landing_folder(spark, landing_path))


def file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid lines from all readable files.

    A load either drops these lines silently or fails their series. Each row includes the rejection
    reason, the effect on the load and the original text, so it can be reported to the provider.
    """
    files = read_table(spark, data_dir, SOURCE_FILES)
    return quarantine_records(create_working_store(spark, data_dir), files)


def feed_typed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and parse feed records, adding a row hash and validation result.

    Unusable values become null, and the record's other fields are preserved.
    """
    return parse_feed(read_table(spark, data_dir, FEED_ROWS))


def feed_raw_append(
    spark: SparkSession, data_dir: str, run: Run = FEED_RUN
) -> DataFrame:
    """Append feed records to the raw layer in a single run and return the appended rows.

    The same validation rules apply as for files, so raw is consistent across sources. Rejected
    records are quarantined.
    """
    feed = read_table(spark, data_dir, FEED_ROWS)
    return land_feed(create_working_store(spark, data_dir), feed, run).drop("raw_id")
