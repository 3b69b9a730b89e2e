"""Downstream outputs: views over curated bars, reports, the CSV export and the SQL catalog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from barledger.operators import indicators, report
from barledger.plans import catalog
from barledger.plans.derived import build_indicators, refresh_indicators
from barledger.plans.export import _summarise_bars
from barledger.plans.report import write_report
from barledger.queries.snapshot import read_table, read_tables, create_working_store
from barledger.schemas import CURATED_BARS, RAW_BARS, STORE_TABLES, WATCHLIST
from barledger.sources.parts import APPEND
from barledger.sources.scratch import new_scratch_path
from barledger.sources.store import Store, TableWrite

DEFAULT_AS_OF_TIME = datetime(2024, 6, 8, tzinfo=UTC)


def latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, close, volume and last run ID of each series' latest bar."""
    return indicators.latest_close(read_table(spark, data_dir, CURATED_BARS))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close, previous close and daily return.

    All other indicators build on this result. Date gaps are not filled.
    """
    return indicators.daily_returns(read_table(spark, data_dir, CURATED_BARS))


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and mean square of returns over a rolling 20-bar window.

    Unlike the variance, these can be pooled across series and are available for partial windows.
    """
    return indicators.return_moments(read_table(spark, data_dir, CURATED_BARS))


def tech_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's daily return, moving averages and rolling variance of returns.

    The 20- and 50-bar averages allow partial windows. The variance requires 20 returns.
    """
    return indicators.tech_indicators(read_table(spark, data_dir, CURATED_BARS))


def watchlist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily watchlist report, with one row of current metrics per active series.

    Each row uses that series' latest bar, so stale series can be identified by date.
    """
    return report.watchlist_report(
        *read_tables(spark, data_dir, CURATED_BARS, WATCHLIST)
    )


def watchlist_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the watchlist report as text, sorted by symbol, and return its numbered lines."""
    return write_report(
        create_working_store(spark, data_dir), new_scratch_path(spark, "report")
    )


def report_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Build a point-in-time report as of ``moment``, for audits and backtests.

    The report is rebuilt from raw because later corrections overwrite curated values.
    """
    return report.report_as_of(
        *read_tables(spark, data_dir, RAW_BARS, WATCHLIST), moment
    )


def indicator_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the indicator table, refresh it from staging and return the rewritten rows.

    A new or changed close affects only its own bar and the next 49, so other rows are not rewritten.
    """
    store = create_working_store(spark, data_dir)
    build_indicators(store)
    return refresh_indicators(store)


def curated_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated bars as CSV for consumers without Spark and return the manifest.

    The manifest has one row per provider and year, verified by reading the exported files back.
    """
    return _summarise_bars(
        create_working_store(spark, data_dir), new_scratch_path(spark, "export")
    )


def store_sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a new store in the SQL catalog and load the snapshot into it.

    Return one row per table and view. The before and after counts show that every object is
    queryable when empty and that registering the store again loses no data.
    """
    store = create_working_store(spark, data_dir, tables=[])
    catalog.publish(store)
    counts_before = catalog.describe(spark).selectExpr(
        "object_name", "row_count AS rows_before"
    )
    source_tables = zip(STORE_TABLES, read_tables(spark, data_dir, *STORE_TABLES))
    store.commit(
        *[TableWrite(store.table(spec), APPEND, df) for spec, df in source_tables]
    )
    catalog.publish(Store(spark, store.root))
    counts = catalog.describe(spark).join(counts_before, "object_name")
    return counts.select(
        "object_name", "kind", "rows_before", "row_count", "series_count"
    )
