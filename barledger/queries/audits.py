"""Audit queries for the store, its run logs and provider deliveries."""

from pyspark.sql import DataFrame, SparkSession

from barledger.audits import (
    constraints,
    deliveries,
    growth,
    health,
    reconciliation,
    revisions,
)
from barledger.audits.mismatches import find_price_jumps
from barledger.plans.derived import build_bar_versions
from barledger.queries.snapshot import read_table, read_tables, create_working_store
from barledger.schemas import (
    CURATED_BARS,
    FEED_ROWS,
    RAW_BARS,
    SOURCE_FILES,
    STAGED_BARS,
    STORE_TABLES,
    SYMBOL_RUNS,
    WATCHLIST,
    WATERMARKS,
)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations per table and rule, since Parquet enforces no constraints.

    The feed is also audited to show how much invalid data the load has to reject.
    """
    tables = {spec.name: read_table(spark, data_dir, spec) for spec in STORE_TABLES}
    tables[FEED_ROWS.name] = constraints.parse_unvalidated_feed(
        read_table(spark, data_dir, FEED_ROWS)
    )
    return constraints.audit_tables(tables)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and logged row counts in raw and staging for each load attempt."""
    tables = read_tables(spark, data_dir, SYMBOL_RUNS, RAW_BARS, STAGED_BARS)
    return reconciliation.count_rows_by_layer(*tables)


def layer_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load attempts whose logged row counts do not match raw or staging.

    A mismatch indicates missing rows, a missing log entry or an interrupted run.
    """
    tables = read_tables(spark, data_dir, SYMBOL_RUNS, RAW_BARS, STAGED_BARS)
    return reconciliation.find_count_mismatches(*tables)


def layer_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load attempt's first two bars in raw and in staging for manual inspection."""
    return reconciliation.sample_layers(
        *read_tables(spark, data_dir, RAW_BARS, STAGED_BARS)
    )


def curated_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile curated bars against raw and return the mismatches.

    Detects unmerged bars, curated bars with no raw rows, and incorrect revision counts.
    """
    return reconciliation.find_curated_mismatches(
        *read_tables(spark, data_dir, RAW_BARS, CURATED_BARS)
    )


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each bar's version history with validity intervals (SCD Type 2).

    Supports point-in-time lookups with far fewer rows than the raw layer.
    """
    return build_bar_versions(create_working_store(spark, data_dir))


def revision_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions by provider and bar age in days.

    ``covered_share`` is the fraction of revisions an overlap window of that length would capture.
    """
    return revisions.profile_revision_lag(read_table(spark, data_dir, RAW_BARS))


def missed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical bars that differ between the provider's latest file and curated.

    These bars predate the overlap window, so they remain incorrect until the history is restated.
    """
    tables = read_tables(spark, data_dir, SOURCE_FILES, WATERMARKS, CURATED_BARS)
    return deliveries.find_missed_corrections(*tables)


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates added, removed and changed in each readable file since its previous delivery.

    A normal daily delivery adds one bar. Other changes indicate that the provider revised history.
    """
    return deliveries.diff_deliveries(read_table(spark, data_dir, SOURCE_FILES))


def feed_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed records whose close differs from the previous curated close by more than 15 percent.

    These records pass load validation, but most are stock splits or data entry errors.
    """
    return find_price_jumps(*read_tables(spark, data_dir, FEED_ROWS, CURATED_BARS))


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each active series as current, failing, stale or never loaded.

    A load can succeed on a file that is no longer updated, so data freshness is checked as well as
    the run log.
    """
    return health.classify_series_freshness(
        *read_tables(spark, data_dir, WATCHLIST, CURATED_BARS, SYMBOL_RUNS)
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive load failures per series, with the time to recovery.

    One row per incident is easier to act on than one per failed nightly run.
    """
    return health.find_failure_streaks(read_table(spark, data_dir, SYMBOL_RUNS))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failed loads by provider and error type to help prioritise fixes."""
    return health.summarise_failure_reasons(read_table(spark, data_dir, SYMBOL_RUNS))


def load_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up attempts, row counts and durations by provider and day for the operations dashboard."""
    return health.build_load_health_rollup(read_table(spark, data_dir, SYMBOL_RUNS))


def approx_raw_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly raw row counts and approximate distinct series, bars, versions and runs.

    The difference between rows and versions measures the duplicates stored by overlapping loads.
    """
    return growth.estimate_raw_cardinality(read_table(spark, data_dir, RAW_BARS))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that account for at least 2 percent of a day's raw rows.

    These heavy hitters indicate either backfills or jobs that reload too often.
    """
    return growth.find_heavy_hitter_series(read_table(spark, data_dir, RAW_BARS))
