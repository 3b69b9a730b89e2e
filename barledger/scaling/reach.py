"""Prune historical data so that a load does not shuffle it.

Most series need only recent days and today's file, but a few are new, stale or restated and need
years of lookback. No single cutoff date can therefore prune the stored bars or files, and
per-series dates are too large to broadcast. Instead, one cutoff covers most series and only the
outliers are listed.

Each filter may keep extra rows, so it precedes a join rather than replacing it.
Catalyst pushes it down to the scans.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    lit,
    unix_date,
    xxhash64,
)

from barledger.functions.frames import split, stack
from barledger.scaling.hot_keys import prefilter
from barledger.schemas import BAR_JOIN_KEY, SERIES_JOIN_KEY, SERIES_KEY
from barledger.sources.store import Table
from barledger.sources.tables import small_table_bytes

# The cutoff covers all but this fraction of the keys. Broadcast lists are capped at 32 MB of keys.
LOOKBACK_OUTLIER_FRACTION = 0.25
MAX_BROADCAST_KEYS = 4_000_000


def should_prune(table: Table) -> bool:
    """Return whether the table is large enough to justify the extra Spark jobs for pruning."""
    return table.is_larger_than(small_table_bytes(table.store.spark))


def get_series_start_dates(bars: DataFrame) -> DataFrame:
    """Return each series' earliest trading date in ``bars`` as ``date_from``."""
    return bars.groupBy(SERIES_JOIN_KEY).agg(F.min("trading_date").alias("date_from"))


def read_from_start_dates(
    table: Table,
    start_dates: DataFrame,
    max_listed: int = MAX_BROADCAST_KEYS,
    resolved: bool = True,
) -> DataFrame:
    """Read bars from each series' ``date_from`` on, including overwritten ones unless ``resolved``.

    One scan reads from the cutoff date onward. A second reads older months for the outlier series
    only, starting at their earliest stored bar, which is found by scanning the key columns.
    """
    read = table.read if resolved else table.unresolved
    if not should_prune(table):
        return read()
    # Identify each series by its hash. A collision only lets a few extra bars through.
    series_hash = xxhash64(*SERIES_KEY)
    key_dates = start_dates.select(
        series_hash.alias("key"), col("date_from").alias("since"), "provider_symbol"
    )
    if not (bounds := _compute_pruning_bounds(key_dates, max_listed)):
        return read().limit(0)
    earliest, cutoff, num_keys = bounds
    recent = (
        read(cutoff).filter(_is_in_keys(series_hash, key_dates))
        if num_keys <= max_listed
        else read(cutoff)
    )

    outliers = key_dates.filter(col("since") < cutoff)

    def filter_to_outliers(bars: DataFrame) -> DataFrame:
        prefiltered = prefilter(bars, outliers, "provider_symbol")
        return prefiltered.filter(_is_in_keys(series_hash, outliers))

    older_bars = filter_to_outliers(table.unresolved(earliest, cutoff))
    (first_stored_day,) = older_bars.select(F.min(unix_date("trading_date"))).first()
    if first_stored_day is None:
        return recent
    return recent.unionByName(
        filter_to_outliers(read(_date_from_epoch_day(first_stored_day), cutoff))
    )


def build_source_file_filter(
    attempts: DataFrame, max_listed: int = MAX_BROADCAST_KEYS
) -> Column:
    """Build a predicate that keeps the source file selected by each attempt."""
    attempts_with_file = attempts.filter("file_id IS NOT NULL")
    key_dates = attempts_with_file.selectExpr(
        "file_id AS key", "delivery_date AS since"
    )
    return _build_pruning_filter(
        col("file_id"), col("delivery_date"), key_dates, max_listed
    )


def build_start_date_filter(
    start_dates: DataFrame, max_listed: int = MAX_BROADCAST_KEYS
) -> Column:
    """Express ``read_from_start_dates`` as a predicate, for bars not stored by trading month."""
    series_hash = xxhash64(*SERIES_KEY)
    key_dates = start_dates.select(
        series_hash.alias("key"), col("date_from").alias("since")
    )
    return _build_pruning_filter(
        series_hash, col("trading_date"), key_dates, max_listed
    )


def left_join_recent(table: Table, recent: DataFrame) -> DataFrame:
    """Left join the full table to ``recent`` on the bar key. Pruned bars bypass the join."""
    if not should_prune(table):
        return table.read().join(recent, BAR_JOIN_KEY, "left")
    candidates, passthrough = split(table.read(), build_bar_prefilter(recent))
    return stack(candidates.join(recent, BAR_JOIN_KEY, "left"), passthrough)


def build_bar_prefilter(bars: DataFrame) -> Column:
    """Build a predicate that matches at least every row whose bar key is in ``bars``."""
    return build_start_date_filter(
        get_series_start_dates(bars.dropna(subset=BAR_JOIN_KEY))
    )


def _build_pruning_filter(
    key: Column, date_col: Column, key_dates: DataFrame, max_listed: int
) -> Column:
    if not (bounds := _compute_pruning_bounds(key_dates, max_listed)):
        return lit(False)
    earliest, cutoff, num_keys = bounds
    is_outlier = _is_in_keys(key, key_dates.filter(col("since") < cutoff))
    date_filter = (date_col >= earliest) & ((date_col >= cutoff) | is_outlier)
    return (
        date_filter & _is_in_keys(key, key_dates)
        if num_keys <= max_listed
        else date_filter
    )


def _compute_pruning_bounds(
    key_dates: DataFrame, max_listed: int
) -> tuple[Column, Column, int] | None:
    """Return the earliest date, cutoff date and count of ``(key, since)`` rows, or None if empty.

    Keys are counted before any are broadcast. If too many need a long lookback, the cutoff moves
    earlier so that the outlier list stays within its limit.
    """
    # At most one row per calendar day.
    counts_by_day = sorted(key_dates.groupBy(unix_date("since")).count().collect())
    if not counts_by_day:
        return None
    days, counts = zip(*counts_by_day)
    max_outliers = min(max_listed, LOOKBACK_OUTLIER_FRACTION * sum(counts))
    cutoff = next(
        day
        for day, cumulative in zip(days, accumulate(counts))
        if cumulative > max_outliers
    )
    return _date_from_epoch_day(days[0]), _date_from_epoch_day(cutoff), sum(counts)


def _date_from_epoch_day(epoch_day: int) -> Column:
    return date_from_unix_date(lit(epoch_day))


def _is_in_keys(key: Column, keys_df: DataFrame) -> Column:
    return key.isin(broadcast(keys_df.select("key")))
