"""Backtest a moving average crossover strategy on point-in-time closes.

The curated table holds only final closes, so backtesting on it introduces look-ahead bias from
later corrections and backfills. The raw table records when each close was ingested.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lead, product, struct, unix_date

from barledger.functions.dates import utc_date
from barledger.functions.frames import sql
from barledger.functions.windows import (
    simple_return,
    series_window,
    rolling_window,
    cumulative_frame,
)
from barledger.operators.staging import filter_accepted_rows
from barledger.scaling.batches import GroupedBatch, map_groups
from barledger.schemas import BAR_KEY, BAR_TYPES, BAR_JOIN_KEY, SERIES_JOIN_KEY, DOUBLE

FAST_BARS, SLOW_BARS = 20, 50

# Relative margin the fast average needs over the slow one, so rounding error cannot cause a signal.
MIN_TREND_MARGIN = 1e-9

_OPEN_ENDED_DAY = np.iinfo(np.int32).max


def point_in_time_backtest(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Compute the return from holding uptrending series for one bar, per provider and day.

    A bar is a candidate if it was ingested on its trading date, has a full slow window and has a
    next bar. Signals come from ``compute_point_in_time_averages`` and returns from ``curated``.
    ``hindsight_return`` uses signals from ``curated`` instead, and ``flipped`` counts the
    candidates where the two signals differ.
    """
    fast, slow = (
        avg("close").over(rolling_window(size)) for size in (FAST_BARS, SLOW_BARS)
    )
    hindsight = curated.select(
        *BAR_KEY,
        simple_return(lead("close").over(series_window()), "close").alias("outcome"),
        _is_uptrend(fast, slow).alias("in_hindsight"),
    )
    signals = compute_point_in_time_averages(raw).withColumn(
        "signal", _is_uptrend(col("fast"), col("slow"))
    )
    daily_returns = (
        signals.join(hindsight.filter("outcome IS NOT NULL"), BAR_JOIN_KEY)
        .groupBy("provider", "trading_date")
        .agg(
            *sql(
                "count(*) AS candidates",
                "count_if(signal) AS held",
                "nvl(avg(outcome) FILTER (WHERE signal), 0) AS strategy_return",
                "nvl(avg(outcome) FILTER (WHERE in_hindsight), 0) AS hindsight_return",
                "count_if(signal != in_hindsight) AS flipped",
            )
        )
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("provider").orderBy("trading_date")
    )
    return daily_returns.select(
        "provider",
        "trading_date",
        "candidates",
        "held",
        "strategy_return",
        product(1 + daily_returns.strategy_return)
        .over(cumulative_window)
        .alias("equity"),
        "hindsight_return",
        "flipped",
    )


def compute_point_in_time_averages(raw: DataFrame) -> DataFrame:
    """Compute each bar's ``fast`` and ``slow`` moving averages as of the end of its day in UTC.

    Late-arriving bars and bars with too little history at that time are omitted.
    """
    output_types = dict(BAR_TYPES, fast=DOUBLE, slow=DOUBLE)
    sort_columns = ["trading_date", "known_from"]
    return map_groups(
        get_close_versions(raw),
        SERIES_JOIN_KEY,
        sort_columns,
        _average_known_closes,
        output_types,
    )


def get_close_versions(raw: DataFrame) -> DataFrame:
    """Return each version of a bar's close, valid for epoch days ``[known_from, known_until)``.

    Same-day reloads are deduplicated to the latest before the shuffle, and unchanged versions are
    dropped after it, so frequently reloaded series do not cause skew.
    """
    known_from = unix_date(greatest("trading_date", utc_date("ingested_at"))).alias(
        "known_from"
    )
    version_window = Window.partitionBy(BAR_JOIN_KEY).orderBy("known_from")
    return (
        filter_accepted_rows(raw)
        .groupBy(*BAR_JOIN_KEY, known_from)
        .agg(F.max(struct("run_id", "close")).alias("last_load"))
        .withColumn(
            "close", F.max("last_load").over(cumulative_frame(version_window))["close"]
        )
        .withColumn("close_before", F.lag("close").over(version_window))
        .filter("close IS DISTINCT FROM close_before")
        .withColumn(
            "known_until",
            lead("known_from", default=_OPEN_ENDED_DAY).over(version_window),
        )
        .select(*BAR_KEY, "close", "known_from", "known_until")
    )


def _is_uptrend(fast: Column, slow: Column) -> Column:
    return fast - slow > MIN_TREND_MARGIN * slow


def _average_known_closes(versions: GroupedBatch) -> dict[str, object]:
    """Average the close versions valid on each on-time bar's day, in a vectorised backward scan."""
    close, known_from, known_until = map(
        versions.numbers, ["close", "known_from", "known_until"]
    )
    day = versions.numbers("trading_date").astype("datetime64[D]").astype(np.int64)
    counts = np.zeros(len(day), np.int64)
    fast_sum = np.zeros(len(day))
    slow_sum = np.zeros(len(day))
    pending = np.flatnonzero(known_from == day)
    lag = 0
    while len(pending):
        is_valid = (known_from[pending - lag] <= day[pending]) & (
            day[pending] < known_until[pending - lag]
        )
        matched = pending[is_valid]
        fast_sum[matched] += np.where(
            counts[matched] < FAST_BARS, close[matched - lag], 0
        )
        slow_sum[matched] += close[matched - lag]
        counts[matched] += 1
        lag += 1
        pending = pending[
            (counts[pending] < SLOW_BARS) & (versions.position[pending] >= lag)
        ]
    complete = np.flatnonzero(counts == SLOW_BARS)
    keys = {
        name: column.take(complete)
        for name, column in versions.per_row(BAR_KEY).items()
    }
    return keys | {
        "fast": fast_sum[complete] / FAST_BARS,
        "slow": slow_sum[complete] / SLOW_BARS,
    }
