"""Analytical queries over the curated bars."""

from pyspark.sql import DataFrame, SparkSession

from barledger.analytics import (
    backtest,
    cleaning,
    correlations,
    duplicates,
    factor,
    market,
    periods,
    risk,
    signals,
    similar,
)
from barledger.queries.snapshot import read_table, read_tables
from barledger.schemas import CURATED_BARS, RAW_BARS, WATCHLIST

INDEX_SERIES = ("alderfeed", "BROAD.IX")


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a series has no bars although its market was open.

    Each market's trading calendar is inferred from all its series, so no holiday list is needed.
    """
    return periods.find_bar_gaps(read_table(spark, data_dir, CURATED_BARS))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each provider's bars on each trading day.

    Gaps in individual series are trading halts. Many missing series indicate a faulty delivery.
    """
    return periods.compute_daily_coverage(read_table(spark, data_dir, CURATED_BARS))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly and monthly bars with returns, for charts and low-frequency strategies."""
    return periods.resample_bars(read_table(spark, data_dir, CURATED_BARS))


def filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closes over all weekdays in a series' date range, so series can join on date.

    Filled days are flagged and have no volume.
    """
    return periods.forward_fill_closes(read_table(spark, data_dir, CURATED_BARS))


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trailing returns over 7, 30 and 90 calendar days, and year to date."""
    return periods.compute_trailing_returns(read_table(spark, data_dir, CURATED_BARS))


def yearly_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's position within its 52-week range and flag breakouts."""
    return periods.compute_52_week_range(read_table(spark, data_dir, CURATED_BARS))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns beyond four standard deviations of the preceding 20 returns.

    Relative volume helps distinguish news-driven moves from bad prices.
    """
    return cleaning.find_return_outliers(read_table(spark, data_dir, CURATED_BARS))


def frozen_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more bars with an unchanged close.

    Without volume this indicates a trading halt. With volume, the price is probably stale.
    """
    return cleaning.find_frozen_closes(read_table(spark, data_dir, CURATED_BARS))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closes and volumes for stock splits.

    Incremental loads leave old bars at pre-split prices, so splits are inferred from overnight
    price jumps that match a common split ratio.
    """
    return cleaning.adjust_for_splits(read_table(spark, data_dir, CURATED_BARS))


def provider_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median close for each symbol and day covered by multiple providers.

    A day is ``disputed`` if the providers' closes differ by more than 0.5%.
    """
    return cleaning.compute_provider_consensus(
        read_table(spark, data_dir, CURATED_BARS)
    )


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the 20-bar and 50-bar simple moving averages.

    Each includes the return up to the next crossover, which following the signal would have earned.
    """
    return signals.find_sma_crossovers(read_table(spark, data_dir, CURATED_BARS))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20 bars, two standard deviations) to show overextended closes."""
    return signals.compute_bollinger_bands(read_table(spark, data_dir, CURATED_BARS))


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP, relative volume and on-balance volume, used to confirm price moves."""
    return signals.compute_volume_indicators(read_table(spark, data_dir, CURATED_BARS))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow EMAs, MACD and its signal line for each bar."""
    return signals.compute_ema_macd(read_table(spark, data_dir, CURATED_BARS))


def wilder_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) and average true range (ATR) for each bar."""
    return signals.compute_wilder_rsi_atr(read_table(spark, data_dir, CURATED_BARS))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers among active series, per provider and day."""
    return market.get_daily_top_movers(
        *read_tables(spark, data_dir, CURATED_BARS, WATCHLIST)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth across each provider's series.

    Includes counts of advancers, decliners and series above their long-term moving average, plus
    the cumulative advance-decline line.
    """
    return market.compute_market_breadth(read_table(spark, data_dir, CURATED_BARS))


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returns of an equal-weighted index of each provider's watchlist.

    A series counts only while on the watchlist, even if later removed, avoiding survivorship bias.
    """
    return market.compute_watchlist_index(
        *read_tables(spark, data_dir, CURATED_BARS, WATCHLIST)
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' maximum drawdown and the dates it spans."""
    return risk.max_drawdown(read_table(spark, data_dir, CURATED_BARS))


def benchmark_beta(
    spark: SparkSession, data_dir: str, index: tuple[str, str] = INDEX_SERIES
) -> DataFrame:
    """Compute each series' beta to the benchmark index and the component it leaves unexplained."""
    return risk.compute_benchmark_beta(
        read_table(spark, data_dir, CURATED_BARS), *index
    )


def volatility_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volatility deciles and their forward returns, to test for a risk premium."""
    return risk.compute_volatility_deciles(read_table(spark, data_dir, CURATED_BARS))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' volatility before and after clipping extreme returns.

    A single unadjusted split or misplaced decimal point can dominate the unclipped value.
    """
    return risk.compute_clipped_volatility(read_table(spark, data_dir, CURATED_BARS))


def loss_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the value at risk (VaR) implied by the report's volatility.

    Counts losses exceeding the 99% VaR, per provider and month.
    """
    return risk.backtest_value_at_risk(read_table(spark, data_dir, CURATED_BARS))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and tail return quantiles per provider and month, using a sketch."""
    return risk.compute_return_quantiles(read_table(spark, data_dir, CURATED_BARS))


def liquid_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the 500 most liquid series, for portfolio risk analysis."""
    return correlations.compute_liquid_correlations(
        read_table(spark, data_dir, CURATED_BARS)
    )


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the common market factor in recent returns and each series' exposure to it."""
    return factor.compute_market_factor(read_table(spark, data_dir, CURATED_BARS))


def approx_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of series whose recent returns have a rank correlation of at least 0.9.

    These are hedge candidates or duplicate listings of one instrument. The search is approximate
    and may miss about 1% of pairs at the threshold.
    """
    return similar.find_similar_series(read_table(spark, data_dir, CURATED_BARS))


def duplicate_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series to a group of series that represent the same instrument.

    Duplicates are detected by matching bars, regardless of symbol, to prevent double counting.
    """
    return duplicates.group_duplicate_series(read_table(spark, data_dir, CURATED_BARS))


def consolidated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate duplicate series into a single history per instrument."""
    bars = read_table(spark, data_dir, CURATED_BARS)
    return duplicates.consolidate_bars(bars, duplicates.group_duplicate_series(bars))


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding series in an uptrend, using only the data loaded as of each day.

    An uptrend means the 20-bar moving average is above the 50-bar one. Results for the same rule on
    final closes are included to show how much later revisions bias a backtest.
    """
    return backtest.point_in_time_backtest(
        *read_tables(spark, data_dir, RAW_BARS, CURATED_BARS)
    )
