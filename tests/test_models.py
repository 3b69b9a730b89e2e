"""Test model accuracy on held-out data and check for look-ahead bias."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from barledger.models import bad_bars, direction, volatility
from barledger.queries import models
from barledger.queries.snapshot import read_table
from barledger.schemas import CURATED_BARS, RAW_BARS
from tests.compare import assert_same_table
from tests.rows import nth_day, make_df, make_series_rows, values


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * (~labels).sum())


def garch_log_likelihood(returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray):
    """Return the GARCH(1,1) log-likelihood and one-step-ahead variance by direct recursion."""
    variance = long_run_variance = np.mean(returns**2)
    total = 0
    for value in returns:
        total = total + np.log(variance) + value**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return -0.5 * total, variance


def test_volatility_forecast_beats_baseline(spark, data_root):
    result = models.volatility_forecast(spark, str(data_root / "sf0.1")).toPandas()
    mae = (result.predicted - result.actual).abs().mean()
    assert mae <= 0.85 * (result.baseline - result.actual).abs().mean()


def test_volatility_forecast_does_not_clip_returns_over_100_percent(tmp_path):
    bars_df = make_df(CURATED_BARS, make_series_rows(4.0 ** np.arange(80)))
    forecast_df = volatility.volatility_forecast(
        bars_df, nth_day(60), str(tmp_path / "model")
    )
    assert values(forecast_df, "predicted") == pytest.approx([3] * 15, rel=1e-3)


def test_predictions_have_no_look_ahead_bias(spark, data_dir, tmp_path):
    bars_df = read_table(spark, data_dir, CURATED_BARS)
    cutoff = date(2024, 6, 7)
    is_after_cutoff = col("trading_date") > cutoff
    perturbed_df = bars_df.withColumn(
        "close", col("close") * when(is_after_cutoff, 3).otherwise(1)
    )
    forecasts = [
        volatility.volatility_forecast(df, models.TRAINING_CUTOFF, str(tmp_path / name))
        for name, df in {"plain": bars_df, "shaken": perturbed_df}.items()
    ]
    assert_same_table(*[df.where(~is_after_cutoff).drop("actual") for df in forecasts])
    directions = map(direction.next_day_direction, [bars_df, perturbed_df])
    assert_same_table(*[df.where(~is_after_cutoff).drop("rose") for df in directions])


def test_revision_risk_ranks_revised_bars_first(spark, data_root):
    result = models.revision_risk(spark, str(data_root / "sf0.1")).toPandas()
    assert roc_auc(result.revised, result.risk) >= 0.7


def test_direction_model_learns_mean_reversion():
    rng = np.random.default_rng(0)
    # Each return reverses the sign of the previous one with probability 0.9.
    signs = np.cumprod(rng.choice([-1, 1], (10, 150), p=[0.9, 0.1]), axis=1)
    closes = np.cumprod(1 + signs * rng.uniform(0.005, 0.02, signs.shape), axis=1)
    rows = [
        row
        for n, series_closes in enumerate(closes)
        for row in make_series_rows(series_closes, f"S{n}")
    ]
    result = (
        direction.next_day_direction(make_df(CURATED_BARS, rows)).dropna().toPandas()
    )
    assert (result.predicted_rise == result.rose).mean() > 0.85
    assert (result.groupby("model_month").trained_on.first().diff().dropna() > 0).all()


def test_flags_only_injected_errors_as_suspect():
    rng = np.random.default_rng(0)
    rows = make_series_rows(100 * np.cumprod(1 + rng.normal(0, 0.01, 400)))
    for row in rows:
        row.update(
            high=row["close"] * 1.01,
            low=row["close"] * 0.99,
            volume=rng.uniform(1e4, 3e4),
        )
    # Inject synthetic errors: a misplaced decimal point, an outlier high and a volume unit error.
    rows[100]["close"] *= 10
    rows[200]["high"] *= 2
    rows[300]["volume"] *= 1e6
    suspect_df = bad_bars.bad_bar_scores(make_df(CURATED_BARS, rows)).where(
        "is_suspect"
    )
    assert values(suspect_df, "trading_date") == [
        nth_day(100),
        nth_day(200),
        nth_day(300),
    ]
