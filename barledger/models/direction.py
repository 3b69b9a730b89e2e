"""Walk-forward evaluation of how well the indicators predict the direction of the next close.

Each month has its own model, trained on all outcomes known before that month began. The models use
linear discriminant analysis (LDA), whose sufficient statistics are additive, so a single
aggregation is enough to train all of them.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lead, trunc

from barledger.functions.frames import sql
from barledger.functions.windows import series_window
from barledger.models.moments import Moments, clip_sql, collect_moments
from barledger.operators.indicators import with_indicators
from barledger.schemas import BAR_KEY
from barledger.sources.scratch import materialize

MIN_EXAMPLES_PER_OUTCOME = 25
RIDGE_PENALTY = 0.01

_MODEL_SCHEMA = pa.schema(
    {
        "model_month": pa.date32(),
        "trained_on": pa.int64(),
        "intercept": pa.float64(),
        "weights": pa.list_(pa.float64()),
    }
)

# Scale moves by each series' volatility so that all series can share one model.
_VOLATILITY = "(sqrt(var_20d) + 0.001)"
_FEATURES = {
    "last_move": clip_sql(f"daily_return / {_VOLATILITY}", 4),
    "short_trend": clip_sql(f"(close / sma_20 - 1) / {_VOLATILITY}", 10),
    "long_trend": clip_sql(f"(sma_20 / sma_50 - 1) / {_VOLATILITY}", 10),
    "log_volatility": clip_sql(f"ln({_VOLATILITY})", 10),
    "stood_still": "if(daily_return = 0, 1D, 0D)",
}


def build_direction_examples(bars: DataFrame) -> DataFrame:
    """Build features and labels for the bars that have all indicators.

    The label ``rose`` is true if the next close is higher. ``known_in`` is the month it was observed.
    """
    window = series_window()
    return (
        with_indicators(bars)
        .withColumns(
            {
                "rose": lead("close").over(window) > col("close"),
                "known_in": trunc(lead("trading_date").over(window), "month"),
                "model_month": trunc("trading_date", "month"),
            }
        )
        .filter("var_20d IS NOT NULL")
        .selectExpr(
            *BAR_KEY,
            "rose",
            "known_in",
            "model_month",
            *[f"{expr} AS {name}" for name, expr in _FEATURES.items()],
        )
    )


def next_day_direction(bars: DataFrame) -> DataFrame:
    """Return out-of-sample predictions for the bars in each month that has a model.

    ``rose`` is the actual outcome. It is null for a series' latest bar, which has no next close yet.
    """
    examples = materialize(build_direction_examples(bars), "direction-examples")
    examples_with_month = examples.selectExpr(
        "*", "coalesce(known_in, model_month) AS month"
    )
    monthly_moments = collect_moments(
        examples_with_month, list(_FEATURES), ["month", "rose"]
    )
    models = pa.Table.from_pylist(
        list(_fit_monthly_models(monthly_moments)), _MODEL_SCHEMA
    )
    log_odds = " + ".join(
        f"weights[{index}] * {name}" for index, name in enumerate(_FEATURES)
    )
    return (
        # Small enough to broadcast: one model per calendar month.
        examples.join(
            broadcast(bars.sparkSession.createDataFrame(models)), "model_month"
        )
        .selectExpr(
            "*", f"1 / (1 + exp(-(intercept + {log_odds}))) AS rise_probability"
        )
        .selectExpr(
            *BAR_KEY,
            "model_month",
            "trained_on",
            "rise_probability",
            "rise_probability > 0.5 AS predicted_rise",
            "rose",
        )
    )


def evaluate_monthly_skill(predictions: DataFrame) -> DataFrame:
    """Evaluate each month's model on the bars with a known outcome.

    ``brier_score`` is the mean squared error of the probabilities. ``skill`` is the Brier skill score
    relative to always predicting the month's actual ``rise_rate``; zero or less means no improvement.
    """
    return (
        predictions.filter("rose IS NOT NULL")
        .groupBy("model_month", "trained_on")
        .agg(
            *sql(
                "count(*) AS scored",
                "avg(double(rose)) AS rise_rate",
                "avg(double(predicted_rise = rose)) AS accuracy",
                "avg(pow(rise_probability - double(rose), 2)) AS brier_score",
            )
        )
        .selectExpr(
            "*", "1 - try_divide(brier_score, rise_rate * (1 - rise_rate)) AS skill"
        )
    )


def _fit_monthly_models(monthly_moments: dict[tuple, Moments]) -> Iterator[dict]:
    if not monthly_moments:
        return
    month = min(key[0] for key in monthly_moments)
    last_month = max(key[0] for key in monthly_moments)
    zero_moments = Moments(np.zeros((len(_FEATURES) + 1,) * 2))
    positives = negatives = zero_moments
    while month < last_month:
        positives += monthly_moments.get((month, True), zero_moments)
        negatives += monthly_moments.get((month, False), zero_moments)
        month = date(month.year + month.month // 12, month.month % 12 + 1, 1)
        if min(positives.count, negatives.count) >= MIN_EXAMPLES_PER_OUTCOME:
            yield {"model_month": month, **_fit_discriminant(positives, negatives)}


def _fit_discriminant(positives: Moments, negatives: Moments) -> dict:
    total = positives.count + negatives.count
    pooled_cov = (
        positives.count * positives.covariance + negatives.count * negatives.covariance
    ) / total
    weights = np.linalg.solve(
        pooled_cov + RIDGE_PENALTY * np.eye(len(pooled_cov)),
        positives.mean - negatives.mean,
    )
    intercept = (
        np.log(positives.count / negatives.count)
        - weights @ (positives.mean + negatives.mean) / 2
    )
    return {"trained_on": total, "intercept": intercept, "weights": weights}
