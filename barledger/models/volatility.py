"""Forecast a series' mean absolute return from its recent absolute returns and ranges.

The model is a heterogeneous autoregression (HAR; Corsi, 2009) pooled over all series. It is fitted
in log space, where stock splits and mistyped prices have little influence and the fit tracks the
median.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lead, lit, ln, log, row_number

from barledger.functions.windows import series_window, rolling_window
from barledger.models.moments import clip_sql
from barledger.operators.indicators import with_returns
from barledger.schemas import BAR_KEY
from barledger.sources.scratch import materialize

HORIZON_BARS = 5
MIN_HISTORY_BARS = 20
WINDOW_SIZES = [5, 20, 50]

# Larger moves reflect one-off events rather than volatility, so features clip them to this value.
MAX_MOVE = 0.2

# Added before taking logarithms to avoid log(0) on flat series.
VOLATILITY_FLOOR = 0.001

_FEATURES = {
    f"{metric}_{window_size}": (metric, window_size)
    for metric in ["move", "range"]
    for window_size in WINDOW_SIZES
}


def build_volatility_examples(bars: DataFrame) -> DataFrame:
    """Build features and targets for bars with enough history and a full forecast horizon.

    ``actual`` is the target, and ``known_on`` is the date it was observed.
    """
    window = series_window()
    clipped_moves = with_returns(bars).selectExpr(
        "*",
        f"{clip_sql('abs(daily_return)', MAX_MOVE)} AS move",
        f"{clip_sql('ln(high) - ln(low)', MAX_MOVE)} AS range",
    )
    examples = clipped_moves.select(
        *BAR_KEY,
        row_number().over(window).alias("nth"),
        expr("avg(abs(daily_return))")
        .over(window.rowsBetween(1, HORIZON_BARS))
        .alias("actual"),
        lead("trading_date", HORIZON_BARS).over(window).alias("known_on"),
        *[
            log(avg(metric).over(rolling_window(window_size)) + VOLATILITY_FLOOR).alias(
                name
            )
            for name, (metric, window_size) in _FEATURES.items()
        ],
    )
    return examples.filter(f"nth > {MIN_HISTORY_BARS} AND known_on IS NOT NULL").drop(
        "nth"
    )


def volatility_forecast(bars: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on targets observed before ``cutoff``, save the model, and score bars from that date on.

    ``baseline`` is a constant benchmark forecast: the mean ``actual`` of the training set.
    Examples with a non-finite ``actual`` are scored but excluded from training.
    """
    examples = materialize(build_volatility_examples(bars), "volatility-examples")
    examples = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(examples)
    training_set = examples.filter(
        f"known_on < DATE '{cutoff}' AND actual < double('inf')"
    )
    scoring_set = examples.filter(f"trading_date >= DATE '{cutoff}'")

    baseline = training_set.agg(avg("actual")).first()[0]
    if baseline is None:
        scoring_set = scoring_set.filter("false").withColumn("prediction", lit(0.0))
    else:
        labelled = training_set.withColumn(
            "label", ln(col("actual") + VOLATILITY_FLOOR)
        )
        LinearRegression(solver="normal", regParam=1e-4).fit(labelled).save(model_path)
        scoring_set = LinearRegressionModel.load(model_path).transform(scoring_set)
    return scoring_set.select(
        *BAR_KEY,
        "actual",
        lit(baseline).cast("double").alias("baseline"),
        expr(f"greatest(exp(prediction) - {VOLATILITY_FLOOR}D, 0) AS predicted"),
    )
