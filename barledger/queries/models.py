"""Model training, scoring and evaluation queries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from barledger.models import bad_bars, direction, garch, segments, volatility
from barledger.models import revision_risk as revision_model
from barledger.queries.snapshot import EOD_RUN, read_table
from barledger.schemas import CURATED_BARS, RAW_BARS
from barledger.sources.scratch import new_scratch_path

TRAINING_CUTOFF = date(2024, 6, 1)

# More recent bars may still be revised, so their labels are not yet known.
SETTLING_DAYS = 14
LAST_SETTLED_DAY = EOD_RUN.today - timedelta(days=SETTLING_DAYS)


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each series' volatility over the next five bars, from ``cutoff`` onward.

    The model is trained on data known before the cutoff, then saved and reloaded. Each prediction
    includes the actual value and a constant baseline for evaluation.
    """
    bars = read_table(spark, data_dir, CURATED_BARS)
    return volatility.volatility_forecast(
        bars, cutoff, new_scratch_path(spark, "volatility-model")
    )


def revision_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    last_day: date = LAST_SETTLED_DAY,
) -> DataFrame:
    """Return the revision probability and actual outcome of each new bar from ``cutoff`` onward.

    Consumers that cannot handle corrections can defer high-risk bars.
    """
    raw_bars = read_table(spark, data_dir, RAW_BARS)
    return revision_model.revision_risk(
        raw_bars, cutoff, last_day, new_scratch_path(spark, "revision-model")
    )


def series_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series into six groups by volatility and liquidity for peer comparison."""
    return segments.series_segments(read_table(spark, data_dir, CURATED_BARS))


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH per series to estimate shock response, persistence and next-bar volatility."""
    return garch.garch_fit(read_table(spark, data_dir, CURATED_BARS))


def next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each bar's next close is higher, retraining monthly.

    Predictions are out of sample and include the actual outcome. On typical market data, expect
    performance no better than chance.
    """
    return direction.next_day_direction(read_table(spark, data_dir, CURATED_BARS))


def direction_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the direction model's accuracy and skill score by month.

    A rising market inflates accuracy, so the model is compared with a constant-probability baseline.
    """
    return direction.evaluate_monthly_skill(next_day_direction(spark, data_dir))


def bad_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and its reason for each curated bar.

    The scores rank bars for review that pass validation but are still implausible.
    """
    return bad_bars.bad_bar_scores(read_table(spark, data_dir, CURATED_BARS))
