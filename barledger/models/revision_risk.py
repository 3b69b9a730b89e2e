"""Predict whether a bar ingested on its trading date will later be revised by its provider."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barledger.functions import rules
from barledger.functions.dates import utc_date
from barledger.functions.frames import sql
from barledger.functions.windows import preceding_frame, series_window
from barledger.schemas import BAR_KEY, BAR_JOIN_KEY, MEASURE_COLUMNS
from barledger.sources.scratch import materialize

# Feature hashing gives each provider its own weight without an extra pass to index the providers.
NUM_HASHED_FEATURES = 1024

# Additive smoothing: each series starts with one revised bar and this many unrevised bars.
PRIOR_UNREVISED = 9

_FEATURES = {
    # Preliminary bars tend to have an estimated volume in round lots.
    "whole_lots": "volume > 0 AND volume % 100 = 0",
    "untraded": "volume = 0 OR high = low",
    "bad_price": rules.BAD_PRICE,
    "outside_range": "close NOT BETWEEN low AND high",
    "weekday": "string(weekday(trading_date))",
    "record_odds": f"ln((revised_before + 1) / (unrevised_before + {PRIOR_UNREVISED}))",
}


def build_revision_examples(raw: DataFrame, cutoff: date) -> DataFrame:
    """Build features and the ``revised`` label for bars first ingested on their trading date.

    Features come from each bar's first version. To avoid target leakage, a series' revision history
    counts only earlier examples from before ``cutoff``, so no bar's features depend on its own
    label or on the label of any bar being scored.
    """
    first_row = f"min_by(struct({', '.join(MEASURE_COLUMNS)}, ingested_at), run_id) AS first_row"
    is_training = f"trading_date < DATE '{cutoff}'"
    history_window = preceding_frame(series_window())
    return (
        raw.groupBy(BAR_JOIN_KEY)
        .agg(*sql(first_row, "min(row_hash) != max(row_hash) AS revised"))
        .selectExpr(*BAR_KEY, "revised", "first_row.*")
        .filter(utc_date("ingested_at") == col("trading_date"))
        .withColumns(
            {
                "revised_before": F.expr(f"count_if({is_training} AND revised)").over(
                    history_window
                ),
                "unrevised_before": F.expr(
                    f"count_if({is_training} AND NOT revised)"
                ).over(history_window),
            }
        )
        .selectExpr(
            *BAR_KEY,
            "revised",
            *[f"{expr} AS {name}" for name, expr in _FEATURES.items()],
        )
    )


def revision_risk(
    raw: DataFrame, cutoff: date, last_day: date, model_path: str
) -> DataFrame:
    """Train on bars before ``cutoff``, save the model, and score the rest through ``last_day``."""
    bars_in_range = raw.filter(f"trading_date <= DATE '{last_day}'")
    examples = materialize(
        build_revision_examples(bars_in_range, cutoff), "revision-examples"
    )
    hasher = FeatureHasher(
        inputCols=["provider", *_FEATURES],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    examples = hasher.transform(examples).selectExpr("*", "double(revised) AS label")
    training_set = examples.filter(f"trading_date < DATE '{cutoff}'")
    scoring_set = examples.filter(f"trading_date >= DATE '{cutoff}'")

    if training_set.isEmpty():
        return scoring_set.selectExpr(*BAR_KEY, "revised", "0.5D AS risk")
    LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(training_set).save(
        model_path
    )
    scoring_set = LogisticRegressionModel.load(model_path).transform(scoring_set)
    return scoring_set.select(
        *BAR_KEY, "revised", vector_to_array(col("probability"))[1].alias("risk")
    )
