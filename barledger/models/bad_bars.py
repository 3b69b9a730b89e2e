"""Compute an anomaly score for each bar.

Features are normalized per series so that one model fits both penny stocks and indices. The model
is a multivariate Gaussian, iteratively refitted on inliers so that outliers do not inflate its
covariance. The score is the Mahalanobis distance.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lead,
    lit,
    ln,
    percentile_approx,
    when,
)

from barledger.functions.windows import series_window, unbounded_frame
from barledger.models.moments import clip_sql, collect_moments
from barledger.schemas import BAR_KEY
from barledger.sources.scratch import materialize

MAX_INLIER_SCORE = 6
SUSPECT_SCORE_THRESHOLD = 12
NUM_REFITS = 3

# Keeps scores finite for features that are always zero on inliers, such as outside_range.
MIN_VARIANCE = 0.01

# Lower bound on the per-series median absolute log return used to scale price moves.
MIN_TYPICAL_MOVE = 0.002

# Infinite prices are valid input, so features are clipped to this magnitude.
MAX_FEATURE_VALUE = 1e4

_PRICE_MOVES = {
    "close_jump": "move",
    # An erroneous close reverts on the next bar, whereas a news-driven move persists.
    "close_spike": "if(move * next_move < 0, least(abs(move), abs(next_move)), 0)",
    "open_gap": "ln(open) - ln(close) + move",
    "wide_range": "ln(high) - ln(low)",
    "outside_range": (
        "greatest(ln(greatest(open, close)) - ln(high), ln(low) - ln(least(open, close)), 0)"
    ),
}
_FEATURES = {
    **{name: f"({move}) / usual_move" for name, move in _PRICE_MOVES.items()},
    "odd_volume": "if(volume > 0, ln(volume) - usual_log_volume, 0)",
    "moved_untraded": "if(volume = 0 AND high > low, 1, 0)",
}


def build_bar_features(bars: DataFrame) -> DataFrame:
    """Build price move, range and volume features for each bar, normalized per series."""
    window, move = series_window(), col("move")
    median_move = percentile_approx(F.abs("move"), 0.5).over(unbounded_frame(window))
    two_bar_move = move + lag("move").over(window)
    window_columns = {
        # If a bar just reverts a spike, measure its move from the bar before the spike.
        "move": when(4 * F.abs(two_bar_move) < F.abs("move"), two_bar_move).otherwise(
            move
        ),
        "next_move": lead("move").over(window),
        "usual_move": greatest(median_move, lit(MIN_TYPICAL_MOVE)),
        "usual_log_volume": percentile_approx(ln("volume"), 0.5).over(
            unbounded_frame(window)
        ),
    }
    feature_exprs = [
        f"{clip_sql(expr, MAX_FEATURE_VALUE)} AS {name}"
        for name, expr in _FEATURES.items()
    ]
    return (
        bars.withColumn("move", ln("close") - ln(lag("close").over(window)))
        .withColumns(window_columns)
        .selectExpr(*BAR_KEY, *feature_exprs)
    )


def bad_bar_scores(bars: DataFrame) -> DataFrame:
    """Return each bar's anomaly ``score``, suspect flag and feature with the largest absolute z-score."""
    features = materialize(build_bar_features(bars), "bar-features")
    mean, covariance = np.zeros(len(_FEATURES)), 4 * np.eye(len(_FEATURES))
    for _ in range(NUM_REFITS):
        inliers = features.filter(
            f"{_mahalanobis_sql(mean, covariance)} <= {MAX_INLIER_SCORE}"
        )
        moments = collect_moments(inliers, list(_FEATURES)).get(())
        if moments:
            mean, covariance = moments.mean, moments.covariance + MIN_VARIANCE * np.eye(
                len(mean)
            )

    zscore_structs = ", ".join(
        f"struct(abs({name} - {feature_mean}D) / {stddev}D AS size, '{name}' AS feature)"
        for name, feature_mean, stddev in zip(
            _FEATURES, mean, np.sqrt(covariance.diagonal())
        )
    )
    return features.withColumn(
        "score", F.expr(_mahalanobis_sql(mean, covariance))
    ).selectExpr(
        *BAR_KEY,
        "score",
        f"score > {SUSPECT_SCORE_THRESHOLD} AS is_suspect",
        f"greatest({zscore_structs}).feature AS main_feature",
    )


def _mahalanobis_sql(mean: np.ndarray, covariance: np.ndarray) -> str:
    """Return SQL for the Mahalanobis distance, computed as the norm of the whitened feature vector."""
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    centred = [
        f"({name} - {feature_mean}D)" for name, feature_mean in zip(_FEATURES, mean)
    ]
    components = [
        " + ".join(
            f"{weight}D * {feature}" for weight, feature in zip(row, centred) if weight
        )
        for row in np.tril(whitening)
    ]
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
