"""Cluster series into segments of similar volatility and liquidity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barledger.functions.frames import sql
from barledger.operators.indicators import with_returns
from barledger.schemas import SERIES_JOIN_KEY, SERIES_KEY
from barledger.sources.scratch import materialize

MIN_BARS = 21
SEED = 21

_FEATURES = {
    "typical_move": "median(abs(daily_return))",
    "mean_range": "avg(ln(try_divide(high, low)))",
    "liquidity": "avg(log1p(close * volume))",
}


def build_series_features(bars: DataFrame) -> DataFrame:
    """Compute median absolute return, mean range and liquidity for each series with enough bars."""
    feature_exprs = [f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    series_stats = (
        with_returns(bars)
        .groupBy(SERIES_JOIN_KEY)
        .agg(*sql("count(*) AS bars", *feature_exprs))
    )
    return series_stats.filter(f"bars >= {MIN_BARS}").select(*SERIES_KEY, *_FEATURES)


def series_segments(bars: DataFrame, num_segments: int = 6) -> DataFrame:
    """Run k-means on standardized features and return each series' raw features and ``segment``."""
    features = materialize(build_series_features(bars), "series-traits")
    finite_exprs = {
        name: f"if(abs({name}) < double('inf'), {name}, NULL)" for name in _FEATURES
    }
    stats = features.selectExpr(
        "count(*) AS series",
        *[
            f"array(avg({expr}), stddev_pop({expr})) AS {name}"
            for name, expr in finite_exprs.items()
        ],
    ).first()
    if not stats.series:
        return features.withColumn("segment", lit(0))

    zscores = ", ".join(
        _zscore_sql(expr, *stats[name]) for name, expr in finite_exprs.items()
    )
    feature_vectors = features.withColumn(
        "features", array_to_vector(F.expr(f"array({zscores})"))
    )
    kmeans = KMeans(
        k=num_segments, seed=SEED, maxIter=200, tol=0.005, predictionCol="segment"
    )
    return kmeans.fit(feature_vectors).transform(feature_vectors).drop("features")


def _zscore_sql(expression: str, mean: float | None, stddev: float | None) -> str:
    """Return SQL for a z-score. Constant features and nulls (masked infinite values) map to zero."""
    if not stddev or stddev <= 1e-12 * abs(mean):
        return "0D"
    return f"coalesce(({expression} - {mean}D) / {stddev}D, 0D)"
