"""Profile raw table growth with mergeable sketches, scanning once and shuffling only sketches."""

from pyspark.sql import DataFrame

from barledger.functions.dates import utc_date, week_start
from barledger.functions.frames import sql
from barledger.schemas import SERIES_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# This many top-k counters keep the estimation error below 0.025 percent of the day's rows.
TRACKED_SERIES = 10_000

_DISTINCT_VALUES = {
    "series_est": "provider_symbol",
    "bars_est": "provider_symbol, trading_date",
    "versions_est": "row_hash",
    "runs_est": "run_id",
}


def estimate_raw_cardinality(raw: DataFrame) -> DataFrame:
    """Estimate each provider's distinct series, bars, versions and runs, per week and in total."""
    sketch_exprs = [
        f"hll_sketch_agg(xxhash64({columns}), {DISTINCT_SKETCH_BITS}) AS {name}"
        for name, columns in _DISTINCT_VALUES.items()
    ]
    estimate_exprs = [
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in _DISTINCT_VALUES
    ]
    weekly_key = ["provider", "week_start"]
    return (
        raw.withColumn("week_start", week_start(utc_date("ingested_at")))
        .groupBy(weekly_key)
        .agg(*sql("count(*) AS raw_rows", *sketch_exprs))
        .groupingSets([weekly_key, ["provider"]], *weekly_key)
        .agg(*sql("sum(raw_rows) AS raw_rows", *estimate_exprs))
    )


def find_heavy_hitter_series(raw: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find series with at least ``min_share`` of a day's raw rows, with estimated row counts.

    The threshold is ``min_share`` minus twice the sketch's error, so no heavy hitter is missed.
    """
    threshold = min_share - 5 / TRACKED_SERIES
    if threshold <= 1 / TRACKED_SERIES:
        raise ValueError(f"a share of {min_share} is within the error of the sketch")
    # The sketch takes one string per row. Hex encoding keeps the separator out of the key parts.
    encoded_key_sql = "hex(provider) || ' ' || hex(provider_symbol)"
    top_k_sql = f"approx_top_k({encoded_key_sql}, {min(int(2 / threshold), TRACKED_SERIES)}, {TRACKED_SERIES})"
    key_exprs = [
        f"string(unhex(split(item, ' ')[{i}])) AS {name}"
        for i, name in enumerate(SERIES_KEY)
    ]
    return (
        raw.groupBy(utc_date("ingested_at").alias("ingest_date"))
        .agg(*sql("count(*) AS day_rows", f"{top_k_sql} AS heaviest"))
        .selectExpr("ingest_date", "day_rows", "inline(heaviest)")
        .filter(f"count >= {threshold} * day_rows")
        .selectExpr("ingest_date", *key_exprs, "day_rows", "count AS rows_est")
    )
