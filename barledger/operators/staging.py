"""The staging layer: the bars from each series' latest load, accepted or rejected as a whole."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from barledger.functions import rules
from barledger.functions.frames import sql
from barledger.functions.windows import unbounded_frame
from barledger.scaling.hot_keys import prefilter
from barledger.schemas import ATTEMPT_JOIN_KEY, SERIES_JOIN_KEY, STAGED_BARS
from barledger.sources.scratch import Materializer, materialize


def filter_by_attempts(raw: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the raw rows landed by these attempts. Other runs are filtered out at the scan."""
    return prefilter(raw, attempts, "run_id").join(
        attempts, ATTEMPT_JOIN_KEY, "left_semi"
    )


def get_latest_raw_rows(raw: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per run and bar, with its ingestion time and raw row count."""
    window = Window.partitionBy(*ATTEMPT_JOIN_KEY, "trading_date")
    window = window.orderBy(desc("ingested_at"), desc("raw_id"))
    ranked = raw.withColumns(
        {
            "age": row_number().over(window),
            "raw_row_count": count("*").over(unbounded_frame(window)),
        }
    )
    return ranked.filter("age = 1").withColumnRenamed(
        "ingested_at", "raw_max_ingested_at"
    )


def stage_rows(raw: DataFrame, ingested_at: datetime) -> DataFrame:
    """Build staging rows from ``raw``, excluding any attempt that contains a bad price."""
    # An attempt is at most one series' history, so both windows can share one shuffle and sort.
    latest_rows = get_latest_raw_rows(raw.repartition(*ATTEMPT_JOIN_KEY))
    has_bad_price = expr(f"bool_or({rules.BAD_PRICE})").over(
        Window.partitionBy(ATTEMPT_JOIN_KEY)
    )
    flagged = latest_rows.withColumns(
        {"refused": has_bad_price, "ingested_at": lit(ingested_at)}
    )
    return flagged.filter("NOT refused").selectExpr(*STAGED_BARS.columns)


def stage_deduplicated_rows(raw: DataFrame) -> DataFrame:
    """Stage raw rows produced directly by ``select_records_to_land``.

    Unlike ``stage_rows``, this needs no shuffle: the input already has one row per bar, and series
    with no bad prices are flagged ``admitted``.
    """
    lineage_columns = {
        "raw_max_ingested_at": col("ingested_at"),
        "raw_row_count": lit(1),
    }
    return (
        raw.filter("admitted")
        .withColumns(lineage_columns)
        .selectExpr(*STAGED_BARS.columns)
    )


def find_rejected_attempts(
    raw: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return the keys of attempts in raw that staging rejects because of a bad price."""
    # Materialize first so Spark knows if the result is small enough to avoid shuffling raw.
    return materializer(
        raw.filter(rules.BAD_PRICE).select(ATTEMPT_JOIN_KEY).distinct(), "refused"
    )


def filter_accepted_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows of attempts that contain no bad prices."""
    return raw.join(find_rejected_attempts(raw), ATTEMPT_JOIN_KEY, "left_anti")


def replace_series(
    staged: DataFrame, series: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Replace all staged rows for the given ``series`` with ``new_rows``."""
    return new_rows.unionByName(staged.join(series, SERIES_JOIN_KEY, "left_anti"))


def find_unstaged_attempts(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each series' latest raw run if not yet staged. ``refused`` flags a bad price."""
    latest_staged_runs = staged.groupBy(SERIES_JOIN_KEY).agg(
        F.max("run_id").alias("staged_run_id")
    )
    return (
        raw.groupBy(ATTEMPT_JOIN_KEY)
        .agg(expr(f"bool_or({rules.BAD_PRICE}) AS refused"))
        .groupBy(SERIES_JOIN_KEY)
        .agg(*sql("max(run_id) AS run_id", "max_by(refused, run_id) AS refused"))
        .join(latest_staged_runs, SERIES_JOIN_KEY, "left")
        .filter("staged_run_id IS NULL OR staged_run_id < run_id")
        .drop("staged_run_id")
    )
