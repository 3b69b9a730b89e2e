"""Identify the records that a load drops or fails on, to prevent silent data loss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from barledger.functions.windows import preceding_frame
from barledger.operators.payloads import (
    explode_record_lines,
    with_date_count,
    with_fields,
    with_lines,
)
from barledger.operators.records import (
    IN_WINDOW,
    LANDABLE,
    MALFORMED,
    with_date,
    with_verdict,
)
from barledger.scaling.hot_keys import salted_join
from barledger.scaling.tasks import get_num_partitions
from barledger.schemas import SERIES_JOIN_KEY, FEED_ROWS, FILE_KEY, SERIES_KEY
from barledger.sources.tables import input_bytes, small_table_bytes


def find_invalid_file_records(files: DataFrame) -> DataFrame:
    """Return the records in readable files that a load would drop or fail on, ignoring load windows."""
    # Small tables have too few input splits to use all cores. Large ones need no repartitioning.
    if input_bytes(files) < small_table_bytes(files.sparkSession):
        files = files.repartition(get_num_partitions(files.sparkSession), "file_id")
    lines = explode_record_lines(with_date_count(with_lines(files)))
    dedup_window = Window.partitionBy("file_id", "trading_date").orderBy("line_no")
    return (
        with_verdict(with_date(with_fields(lines)))
        # Shuffle valid records only for the few files that contain duplicate dates.
        .filter("verdict != 'ok' OR repeats_a_date")
        .withColumn(
            "earlier", expr(f"count_if({LANDABLE})").over(preceding_frame(dedup_window))
        )
        .withColumn(
            "verdict", expr(f"if({LANDABLE} AND earlier > 0, 'repeated_date', verdict)")
        )
        .filter("verdict != 'ok'")
        .selectExpr(
            "file_id",
            "line_no",
            *FILE_KEY,
            "verdict AS reason",
            f"if({MALFORMED} OR verdict = 'bad_price', 'fails_series', 'dropped') AS effect",
            "line AS raw_line",
        )
    )


def find_rejected_feed_records(
    feed: DataFrame, load_windows: DataFrame, selected_records: DataFrame
) -> DataFrame:
    """Return the feed records in a load window that ``select_feed_records`` rejected, with the ``reason``."""
    accepted_ids = selected_records.filter("error IS NULL").selectExpr(
        "position AS record_id"
    )
    failed_series = selected_records.filter("error IS NOT NULL").selectExpr(
        *SERIES_KEY, "error"
    )
    series = load_windows.selectExpr(*SERIES_KEY, "date_from", "date_to").join(
        failed_series, SERIES_JOIN_KEY, "left"
    )
    rejected = feed.join(accepted_ids, "record_id", "left_anti").distinct()
    rejected_with_window = salted_join(
        rejected, series, SERIES_JOIN_KEY, spread_by="record_id", measure=feed
    )
    reason = f"""CASE
        WHEN NOT {LANDABLE} THEN verdict
        WHEN error IS NOT NULL THEN 'series_failed'
        ELSE 'repeated_date'
    END AS reason"""
    validation_results = with_verdict(with_date(rejected_with_window).filter(IN_WINDOW))
    return validation_results.selectExpr(*FEED_ROWS.columns, reason)
