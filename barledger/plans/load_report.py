"""Build the operational report for a finished load, using only the data it persisted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from barledger.operators.runlog import ATTEMPT_COUNTS
from barledger.plans.load import OUTCOMES, get_run_outcomes
from barledger.plans.run import Run
from barledger.scaling.numbering import with_running_total
from barledger.schemas import (
    BOOLEAN,
    ATTEMPT_JOIN_KEY,
    SERIES_JOIN_KEY,
    LONG,
    SERIES_KEY,
    SERIES_TYPES,
    STRING,
    TableSpec,
)
from barledger.sources.scratch import workspace
from barledger.sources.store import Store

LOAD_REPORTS = TableSpec(
    "load_reports",
    key=ATTEMPT_JOIN_KEY,
    types=dict(
        run_id=STRING,
        **SERIES_TYPES,
        seeded=BOOLEAN,
        status=STRING,
        error=STRING,
        file_id=LONG,
        line_no=LONG,
        field_name=STRING,
        detail=STRING,
        **dict.fromkeys(ATTEMPT_COUNTS, LONG),
        curated_total=LONG,
    ),
)


def write_load_report(store: Store, run: Run) -> DataFrame:
    """Idempotently write one report row per series in the run, and return those rows.

    ``seeded`` flags series that the run itself added to the watchlist. ``line_no``, ``field_name``
    and ``detail`` identify why a series failed; for a pushed record, ``line_no`` is the record id.
    ``curated_total`` is a running total, ordered by provider and symbol, that starts from the
    curated row count before the run, so later merges do not affect it.
    """
    reports = store.table(LOAD_REPORTS)
    if reports.has(run.run_id) or not store.table(OUTCOMES).has(run.run_id):
        return reports.written(run.run_id)
    initial_bar_count = store.curated_bars.read_before(run.run_id).count()
    seeded_series = store.watchlist.written(run.run_id).select(*SERIES_KEY, "added_at")
    report_columns = {
        "seeded": isnotnull("added_at"),
        "line_no": col("error_line"),
        "field_name": col("error_field"),
        "detail": col("error_detail"),
        "curated_total": col("running_total") + initial_bar_count,
    }
    with workspace(store.spark, "load-report") as materializer:
        outcomes_with_totals = with_running_total(
            get_run_outcomes(store, [run]), SERIES_KEY, "ins", materializer
        )
        report_rows = outcomes_with_totals.join(
            seeded_series, SERIES_JOIN_KEY, "left"
        ).withColumns(report_columns)
        return reports.append(report_rows, run.run_id)
