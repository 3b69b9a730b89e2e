"""Subcommand handlers. Each handler's docstring is also its help text."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from barledger import schemas
from barledger.audits.constraints import audit_tables
from barledger.audits.reconciliation import sample_layers
from barledger.functions.dates import date_literal
from barledger.functions.frames import stack
from barledger.operators.report import HEADING
from barledger.operators.rollback import BadRuns
from barledger.operators.runlog import ATTEMPT_COUNTS
from barledger.operators.watchlist import build_default_symbols
from barledger.plans import catalog, curate, derived, feed, load, maintenance, watchlist
from barledger.plans.export import _summarise_bars
from barledger.plans.fetch import fetch_files
from barledger.plans.load_report import LOAD_REPORTS, write_load_report
from barledger.plans.report import write_report
from barledger.plans.rollback import roll_back
from barledger.plans.run import Run
from barledger.queries.listing import get_queries_by_name
from barledger.queries.models import SETTLING_DAYS
from barledger.sources.landing import read_landing_folder, stream_landing_folder
from barledger.sources.scratch import cached, new_scratch_path
from barledger.sources.store import Store
from barledger.sources.tables import read_parquet
from barledger.streaming import alerts, bars, monitors
from barledger.streaming.deliveries import start_delivery_load
from barledger.streaming.runner import await_all, read_rate_limited_stream

# Row limit for console output. Larger results are also written out in full.
MAX_DISPLAY_ROWS = 50

Arguments = argparse.Namespace

# Tables that jobs maintain alongside the core tables. Each is available in SQL after its first write.
AUXILIARY_TABLES = [
    load.OUTCOMES,
    LOAD_REPORTS,
    curate.MERGE_ACTIONS,
    maintenance.STAGING_REBUILDS,
    watchlist.REJECTED_COMMANDS,
    feed.REJECTED_FEED_RECORDS,
    feed.FAILED_FEED_SERIES,
    derived.INDICATORS,
    derived.BAR_VERSIONS,
    derived.REFUSED_FILES,
    derived.QUARANTINED_RECORDS,
    bars.PUSHED_BARS,
    bars.INVALID_FEED_RECORDS,
    bars.LIVE_REPORT,
    monitors.FEED_QUALITY,
    monitors.FEED_ACTIVITY,
    monitors.LOAD_MONITOR,
    alerts.REVISION_ALERTS,
    alerts.PROVIDER_MISMATCHES,
]

# Outcomes, load reports and merge actions are read per run, so their folder layout must be preserved.
COMPACTABLE_TABLES = {
    spec.name: spec
    for spec in schemas.STORE_TABLES + AUXILIARY_TABLES
    if spec not in (load.OUTCOMES, LOAD_REPORTS, curate.MERGE_ACTIONS)
}

FEED_STREAMS = {
    "bars": bars.start_bar_upserts,
    "report": bars.start_live_report,
    "quality": monitors.start_feed_quality,
    "activity": monitors.start_feed_activity,
    "mismatches": alerts.start_mismatch_alerts,
}


def init_command(store: Store, args: Arguments) -> None:
    """Create the store, empty or from existing tables, and show its row counts."""
    catalog.publish(store)
    _show(catalog.describe(store.spark))


def load_command(store: Store, args: Arguments) -> None:
    """Load every active series from its file. Pass the same --clock to restart a run."""
    # The cache only serves to avoid downloads, so always read the latest files from a landing folder.
    refresh = args.refresh or args.landing is not None
    scope = {"symbols": tuple(args.symbol), "only_failed": args.failed}
    run = _create_run(args, refresh=refresh, full_history=args.full_history, **scope)
    if args.url_template:
        _seed_watchlist(store, args, run_id=run.run_id)
        files = fetch_files(store, run, args.url_template, args.connections)
    else:
        files = read_landing_folder(store.spark, args.landing)
        _seed_watchlist(store, args, files, run.run_id)
    job = load.restate_corrected if args.corrected else load.run_load
    job(store, files, run)
    _summarise(store, [run])
    if args.verbose:
        staged = store.staged_bars.read().filter(col("run_id") == run.run_id)
        _show(sample_layers(store.raw_bars.written(run.run_id), staged))


def load_feed_command(store: Store, args: Arguments) -> None:
    """Load a Parquet table of feed records."""
    run = _create_run(args, job="feed")
    feed.load_feed(
        store, read_parquet(store.spark, [args.feed], schemas.FEED_ROWS.schema), run
    )
    _summarise(store, [run])


def catch_up_command(store: Store, args: Arguments) -> None:
    """Load all pending deliveries from a landing folder, oldest first."""
    files = _filter_since(args, read_landing_folder(store.spark, args.landing))
    _seed_watchlist(store, args, files)
    existing_labels = set(store.runs.labels())
    runs = load.catch_up(store, files, **_build_settings(args))
    _summarise(store, [run for run in runs if run.closing not in existing_labels])


def watch_command(store: Store, args: Arguments) -> None:
    """Load deliveries as they are moved into a landing folder."""
    _seed_watchlist(store, args)
    files = _filter_since(args, stream_landing_folder(store.spark, args.landing))
    settings = {"every": args.every, "landing": args.landing, **_build_settings(args)}
    start_delivery_load(files, store, **settings).awaitTermination()


def watch_feed_command(store: Store, args: Arguments) -> None:
    """Stream feed records from a folder to update live bars, the live report, monitors and alerts."""
    records = read_rate_limited_stream(store.spark, args.feed, schemas.FEED_ROWS.schema)
    streams = [FEED_STREAMS[name] for name in args.only or FEED_STREAMS]
    await_all([start(records, store, args.every) for start in streams])


def screen_command(store: Store, args: Arguments) -> None:
    """Quarantine and count the unreadable files and invalid records in a landing folder."""
    files = read_landing_folder(store.spark, args.landing)
    _show(derived.screen_files(store, files).groupBy("verdict").count())
    _show(derived.quarantine_records(store, files).groupBy("reason", "effect").count())


def resume_command(store: Store, args: Arguments) -> None:
    """Resume the open attempts of interrupted runs, and close those runs."""
    run = Run.at(args.clock, job="repair")
    load.resume_attempts(store, run)
    maintenance.close_finished_runs(store)
    _summarise(store, [run])


def rebuild_command(store: Store, args: Arguments) -> None:
    """Rebuild curated and the watermarks from raw, optionally excluding bad runs."""
    maintenance.rebuild_curated(
        store, Run.at(args.clock, job="repair"), args.without_run
    )


def rollback_command(store: Store, args: Arguments) -> None:
    """Roll back runs from curated, staging and the watermarks. Rerun if interrupted."""
    bad_runs = (
        BadRuns(prefixes=tuple(args.run_ids))
        if args.prefix
        else BadRuns(tuple(args.run_ids))
    )
    roll_back(store, bad_runs, Run.at(args.clock, job="repair"))
    print(f"Curated holds {store.curated_bars.read().count()} bars")


def thin_raw_command(store: Store, args: Arguments) -> None:
    """Prune duplicate raw rows older than the retention period."""
    maintenance.prune_raw_duplicates(
        store, Run.at(args.clock, job="repair"), args.keep_days
    )


def add_command(store: Store, args: Arguments) -> None:
    """Add or reactivate symbols. The next load backfills the new ones."""
    watchlist.add_symbols(store, _build_watchlist_commands(store, args, args.notes))


def remove_command(store: Store, args: Arguments) -> None:
    """Deactivate symbols. Their history is kept."""
    watchlist.remove_symbols(store, _build_watchlist_commands(store, args))


def report_command(store: Store, args: Arguments) -> None:
    """Write the watchlist report as text, and print its first lines."""
    path = args.out or new_scratch_path(store.spark, "report")
    lines = write_report(store, path).orderBy("line_no").take(MAX_DISPLAY_ROWS)
    print(
        *HEADING,
        *[row.line for row in lines],
        f"The whole report is in {path}",
        sep="\n",
    )


def indicators_command(store: Store, args: Arguments) -> None:
    """Create the indicators table, or incrementally update the rows affected by later loads."""
    print(f"Wrote {derived.update_indicators(store).count()} rows")


def export_command(store: Store, args: Arguments) -> None:
    """Export the curated bars as CSV."""
    _show(_summarise_bars(store, args.out))


def sql_command(store: Store, args: Arguments) -> None:
    """Run a SQL statement over the store's tables and views."""
    catalog.publish(store)
    for spec in AUXILIARY_TABLES:
        if store.folder.exists(spec.name):
            store.table(spec).read().createOrReplaceTempView(spec.name)
    _write_or_show(store.spark.sql(args.statement), args.out)


def query_command(store: Store, args: Arguments) -> None:
    """Run a predefined, read-only query as of --clock."""
    query = get_queries_by_name()[args.name]
    run = Run.at(args.clock)
    last_settled_day = run.today - timedelta(days=SETTLING_DAYS)
    params = {
        "run": run,
        "clock": run.clock,
        "moment": run.clock,
        "today": run.today,
        "last_day": last_settled_day,
        "cutoff": args.cutoff or last_settled_day.replace(day=1),
        "index": args.index,
    }
    param_names = [
        name for name in inspect.signature(query).parameters if params.get(name)
    ]
    _write_or_show(
        query(store.spark, store.root, **{name: params[name] for name in param_names}),
        args.out,
    )


def audit_command(store: Store, args: Arguments) -> None:
    """Count the violations of every declared constraint."""
    _show(
        audit_tables(
            {spec.name: store.table(spec).read() for spec in schemas.STORE_TABLES}
        )
    )


def compact_command(store: Store, args: Arguments) -> None:
    """Compact a table into a single folder for faster reads."""
    store.table(COMPACTABLE_TABLES[args.table]).compact(args.buckets)


def obsolete_command(store: Store, args: Arguments) -> None:
    """List the folders that no table needs. Remove them only while no job is running or open."""
    print(*store.obsolete_folders(), sep="\n")


def _build_settings(args: Arguments) -> dict:
    settings = {
        name: getattr(args, name)
        for name in ("provider", "overlap_days", "environment")
    }
    return settings | {"timed": True}


def _create_run(args: Arguments, **settings) -> Run:
    run = Run.at(args.clock, **_build_settings(args), **settings)
    return replace(run, run_id=args.run_id or run.run_id)


def _filter_since(args: Arguments, files: DataFrame) -> DataFrame:
    return files.filter(col("delivery_date") >= date_literal(args.since))


def _seed_watchlist(
    store: Store,
    args: Arguments,
    files: DataFrame | None = None,
    run_id: str | None = None,
) -> None:
    """Seed the watchlist with the store's default symbols for new providers.

    The ``--provider`` provider falls back to the starter symbols if it has no stored defaults. On a
    first run without that option, the fallback applies to every provider in ``files``.
    """
    defaults = store.table(schemas.DEFAULT_SYMBOLS).read()
    providers = []
    if args.provider:
        providers, defaults = [args.provider], defaults.filter(
            col("provider") == args.provider
        )
    elif files is not None and store.watchlist.read().isEmpty():
        providers = [name for (name,) in files.select("provider").distinct().collect()]
    starter_symbols = [
        build_default_symbols(store.spark, provider) for provider in providers
    ]
    fallbacks = [
        symbols.join(defaults, "provider", "left_anti") for symbols in starter_symbols
    ]
    watchlist.seed_defaults(store, stack(defaults, *fallbacks), args.clock, run_id)


def _build_watchlist_commands(
    store: Store, args: Arguments, notes: str | None = None
) -> DataFrame:
    rows = [
        (index, args.provider, symbol, None, notes, args.clock)
        for index, symbol in enumerate(args.symbols)
    ]
    return store.spark.createDataFrame(rows, schemas.WATCHLIST_COMMANDS.schema)


def _summarise(store: Store, runs: Sequence[Run]) -> None:
    group_columns = ["run_id", "status", "error"]
    counts = [
        count("*").alias("series"),
        *[F.sum(name).alias(name) for name in ATTEMPT_COUNTS],
    ]
    for run in runs:
        write_load_report(store, run)
    reports = store.table(LOAD_REPORTS).written(*[run.run_id for run in runs])
    _show(reports.groupBy(group_columns).agg(*counts).orderBy(group_columns))
    _show(reports.orderBy("status", *schemas.ATTEMPT_KEY))
    print(f"Curated holds {store.curated_bars.read().count()} bars")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    with cached(df.limit(MAX_DISPLAY_ROWS + 1)) as preview:
        preview.show(MAX_DISPLAY_ROWS, truncate=False)
        is_truncated = preview.count() > MAX_DISPLAY_ROWS
    if is_truncated:
        df.write.parquet(path := new_scratch_path(df.sparkSession, "result"))
        print(f"The whole result is in {path}")
