"""Argument parsing for the CLI subcommands."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import UTC, date, datetime

from barledger.cli import commands
from barledger.operators.planning import OVERLAP_DAYS
from barledger.plans.fetch import DEFAULT_CONNECTIONS
from barledger.plans.maintenance import RAW_RETENTION_DAYS
from barledger.queries.listing import get_queries_by_name, get_query_summary

# Registers a subcommand from its name and handler, and returns its parser.
AddCommand = Callable[[str, Callable], ArgumentParser]

_EVERY_HELP = "such as '1 minute' (default: stop when caught up)"
_PARQUET_OUT_HELP = "a new folder for the whole result, as Parquet"
_RUN_ID_HELP = "default: made from the clock"


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="barledger", description="Keep a store of market bars."
    )
    parser.add_argument("--store", required=True, help="the store's folder")
    parser.add_argument(
        "--clock",
        type=_parse_timestamp,
        default=datetime.now(UTC).replace(microsecond=0),
        help="the time to stamp rows with, in ISO format and by default in UTC (default: now)",
    )
    parser.set_defaults(adopt=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    for add_group in (
        _add_setup_commands,
        _add_load_commands,
        _add_output_commands,
        _add_maintenance_commands,
    ):
        add_group(add)
    return parser


def _add_setup_commands(add: AddCommand) -> None:
    init_parser = add("init", commands.init_command)
    init_parser.add_argument(
        "--adopt", help="a folder of <table>.parquet to start from, read in place"
    )
    _with_symbol_options(add("add", commands.add_command)).add_argument("--notes")
    _with_symbol_options(add("remove", commands.remove_command))


def _add_load_commands(add: AddCommand) -> None:
    load_parser = _with_run_options(add("load", commands.load_command))
    source_group = load_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="read the newest files of this landing folder"
    )
    source_group.add_argument(
        "--url-template", help="download from here; takes {provider} and {symbol}"
    )
    load_parser.add_argument("--connections", type=int, default=DEFAULT_CONNECTIONS)
    load_parser.add_argument(
        "--refresh", action="store_true", help="download even what is cached"
    )
    load_parser.add_argument(
        "--full-history", action="store_true", help="ignore the watermarks"
    )
    load_parser.add_argument(
        "--symbol", action="append", default=[], help="only this; may be repeated"
    )
    load_parser.add_argument(
        "--failed", action="store_true", help="only series that failed last time"
    )
    load_parser.add_argument(
        "--corrected",
        action="store_true",
        help="only series that were corrected before their overlap, with their whole history",
    )
    load_parser.add_argument(
        "--verbose", action="store_true", help="show samples of raw and staging"
    )
    load_parser.add_argument("--run-id", help=_RUN_ID_HELP)

    load_feed_parser = _with_run_options(add("load-feed", commands.load_feed_command))
    load_feed_parser.add_argument("feed")
    load_feed_parser.add_argument("--run-id", help=_RUN_ID_HELP)

    _with_delivery_options(add("catch-up", commands.catch_up_command))
    _with_delivery_options(add("watch", commands.watch_command)).add_argument(
        "--every", help=_EVERY_HELP
    )

    watch_feed_parser = add("watch-feed", commands.watch_feed_command)
    watch_feed_parser.add_argument("feed")
    watch_feed_parser.add_argument(
        "--only", action="append", choices=list(commands.FEED_STREAMS)
    )
    watch_feed_parser.add_argument("--every", help=_EVERY_HELP)


def _add_output_commands(add: AddCommand) -> None:
    add("report", commands.report_command).add_argument(
        "--out", help="a new folder for the text"
    )
    add("indicators", commands.indicators_command)
    add("export", commands.export_command).add_argument("out", help="a new folder")

    sql_parser = add("sql", commands.sql_command)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--out", help=_PARQUET_OUT_HELP)

    queries = get_queries_by_name()
    query_parser = add("query", commands.query_command)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {get_query_summary(query)}" for name, query in queries.items()
    )
    query_parser.add_argument(
        "name", choices=list(queries), metavar="NAME", help="one of those below"
    )
    query_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="train a model before this date"
    )
    query_parser.add_argument(
        "--index", nargs=2, metavar=("PROVIDER", "SYMBOL"), help="for the betas"
    )
    query_parser.add_argument("--out", help=_PARQUET_OUT_HELP)


def _add_maintenance_commands(add: AddCommand) -> None:
    add("screen", commands.screen_command).add_argument("landing")
    add("audit", commands.audit_command)
    add("resume", commands.resume_command)

    rebuild_parser = add("rebuild", commands.rebuild_command)
    rebuild_parser.add_argument("--without-run", action="append", default=[])

    rollback_parser = add("rollback", commands.rollback_command)
    rollback_parser.add_argument("run_ids", nargs="+", metavar="RUN_ID")
    rollback_parser.add_argument(
        "--prefix", action="store_true", help="all runs whose ids begin so"
    )

    thin_raw_parser = add("thin-raw", commands.thin_raw_command)
    thin_raw_parser.add_argument("--keep-days", type=int, default=RAW_RETENTION_DAYS)

    compact_parser = add("compact", commands.compact_command)
    compact_parser.add_argument(
        "table", choices=list(commands.COMPACTABLE_TABLES), metavar="TABLE"
    )
    compact_parser.add_argument(
        "--buckets", type=int, help="lay bars out in this many buckets of series"
    )
    add("obsolete", commands.obsolete_command)


def _with_run_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--provider", help="only this provider, which gets starter symbols if new"
    )
    parser.add_argument("--overlap-days", type=int, default=OVERLAP_DAYS)
    parser.add_argument("--environment", default="dev", help="the last part of run ids")
    return parser


def _with_delivery_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("landing")
    parser.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="the first delivery to take; earlier ones may have been loaded under other run ids",
    )
    return _with_run_options(parser)


def _with_symbol_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("provider")
    parser.add_argument("symbols", nargs="+")
    return parser


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
