"""Discover built-in queries so that new ones are exposed and tested without manual registration."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from barledger.queries import (
    analyses,
    audits,
    intake,
    loads,
    models,
    reports,
    streams,
    upkeep,
    watchlists,
)

Query = Callable[..., DataFrame]

QUERY_MODULES = [
    loads,
    intake,
    watchlists,
    upkeep,
    reports,
    audits,
    analyses,
    models,
    streams,
]


def collect_queries(*modules: ModuleType) -> list[Query]:
    """Return the public query functions defined in the given modules, in definition order."""
    return [
        member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    ]


def get_queries_by_name() -> dict[str, Query]:
    return {query.__name__: query for query in collect_queries(*QUERY_MODULES)}


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
