"""Test that queries succeed on empty tables and on infinite or near-zero prices."""

import math

import pytest

from barledger.queries import (
    analyses,
    audits,
    intake,
    models,
    reports,
    upkeep,
    watchlists,
)
from barledger.queries.listing import collect_queries
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot
from tests.side_by_side import started_queries


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    snapshot_dir = write_snapshot(tmp_path_factory.mktemp("empty"), {})
    with started_queries(request, spark, snapshot_dir) as futures:
        yield futures


@pytest.fixture(scope="module")
def extreme_results(request, spark, tmp_path_factory):
    tables = generate_edge_case_tables(seed=2)
    extreme_values = [
        {"close": math.inf},
        {
            "open": math.inf,
            "high": math.inf,
            "low": math.inf,
            "close": math.inf,
            "volume": 0.0,
        },
        {"volume": math.inf},
        {"close": 1e-300, "low": 5e-324},
        {"close": 1e300, "volume": 1e300},
    ]
    for bar, overrides in zip(tables["curated_bars"], 5 * extreme_values):
        bar.update(overrides)
    snapshot_dir = write_snapshot(tmp_path_factory.mktemp("extreme"), tables)
    with started_queries(request, spark, snapshot_dir) as futures:
        yield futures


@pytest.mark.parametrize(
    "query",
    collect_queries(analyses, audits, intake, models, reports, upkeep, watchlists),
)
def test_query_returns_no_rows_or_zero_counts_on_empty_tables(empty_results, query):
    rows = [row.values() for row in empty_results[query].result().rows.to_pylist()]
    assert not any(value for row in rows for value in row if not isinstance(value, str))


@pytest.mark.parametrize("query", collect_queries(analyses, models, reports))
def test_query_handles_extreme_prices(extreme_results, query):
    assert extreme_results[query].result().rows.num_rows
