"""Run a test module's queries concurrently, since a single query leaves most cores idle."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from barledger.queries.listing import Query


class Result(NamedTuple):
    frame: DataFrame
    rows: pa.Table


@contextmanager
def started_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[Query, Future[Result]]]:
    """Submit the ``query`` parameter of each selected test that uses the requesting fixture."""

    def run_query(query: Query) -> Result:
        df = query(spark, data_dir)
        return Result(df, df.toArrow())

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))
    try:
        yield {query: pool.submit(run_query, query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)
