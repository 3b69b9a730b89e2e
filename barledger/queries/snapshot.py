"""Data access helpers and default runs for the queries.

A ``data_dir`` is either a snapshot, with one ``<table>.parquet`` per table, or the root of a store.
Both are treated as read-only.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from barledger.plans.run import Run
from barledger.schemas import STORE_TABLES, TableSpec
from barledger.sources.scratch import new_scratch_path
from barledger.sources.store import Store
from barledger.sources.tables import read_parquet, table_path

EOD_RUN = Run.of_delivery(date(2024, 6, 28))
FEED_RUN = Run.at(datetime(2024, 7, 9, 23, tzinfo=UTC), job="feed")
REPAIR_RUN = Run.at(datetime(2024, 6, 26, 6, tzinfo=UTC), job="repair")


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_tables(spark, data_dir, spec)[0]


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the current rows of each table. A store table that was never written reads as empty."""
    if Store.exists(spark, data_dir):
        store = Store(spark, data_dir)
        return [store.table(spec).read() for spec in specs]
    return [
        read_parquet(spark, [table_path(data_dir, spec)], spec.schema) for spec in specs
    ]


def create_working_store(
    spark: SparkSession, data_dir: str, tables: Sequence[TableSpec] = STORE_TABLES
) -> Store:
    """Create a scratch store with zero-copy clones of ``tables``. Other tables start empty."""
    root = new_scratch_path(spark, "store")
    if Store.exists(spark, data_dir):
        return Store(spark, data_dir).branch(root, tables)
    return Store(
        spark, root, {spec.name: table_path(data_dir, spec) for spec in tables}
    )
