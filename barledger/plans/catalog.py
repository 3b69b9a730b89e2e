"""Expose a store's seven tables and four views by name in Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from barledger.operators.indicators import daily_returns, latest_close, tech_indicators
from barledger.operators.report import watchlist_report
from barledger.schemas import CURATED_BARS, RUNS, STORE_TABLES, WATCHLIST
from barledger.sources.store import Store, Table

# Maps each view name to its builder function and input tables.
VIEWS = {
    "latest_close": (latest_close, [CURATED_BARS]),
    "daily_returns": (daily_returns, [CURATED_BARS]),
    "tech_indicators": (tech_indicators, [CURATED_BARS]),
    "watchlist_report": (watchlist_report, [CURATED_BARS, WATCHLIST]),
}


def publish(store: Store) -> None:
    """Register the tables and views as temp views in the store's session, even if they are empty.

    They are refreshed whenever the session writes to this store. Publish again to pick up writes
    from another process.
    """

    def refresh_views(table: Table) -> None:
        if table.spec in STORE_TABLES:
            _register_views(table.store, [table])

    _register_views(store, [store.table(spec) for spec in STORE_TABLES])
    store.follow(refresh_views)


def describe(spark: SparkSession) -> DataFrame:
    """Return row and series counts for each published table and view, as of this call."""
    objects = [(spec.name, "table") for spec in STORE_TABLES] + [
        (name, "view") for name in VIEWS
    ]
    queries = [
        f"""SELECT '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count,
            {_series_count_sql(name)} AS series_count FROM {name}"""
        for name, kind in objects
    ]
    return spark.sql(" UNION ALL ".join(queries))


def _series_count_sql(name: str) -> str:
    return (
        "bigint(NULL)"
        if name == RUNS.name
        else "count(DISTINCT provider, provider_symbol)"
    )


def _register_views(store: Store, tables: list[Table]) -> None:
    for table in tables:
        table.read().createOrReplaceTempView(table.spec.name)
    for name, (build_view, inputs) in VIEWS.items():
        if any(table.spec in inputs for table in tables):
            build_view(
                *[store.spark.table(spec.name) for spec in inputs]
            ).createOrReplaceTempView(name)
