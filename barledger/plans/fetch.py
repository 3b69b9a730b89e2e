"""Download the source files that a run needs and cache them in the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barledger.functions.dates import date_literal
from barledger.functions.frames import generate_unique_ids
from barledger.operators.planning import plan_fetches
from barledger.plans.load import compute_load_windows
from barledger.plans.run import Run
from barledger.schemas import FILE_JOIN_KEY, SOURCE_FILES
from barledger.sources.download import download
from barledger.sources.store import Store

DEFAULT_CONNECTIONS = 8


def fetch_files(
    store: Store, run: Run, url_template: str, connections: int = DEFAULT_CONNECTIONS
) -> DataFrame:
    """Download files on a cache miss, or all files if ``run.refresh`` is set, once per run.

    A file shared by several series is downloaded only once. Returns all files now in the store,
    for ``run_load`` to select from.
    """
    files_table = store.table(SOURCE_FILES)
    load_windows = compute_load_windows(store, run)
    plan = plan_fetches(
        load_windows, files_table.read(), run.today, run.refresh, url_template
    )
    requests = (
        plan.filter("action = 'fetch'")
        .groupBy(FILE_JOIN_KEY)
        .agg(F.min("url").alias("url"))
    )
    metadata_columns = {
        "file_id": generate_unique_ids(after=files_table.highest("file_id")),
        "delivery_date": date_literal(run.today),
        "landed_at": lit(run.clock),
    }
    files_table.append(
        download(requests, connections).withColumns(metadata_columns), run.run_id
    )
    return files_table.read()
