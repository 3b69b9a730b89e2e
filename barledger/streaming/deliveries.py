"""Run the full load pipeline on deliveries as they arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barledger.operators.planning import list_delivery_dates
from barledger.plans.load import catch_up
from barledger.plans.run import Run
from barledger.sources.landing import add_skipped_files
from barledger.sources.store import Store
from barledger.streaming.runner import start_foreach_batch


def start_delivery_load(
    files: DataFrame,
    store: Store,
    default_symbols: DataFrame | None = None,
    every: str | None = None,
    landing: str | None = None,
    **settings,
) -> StreamingQuery:
    """Load each delivery as one run, using the given ``Run`` settings.

    Deliveries must arrive complete and in date order. Run ids are derived from delivery dates, not
    batches, so a batch may contain any number of deliveries and a replayed batch only completes its
    unfinished work. If the files come from a landing directory, pass it as ``landing`` to also load
    the files that Spark skips. Each scope has its own checkpoint.
    """

    def load_batch(batch_df: DataFrame, _label: str) -> None:
        for delivery_date in list_delivery_dates(batch_df) if landing else []:
            batch_df = add_skipped_files(
                batch_df, f"{landing}/delivery_date={delivery_date}"
            )
        catch_up(store, batch_df, default_symbols, **settings)

    scope_suffix = Run.of_delivery(date.max, **settings).scope_suffix
    return start_foreach_batch(
        files, store, f"deliveries{scope_suffix}", load_batch, every
    )
