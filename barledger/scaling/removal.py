"""Delete rows by key from a large table that is then written partitioned by period.

An anti join on the key would shuffle every stored row, and the write would shuffle them again.
Instead, rows that cannot match bypass the delete. The rest are repartitioned by period together
with the keys to delete, so that one shuffle and one sort serve both steps.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from barledger.functions.frames import split, stack
from barledger.scaling.tasks import get_num_partitions
from barledger.schemas import TableSpec
from barledger.sources import tables

# Target row count for each slice of a period and for each task, so that a sort fits in memory
# regardless of table size.
ROWS_PER_SLICE = 250_000


def remove_rows_by_key(
    stored: DataFrame,
    delete_keys: DataFrame,
    spec: TableSpec,
    candidate_filter: Column | None = None,
) -> DataFrame:
    """Return ``stored`` without the rows in ``delete_keys``, with few periods per partition.

    ``delete_keys`` holds the key and period columns of each row to delete. ``candidate_filter``
    must match all of those rows.
    """
    candidates, passthrough = split(
        stored, lit(True) if candidate_filter is None else candidate_filter
    )
    if not tables.lies_by_period(passthrough, spec):
        passthrough = tables.dealt_by_period(passthrough, spec)
    period = tables.period_of_rows(spec)
    sizes = [size for _, size in candidates.groupBy(period).count().collect()]
    num_slices = math.ceil(max(sizes, default=1) / ROWS_PER_SLICE)
    num_partitions = max(
        get_num_partitions(stored.sparkSession), math.ceil(sum(sizes) / ROWS_PER_SLICE)
    )
    # Colocate rows that differ only by date: they compress well, and the calendar caps their count.
    slice_keys = [name for name in spec.key if name != "trading_date"]
    partition_cols = {
        "period": period,
        "slice": pmod(xxhash64(*slice_keys), lit(num_slices)),
    }
    tombstones = delete_keys.dropna(subset=spec.key).withColumns(
        partition_cols | {"is_mark": lit(True)}
    )
    combined = stack(
        candidates.withColumns(partition_cols),
        tombstones.select(*partition_cols, *spec.key, "is_mark"),
    )
    # Unlike a join, a window can reuse partitioning on a subset of its keys.
    key_window = Window.partitionBy(*partition_cols, *spec.key)
    flagged = combined.repartition(num_partitions, *partition_cols).withColumn(
        "goes", F.max("is_mark").over(key_window)
    )
    remaining = flagged.filter("goes IS NULL")
    return remaining.select(spec.columns).union(passthrough.select(spec.columns))
