"""Select the first N rows per group across many small groups, in bounded memory.

To filter on rank, Spark sorts a task's entire input before dropping any rows, and a split of
well-compressed Parquet holds millions of them. Instead, each Arrow batch is pruned independently,
and only the remaining candidates are shuffled and sorted.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number


def get_earliest_rows(
    df: DataFrame, keys: Sequence[str], date_col: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``date_col`` (nulls first), with ``position``."""

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = (
                pc.dictionary_encode(batch[name], null_encoding="encode")
                for name in keys
            )
            codes = np.stack([column.indices.to_numpy() for column in encoded])
            days = (
                batch[date_col]
                .cast(pa.int32())
                .fill_null(np.iinfo(np.int32).min)
                .to_numpy()
            )
            sorted_idx = np.lexsort([days, *codes])
            lag_idx = sorted_idx[: max(0, len(sorted_idx) - limit)]
            row_idx = sorted_idx[limit:]
            # Keep a row unless the row ``limit`` positions earlier in sort order has the same key.
            keep_mask = np.ones(len(sorted_idx), bool)
            keep_mask[row_idx] = (codes[:, lag_idx] != codes[:, row_idx]).any(axis=0)
            yield batch.filter(keep_mask)

    candidates = df.mapInArrow(prune_batches, df.schema).repartition(*keys)
    position = row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return candidates.withColumn("position", position).filter(f"position <= {limit}")
