"""Run a vectorized NumPy kernel over many small groups at once.

``applyInPandas`` calls Python once per group, and for millions of short series that overhead far
exceeds the computation. Instead, Spark partitions and sorts the rows, and the kernel receives Arrow
batches of many complete, contiguous groups. Use this only for groups of bounded size.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from barledger.schemas import SERIES_JOIN_KEY, build_struct_type


class GroupedBatch:
    """A batch of complete, contiguous groups. A *row array* has one value per row in the batch."""

    def __init__(self, table: pa.Table, starts: np.ndarray):
        self.table = table
        self.starts = starts
        self.sizes = np.diff(starts, append=table.num_rows)
        self.position = np.arange(table.num_rows) - self.spread(starts)

    def numbers(self, name: str) -> np.ndarray:
        """Return a column as a row array, with nulls converted to NaN."""
        return self.table[name].to_numpy()

    def per_row(self, names: Sequence[str]) -> dict[str, pa.ChunkedArray]:
        return {name: self.table[name] for name in names}

    def per_group(self, names: Sequence[str]) -> dict[str, pa.ChunkedArray]:
        return {name: self.table[name].take(self.starts) for name in names}

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum a row array within each group."""
        return np.add.reduceat(values, self.starts)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Return a row array that repeats each group's value for all of its rows."""
        return np.repeat(group_values, self.sizes)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag the values by one row within each group, using 0 for the first row."""
        return np.where(self.position > 0, np.roll(values, 1), 0.0)

    def accumulate(self, values: np.ndarray, decay: float | np.ndarray) -> np.ndarray:
        """Solve ``y[t] = decay * y[t - 1] + values[t]`` in every group, starting from 0.

        ``decay`` is a scalar or one value per group. This is a prefix scan: each pass doubles the
        number of rows accumulated, so the pass count is logarithmic in the largest group size.
        """
        accumulated = np.array(values, dtype=float)
        weight = self.spread(np.broadcast_to(decay, self.starts.shape))
        stride = 1
        while stride < self.sizes.max():
            in_group = self.position[stride:] >= stride
            accumulated[stride:] += np.where(
                in_group, weight[stride:] * accumulated[:-stride], 0.0
            )
            weight = weight * weight
            stride *= 2
        return accumulated


Kernel = Callable[[GroupedBatch], Mapping[str, object]]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: Kernel,
    output_types: dict[str, DataType],
) -> DataFrame:
    """Apply ``kernel`` to sorted groups. It must return the ``output_types`` columns by name."""
    schema = build_struct_type(output_types)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, keys):
            # Infinite prices are valid input. They produce NaN only within their own series.
            with np.errstate(all="ignore"):
                columns = kernel(groups)
            yield from pa.table(dict(columns)).select(schema.names).cast(
                arrow_schema
            ).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(apply_kernel, schema)
    )


def map_series(
    bars: DataFrame, kernel: Kernel, output_types: dict[str, DataType]
) -> DataFrame:
    """Run ``map_groups`` on each series, oldest bar first. The calendar bounds the group size."""
    return map_groups(bars, SERIES_JOIN_KEY, ["trading_date"], kernel, output_types)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[GroupedBatch]:
    """Align sorted batches to group boundaries, buffering each batch's last group for the next."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch]).combine_chunks()
        is_start = np.arange(table.num_rows) == 0
        for key in keys:
            is_start[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
        starts = np.flatnonzero(is_start)
        if len(starts) > 1:
            yield GroupedBatch(table.slice(0, starts[-1]), starts[:-1])
        pending = table.slice(starts[-1]).to_batches() if len(starts) else []
    if pending:
        yield GroupedBatch(pa.Table.from_batches(pending), np.array([0]))
