"""NumPy helpers for ragged arrays, stored as flat values and row offsets."""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from barledger.scaling.tasks import get_num_partitions

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def row_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_row(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    offsets = row_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def look_up(keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the value for each query key, or 0 if it is missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of an Arrow list column."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and row sizes."""
    return pa.ListArray.from_arrays(row_offsets(sizes).astype(np.int32), values)


def sum_over_tasks(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate ``df`` into a fixed-shape array, calling ``accumulate`` to add each batch in place.

    Each task builds a partial array. The partials are shuffled in segments and summed on the
    executors, so the driver collects only one array. Segments shrink as the partition count grows.
    """
    size = math.prod(shape)
    segment_size = size // get_num_partitions(df.sparkSession) + 1

    def to_batches(
        segments: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        records = [
            {"at": offset, "sums": sums.tobytes()}
            for offset, sums in segments
            if sums.any()
        ]
        return iter([pa.RecordBatch.from_pylist(records)] if records else [])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial = np.zeros(shape)
        for batch in batches:
            accumulate(partial, batch)
        return to_batches(
            (i, partial.ravel()[i : i + segment_size])
            for i in range(0, size, segment_size)
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            totals[row["at"]] += np.frombuffer(row["sums"])
        return to_batches(totals.items())

    schema = "at long, sums binary"
    merged = (
        df.mapInArrow(aggregate_partition, schema)
        .repartition("at")
        .mapInArrow(merge_partials, schema)
    )
    total = np.zeros(size)
    for offset, sums in merged.collect():
        total[offset : offset + segment_size] = np.frombuffer(sums)
    return total.reshape(shape)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model along with its class, so that executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
