"""Replay historical data through streaming jobs in batches, to backfill or test them."""

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rand, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from barledger.sources.scratch import new_scratch_path
from barledger.sources.store import Store
from barledger.streaming.runner import await_all, read_rate_limited_stream

NUM_REPLAY_BATCHES = 3

# Number of rows sampled to estimate the batch boundaries.
SAMPLE_SIZE = 1000

StreamingJob = Callable[[DataFrame, Store], StreamingQuery]


def replay(
    batches: Sequence[DataFrame], store: Store, *jobs: StreamingJob, paced: bool = False
) -> None:
    """Append each batch, unchanged, to a directory that the jobs read as a stream.

    The jobs are started for each batch and stop once caught up, so every batch after the first is
    processed by jobs that resumed from their checkpoints. Each batch is a single micro-batch unless
    ``paced`` enables rate limiting, which requires jobs that accept rows in any order.
    """
    source_dir = new_scratch_path(store.spark, "inbox")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(source_dir)
        if paced:
            stream_df = read_rate_limited_stream(
                store.spark, source_dir, batch_df.schema
            )
        else:
            stream_df = store.spark.readStream.schema(batch_df.schema).parquet(
                source_dir
            )
        await_all([start_job(stream_df, store) for start_job in jobs])


def split_into_batches(df: DataFrame, order_column: str) -> list[DataFrame]:
    """Split the rows into a few batches of similar size, in ascending ranges of ``order_column``.

    Rows with equal values share a batch, and nulls go in the first batch.
    """
    is_timestamp = isinstance(df.schema[order_column].dataType, TimestampType)
    sort_key = unix_micros(order_column) if is_timestamp else col(order_column)
    split_filters = [
        sort_key.isNotNull() & (sort_key > point)
        for point in _estimate_split_points(df, sort_key)
    ]
    boundary_filters = [lit(True), *split_filters, lit(False)]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(boundary_filters)
    ]


def _estimate_split_points(df: DataFrame, sort_key: Column) -> list:
    """Use a sample to estimate the sort key values that divide the rows most evenly."""
    sample = (
        df.filter(sort_key.isNotNull())
        .select(sort_key)
        .orderBy(rand(0))
        .take(SAMPLE_SIZE)
    )
    value_counts = sorted(Counter(value for (value,) in sample).items())
    if len(value_counts) < 2:
        return []
    *cumulative_counts, total = accumulate(count for _, count in value_counts)

    def find_nearest_split(target: float):
        return min(
            (abs(count - target), value)
            for count, (value, _) in zip(cumulative_counts, value_counts)
        )[1]

    return sorted(
        {
            find_nearest_split(total * i / NUM_REPLAY_BATCHES)
            for i in range(1, NUM_REPLAY_BATCHES)
        }
    )
