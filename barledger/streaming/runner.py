"""Start streaming queries that write to a store and keep their checkpoints under its root."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barledger.scaling.tasks import SHUFFLE_PARTITIONS_SETTING, get_num_partitions
from barledger.session import using_settings
from barledger.sources.store import Store, Table

# Streaming state holds every bar and record id, which is too much to keep on the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Approximate micro-batch size for rate-limited streams. Any backlog carries over to later batches.
BATCH_BYTES_SETTING = "spark.barledger.batchBytes"
DEFAULT_BATCH_BYTES_PER_TASK = 64 << 20


def read_rate_limited_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files in size-limited micro-batches, for jobs that accept rows in any order."""
    default_bytes = DEFAULT_BATCH_BYTES_PER_TASK * get_num_partitions(spark)
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes))
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, label)`` per micro-batch, resuming from checkpoint ``name``.

    A batch replayed after a restart gets the same label, so labelled writes are idempotent. The
    query runs every ``trigger_interval``, such as "1 minute". Without one, it stops once caught up.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with using_settings(
        stream_df.sparkSession, _get_state_store_conf(stream_df.sparkSession)
    ):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
            )
            .option("checkpointLocation", f"{store.root}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )


def start_upsert_stream(
    updates_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Sync a table with a streaming aggregation by upserting the groups that each batch updates.

    The writes are unlabelled: Spark's state advances only if a replayed batch is recomputed, and
    the upserts are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _label: str) -> None:
        table.upsert(batch_df)

    return start_foreach_batch(
        updates_df, table.store, table.spec.name, upsert_batch, trigger_interval
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset configs: RocksDB state, and a partition count based on the cores.

    These are fixed when a query first starts, and adaptive query execution cannot adjust them.
    """
    defaults = ROCKSDB_STATE_CONF | {
        SHUFFLE_PARTITIONS_SETTING: str(get_num_partitions(spark))
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
