"""Scratch space on storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barledger.session import using_settings
from barledger.sources.tables import read_parquet

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Writes a DataFrame to a scratch path named after its purpose and reads it back.
Materializer = Callable[[DataFrame, str], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/barledger/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back.

    This truncates the lineage, freezes non-deterministic results, survives executor loss, and gives
    the planner accurate size statistics for choosing a join strategy.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, job: str) -> Iterator[Materializer]:
    """Yield a job-scoped ``materialize`` function for intermediate results.

    They are written to a temporary directory that is deleted on exit, so the job must write its
    output inside the block. Each result's shuffle files are cleaned up as soon as it is written.
    """
    scratch_dir = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        new_scratch_path(spark, job)
    )
    fs = scratch_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(scratch_dir)

    def materialize_intermediate(rows: DataFrame, purpose: str) -> DataFrame:
        with using_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
            return _materialize_to_parquet(
                rows, f"{scratch_dir}/{purpose}-{uuid.uuid4().hex}"
            )

    try:
        yield materialize_intermediate
    finally:
        fs.delete(scratch_dir, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for consecutive writes. Lineage is kept, so lost blocks are recomputed."""
    with using_settings(rows.sparkSession, ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, [path], rows.schema)
