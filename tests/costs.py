"""Measure the cost of the Spark jobs in a code block using their stage metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from barledger.schemas import TableSpec
from tests.rows import make_df


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter filled on exit with ``shuffled_rows`` and the scan stages' ``scan_memory``."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["scan_memory"] += (
                stage.peakExecutionMemory() if stage.inputRecords() else 0
            )


def write_synthetic_rows(
    spec: TableSpec, path: str, num_rows: int, **column_exprs: str
) -> DataFrame:
    """Write default rows, overriding columns with SQL expressions over the row index ``id``."""
    spark = SparkSession.active()
    df = spark.range(num_rows, numPartitions=2).crossJoin(
        broadcast(make_df(spec, [{}]))
    )
    df = df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
    df.select(spec.columns).write.parquet(path)
    return spark.read.parquet(path)
