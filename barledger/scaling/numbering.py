"""Exact row numbers and running totals for data too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from barledger.functions.frames import sql
from barledger.functions.windows import (
    preceding_frame,
    cumulative_frame,
    unbounded_frame,
)
from barledger.sources.scratch import Materializer, materialize, workspace


def add_row_numbers(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its sorted group, and the group's ``total`` row count.

    Range partitioning balances tasks regardless of group sizes or ties. Each task numbers its own
    rows, so the window processes only one summary row per task and group.
    """
    with workspace(df.sparkSession, "numbering") as checkpoint:
        # A range sort reads its input twice, first to sample the partition boundaries.
        ordered = checkpoint(df, "unnumbered").orderBy(group_col, *order_by)
        numbered = ordered.selectExpr(
            "*",
            "spark_partition_id() AS task",
            "monotonically_increasing_id() AS counter",
        )
        # Range boundaries can differ between attempts, so materialize the counters before use.
        numbered = materialize(numbered, "numbered")
    task_window = Window.partitionBy(group_col).orderBy("task")
    offsets = (
        numbered.groupBy(group_col, "task")
        .agg(*sql("count(*) AS size", "max(counter) AS last"))
        .select(
            group_col,
            "task",
            (F.sum("size").over(cumulative_frame(task_window)) - col("last")).alias(
                "shift"
            ),
            F.sum("size").over(unbounded_frame(task_window)).alias("total"),
        )
    )
    return numbered.join(offsets, [group_col, "task"]).selectExpr(
        *df.columns, "counter + shift AS position", "total"
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add the global ``running_total`` of ``value_col`` by ``order_by``, including the current row.

    Rows are range-partitioned and summed in parallel. Only the subtotals, one per shuffle
    partition, are combined in a single task and broadcast.
    """
    # Range boundaries can differ between attempts, so materialize the partitions before reuse.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "task", spark_partition_id()
    )
    partitioned = materializer(partitioned, "ranges")
    subtotals = partitioned.groupBy("task").agg(F.sum(value_col).alias("subtotal"))
    preceding_sum = F.sum("subtotal").over(preceding_frame(Window.orderBy("task")))
    offsets = subtotals.select("task", coalesce(preceding_sum, lit(0)).alias("carried"))
    local_sum = F.sum(value_col).over(
        cumulative_frame(Window.partitionBy("task").orderBy(*order_by))
    )
    total = (col("carried") + local_sum).alias("running_total")
    return partitioned.join(broadcast(offsets), "task").select(*df.columns, total)
