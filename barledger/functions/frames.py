"""DataFrame helpers for building query plans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, lit


def sql(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg``, which has no ``selectExpr`` equivalent."""
    return [expr(expression) for expression in expressions]


def stack(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def split(rows: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into those where the condition is true and those where it is false or null."""
    return rows.filter(condition), rows.filter(~coalesce(condition, lit(False)))


def keys_first(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reorder the columns so that ``keys`` come first, in the given order."""
    return rows.selectExpr(*keys, *[name for name in rows.columns if name not in keys])


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown for later filters on it.

    Catalyst pushes a filter below a projection by inlining the expression at every reference, which
    would parse the same text several times. A generator acts as an optimization barrier.
    """
    return rows.withColumn(name, explode(array(value)))


def generate_unique_ids(after: int) -> Column:
    """Generate unique IDs greater than ``after`` without coordination between tasks.

    The partition ID is in the low bits, so a write with many partitions uses a much smaller ID range
    than it would with ``monotonically_increasing_id`` alone.
    """
    row_in_partition = f"monotonically_increasing_id() % {1 << 33}"
    return expr(
        f"{after + 1}L + ({row_in_partition}) * {1 << 24} + spark_partition_id()"
    )
