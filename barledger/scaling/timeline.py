"""Skew-aware ordered windows over keys that may be too large for one task.

A frequently reloaded series has an unbounded number of raw, log and source file rows, and ``lag``
over a window on that key would sort them all in one task. Instead, hot keys are detected first.
Each is split into blocks of consecutive rows that are processed in parallel, then adjusted using
one-row summaries of the other blocks. The result matches that of a plain window, which is also
the plan used when no key is hot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    count,
    desc,
    expr,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from barledger.functions.windows import preceding_frame, unbounded_frame
from barledger.scaling.hot_keys import HotKeys, find_hot_keys
from barledger.scaling.tasks import get_num_partitions
from barledger.sources.scratch import materialize

# Block boundaries are sampled, so block sizes vary. Many blocks per task even out the load.
BLOCKS_PER_TASK = 16
MAX_BLOCKS = 10_000
SEED = 16


class Timeline:
    """A skew-aware ordering of each key's rows. The sort order must have no ties within a key."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._hot = find_hot_keys(rows, keys)
        self._block = (
            _compute_block_id(rows, self._hot, self._order) if self._hot else None
        )

    @classmethod
    def of_runs(cls, rows: DataFrame, keys: Sequence[str]) -> "Timeline":
        """Create a timeline ordered by ``run_id``."""
        return cls(rows, keys, ["run_id"])

    def walk(
        self, rows: DataFrame, value: Column, backwards: bool = False
    ) -> DataFrame:
        """Add the ``carried``, ``position`` and ``total`` window columns.

        ``carried`` is the last non-null ``value`` among the key's preceding rows in traversal
        order, ``position`` is the 1-based row number, and ``total`` is the key's row count. Any
        rows are accepted; tasks are balanced if the rows resemble those passed to the constructor.
        """
        direction = desc if backwards else asc
        order_by = [direction(name) for name in self._order]
        if self._hot is None:
            return _apply_ordered_window(rows, self._keys, order_by, value)

        block_key = [*self._keys, "block"]
        with_block_id = rows.withColumn("block", when(self._hot.condition, self._block))
        sort_key_if_present = when(value.isNotNull(), struct(self._order))
        last_by = min_by if backwards else max_by
        block_window = Window.partitionBy(self._keys).orderBy(direction("block"))
        block_summaries = (
            with_block_id.filter(self._hot.condition)
            .groupBy(block_key)
            .agg(
                last_by(value, sort_key_if_present).alias("last"),
                count("*").alias("size"),
            )
            .select(
                *block_key,
                last("last", ignorenulls=True)
                .over(preceding_frame(block_window))
                .alias("carried_in"),
                F.sum("size").over(preceding_frame(block_window)).alias("rows_before"),
                F.sum("size").over(unbounded_frame(block_window)).alias("rows_in_all"),
            )
        )
        adjusted_cols = {
            "carried": coalesce("carried", "carried_in"),
            "position": expr("position + coalesce(rows_before, 0)"),
            "total": coalesce("rows_in_all", "total"),
        }
        return (
            _apply_ordered_window(with_block_id, block_key, order_by, value)
            .join(block_summaries, block_key, "left")
            .withColumns(adjusted_cols)
            .selectExpr(*rows.columns, *adjusted_cols)
        )

    def walk_again(
        self, previous_result: DataFrame, value: Column, backwards: bool = False
    ) -> DataFrame:
        """Run ``walk`` on the output of an earlier ``walk``.

        If there are hot keys, that output is materialized first to avoid recomputing it.
        """
        rows = (
            previous_result
            if self._hot is None
            else materialize(previous_result, "walked")
        )
        return self.walk(rows, value, backwards)


def _compute_block_id(rows: DataFrame, hot: HotKeys, order_by: list[str]) -> Column:
    """Return a block ID, non-decreasing in ``order_by``, that splits hot rows into small blocks.

    The ID is the number of sampled hot rows at or before the row, found by binary search. Blocks
    therefore stay small even if all of a key's rows arrive within one second.
    """
    num_blocks = min(
        BLOCKS_PER_TASK * get_num_partitions(rows.sparkSession), MAX_BLOCKS
    )
    sample = (
        rows.filter(hot.condition)
        .select(order_by)
        .sample(min(1.0, num_blocks / hot.rows), SEED)
    )
    sort_key = struct(order_by)
    # Collect as JSON so that values of any type are unaffected by Python's time zone and calendar.
    json_values = [value for (value,) in sample.select(to_json(sort_key)).collect()]
    boundaries = sort_array(
        from_json(lit(f"[{','.join(json_values)}]"), ArrayType(sample.schema))
    )
    if len(order_by) == 1:
        # Scalars compare much faster than structs.
        sort_key, boundaries = sort_key[order_by[0]], boundaries[order_by[0]]
    strides = [1 << bit for bit in range(len(json_values).bit_length(), -1, -1)]

    def advance_search(offset: Column, stride: Column) -> Column:
        return offset + when(
            get(boundaries, offset + stride - 1) <= sort_key, stride
        ).otherwise(0)

    return aggregate(lit(strides), lit(0), advance_search)


def _apply_ordered_window(
    rows: DataFrame, keys: list[str], order_by: list[Column], value: Column
) -> DataFrame:
    window = Window.partitionBy(keys).orderBy(order_by)
    # Compute ``value`` after the shuffle to avoid shuffling its fields twice.
    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return sorted_rows.withColumn("carried", value).withColumns(
        {
            "carried": expr("lag(carried) IGNORE NULLS").over(window),
            "position": row_number().over(window).cast("long"),
            "total": count("*").over(unbounded_frame(window)),
        }
    )
