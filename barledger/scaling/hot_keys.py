"""Detect hot keys that are too large for one task, and mitigate the join skew they cause."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, when

from barledger.scaling.tasks import get_num_partitions

# A key with more rows than this threshold is split across tasks.
HOT_KEY_ROWS_SETTING = "spark.barledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Rows are counted per hash bucket, so each task shuffles at most this many counts regardless of key
# cardinality. A small key that collides with a hot key is split too, which is harmless.
NUM_HASH_BUCKETS = 1 << 16

# In a very large table every bucket exceeds the threshold, so a hot bucket must also exceed this
# multiple of the average.
HOT_BUCKET_FACTOR = 4

SALTS_PER_TASK = 2

# Reading a bucketed table disables this setting. A join may then reuse the lookup's partitioning by
# key alone, which would put all of a key's salts back in one task.
_REQUIRE_ALL_CLUSTER_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"

# Maximum number of values in an IN-list filter.
MAX_IN_LIST_VALUES = 1000


class HotKeys(NamedTuple):
    """A predicate matching the rows of every hot key, and the number of rows it matches."""

    condition: Column
    rows: int


def hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys in one scan of the key columns. Return None if no key is hot."""
    hot_buckets = _find_hot_buckets(rows, keys, hot_key_rows(rows.sparkSession))
    return (
        HotKeys(_is_in_buckets(keys, hot_buckets), sum(hot_buckets.values()))
        if hot_buckets
        else None
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    measure: DataFrame | None = None,
    at_most: float = math.inf,
    hot_above: float = math.inf,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` with few rows per key, salting hot keys.

    A hot key's rows are salted by a hash of ``spread_by``, and its lookup rows are replicated for
    each salt. ``how`` may be any join type that drops unmatched lookup rows. If ``rows`` is
    expensive to compute, pass its source table as ``measure`` to detect skew there instead.
    Detection is skipped if ``at_most``, a known upper bound on rows per key, rules out hot keys. A
    caller that knows the expected rows per task can lower the threshold with ``hot_above``.
    """
    threshold = min(hot_above, hot_key_rows(rows.sparkSession))
    hot_buckets = (
        _find_hot_buckets(rows if measure is None else measure, keys, threshold)
        if at_most > threshold
        else {}
    )
    if not hot_buckets:
        return rows.join(lookup, list(keys), how)
    # Hot buckets share a fixed salt budget by size, so many need no more replication than one.
    rows_per_salt = sum(hot_buckets.values()) / (
        SALTS_PER_TASK * get_num_partitions(rows.sparkSession)
    )
    map_entries = ", ".join(
        f"{bucket}, {math.ceil(size / rows_per_salt)}"
        for bucket, size in hot_buckets.items()
    )
    num_salts = when(
        _is_in_buckets(keys, hot_buckets),
        expr(f"map({map_entries})[{_hash_bucket_sql(keys)}]"),
    ).otherwise(1)
    salted = rows.withColumn("salt", pmod(F.hash(spread_by), num_salts))
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    if rows.sparkSession.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_SETTING).lower() == "false":
        replicated = replicated.repartition(*keys, "salt")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def prefilter(rows: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Before a join to ``lookup``, drop rows whose ``column`` value does not appear in it.

    A short IN list is pushed down to the scan, whereas a join would shuffle the whole table first.
    If there are too many values, all rows are returned and filtering is left to the join.
    """
    # Collect the values as strings, since very old dates do not round-trip through Python.
    values = (
        lookup.select(col(column).cast("string"))
        .distinct()
        .take(MAX_IN_LIST_VALUES + 1)
    )
    if len(values) > MAX_IN_LIST_VALUES:
        return rows
    data_type = rows.schema[column].dataType
    return rows.filter(
        col(column).isin([lit(value).cast(data_type) for (value,) in values])
    )


def _find_hot_buckets(
    rows: DataFrame, keys: Sequence[str], threshold: float
) -> dict[int, int]:
    """Return the row count of each hot hash bucket, largest first."""
    sizes = dict(
        rows.groupBy(expr(_hash_bucket_sql(keys)))
        .count()
        .filter(f"count > {threshold}")
        .collect()
    )
    skew_threshold = HOT_BUCKET_FACTOR * sum(sizes.values()) / NUM_HASH_BUCKETS
    sorted_buckets = sorted(sizes, key=sizes.get, reverse=True)
    return {
        bucket: sizes[bucket]
        for bucket in sorted_buckets
        if sizes[bucket] > skew_threshold
    }


def _hash_bucket_sql(keys: Sequence[str]) -> str:
    return f"int(pmod(xxhash64({', '.join(keys)}), {NUM_HASH_BUCKETS}))"


def _is_in_buckets(keys: Sequence[str], buckets: Iterable[int]) -> Column:
    return expr(f"{_hash_bucket_sql(keys)} IN ({', '.join(map(str, buckets))})")
