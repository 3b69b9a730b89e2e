"""Join helpers that avoid name collisions between input columns and an operator's own columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

# Broadcast join size threshold. Larger tables use a shuffle join, with the same result.
BROADCAST_BYTES_SETTING = "spark.barledger.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


def wrap_row(rows: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a struct named ``row``, and add ``extra_columns`` alongside it."""
    return rows.select(struct("*").alias("row"), *_alias_columns(extra_columns))


def unwrap_row(wrapped: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_columns``, replacing columns of the same name."""
    case_map = {name.lower(): name for name in extra_columns}
    field_names = wrapped.schema["row"].dataType.names
    input_columns = {
        case_map.get(name.lower(), name): col("row")[name] for name in field_names
    }
    return wrapped.select(_alias_columns(input_columns | extra_columns))


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key that matches only rows with the same id and content."""
    # Hash each column first: a multi-column hash skips nulls, losing which column was null.
    digest = xxhash64(*[xxhash64(name) for name in content_columns])
    return struct(col(id_column).alias("id"), digest.alias("digest"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` can be broadcast, using JSON size as an upper bound on memory use."""
    limit = rows.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    (size_bytes,) = rows.select(F.sum(octet_length(to_json(struct("*"))) + 64)).first()
    return (size_bytes or 0) <= int(limit)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    return broadcast(rows) if fits_broadcast(rows) else rows


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
