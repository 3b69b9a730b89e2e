"""Count violations of the declared table constraints, which Parquet does not enforce."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from barledger import schemas
from barledger.functions import rules
from barledger.functions.frames import sql, stack
from barledger.operators.records import validate_records, nan_as_null
from barledger.schemas import (
    BAR_KEY,
    ATTEMPT_JOIN_KEY,
    BAR_JOIN_KEY,
    SERIES_JOIN_KEY,
    MEASURE_COLUMNS,
)

NULLABLE_COLUMNS = {"notes", "removed_at", "ended_at", "error_message"}


class Constraints(NamedTuple):
    """A table's unique key and, for each rule, the SQL predicate that matches violating rows."""

    key: list[str]
    checks: dict[str, str]


_BAR_CHECKS = {
    "positive_prices": rules.BAD_PRICE,
    "high_low": rules.HIGH_BELOW_LOW,
    "volume": rules.NEGATIVE_VOLUME,
}
_LOG_CHECKS = {"status": "status NOT IN ('success', 'failed', 'partial')"}

TABLE_CONSTRAINTS = {
    "raw_bars": Constraints(schemas.RAW_BARS.key, _BAR_CHECKS),
    "staged_bars": Constraints(BAR_JOIN_KEY, _BAR_CHECKS),
    "curated_bars": Constraints(
        BAR_JOIN_KEY, _BAR_CHECKS | {"revision_count": "revision_count < 0"}
    ),
    "feed_rows": Constraints(BAR_JOIN_KEY, _BAR_CHECKS),
    "watermarks": Constraints(
        SERIES_JOIN_KEY, {"status": "status NOT IN ('success', 'failed')"}
    ),
    "watchlist": Constraints(SERIES_JOIN_KEY, {}),
    "runs": Constraints(schemas.RUNS.key, _LOG_CHECKS),
    "symbol_runs": Constraints(ATTEMPT_JOIN_KEY, _LOG_CHECKS),
}


def parse_unvalidated_feed(feed: DataFrame) -> DataFrame:
    """Parse feed records into typed columns, keeping invalid rows and duplicates."""
    parsed = nan_as_null(validate_records(feed))
    return parsed.selectExpr(
        "record_id", *BAR_KEY, *MEASURE_COLUMNS, "sent_at", "received_at"
    )


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``checked`` and ``violations`` row counts for each table and declared rule."""
    return stack(
        *[audit_table(name, df, TABLE_CONSTRAINTS[name]) for name, df in tables.items()]
    )


def audit_table(name: str, df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count the violations of all of a table's rules, including ``unique_key``, in one scan."""
    required_columns = [
        column for column in df.columns if column not in NULLABLE_COLUMNS
    ]
    checks = {"not_null": _any_null(required_columns), **constraints.checks}
    violation_exprs = [
        f"count_if({condition}) AS {rule}" for rule, condition in checks.items()
    ]
    return (
        df.groupBy(constraints.key)
        .agg(*sql("count(*) AS copies", *violation_exprs))
        .selectExpr(
            "coalesce(sum(copies), 0) AS checked",
            f"coalesce(sum(if({_any_null(constraints.key)}, 0, copies - 1)), 0) AS unique_key",
            *[f"coalesce(sum({rule}), 0) AS {rule}" for rule in checks],
        )
        .unpivot("checked", None, "rule", "violations")
        .selectExpr(f"'{name}' AS table_name", "rule", "checked", "violations")
    )


def _any_null(columns: list[str]) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns)
