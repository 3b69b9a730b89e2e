"""Keys and explicit schemas for all tables. Schemas are never inferred from data."""

from dataclasses import dataclass, field
from typing import Literal, NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SERIES_KEY = ["provider", "provider_symbol"]
BAR_KEY = [*SERIES_KEY, "trading_date"]
ATTEMPT_KEY = ["run_id", *SERIES_KEY]
FILE_KEY = ["provider", "file_name"]

# The same keys, reordered for joins, aggregations and windows. Spark sorts on a prefix of the first
# column and compares full rows only on ties, so leading with the symbol makes sorts a third faster.
SERIES_JOIN_KEY = ["provider_symbol", "provider"]
BAR_JOIN_KEY = [*SERIES_JOIN_KEY, "trading_date"]
ATTEMPT_JOIN_KEY = [*SERIES_JOIN_KEY, "run_id"]
FILE_JOIN_KEY = ["file_name", "provider"]

MEASURE_COLUMNS = ["open", "high", "low", "close", "volume"]
MEASURE_TEXT_COLUMNS = [f"{name}_text" for name in MEASURE_COLUMNS]
FIELD_TEXT_COLUMNS = ["date_text", *MEASURE_TEXT_COLUMNS]

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()

SERIES_TYPES = dict.fromkeys(SERIES_KEY, STRING)
BAR_TYPES = dict(SERIES_TYPES, trading_date=DATE)
MEASURE_TYPES = dict.fromkeys(MEASURE_COLUMNS, DOUBLE)


def build_struct_type(types: dict[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


class Period(NamedTuple):
    """A partition spec: a column's month or UTC day as an integer, such as 202406 or 20240628."""

    column: str
    unit: Literal["month", "day"]


TRADING_MONTH = Period("trading_date", "month")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, unique key and columns.

    ``remarks`` are optional audit columns stored with an individual write. They can be read back
    from that write, but are not part of the table schema.

    If ``group`` is set, an upsert replaces all rows that match on those columns. A row with only
    those columns populated is a tombstone: it deletes its group and is excluded from table reads.

    If ``period`` is set, the table is partitioned by it once it is large enough.
    """

    name: str
    key: list[str]
    types: dict[str, DataType]
    remarks: dict[str, DataType] = field(default_factory=dict)
    group: list[str] | None = None
    period: Period | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return build_struct_type(self.types)


# Input tables: data received from providers and users.

SOURCE_FILES = TableSpec(
    "source_files",
    key=["file_id"],
    types=dict(
        file_id=LONG,
        provider=STRING,
        file_name=STRING,
        delivery_date=DATE,
        landed_at=TIMESTAMP,
        content=BINARY,
    ),
)
FEED_ROWS = TableSpec(
    "feed_rows",
    key=["record_id"],
    types=dict(
        record_id=LONG,
        **SERIES_TYPES,
        **dict.fromkeys(FIELD_TEXT_COLUMNS, STRING),
        sent_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
)
WATCHLIST_COMMANDS = TableSpec(
    "watchlist_commands",
    key=["command_id"],
    types=dict(
        command_id=LONG,
        **SERIES_TYPES,
        action=STRING,
        notes=STRING,
        issued_at=TIMESTAMP,
    ),
)
DEFAULT_SYMBOLS = TableSpec("default_symbols", key=SERIES_JOIN_KEY, types=SERIES_TYPES)

# Store tables: raw, staged and curated bars, control tables and run logs.

RAW_BARS = TableSpec(
    "raw_bars",
    key=[*BAR_JOIN_KEY, "run_id"],
    types=dict(
        raw_id=LONG,
        **BAR_TYPES,
        **MEASURE_TYPES,
        source_url=STRING,
        ingested_at=TIMESTAMP,
        run_id=STRING,
        row_hash=STRING,
    ),
    period=Period("ingested_at", "day"),
)
STAGED_BARS = TableSpec(
    "staged_bars",
    key=BAR_JOIN_KEY,
    types=dict(
        **BAR_TYPES,
        **MEASURE_TYPES,
        row_hash=STRING,
        run_id=STRING,
        ingested_at=TIMESTAMP,
        raw_max_ingested_at=TIMESTAMP,
        raw_row_count=LONG,
    ),
    group=SERIES_JOIN_KEY,
)
CURATED_BARS = TableSpec(
    "curated_bars",
    key=BAR_JOIN_KEY,
    types=dict(
        **BAR_TYPES,
        **MEASURE_TYPES,
        row_hash=STRING,
        first_ingested_at=TIMESTAMP,
        last_ingested_at=TIMESTAMP,
        last_run_id=STRING,
        revision_count=LONG,
        is_revised=BOOLEAN,
    ),
    period=TRADING_MONTH,
)
WATERMARKS = TableSpec(
    "watermarks",
    key=SERIES_JOIN_KEY,
    types=dict(
        **SERIES_TYPES,
        last_success_date=DATE,
        last_run_id=STRING,
        last_updated_at=TIMESTAMP,
        status=STRING,
    ),
)
WATCHLIST = TableSpec(
    "watchlist",
    key=SERIES_JOIN_KEY,
    types=dict(
        **SERIES_TYPES,
        is_active=BOOLEAN,
        added_at=TIMESTAMP,
        removed_at=TIMESTAMP,
        notes=STRING,
    ),
)
RUNS = TableSpec(
    "runs",
    key=["run_id"],
    types=dict(
        run_id=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        status=STRING,
        symbols_total=LONG,
        symbols_success=LONG,
        symbols_failed=LONG,
    ),
)
SYMBOL_RUNS = TableSpec(
    "symbol_runs",
    key=ATTEMPT_JOIN_KEY,
    types=dict(
        run_id=STRING,
        **SERIES_TYPES,
        status=STRING,
        date_from=DATE,
        date_to=DATE,
        raw_count=LONG,
        stg_count=LONG,
        ins=LONG,
        upd=LONG,
        same=LONG,
        error_message=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
    ),
    remarks=dict(source=STRING, file_id=LONG, delivery_date=DATE),
)

STORE_TABLES = [
    RAW_BARS,
    STAGED_BARS,
    CURATED_BARS,
    WATERMARKS,
    WATCHLIST,
    RUNS,
    SYMBOL_RUNS,
]
INPUT_TABLES = [SOURCE_FILES, FEED_ROWS, WATCHLIST_COMMANDS, DEFAULT_SYMBOLS]
