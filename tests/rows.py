"""Helpers for building small test tables. Columns omitted from a row get default values."""

import hashlib
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barledger.schemas import CURATED_BARS, TableSpec

HEADER = "Date,Open,High,Low,Close,Volume"
FIRST_DAY = date(2024, 1, 1)
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)

_DEFAULTS_BY_COLUMN = {
    "provider": "demo",
    "provider_symbol": "AAA.US",
    "file_name": "aaa_us_d.csv",
    "status": "success",
    "is_active": True,
    "date_text": "2024-01-01",
    **dict.fromkeys(
        ["open_text", "high_text", "low_text", "close_text", "volume_text"], "10"
    ),
    **dict.fromkeys(["notes", "removed_at", "error_message", "content"]),
}
_DEFAULTS_BY_TYPE = {
    "string": "x",
    "bigint": 0,
    "double": 10.0,
    "boolean": False,
    "date": FIRST_DAY,
    "timestamp": NOON,
}


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. A leading ID column defaults to the 1-based row number."""
    defaults = {
        name: _DEFAULTS_BY_COLUMN.get(
            name, _DEFAULTS_BY_TYPE.get(data_type.simpleString())
        )
        for name, data_type in spec.types.items()
    }
    id_columns = [name for name in spec.columns[:1] if defaults[name] == 0]
    filled_rows = [
        defaults | dict.fromkeys(id_columns, row_id) | row
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(spec.schema))


def make_df(spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(spec, rows), spec.schema
    )


def make_series_rows(
    closes: Sequence[float], symbol: str = "AAA.US", start: int = 0
) -> list[dict]:
    """Build bars for consecutive days, with all four OHLC prices set to the close."""
    return [
        dict(provider_symbol=symbol, trading_date=nth_day(start + n))
        | dict.fromkeys(["open", "high", "low", "close"], float(close))
        for n, close in enumerate(closes)
    ]


def make_bars_df(closes: Sequence[float]) -> DataFrame:
    return make_df(CURATED_BARS, make_series_rows(closes))


def nth_day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def after(seconds: int) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_csv_bytes(*lines: str, header: str = HEADER) -> bytes:
    return "\n".join([header, *lines, ""]).encode()


def hash_fields(*fields: str) -> str:
    return hashlib.sha256("|".join(fields).encode()).hexdigest()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list: scalars for one column, tuples for several."""
    table = (
        df.select(*columns).toArrow().sort_by([(name, "ascending") for name in columns])
    )
    rows = list(zip(*[column.to_pylist() for column in table.columns]))
    return [row[0] for row in rows] if len(columns) == 1 else rows
