"""Compare tables by schema and values, ignoring row order and with a floating-point tolerance."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barledger.schemas import INPUT_TABLES, STORE_TABLES


def to_sorted_pandas(df: DataFrame, sort_columns: list[str]) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(sort_columns, ignore_index=True)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual = _to_sorted_arrow(actual)
    expected = _to_sorted_arrow(expected)
    assert _get_schema_signature(actual) == _get_schema_signature(
        expected
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-12,
                equal_nan=True,
            )
            matches = is_close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col.cast(actual_col.type)):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatch_indices = np.flatnonzero(~matches)[:2]
        assert matches.all(), (
            f"{name} differs in {(~matches).sum()} rows:\n"
            f"{actual.take(mismatch_indices).to_pylist()}\n{expected.take(mismatch_indices).to_pylist()}"
        )


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring which time zone a timestamp uses."""
    return [(field.name, str(field.type).split(", tz=")[0]) for field in table.schema]


def _to_sorted_arrow(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
