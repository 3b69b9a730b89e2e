"""Tests that sampling finds each attempt's earliest bars without sorting the scanned rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barledger.audits.reconciliation import sample_layers
from barledger.schemas import ATTEMPT_KEY, RAW_BARS, STAGED_BARS
from tests.costs import costs, write_synthetic_rows
from tests.rows import make_df, values


@pytest.mark.parametrize("size, batch_rows", [(2, 100), (3, 2), (1, 10_000)])
def test_samples_match_window_function_without_buffering_scanned_rows(
    spark, configure, tmp_path, size, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    raw_df = write_synthetic_rows(
        RAW_BARS,
        str(tmp_path / "raw"),
        1001,
        provider_symbol="string(nullif(id % 7, 0))",
        run_id="string(nullif(id % 3, 0))",
        trading_date="date_from_unix_date(int(nullif(id, 400) * 37 % 1001 - 500))",
        close="double(id)",
    )
    columns = [*ATTEMPT_KEY, "sample_no", "trading_date", "close"]
    with costs(spark) as metrics:
        samples = values(
            sample_layers(raw_df, make_df(STAGED_BARS, []), size), *columns
        )
    row_number = F.row_number().over(
        Window.partitionBy(ATTEMPT_KEY).orderBy("trading_date")
    )
    expected_df = raw_df.withColumn("sample_no", row_number).filter(
        f"sample_no <= {size}"
    )
    assert samples == values(expected_df, *columns)
    assert metrics["scan_memory"] == 0
