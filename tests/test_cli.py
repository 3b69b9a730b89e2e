"""CLI tests using real files on disk."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from barledger.queries.snapshot import read_table
from barledger.schemas import FEED_ROWS, SOURCE_FILES
from barledger.sources.landing import read_landing_folder, write_landing_folder
from tests.compare import assert_same_table
from tests.rows import make_csv_bytes, values

FIRST = "2024-01-02,10,11,9,10,1000"
SECOND = "2024-01-03,10,11,9,11,1000"


def write_landing_file(
    root: Path,
    delivery_date: str,
    content: bytes,
    provider: str = "demo",
    name: str = "aaa_us_d.csv",
) -> None:
    partition_dir = root / f"delivery_date={delivery_date}" / f"provider={provider}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_bytes(content)
    landed_at = datetime.fromisoformat(delivery_date).timestamp()
    os.utime(partition_dir / name, (landed_at, landed_at))


def test_landing_folder_round_trips_payloads_with_unusual_names(
    spark, odd_dir, tmp_path
):
    files_df = read_table(spark, odd_dir, SOURCE_FILES)
    root = str(tmp_path / "landing 100%")
    write_landing_folder(files_df, root)
    landed_df = read_landing_folder(spark, root).drop("landed_at")
    assert_same_table(
        landed_df, files_df.filter("length(content) > 0").drop("landed_at")
    )


def test_delivery_date_filter_prunes_partitions(spark, tmp_path):
    for delivery_date in ("2024-01-02", "2024-01-03"):
        for name in ("aaa_us_d.csv", "_spx_d.csv"):
            write_landing_file(
                tmp_path, delivery_date, make_csv_bytes(FIRST), name=name
            )
    files_df = read_landing_folder(spark, str(tmp_path))
    older_partition = tmp_path / "delivery_date=2024-01-02"
    assert len(files_df.inputFiles()) == 2
    assert (
        files_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    assert read_landing_folder(spark, str(older_partition)).count() == 2
    # Spark has already listed the older files, so moving them makes any attempt to read them fail.
    older_partition.rename(tmp_path / "archived")
    newer_df = files_df.filter("delivery_date > DATE '2024-01-02'")
    assert [row.content for row in newer_df.collect()] == [make_csv_bytes(FIRST)] * 2
