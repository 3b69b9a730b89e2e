"""Fixtures shared by all tests: one Spark session, a fresh store, and the snapshots."""

import os
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import HealthCheck, settings
from barledger.schemas import CURATED_BARS
from barledger.session import build_session
from barledger.sources.scratch import get_checkpoint_dir
from barledger.sources.store import Store
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot

# Every example runs a Spark job, so property tests use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The test tables are too small to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def left_behind(spark):
    """Return a function that lists the name prefixes of the test's leftover scratch directories."""
    root = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_dirs = set(root.glob("barledger/*"))
    return lambda: {
        path.name.rpartition("-")[0]
        for path in set(root.glob("barledger/*")) - existing_dirs
    }


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds the sample snapshots")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )
