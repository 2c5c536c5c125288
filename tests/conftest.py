from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from postlake.sources.warehouse import Warehouse
from tests.tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A SparkSession in a time zone with daylight saving, to catch results that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to small edge-case tables with nulls, ties, duplicates and unusual text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def open_warehouse(spark, tmp_path) -> Callable[[], Warehouse]:
    """Open the same location under a new namespace on each call, simulating a restart with an empty catalog."""
    return lambda: Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse")
    )


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
