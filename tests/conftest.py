from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_tables
from tripmill.runtime import unique_name
from tripmill.sources.lake import Lake
from tripmill.sources.warehouse import Warehouse

# Test time goes to query planning rather than execution, so the C2 JIT compiler isn't worth its cost.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), rows_per_file=150)


@pytest.fixture(scope="module", params=["medium_data", "awkward_data"])
def either_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, unique_name(), str(tmp_path / "warehouse"))
