import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hireledger.scaling.groups import GROUP_LIMIT_SETTING
from hireledger.session import build_session
from hireledger.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from tests.settings import with_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs whose runtime is dominated by code compilation.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory containing the realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of edge-case tables: ties, boundaries, nulls, hot keys, unusual text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, awkward, tmp_path) -> Store:
    return Store.copy_of(spark, awkward, location=str(tmp_path / "store"))


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Treat small groups as skewed and disable coalescing so their splits run in separate tasks."""
    settings = {
        GROUP_LIMIT_SETTING: "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with with_settings(spark, settings):
        yield
