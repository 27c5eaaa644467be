"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from spendlake.session import build_session
from spendlake.sources.lake import Lake
from tests import odd_tables
from tests.settings import force_group_splitting, setting

pytest.register_assert_rewrite("tests.comparing")

# On inputs this small, the optimizing JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The data spans a DST transition in this time zone, which must not affect any result.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over realistic tables, small edge-case tables and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "a lake"))


@pytest.fixture
def small_slices(spark):
    with force_group_splitting(spark):
        yield


@pytest.fixture
def uncoalesced(spark):
    """Disable shuffle partition coalescing to simulate a larger dataset."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
