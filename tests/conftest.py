"""Shared fixtures: a local SparkSession, the sample tables, and small edge-case tables."""

import os

import pytest

from reelmill.operators.lookup import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from reelmill.session import create_session
from tests import odd_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "reelmill tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "5",
            # The data spans this time zone's DST transition on 30 March 2025, which must not affect any result.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths on small inputs: no broadcast joins, salted keys and many partitions."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "7",
        BROADCAST_BYTES_SETTING: "-1",
        ROWS_PER_TASK_SETTING: "10",
    }
    with settings(spark, overrides):
        yield


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_all(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_all(
        tmp_path_factory.mktemp("empty"), {name: [] for name in odd_tables.SCHEMAS}
    )


@pytest.fixture(params=["supplied", "odd", "empty"])
def any_dir(request):
    """Parametrize over the sample, edge-case and empty data directories. Edge cases use the large-input code paths."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(
        {"supplied": "data_dir", "odd": "odd_dir", "empty": "empty_dir"}[request.param]
    )
