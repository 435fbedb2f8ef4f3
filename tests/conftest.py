import os
from pathlib import Path

import pytest

from riskwatch.session import build_session
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def source(tmp_path):
    """Provide a function that writes tables to the test's source directory and returns its path."""
    return lambda **tables: write_tables(tmp_path / "source", **tables)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "workspace"


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session settings until the end of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-input code paths by disabling partition coalescing and broadcast joins."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "4")
    monkeypatch.setattr("riskwatch.operators.joins.BROADCAST_BYTES", -1)


@pytest.fixture(params=["one range", "many ranges"])
def either_path(request):
    if request.param == "many ranges":
        request.getfixturevalue("as_if_large")
