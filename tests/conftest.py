from __future__ import annotations

import os
from pathlib import Path

import pytest

from kith.session import build_session
from kith.sources.scratch import scratch_space
from tests.support import networks
from tests.support.sessions import TINY_SHARD_SETTINGS, configured


@pytest.fixture(scope="session")
def session():
    spark = build_session(
        "kith tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    with scratch_space(session):
        yield session


@pytest.fixture
def tiny_shards(spark):
    """Use tiny shards so that any user with more than a few friends is treated as a hub."""
    with configured(spark, TINY_SHARD_SETTINGS):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return networks.write_data_dir(
        tmp_path_factory.mktemp("odd"), **networks.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return networks.write_data_dir(tmp_path_factory.mktemp("empty"))
