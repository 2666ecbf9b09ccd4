"""Shared pytest fixtures for the Spark session, data directories and stores."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from podiumlake.plans.build import full_refresh
from podiumlake.session import get_spark_session
from podiumlake.sources.readers import read_source
from podiumlake.sources.store import Store
from tests.awkward import make_edge_case_inputs
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.log.level": "ERROR",
    }
    session = get_spark_session("local[4]", settings)
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_inputs())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


def _build_store(spark, data_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    full_refresh(read_source(spark, data_dir), store)
    return store


@pytest.fixture(scope="session")
def sample_store(spark, sample_dir, tmp_path_factory):
    """A warehouse built from the sample data. Tests must not modify its sixteen tables."""
    return _build_store(spark, sample_dir, tmp_path_factory)


@pytest.fixture(scope="session")
def empty_store(spark, empty_dir, tmp_path_factory):
    """A warehouse built from an empty source."""
    return _build_store(spark, empty_dir, tmp_path_factory)
