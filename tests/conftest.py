"""Shared pytest fixtures."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from marketgrain import create_session
from marketgrain.session import temporary_options
from tests.builders import generate_dirty_marketplace, write_sources


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of tiny plans each run once, so the optimising JIT compiler (C2) would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = create_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def daylight_saving(spark: SparkSession) -> Iterator[None]:
    """A session time zone in which 2024-03-10 02:30 does not exist."""
    with temporary_options(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_dirty_marketplace()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))
