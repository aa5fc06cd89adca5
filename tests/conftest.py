"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from brocante.graph import links
from brocante.operators import joins
from brocante.session import build_session
from tests.odd_data import write_edge_case_dataset
from tests.installation import InstallationFolders


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a daylight saving time zone. Results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a data directory with enough events to evaluate estimates and models."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the small dataset plus edge-case rows."""
    return write_edge_case_dataset(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> InstallationFolders:
    return InstallationFolders.under(spark, tmp_path)


@pytest.fixture
def eager_salting(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot-key thresholds so that small tables trigger salting."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(joins, "SALT_ALLOWANCE", 4)
    monkeypatch.setattr(links, "MIN_LINKS_PER_PARTITION", 2)
