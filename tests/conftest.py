"""Shared test fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dockpulse.operators import skew
from tests import made_up
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        # The sample data spans a DST transition in this zone, which exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Europe/Paris")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def small_keys_count_as_busy(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force hot-key splitting on tiny tables, so that every test exercises the code paths used for large ones."""
    monkeypatch.setattr(skew, "MIN_ROWS_PER_DRAW", 1)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample data: ten networks with two weeks of history."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of synthetic edge-case tables with nulls, ties, extreme values and malformed files."""
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Data directory, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
