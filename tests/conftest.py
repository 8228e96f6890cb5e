"""Fixtures shared by all tests."""

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chartferry.run import Run, open_dry_run
from chartferry.session import build_session
from tests.exports import generate_edge_case_tables, write_tables

# Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session for tiny inputs. Its time zone has DST, which must not affect results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    os.environ["SPARK_SUBMIT_OPTS"] = f"-Dderby.stream.error.file={temp_dir}/derby.log"
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample exports ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def larger_export(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def make_run(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Run]:
    """Return a factory that builds a run from rows per table. Omitted tables are empty."""
    return lambda **tables: open_dry_run(
        spark, write_tables(tmp_path_factory.mktemp("export"), tables)
    )


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Apply ``CLUSTER_LIKE_CONFIG`` for one test."""
    for key, value in CLUSTER_LIKE_CONFIG.items():
        spark.conf.set(key, value)
    yield
    for key in CLUSTER_LIKE_CONFIG:
        spark.conf.unset(key)
