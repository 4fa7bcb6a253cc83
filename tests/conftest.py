from __future__ import annotations

import os
from pathlib import Path

import pytest

from celltide.runtime import build_session
from tests.samples import write_edge_case_dataset, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
    }
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    # Short test runs are faster without the JVM's optimising (C2) compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    session = build_session("celltide-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dataset(datasets) -> str:
    return str(datasets / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "root")
